"""Exposure, conversion and the per-visitor result table.

A visitor is exposed to a variant when they have a page view carrying that
variant, and converted when they have a purchase click carrying any variant.
Conversion belongs to the visitor, not to the variant: one click converts
the visitor in every arm they saw. Event order is ignored, repeats count once,
a NULL id forms one visitor per variant that is never converted.

Labelling is one aggregation keyed by visitor: the set of exposed variants
and a conversion flag are built map-side (partial aggregation), so a visitor
producing a large share of all events still sends one small row per task to
the shuffle. The set holds at most the distinct variants one visitor saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.schemas import CONVERSION, EXPOSURE, UNIT, VARIANT


def exposures(
    base: DataFrame,
    unit: str = UNIT,
    variant: str = VARIANT,
    exposure: str = EXPOSURE,
) -> DataFrame:
    """Distinct (visitor, variant) pairs with a page view carrying the variant."""
    return (
        base.where((F.col("event_name") == F.lit(exposure)) & F.col(variant).isNotNull())
        .select(unit, variant)
        .distinct()
    )


def converters(
    base: DataFrame,
    unit: str = UNIT,
    variant: str = VARIANT,
    conversion: str = CONVERSION,
) -> DataFrame:
    """Distinct visitors with a purchase click carrying any variant (NULL id kept as one row)."""
    return (
        base.where((F.col("event_name") == F.lit(conversion)) & F.col(variant).isNotNull())
        .select(unit)
        .distinct()
    )


def _label(
    base: DataFrame,
    keys: Sequence[Column],
    exposed: Sequence[Column],
    unit: str,
    variant: str,
    exposure: str,
    conversion: str,
) -> DataFrame:
    """Group by ``keys`` (visitor first), collect the distinct exposed ``exposed``
    tuples and the conversion flag, then emit one row per exposed tuple."""
    is_view = F.col("event_name") == F.lit(exposure)
    is_click = F.col("event_name") == F.lit(conversion)
    relevant = base.where(F.col(variant).isNotNull() & (is_view | is_click))
    names = [f"_e{i}" for i in range(len(exposed))]
    per_key = relevant.groupBy(*keys).agg(
        F.collect_set(F.when(is_view, F.struct(*[c.alias(n) for c, n in zip(exposed, names)]))).alias("_exposed"),
        F.bool_or(is_click).alias("_clicked"),
    )
    return per_key.select(
        "*", F.explode("_exposed").alias("_x")
    ).withColumn("is_converted", F.col("_clicked") & F.col(unit).isNotNull())


def label_conversions(
    base: DataFrame,
    unit: str = UNIT,
    variant: str = VARIANT,
    exposure: str = EXPOSURE,
    conversion: str = CONVERSION,
) -> DataFrame:
    """Visitor results: ``(user_pseudo_id, test_version, is_converted)``, one row per exposed pair."""
    labelled = _label(base, [F.col(unit)], [F.col(variant)], unit, variant, exposure, conversion)
    return labelled.select(
        F.col(unit).alias(UNIT),
        F.col("_x._e0").alias(VARIANT),
        F.col("is_converted"),
    )


def label_conversions_by_segment(
    events: DataFrame,
    segment: Column,
    segment_name: str,
    unit: str = UNIT,
    variant: str = VARIANT,
    exposure: str = EXPOSURE,
    conversion: str = CONVERSION,
) -> DataFrame:
    """Visitor results per segment taken from the viewing row (device, country, ...).

    One row per distinct (segment, visitor, variant) among variant page views;
    conversion is any variant click of the visitor, in any segment. A visitor
    seen in two segments appears in both. ``events`` must carry ``variant``.
    """
    labelled = _label(events, [F.col(unit)], [segment, F.col(variant)], unit, variant, exposure, conversion)
    return labelled.select(
        F.col("_x._e0").alias(segment_name),
        F.col(unit).alias(UNIT),
        F.col("_x._e1").alias(VARIANT),
        F.col("is_converted"),
    )


def label_conversions_by_day(
    events: DataFrame,
    day: Column,
    day_name: str = "event_day",
    unit: str = UNIT,
    variant: str = VARIANT,
    exposure: str = EXPOSURE,
    conversion: str = CONVERSION,
) -> DataFrame:
    """Daily visitor results: a visitor converts on a day when they click that same day."""
    labelled = _label(
        events.withColumn("_day", day), [F.col(unit), F.col("_day")], [F.col(variant)],
        unit, variant, exposure, conversion,
    )
    return labelled.select(
        F.col("_day").alias(day_name),
        F.col(unit).alias(UNIT),
        F.col("_x._e0").alias(VARIANT),
        F.col("is_converted"),
    )


def conversion_summary(
    results: DataFrame,
    by: Sequence[str] = (),
    unit: str = UNIT,
    variant: str = VARIANT,
) -> DataFrame:
    """Visitors (non-NULL ids), conversions and their unrounded ratio per variant.

    The rate is NULL when a variant has no counted visitor.
    """
    return (
        results.groupBy(*by, variant)
        .agg(
            F.count(unit).alias("total_visitors"),
            F.count_if(F.col("is_converted")).alias("total_conversions"),
        )
        .withColumn(
            "conversion_rate",
            F.try_divide(F.col("total_conversions").cast("double"), F.col("total_visitors").cast("double")),
        )
    )


def contingency_table(
    results: DataFrame,
    by: Sequence[str] = (),
    unit: str = UNIT,
    variant: str = VARIANT,
) -> DataFrame:
    """Converted and not-converted visitor counts per variant (NULL ids are not counted)."""
    return results.groupBy(*by, variant).agg(
        F.count_if(F.col("is_converted")).alias("converted"),
        (F.count(unit) - F.count_if(F.col("is_converted"))).alias("not_converted"),
    )


def visitors_in_both_arms(results: DataFrame, unit: str = UNIT, variant: str = VARIANT) -> DataFrame:
    """Non-NULL visitors with results in two or more variants."""
    return (
        results.where(F.col(unit).isNotNull())
        .groupBy(unit)
        .agg(
            F.count(variant).alias("variant_count"),
            F.array_sort(F.collect_set(variant)).alias("variants"),
            F.bool_or("is_converted").alias("is_converted"),
        )
        .where(F.col("variant_count") >= 2)
    )
