"""Where the arms differ most: conversion rates compared within each segment of visitors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.operators.conversion import conversion_summary, label_conversions_by_segment
from armature.schemas import UNIT, VARIANT

NORMAL_975 = 1.959964


def segment_rate_difference(events: DataFrame, dimensions: Mapping[str, Column], control: str) -> DataFrame:
    """Per segment of every dimension, each variant's conversion rate minus the control's.

    ``events`` must carry the variant; ``dimensions`` maps names to columns, whose
    values, NULL included, are the segments. The interval is the 95% normal
    approximation. Difference and interval are NULL when either side has no
    visitor. The largest absolute difference, to 9 decimals, ranks first.
    The events are read once: dimensions are told apart after visitors are labelled.
    """
    places = F.struct(*[column.alias(name) for name, column in dimensions.items()])
    seen = label_conversions_by_segment(events, places, "places")
    each = F.array(*[F.struct(F.lit(x).alias("dimension"), F.col("places")[x].alias("segment")) for x in dimensions])
    results = seen.select(F.explode(each).alias("at"), UNIT, VARIANT, "is_converted").select("at.*", UNIT, VARIANT, "is_converted").distinct()

    same_segment = Window.partitionBy("dimension", "segment")
    of_control = lambda x: F.max(F.when(F.col(VARIANT) == control, F.col(x))).over(same_segment)
    compared = conversion_summary(results, by=["dimension", "segment"]).select(
        "*", F.coalesce(of_control("total_visitors"), F.lit(0)).alias("control_visitors"), of_control("conversion_rate").alias("control_rate")
    ).where(F.col(VARIANT) != control)
    variance = lambda rate, n: F.try_divide(F.col(rate) * (1 - F.col(rate)), F.col(n))
    margin = NORMAL_975 * F.sqrt(variance("conversion_rate", "total_visitors") + variance("control_rate", "control_visitors"))
    difference = F.col("rate_difference")
    size = F.round(F.abs(difference), 9)
    return compared.withColumn("rate_difference", F.col("conversion_rate") - F.col("control_rate")).select(
        "dimension", "segment", VARIANT, "total_visitors", "control_visitors", "rate_difference",
        (difference - margin).alias("ci_lower"),
        (difference + margin).alias("ci_upper"),
        F.when(difference.isNotNull(), F.rank().over(Window.orderBy(size.desc_nulls_last()))).cast("long").alias("difference_rank"),
    )
