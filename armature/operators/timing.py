"""Seconds from first exposure to the first purchase click at or after it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.schemas import CONVERSION, EXPOSURE, UNIT, VARIANT
from armature.session import ensure_checkpoint_dir

CLICK_PARTS = 16


def time_to_convert(
    events: DataFrame,
    ts: str = "event_timestamp",
    unit: str = UNIT,
    variant: str = VARIANT,
    exposure: str = EXPOSURE,
    conversion: str = CONVERSION,
) -> DataFrame:
    """Per (visitor, variant) with a conversion: seconds to convert, to 2 decimals.

    Exposure is the earliest variant page view of the pair; conversion the
    earliest variant purchase click of the visitor at or after it. Exposures
    are few per visitor (one per variant), so they are repeated for each of a
    fixed number of parts over which a visitor's distinct clicks are spread:
    no task meets all clicks of a very busy visitor. Rounding is
    exact: the difference in microseconds is rounded to centiseconds in
    integer arithmetic, halves away from zero.
    """
    with_variant = events.where(F.col(variant).isNotNull() & F.col(unit).isNotNull())
    views = (
        with_variant.where(F.col("event_name") == F.lit(exposure))
        .groupBy(unit, variant)
        .agg(F.min(ts).alias("_exposed_at"))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CLICK_PARTS - 1))))
    )
    clicks = (
        with_variant.where(F.col("event_name") == F.lit(conversion))
        .select(F.col(unit), F.col(ts).alias("_clicked_at"))
        .distinct()
        .withColumn("_part", F.pmod(F.xxhash64("_clicked_at"), F.lit(CLICK_PARTS)).cast("int"))
    )
    matched = (
        views.join(clicks, [unit, "_part"])
        .where(F.col("_clicked_at") >= F.col("_exposed_at"))
        .groupBy(unit, "_part", variant, "_exposed_at")
        .agg(F.min("_clicked_at").alias("_clicked_at"))
        .groupBy(unit, variant, "_exposed_at")
        .agg(F.min("_clicked_at").alias("_converted_at"))
    )
    micros = F.unix_micros(F.col("_converted_at")) - F.unix_micros(F.col("_exposed_at"))
    centis = F.floor((micros + F.lit(5000)) / F.lit(10000))
    return matched.select(
        F.col(unit).alias(UNIT),
        F.col(variant).alias(VARIANT),
        (centis.cast("double") / F.lit(100.0)).alias("time_to_convert_seconds"),
    )


def values_at_ranks(timed: DataFrame, seconds: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per variant: its number of rows ``n``, the ``total`` of its values, and the values at some ranks.

    ``ranks`` maps a column name to a rank, from 1, as an expression of ``n``. The values
    are counted once. A histogram of whole minutes, a row per variant and minute, then
    tells which minute holds a rank, and only the values in these minutes are sorted.
    """
    ensure_checkpoint_dir(timed.sparkSession)
    minute = F.floor(F.col(seconds) / 60)
    values = timed.groupBy(VARIANT, minute.alias("minute"), F.col(seconds).alias("value")).agg(F.count("*").alias("k")).checkpoint()

    def with_rank_before(rows: DataFrame, group: list[str], order: str) -> DataFrame:
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("before", F.coalesce(F.sum("k").over(earlier), F.lit(0)))

    minutes = values.groupBy(VARIANT, "minute").agg(F.sum("k").alias("k"), F.sum(F.col("value") * F.col("k")).alias("total"))
    whole = Window.partitionBy(VARIANT)
    minutes = with_rank_before(minutes, [VARIANT], "minute").withColumn("n", F.sum("k").over(whole)).withColumn("total", F.sum("total").over(whole))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rank(F.col("n")).cast("long").alias("rank")) for name, rank in ranks.items()])
    holds = lambda rank: (rank > F.col("before")) & (rank <= F.col("before") + F.col("k"))
    asked = minutes.select(
        VARIANT, "minute", "n", "total", F.col("before").alias("earlier"), F.filter(wanted, lambda x: holds(x["rank"])).alias("asked")
    ).where(F.size("asked") > 0)
    found = with_rank_before(values.join(asked, [VARIANT, "minute"]), [VARIANT, "minute"], "value").select(
        VARIANT, "n", "total", "value", "k", (F.col("before") + F.col("earlier")).alias("before"), F.explode("asked").alias("asked")
    ).where(holds(F.col("asked.rank")))
    return found.groupBy(VARIANT).agg(
        F.first("n").alias("n"), F.first("total").alias("total"),
        *[F.max(F.when(F.col("asked.name") == name, F.col("value"))).alias(name) for name in ranks],
    )


def time_to_convert_summary(timed: DataFrame, seconds: str = "time_to_convert_seconds") -> DataFrame:
    """Per variant: converters, mean and exact median seconds (the mean of the middle two if there are two)."""
    middle = values_at_ranks(timed, seconds, {"low": lambda n: F.floor((n + 1) / 2), "high": lambda n: F.ceil((n + 1) / 2)})
    return middle.select(
        VARIANT, F.col("n").alias("converters"), (F.col("total") / F.col("n")).alias("mean_seconds"),
        ((F.col("low") + F.col("high")) / 2).alias("median_seconds"),
    )


def time_to_convert_quantiles(timed: DataFrame, seconds: str = "time_to_convert_seconds") -> DataFrame:
    """Per variant: converters and the 50th, 90th and 99th percentile, each the value ranked nearest to that share."""
    nearest = lambda share: lambda n: F.greatest(F.round(n * share), F.lit(1))
    ranks = {f"p{percent}_seconds": nearest(percent / 100) for percent in (50, 90, 99)}
    return values_at_ranks(timed, seconds, ranks).select(VARIANT, F.col("n").alias("converters"), *ranks)
