"""The significance report as data arrives: day by day over all events so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.operators.stats import ALPHA, with_outcome_test
from armature.schemas import CONVERSION, EXPOSURE, UNIT, VARIANT


def cumulative_counts(
    events: DataFrame,
    day: str = "_day",
    unit: str = UNIT,
    variant: str = VARIANT,
    exposure: str = EXPOSURE,
    conversion: str = CONVERSION,
) -> DataFrame:
    """Per variant and every event day: visitors and conversions up to it, and the variant's first day.

    ``events`` carries the event day in ``day`` and the variant. One pass finds each
    pair's first exposure day and each visitor's first conversion day; a pair counts
    from its exposure day and converts from the later of the two. What follows holds
    one entry per variant and day.
    """
    relevant = events.where(F.col(variant).isNotNull() & F.col("event_name").isin(exposure, conversion))
    per_pair = relevant.groupBy(unit, variant).agg(
        F.min(F.when(F.col("event_name") == exposure, F.col(day))).alias("_viewed"),
        F.min(F.when(F.col("event_name") == conversion, F.col(day))).alias("_clicked"),
    )
    per_visitor = Window.partitionBy(unit)
    pairs = per_pair.withColumn(
        "_converted", F.when(F.col(unit).isNotNull(), F.min("_clicked").over(per_visitor))
    ).where(F.col("_viewed").isNotNull())
    counted = F.col(unit).isNotNull().cast("long")
    none = F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.col("_viewed").alias("day"), counted.alias("visitors"), none.alias("conversions")),
        F.struct(
            F.when(F.col("_converted").isNotNull(), F.greatest("_viewed", "_converted")).alias("day"),
            none.alias("visitors"), F.lit(1).cast("long").alias("conversions"),
        ),
    )
    daily = (
        pairs.select(variant, F.inline(changes)).where("day IS NOT NULL")
        .groupBy(variant, "day").agg(F.sum("visitors").alias("visitors"), F.sum("conversions").alias("conversions"))
    )
    arms = daily.groupBy(variant).agg(
        F.min("day").alias("first_day"), F.collect_list(F.struct("day", "visitors", "conversions")).alias("_changes")
    )
    days = events.select(F.col(day).alias("day")).distinct().agg(F.collect_list("day")).scalar()

    def up_to_day(count: str):
        so_far = F.filter("_changes", lambda x: x["day"] <= F.col("through_day"))
        return F.aggregate(so_far, none, lambda total, x: total + x[count])

    return arms.withColumn("through_day", F.explode(days)).select(
        "through_day", variant, "first_day",
        up_to_day("visitors").alias("total_visitors"), up_to_day("conversions").alias("total_conversions"),
    )


def cumulative_significance(events: DataFrame, day: str = "_day", alpha: float = ALPHA) -> DataFrame:
    """For every event day d: the report over the events of days <= d, with the variants seen by then."""
    totals = (
        cumulative_counts(events, day)
        .where("through_day >= first_day")
        .withColumn(
            "conversion_rate",
            F.try_divide(F.col("total_conversions").cast("double"), F.col("total_visitors").cast("double")),
        )
        .withColumn("converted", F.col("total_conversions"))
        .withColumn("not_converted", F.col("total_visitors") - F.col("total_conversions"))
    )
    tested = with_outcome_test(totals, ["through_day"], correction=True)
    return tested.select(
        "through_day", VARIANT, "total_visitors", "total_conversions", "conversion_rate", "chi2", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("is_significant"),
    )
