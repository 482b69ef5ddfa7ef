"""Whether visitors come back in the days after they first saw a variant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.schemas import EXPOSURE, UNIT, VARIANT


def retention_by_variant(events: DataFrame, day: str = "_day") -> DataFrame:
    """Per variant and number of days since the first view: visitors who could return that day, and who did.

    ``events`` carries the variant and the event's day. A visitor returns by any event,
    with or without a variant, and counts in every variant they saw; NULL visitors are
    left out. Days are counted up to the last one of all events, also where nobody came
    back. Visits collapse to one row per visitor and day before they are joined.
    """
    known = events.where(F.col(UNIT).isNotNull())
    first = known.where((F.col("event_name") == EXPOSURE) & F.col(VARIANT).isNotNull()).groupBy(UNIT, VARIANT).agg(
        F.min(day).alias("first_day")
    )
    visits = known.select(UNIT, F.col(day).alias("visited")).distinct()
    since = F.date_diff("visited", "first_day")
    returned = (
        first.join(visits, UNIT).where(since >= 0)
        .groupBy(VARIANT, since.alias("days_since_first")).agg(F.count("*").alias("returned"))
    )
    last_day = events.agg(F.max(day)).scalar()
    # One entry per variant and day of the experiment.
    starts = first.groupBy(VARIANT, "first_day").agg(F.count("*").alias("n")).groupBy(VARIANT).agg(
        F.collect_list(F.struct(F.date_diff(last_day, "first_day").alias("days_left"), "n")).alias("starts")
    )
    days_left = F.transform("starts", lambda x: x["days_left"])
    enough_left = F.filter("starts", lambda x: x["days_left"] >= F.col("days_since_first"))
    eligible = F.aggregate(enough_left, F.lit(0).cast("long"), lambda total, x: total + x["n"])
    grid = starts.withColumn("days_since_first", F.explode(F.sequence(F.lit(0), F.array_max(days_left))))
    back = F.coalesce("returned", F.lit(0))
    return grid.select(VARIANT, "days_since_first", eligible.alias("eligible_visitors")).join(
        returned, [VARIANT, "days_since_first"], "left"
    ).select(
        VARIANT, "days_since_first", "eligible_visitors", back.alias("returned_visitors"),
        (back / F.col("eligible_visitors")).alias("retention_rate"),
    )
