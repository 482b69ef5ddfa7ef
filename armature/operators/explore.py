"""Exploratory profiles of raw events: counts, reach, sessions, shards and parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.params import session_id, variant
from armature.functions.time import shard_date, utc_date
from armature.schemas import UNIT, VARIANT

# Relative standard deviation of the HyperLogLog++ sketches: a 5% error is
# five standard deviations away.
APPROX_RSD = 0.01


def event_overview(events: DataFrame) -> DataFrame:
    """One row: rows, distinct non-NULL visitors, distinct non-NULL session ids.

    Session ids are counted across visitors, so an id two visitors share
    counts once. An empty input gives 0, 0, 0.
    """
    return events.select(F.col(UNIT), session_id(events).alias("_session")).agg(
        F.count(F.lit(1)).alias("total_event_rows"),
        F.count_distinct(UNIT).alias("unique_users"),
        F.count_distinct("_session").alias("unique_sessions"),
    )


def approx_event_overview(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """As :func:`event_overview`, with sketch-based distinct counts (no Expand, no shuffle of ids)."""
    return events.select(F.col(UNIT), session_id(events).alias("_session")).agg(
        F.count(F.lit(1)).alias("total_event_rows"),
        F.approx_count_distinct(UNIT, rsd).alias("unique_users"),
        F.approx_count_distinct("_session", rsd).alias("unique_sessions"),
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Events per name, most frequent first, ties by name."""
    return (
        events.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("event_count"), F.asc("event_name"))
    )


def variant_reach(events: DataFrame, approximate: bool = False, rsd: float = APPROX_RSD) -> DataFrame:
    """Distinct visitors per (variant, event name); events without a variant are dropped.

    Sorted by variant, then reach descending, ties by event name.
    """
    distinct = F.approx_count_distinct(UNIT, rsd) if approximate else F.count_distinct(UNIT)
    return (
        events.select(F.col(UNIT), F.col("event_name"), variant(events).alias(VARIANT))
        .where(F.col(VARIANT).isNotNull())
        .groupBy(VARIANT, "event_name")
        .agg(distinct.alias("unique_users_count"))
        .orderBy(F.asc_nulls_last(VARIANT), F.desc("unique_users_count"), F.asc("event_name"))
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows per landing shard and event name."""
    return events.groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("event_count"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per shard: rows, rows whose UTC event day is before the shard day, and the largest lag."""
    lag = F.datediff(shard_date(F.col("event_date")), utc_date(F.col("event_timestamp")))
    return (
        events.select("event_date", lag.alias("_lag"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("_lag") > 0).alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("_lag") > 0, F.col("_lag"))), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


def unattributed_events(events: DataFrame) -> DataFrame:
    """Per event name: rows, rows without a variant, and their share."""
    return (
        events.select("event_name", variant(events).alias(VARIANT))
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col(VARIANT).isNull()).alias("events_without_variant"),
        )
        .withColumn(
            "share_without_variant",
            F.col("events_without_variant").cast("double") / F.col("total_events").cast("double"),
        )
    )


def sessions_by_variant(events: DataFrame) -> DataFrame:
    """Per variant: events, distinct visitors and distinct session ids."""
    return (
        events.select(F.col(UNIT), variant(events).alias(VARIANT), session_id(events).alias("_session"))
        .where(F.col(VARIANT).isNotNull())
        .groupBy(VARIANT)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct(UNIT).alias("unique_users"),
            F.count_distinct("_session").alias("unique_sessions"),
        )
    )


def top_event_visitors(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitors with the most rows, with their share of all rows.

    The top-k is taken per partition and merged (no global sort of all
    visitors); the row total is a scalar subquery over the same scan.
    """
    total = events.select(F.count(F.lit(1)).cast("double")).scalar()
    top = (
        events.where(F.col(UNIT).isNotNull())
        .groupBy(UNIT)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("event_count"), F.asc(UNIT))
        .limit(k)
    )
    ranked = top.withColumn("share", F.col("event_count") / total)
    return ranked.select(
        UNIT,
        "event_count",
        "share",
        F.row_number().over(_rank_window()).cast("int").alias("visitor_rank"),
    )


def _rank_window():
    from pyspark.sql import Window

    # Over the k rows left after the limit only.
    return Window.orderBy(F.desc("event_count"), F.asc(UNIT))


def param_key_profile(events: DataFrame, column: str = "event_params") -> DataFrame:
    """Per parameter key: elements, rows holding it, and elements using each value slot.

    One explode of the parameter list; an element counts towards
    ``events_with_key`` only when no earlier element of its row has the same key.
    """
    exploded = events.select(F.posexplode(column).alias("_pos", "_p"), F.col(column).alias("_all"))
    earlier = F.slice(F.col("_all"), 1, F.col("_pos"))
    first_of_key = ~F.exists(earlier, lambda e: e["key"].eqNullSafe(F.col("_p.key")))
    return (
        exploded.select(
            F.col("_p.key").alias("param_key"),
            F.when(F.col("_pos") == 0, F.lit(True)).otherwise(first_of_key).alias("_first"),
            F.col("_p.value.string_value").alias("_s"),
            F.col("_p.value.int_value").alias("_i"),
        )
        .groupBy("param_key")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if("_first").alias("events_with_key"),
            F.count("_s").alias("string_filled"),
            F.count("_i").alias("int_filled"),
        )
    )
