"""Exploration and data-quality jobs over the raw event shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import explore as ex
from armature.operators import quality
from armature.plans import inputs
from armature.sinks.tables import Warehouse, materialize
from armature.sources.events import SHARD, scan_event_shards as scan_shards, scan_events

DEDUPLICATED_TABLE = "raw_events_deduplicated"
QUARANTINE_TABLE = "raw_events_quarantine"
VALIDATED_TABLE = "raw_events_validated"


def latest_shard(spark: SparkSession, root: str) -> str | None:
    """Name of the most recent daily shard (reads only the shard column)."""
    return inputs.web_events(spark, root).select(F.max(SHARD)).first()[0]


def _one_shard(spark: SparkSession, root: str, day: str | None) -> DataFrame:
    day = day if day is not None else latest_shard(spark, root)
    return scan_events(spark, inputs.web_events_path(root), day or "")


def explore_event_overview(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Rows, visitors and session ids of one daily shard (default: the latest)."""
    return ex.event_overview(_one_shard(spark, root, day))


def explore_event_counts(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Events per name in one daily shard, most frequent first."""
    return ex.event_counts(_one_shard(spark, root, day))


def explore_variant_reach(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Distinct visitors per variant and event name in one daily shard."""
    return ex.variant_reach(_one_shard(spark, root, day))


def variant_reach_all_shards(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per variant and event name over the whole history."""
    return ex.variant_reach(inputs.web_events(spark, root))


def approx_variant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct visitors per variant and event name over all shards."""
    return ex.variant_reach(inputs.web_events(spark, root), approximate=True)


def approx_event_overview(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and sketch-based distinct visitors and sessions over all shards."""
    return ex.approx_event_overview(inputs.web_events(spark, root))


def scan_event_shards(
    spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Raw rows of the shards in a day range, with the shard as a date."""
    return scan_shards(spark, inputs.web_events_path(root), first_day, last_day)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per shard and event name."""
    return ex.daily_event_counts(inputs.web_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: rows that landed after their event's day, and how late."""
    return ex.late_event_report(inputs.web_events(spark, root))


def unattributed_events(spark: SparkSession, root: str) -> DataFrame:
    """Per event name: events lost to the analysis for want of a variant."""
    return ex.unattributed_events(inputs.web_events(spark, root))


def sessions_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Events, visitors and session ids per variant."""
    return ex.sessions_by_variant(inputs.web_events(spark, root))


def top_event_visitors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The visitors with the most events (monitors and bots)."""
    return ex.top_event_visitors(inputs.web_events(spark, root), k)


def param_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the parameter lists and the value slots they use."""
    return ex.param_key_profile(inputs.web_events(spark, root))


def preview_table(spark: SparkSession, root: str, n: int = 10, table: str = inputs.WEB_EVENTS) -> DataFrame:
    """A few rows of a table, all columns unchanged, as a check after a load."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").limit(n)


def deduplicate_raw_events(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Drop exactly repeated deliveries; store the result partitioned by shard day."""
    wh = inputs.warehouse_for(spark, "deduplicate_raw_events", warehouse)
    raw = inputs.web_events(spark, root)
    stored = materialize(quality.deduplicate_events(raw), wh, DEDUPLICATED_TABLE, partition_by=[SHARD])
    return stored.select(*raw.columns)


def validate_raw_events(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantine raw rows that break the analysis' rules; store the rest unchanged.

    Returns the quarantine: one row per (row, broken rule).
    """
    wh = inputs.warehouse_for(spark, "validate_raw_events", warehouse)
    raw = inputs.web_events(spark, root)
    checked = quality.raw_event_violations(raw, inputs.arms(spark, root))
    quarantine = quality.quarantine_rows(checked, ["event_date", "event_timestamp", "event_name", "user_pseudo_id"])
    stored = materialize(quarantine, wh, QUARANTINE_TABLE)
    materialize(quality.clean_rows(checked), wh, VALIDATED_TABLE)
    return stored
