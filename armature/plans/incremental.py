"""Incremental batch jobs: flatten only new shards, merge shards into visitor results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.functions.params import variant as variant_of
from armature.operators.visitor_state import VISITOR_STATE, visitor_results, visitor_state
from armature.plans import inputs
from armature.schemas import BASE_EVENTS, UNIT, VARIANT, VISITOR_RESULTS
from armature.sinks.tables import Warehouse
from armature.sources.events import SHARD

INGESTED_TABLE = "base_events_incremental"
INGESTED_SHARDS = "base_events_incremental_shards"
VISITOR_STATE_TABLE = "visitor_state_merged"
MERGED_SHARDS = "visitor_results_merged_shards"

_SHARDS = T.StructType([T.StructField(SHARD, T.StringType())])


def _recorded(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    if warehouse.exists(spark, name):
        return warehouse.read(spark, name, _SHARDS)
    return spark.createDataFrame([], _SHARDS)


def pending_shards(spark: SparkSession, events: DataFrame, warehouse: Warehouse, record: str) -> list[str]:
    """Shard names present in ``events`` and not yet in the ``record`` table, in order.

    One row per shard (a day), so the list is small whatever the data size.
    """
    present = events.select(SHARD).distinct()
    todo = present.join(_recorded(spark, warehouse, record), SHARD, "left_anti")
    return [r[SHARD] for r in todo.orderBy(SHARD).collect()]


def _record(spark: SparkSession, warehouse: Warehouse, name: str, shards: list[str]) -> None:
    spark.createDataFrame([(s,) for s in shards], _SHARDS).write.mode("append").parquet(warehouse.path(name))


def ingest_new_shards(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the flattened rows of every shard not processed by an earlier run.

    Rows are written partitioned by shard with dynamic partition overwrite,
    and the shards are recorded only after the write commits. A run stopped
    in between leaves its shards unrecorded; the restarted run rewrites
    exactly those partitions, so no shard is lost or repeated.
    """
    wh = inputs.warehouse_for(spark, "ingest_new_shards", warehouse)
    events = inputs.web_events(spark, root)
    todo = pending_shards(spark, events, wh, INGESTED_SHARDS)
    if todo:
        new_rows = events.where(F.col(SHARD).isin(todo))
        flattened = new_rows.select(
            F.col(UNIT), F.col("event_name"), variant_of(new_rows).alias(VARIANT), F.col(SHARD)
        ).where(F.col(VARIANT).isNotNull())
        (
            flattened.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SHARD)
            .parquet(wh.path(INGESTED_TABLE))
        )
        _record(spark, wh, INGESTED_SHARDS, todo)
    if not wh.exists(spark, INGESTED_TABLE):
        return spark.createDataFrame([], BASE_EVENTS)
    return spark.read.parquet(wh.path(INGESTED_TABLE)).select(*BASE_EVENTS.fieldNames())


def merge_shard(spark: SparkSession, events: DataFrame, shard: str, warehouse: Warehouse) -> None:
    """Add one shard's visitors to the stored state, in a partition of its own."""
    part = f"{warehouse.path(VISITOR_STATE_TABLE)}/{SHARD}={shard}"
    visitor_state(events.where(F.col(SHARD) == shard)).write.mode("overwrite").parquet(part)
    _record(spark, warehouse, MERGED_SHARDS, [shard])


def upsert_visitor_results(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, shards: list[str] | None = None
) -> DataFrame:
    """Merge each landed shard, one at a time, into the stored visitor results.

    Shards already recorded as merged are skipped, and merging one again would only
    replace its own partition. A merge reads and writes that shard alone. The results
    are the union over the merged shards: new pairs appear, and a late click flips the
    visitor to converted in every variant.
    """
    wh = inputs.warehouse_for(spark, "upsert_visitor_results", warehouse)
    events = inputs.web_events(spark, root)
    todo = pending_shards(spark, events, wh, MERGED_SHARDS)
    if shards is not None:
        todo = [s for s in shards if s in set(todo)]
    for shard in todo:
        merge_shard(spark, events, shard, wh)
    if not wh.exists(spark, VISITOR_STATE_TABLE):
        return spark.createDataFrame([], VISITOR_RESULTS)
    return visitor_results(wh.read(spark, VISITOR_STATE_TABLE, VISITOR_STATE))
