"""Purchase clicks that no purchase followed, from the streams of events and purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.schemas import CONVERSION, UNIT
from armature.sinks.tables import Warehouse

TABLE = "abandoned_checkouts_stream"
LATENESS = "90 days"
PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField(UNIT, T.StringType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
OPEN_CLICKS = T.StructType(
    [
        T.StructField(UNIT, T.StringType()),
        T.StructField("period", T.TimestampType()),
        T.StructField("open", T.ArrayType(T.TimestampType())),
    ]
)


def read_purchase_stream(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Purchases arriving as Parquet files in ``folder`` (optionally only files matching ``pattern``)."""
    reader = spark.readStream.schema(PURCHASES)
    return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(folder)


def stream_abandoned_checkouts(
    spark: SparkSession,
    events: DataFrame,
    purchases: DataFrame,
    warehouse: Warehouse,
    within_seconds: int = 3600,
    lateness: str = LATENESS,
) -> DataFrame:
    """Process all that has arrived; returns every click without a purchase in the time that followed.

    State is keyed by visitor and period, as long as the time a purchase may take. A click
    belongs to its own period and a purchase to the two in which clicks may lie that it
    settles, so each key is decided on its own and even a very busy visitor's state stays
    small. A click shows as abandoned as soon as it is known, the last ones included, and
    no longer once a late purchase settles it. State expires, and later rows are ignored,
    when it is older than ``lateness`` before the newest row.

    Each micro-batch stores the open clicks of the keys it changed in a folder of its own,
    which a retry replaces; the latest batch of a key counts.
    """

    def period(at: Column) -> Column:
        return F.timestamp_seconds(F.floor(F.unix_seconds(at) / within_seconds) * within_seconds)

    clicks = events.where((F.col("event_name") == CONVERSION) & F.col(UNIT).isNotNull()).select(
        UNIT, period(F.col("event_timestamp")).alias("period"), F.col("event_timestamp").alias("clicked_at"),
        F.lit(None).cast("timestamp").alias("purchased_at"),
    )
    at = F.col("purchased_at")
    earliest_click = at - F.make_dt_interval(secs=F.lit(within_seconds))
    paid = purchases.where(F.col(UNIT).isNotNull() & (F.col("amount").isNull() | (F.col("amount") > 0))).select(
        UNIT, F.explode(F.array_distinct(F.array(period(earliest_click), period(at)))).alias("period"),
        F.lit(None).cast("timestamp").alias("clicked_at"), "purchased_at",
    )
    per_key = (
        clicks.unionByName(paid).withWatermark("period", lateness)
        .groupBy(UNIT, "period")
        .agg(F.collect_set("clicked_at").alias("clicks"), F.collect_set("purchased_at").alias("purchases"))
    )
    micros = within_seconds * 1_000_000

    def is_open(click: Column) -> Column:
        waited = lambda bought: F.unix_micros(bought) - F.unix_micros(click)
        return ~F.exists("purchases", lambda bought: waited(bought).between(0, micros))

    table = warehouse.path(TABLE)

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.size("clicks") > 0).select(UNIT, "period", F.filter("clicks", is_open).alias("open"))
        changed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (
        per_key.writeStream.outputMode("update").foreachBatch(store)
        .option("checkpointLocation", warehouse.checkpoint(TABLE))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_abandoned_checkouts(spark, warehouse)


def read_abandoned_checkouts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The clicks that are abandoned by all that was processed so far."""
    if warehouse.exists(spark, TABLE):
        schema = T.StructType([*OPEN_CLICKS.fields, T.StructField("batch", T.LongType())])
        stored = warehouse.read(spark, TABLE, schema)
    else:
        stored = spark.createDataFrame([], OPEN_CLICKS).withColumn("batch", F.lit(0))
    latest = stored.groupBy(UNIT, "period").agg(F.max_by("open", "batch").alias("open"))
    return latest.select(UNIT, F.explode("open").alias("clicked_at"))
