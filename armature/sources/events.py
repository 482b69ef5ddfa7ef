"""Raw event readers.

Events land in daily shards named by the ``event_date`` column (``yyyyMMdd``,
the landing day). A shard is selected by a predicate on that column, so a
table partitioned by ``event_date`` is pruned to the requested folders and a
flat Parquet table gets the predicate pushed into its row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.functions.time import shard_date

SHARD = "event_date"


def scan_events(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Rows of one daily shard (landing day ``day``, ``yyyyMMdd``)."""
    return spark.read.parquet(path).where(F.col(SHARD) == F.lit(day))


def scan_event_shards(
    spark: SparkSession,
    path: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """All shards whose day lies in ``[first_day, last_day]`` as one table.

    Either bound may be left open. Duplicates are kept, rows belong to the shard
    they landed in, and ``shard_day`` adds the shard as a date. The shard names
    are fixed-width digits, so comparing the strings orders them by day.
    """
    df = spark.read.parquet(path)
    if first_day is not None:
        df = df.where(F.col(SHARD) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(SHARD) <= F.lit(last_day))
    return df.withColumn("shard_day", shard_date(F.col(SHARD)))


def read_event_source(
    spark: SparkSession,
    format: str,
    options: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    path: str | None = None,
) -> DataFrame:
    """Raw events through any Spark data source (a warehouse connector, Parquet, ...)."""
    reader = spark.read.format(format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()
