"""Stored tables below one warehouse folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Warehouse:
    """A folder of stored tables, quarantines, manifests and stream checkpoints.

    Jobs address tables by name; the folder should be shared storage that all
    executors and later runs can reach.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    format: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a destination: a path for file formats, options for connectors."""
    writer = df.write.format(format).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer.save(path)
    else:
        writer.save()


def materialize(df: DataFrame, warehouse: Warehouse, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return the stored table.

    Readers of the returned frame scan the stored files, which cuts the lineage
    back to the raw input.
    """
    write_table(df, warehouse.path(name), "overwrite", partition_by=partition_by)
    # Reading by the written schema keeps partition columns at their own type
    # instead of the type Spark would infer from the folder names.
    return df.sparkSession.read.schema(df.schema).parquet(warehouse.path(name))


def create_table(spark: SparkSession, warehouse: Warehouse, name: str, schema: T.StructType, database: str) -> DataFrame:
    """Create the database if it is missing, and in it an empty table with a declared schema.

    A table of that name is replaced. The rows are stored in the warehouse folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").option("path", warehouse.path(name)).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL users without storing its rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
