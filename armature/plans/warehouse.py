"""The warehouse built from nothing: database, typed tables and a bulk load of all files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.plans.staging import STAGE_GLOB, read_stage
from armature.schemas import BASE_EVENTS
from armature.sinks.tables import Warehouse, create_table
from armature.sources.files import list_files, read_json_variant

DATABASE = "armature"
EVENTS_TABLE = "base_events"
FEEDBACK_TABLE = "raw_feedback"
QUARANTINE_TABLE = "feedback_quarantine"
RAW_FEEDBACK = T.StructType([T.StructField("data", T.VariantType())])
QUARANTINE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())])


def load_warehouse(
    spark: SparkSession, event_stage: str, feedback_folder: str, warehouse: Warehouse, database: str = DATABASE
) -> DataFrame:
    """Create the database and its empty tables, then load every staged event file and every feedback file.

    ``base_events`` gets one row per CSV record and ``raw_feedback`` one document per
    line that is a single JSON object; other lines go to ``feedback_quarantine``. Tables of
    an earlier run are replaced, so a second run gives the same tables. Returns one row per
    file with the table it went to, its loaded rows and its rejected lines; a file without
    records has its row too.
    """
    for name, schema in ((EVENTS_TABLE, BASE_EVENTS), (FEEDBACK_TABLE, RAW_FEEDBACK), (QUARANTINE_TABLE, QUARANTINE)):
        create_table(spark, warehouse, name, schema, database)

    records = read_stage(spark, event_stage)
    records.select(*BASE_EVENTS.fieldNames()).write.insertInto(f"{database}.{EVENTS_TABLE}")

    lines = read_json_variant(spark, feedback_folder).persist()
    try:
        lines.where("data IS NOT NULL").select("data").write.insertInto(f"{database}.{FEEDBACK_TABLE}")
        lines.where("data IS NULL").select("file_name", "line").write.insertInto(f"{database}.{QUARANTINE_TABLE}")
        report = _per_file(list_files(spark, event_stage, STAGE_GLOB), records, F.lit(True), EVENTS_TABLE).unionByName(
            _per_file(list_files(spark, feedback_folder), lines, F.col("data").isNotNull(), FEEDBACK_TABLE)
        )
        report.write.mode("overwrite").parquet(warehouse.path("load_report"))
    finally:
        lines.unpersist()
    return warehouse.read(spark, "load_report", report.schema)


def _per_file(files: DataFrame, rows: DataFrame, is_loaded, table: str) -> DataFrame:
    counts = rows.groupBy("file_name").agg(F.count_if(is_loaded).alias("loaded"), F.count_if(~is_loaded).alias("rejected"))
    return files.join(counts, "file_name", "left").select(
        F.lit(table).alias("target_table"), "file_name",
        F.coalesce("loaded", F.lit(0)).alias("loaded_rows"), F.coalesce("rejected", F.lit(0)).alias("rejected_rows"),
    )
