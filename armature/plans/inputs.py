"""Input tables of the jobs and where their outputs go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.session import new_run_folder
from armature.sinks.tables import Warehouse
from armature.sources.tables import read_table, table_path

WEB_EVENTS = "web_events"
CONNECTOR_EVENTS = "connector_events"
STAGED_EXPORTS = "staged_exports"
FEEDBACK_LINES = "feedback_lines"
FEEDBACK_DOCUMENTS = "feedback_documents"
TAG_EXPORTS = "tag_exports"
ARMS = "arms"
PURCHASES = "purchases"


def web_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEB_EVENTS)


def web_events_path(root: str) -> str:
    return table_path(root, WEB_EVENTS)


def connector_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONNECTOR_EVENTS)


def feedback_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEEDBACK_LINES)


def feedback_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEEDBACK_DOCUMENTS)


def arms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARMS)


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PURCHASES)


def warehouse_for(spark: SparkSession, job: str, warehouse: Warehouse | None) -> Warehouse:
    """The given warehouse, or a fresh one for this run below the shared work folder."""
    return warehouse if warehouse is not None else Warehouse(new_run_folder(spark, job))
