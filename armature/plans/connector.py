"""The connector job: events and typed feedback in, visitor results and parsed feedback out.

Both sides go through Spark's data source API with a format name and
options, so the same job reads from and writes to any installed connector
(a warehouse, a document store, a table format) or plain files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.operators import conversion as conv
from armature.operators.events import extract_experiment_events
from armature.operators.feedback import select_feedback
from armature.plans import inputs
from armature.sinks.tables import Warehouse, write_table
from armature.sources.events import read_event_source
from armature.sources.files import read_documents
from armature.sources.tables import table_path


def run_connector_etl_with(
    spark: SparkSession,
    events_source: tuple[str, dict[str, str]],
    documents_source: tuple[str, dict[str, str]],
    results_sink: tuple[str, dict[str, str]],
    feedback_sink: tuple[str, dict[str, str]],
) -> None:
    """Read both sources, build both tables and overwrite both destinations."""
    events = read_event_source(spark, events_source[0], events_source[1])
    documents = read_documents(spark, documents_source[0], documents_source[1])
    results = conv.label_conversions(extract_experiment_events(events))
    write_table(results, None, "overwrite", results_sink[0], results_sink[1])
    write_table(select_feedback(documents), None, "overwrite", feedback_sink[0], feedback_sink[1])


def run_connector_etl(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The connector job over the table folder, with Parquet standing in for the connectors.

    Returns the visitor results read back from their destination.
    """
    wh = inputs.warehouse_for(spark, "run_connector_etl", warehouse)
    results_path = wh.path("visitor_results")
    run_connector_etl_with(
        spark,
        ("parquet", {"path": table_path(root, inputs.CONNECTOR_EVENTS)}),
        ("parquet", {"path": table_path(root, inputs.FEEDBACK_DOCUMENTS)}),
        ("parquet", {"path": results_path}),
        ("parquet", {"path": wh.path("feedback_parsed")}),
    )
    return spark.read.parquet(results_path)
