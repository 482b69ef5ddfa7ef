"""Jobs on sessions and purchases: which traffic and which arm bring revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.operators import revenue as rev
from armature.operators import sessions as ses
from armature.operators.conversion import label_conversions
from armature.operators.events import extract_experiment_events
from armature.plans import inputs
from armature.sinks.tables import Warehouse, materialize

SESSIONS_TABLE = "sessions"
SESSION_COLUMNS = [
    "user_pseudo_id", "ga_session_id", "session_start", "session_end", "events", "page_views", "purchase_clicks",
    "test_version", "landing_page", "traffic_source",
]


def build_sessions(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the sessions table with the sessions of all raw events; returns the stored table."""
    wh = inputs.warehouse_for(spark, "build_sessions", warehouse)
    sessions = ses.build_sessions(inputs.web_events(spark, root)).select(*SESSION_COLUMNS)
    return materialize(sessions, wh, SESSIONS_TABLE)


def attribute_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase and refund with the buyer's last session before it, its traffic source and variant."""
    return ses.attribute_revenue(inputs.purchases(spark, root), ses.build_sessions(inputs.web_events(spark, root)))


def revenue_per_visitor_test(spark: SparkSession, root: str, control: str = "Version A") -> DataFrame:
    """Revenue per visitor of each variant, compared with the control's."""
    results = label_conversions(extract_experiment_events(inputs.web_events(spark, root)))
    return rev.revenue_per_visitor_test(results, inputs.purchases(spark, root), control)
