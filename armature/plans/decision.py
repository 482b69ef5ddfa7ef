"""The report that brings both branches together: conversion from events, opinion from feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.operators import decision
from armature.operators import feedback as fb
from armature.plans import experiment, feedback, inputs
from armature.sinks.tables import Warehouse, materialize

DECISION_TABLE = "decision_report"


def decision_report(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per arm: conversion, significance, ratings, most frequent tag and the recommendation; returns the stored report."""
    wh = inputs.warehouse_for(spark, "decision_report", warehouse)
    parsed = feedback.parse_feedback(spark, root)
    report = decision.decision_report(
        inputs.arms(spark, root), experiment.significance_report(spark, root), fb.feedback_summary(parsed), fb.tag_frequency(parsed)
    )
    return materialize(report, wh, DECISION_TABLE)
