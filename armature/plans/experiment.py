"""Jobs of the events branch: raw shards to base events, visitor results and the verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions.time import utc_date
from armature.operators import conversion as conv
from armature.operators import segments, stats
from armature.operators.events import extract_experiment_events, lookup_params
from armature.plans import inputs
from armature.schemas import RAW_EVENTS, UNIT, VARIANT, check_schema
from armature.sinks.tables import Warehouse, materialize
from armature.functions.params import variant as variant_of

BASE_EVENTS_TABLE = "base_events"
VISITOR_RESULTS_TABLE = "visitor_results"
REPORT_TABLE = "significance_report"


def _base(spark: SparkSession, root: str) -> DataFrame:
    return extract_experiment_events(inputs.web_events(spark, root))


def _results(spark: SparkSession, root: str) -> DataFrame:
    return conv.label_conversions(_base(spark, root))


def event_param_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Variant and session id of every raw event (list-shaped parameters)."""
    return lookup_params(inputs.web_events(spark, root))


def event_param_lookup_map(spark: SparkSession, root: str) -> DataFrame:
    """Variant and session id of every connector event (map-shaped parameters)."""
    return lookup_params(inputs.connector_events(spark, root))


def extract_experiment_events_map(spark: SparkSession, root: str) -> DataFrame:
    """Base events from the connector source."""
    return extract_experiment_events(inputs.connector_events(spark, root))


def exposures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (visitor, variant) pairs with a variant page view."""
    return conv.exposures(_base(spark, root))


def converters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors with a variant purchase click."""
    return conv.converters(_base(spark, root))


def flatten_event_shards(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Flatten all shards into the base events table, replacing it; returns the stored table."""
    wh = inputs.warehouse_for(spark, "flatten_event_shards", warehouse)
    return materialize(_base(spark, root), wh, BASE_EVENTS_TABLE)


def build_visitor_results(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Label every exposed (visitor, variant) pair and replace the visitor results table."""
    wh = inputs.warehouse_for(spark, "build_visitor_results", warehouse)
    return materialize(_results(spark, root), wh, VISITOR_RESULTS_TABLE)


def conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, conversions and conversion rate per variant."""
    return conv.conversion_summary(_results(spark, root))


def contingency_table(spark: SparkSession, root: str) -> DataFrame:
    """Converted and not-converted counts per variant."""
    return conv.contingency_table(_results(spark, root))


def chi_squared_test(spark: SparkSession, root: str) -> DataFrame:
    """The variant-by-outcome test with and without Yates' correction."""
    return stats.chi_squared_both(conv.contingency_table(_results(spark, root)))


def significance_report(spark: SparkSession, root: str) -> DataFrame:
    """Rates per variant with the Yates-corrected test and a verdict at alpha 0.05."""
    return stats.significance_report(_results(spark, root))


def visitors_in_both_arms(spark: SparkSession, root: str) -> DataFrame:
    """Visitors exposed to more than one variant."""
    return conv.visitors_in_both_arms(_results(spark, root))


def run_experiment_analysis(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Events branch end to end, storing each table; returns the stored report.

    Checks the raw table against its declared schema before anything is
    written. Each stage reads the table the previous stage stored, so the
    report never recomputes the flattening.
    """
    wh = inputs.warehouse_for(spark, "run_experiment_analysis", warehouse)
    raw = inputs.web_events(spark, root)
    check_schema(raw.schema, RAW_EVENTS, inputs.WEB_EVENTS)
    base = materialize(extract_experiment_events(raw), wh, BASE_EVENTS_TABLE)
    results = materialize(conv.label_conversions(base), wh, VISITOR_RESULTS_TABLE)
    return materialize(stats.significance_report(results), wh, REPORT_TABLE)


def _events_with_variant(spark: SparkSession, root: str) -> DataFrame:
    raw = inputs.web_events(spark, root)
    return raw.withColumn(VARIANT, variant_of(raw))


def conversion_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Conversion summary per device category and variant."""
    results = conv.label_conversions_by_segment(
        _events_with_variant(spark, root), F.col("device.category"), "device_category"
    )
    return conv.conversion_summary(results, by=["device_category"])


def segment_rate_difference(spark: SparkSession, root: str, control: str = "Version A") -> DataFrame:
    """Rate differences from the control arm per device, system, browser and country, largest first in rank."""
    dimensions = {
        "device_category": F.col("device.category"),
        "operating_system": F.col("device.operating_system"),
        "browser": F.col("device.browser"),
        "country": F.col("geo.country"),
    }
    return segments.segment_rate_difference(_events_with_variant(spark, root), dimensions, control)


def significance_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Significance report computed separately within each device category."""
    results = conv.label_conversions_by_segment(
        _events_with_variant(spark, root), F.col("device.category"), "device_category"
    )
    return stats.significance_report(results, by=["device_category"])


def significance_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Significance report computed separately within each visitor country."""
    results = conv.label_conversions_by_segment(
        _events_with_variant(spark, root), F.col("geo.country"), "country"
    )
    return stats.significance_report(results, by=["country"])


def conversion_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily conversion: visitors who viewed on a UTC day and clicked that same day."""
    results = conv.label_conversions_by_day(
        _events_with_variant(spark, root), utc_date(F.col("event_timestamp")), "event_day"
    )
    return conv.conversion_summary(results, by=["event_day"])


def sample_ratio_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per planned arm against the planned traffic shares."""
    results = _results(spark, root)
    per_arm = results.groupBy(VARIANT).agg(F.count(UNIT).alias("visitors"))
    planned = inputs.arms(spark, root).select(VARIANT, "planned_share")
    observed = planned.join(per_arm, VARIANT, "left").select(
        VARIANT, F.coalesce(F.col("visitors"), F.lit(0)).alias("visitors"), "planned_share"
    )
    tested = stats.goodness_of_fit(observed, VARIANT, "visitors", "planned_share")
    return tested.select(
        VARIANT,
        F.col("visitors").cast("long").alias("visitors"),
        F.col("expected").alias("expected_visitors"),
        "chi2",
        "p_value",
    )


def time_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each pair's first variant view to the visitor's next purchase click."""
    from armature.operators.timing import time_to_convert as timed

    return timed(_events_with_variant(spark, root))


def time_to_convert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per variant: converters, mean and median seconds to convert."""
    from armature.operators import timing

    return timing.time_to_convert_summary(timing.time_to_convert(_events_with_variant(spark, root)))


def approx_time_to_convert_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per variant: converters and 50th, 90th and 99th percentile seconds."""
    from armature.operators import timing

    return timing.time_to_convert_quantiles(timing.time_to_convert(_events_with_variant(spark, root)))


def cumulative_daily_significance(spark: SparkSession, root: str) -> DataFrame:
    """The significance report over all events up to each UTC event day."""
    from armature.operators.cumulative import cumulative_significance

    events = _events_with_variant(spark, root).withColumn("_day", utc_date(F.col("event_timestamp")))
    return cumulative_significance(events)


def sequential_significance(spark: SparkSession, root: str, control: str = "Version A") -> DataFrame:
    """Day-by-day significance with boundaries that keep the error rate of all looks together at 0.05."""
    from armature.operators import sequential
    from armature.operators.cumulative import cumulative_counts

    events = _events_with_variant(spark, root).withColumn("_day", utc_date(F.col("event_timestamp")))
    return sequential.sequential_significance(cumulative_counts(events), control)


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per variant, visitors who view the page, go on to scroll, and go on to the purchase click."""
    from armature.operators.funnel import conversion_funnel as funnel

    return funnel(_events_with_variant(spark, root))


def retention_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Per variant, the share of visitors who come back on each day after their first view."""
    from armature.operators.retention import retention_by_variant as retention

    return retention(_events_with_variant(spark, root).withColumn("_day", utc_date(F.col("event_timestamp"))))


def bootstrap_rate_difference(spark: SparkSession, root: str, replicates: int = 200) -> DataFrame:
    """Bootstrap interval for the difference in conversion rate between the two arms."""
    from armature.operators.bootstrap import bootstrap_rate_difference as boot

    return boot(_results(spark, root), replicates=replicates)


ASSIGNMENT_TABLE = "variant_assignment"


def assign_variants(
    spark: SparkSession, root: str, salt: str = "experiment-1", warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign every visitor of the raw events to one arm; store and return the assignment."""
    from armature.operators.assignment import assign_variants as assign

    wh = inputs.warehouse_for(spark, "assign_variants", warehouse)
    units = inputs.web_events(spark, root).select(UNIT)
    return materialize(assign(units, inputs.arms(spark, root), salt), wh, ASSIGNMENT_TABLE)


BASE_EVENTS_EXPORT = "exports/base_events"
VISITOR_RESULTS_EXPORT = "exports/visitor_results"
VISITOR_RESULTS_HEADER = ["USER_PSEUDO_ID", "TEST_VERSION", "IS_CONVERTED"]


def export_base_events_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the flattened base events as gzip CSV for the warehouse stage; returns the rows read back."""
    from armature.schemas import BASE_EVENTS
    from armature.sinks.csv import export_csv
    from armature.sources.files import read_export

    wh = inputs.warehouse_for(spark, "export_base_events_csv", warehouse)
    path = wh.path(BASE_EVENTS_EXPORT)
    export_csv(_base(spark, root), path, compression="gzip")
    return read_export(spark, path, BASE_EVENTS)


def export_visitor_results_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Export the visitor results as CSV with an upper-case header; returns the rows read back."""
    from armature.schemas import VISITOR_RESULTS
    from armature.sinks.csv import export_csv
    from armature.sources.files import read_export

    wh = inputs.warehouse_for(spark, "export_visitor_results_csv", warehouse)
    path = wh.path(VISITOR_RESULTS_EXPORT)
    export_csv(_results(spark, root), path, header=VISITOR_RESULTS_HEADER)
    return read_export(spark, path, VISITOR_RESULTS)
