"""Jobs of the feedback branch: export lines to documents, parsed view, summaries, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import feedback as fb
from armature.plans import inputs
from armature.schemas import FEEDBACK_BY_TAG
from armature.sinks.csv import export_csv
from armature.sinks.tables import Warehouse, materialize, publish_view
from armature.sources.files import read_export

RAW_FEEDBACK_TABLE = "feedback_raw"
QUARANTINE_TABLE = "feedback_quarantine"
LOADED_FILES_TABLE = "feedback_loaded_files"
TAG_FREQUENCY_TABLE = "tag_frequency"
FEEDBACK_BY_TAG_EXPORT = "exports/feedback_by_tag"
PARSED_VIEW = "feedback_parsed"
TAG_EXPORT_HEADER = [
    "USER_PSEUDO_ID",
    "TEST_VERSION",
    "COMMENT_TEXT",
    "STAR_RATING",
    "TIME_TO_CONVERT_SECONDS",
    "Feedback Tag",
]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """Valid export lines as raw feedback rows, re-exported copies kept."""
    return fb.loaded_documents(fb.documents_from_lines(inputs.feedback_lines(spark, root)))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return fb.parse_feedback(_documents(spark, root))


def load_feedback_json(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the documents of export files not loaded before; quarantine malformed lines.

    Each export file is written as its own partition with dynamic partition
    overwrite, and recorded in the loaded-files table only afterwards. A run
    that stops between the two rewrites the same partitions when restarted,
    so a file is never loaded twice and never lost.
    """
    wh = inputs.warehouse_for(spark, "load_feedback_json", warehouse)
    lines = inputs.feedback_lines(spark, root)
    if wh.exists(spark, LOADED_FILES_TABLE):
        loaded = wh.read(spark, LOADED_FILES_TABLE)
        lines = lines.join(loaded, "export_file", "left_anti")
    parsed = fb.documents_from_lines(lines).persist()
    try:
        for frame, name in ((fb.loaded_documents(parsed), RAW_FEEDBACK_TABLE), (fb.malformed_lines(parsed), QUARANTINE_TABLE)):
            (
                frame.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("export_file")
                .parquet(wh.path(name))
            )
        parsed.select("export_file").distinct().write.mode("append").parquet(wh.path(LOADED_FILES_TABLE))
    finally:
        parsed.unpersist()
    return wh.read(spark, RAW_FEEDBACK_TABLE, fb.RAW_FEEDBACK)


def parse_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Parsed feedback of every valid line, published as the ``feedback_parsed`` view."""
    return publish_view(_parsed(spark, root), PARSED_VIEW)


def feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating, mean seconds and review count per variant."""
    return fb.feedback_summary(_parsed(spark, root))


def feedback_time_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean seconds to convert per variant."""
    return fb.feedback_time_totals(_parsed(spark, root))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per variant, most frequent first."""
    return fb.tag_frequency(_parsed(spark, root))


def tag_share_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Share of each variant's reviews carrying each tag."""
    return fb.tag_share_by_variant(_parsed(spark, root))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Reviews carrying both tags of a pair, per variant."""
    return fb.tag_cooccurrence(_parsed(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per variant and star rating."""
    return fb.rating_distribution(_parsed(spark, root))


def rating_chi_squared(spark: SparkSession, root: str) -> DataFrame:
    """Whether star ratings are independent of the variant."""
    return fb.rating_chi_squared(_parsed(spark, root))


def feedback_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean rating per variant and UTC day of feedback."""
    return fb.feedback_daily_summary(_documents(spark, root))


def deduplicate_feedback(spark: SparkSession, root: str) -> DataFrame:
    """One parsed document per object id, from its first export line."""
    return fb.deduplicate_feedback(_documents(spark, root))


def validate_feedback(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write every export line's broken rules to the quarantine table; returns it."""
    wh = inputs.warehouse_for(spark, "validate_feedback", warehouse)
    checked = fb.feedback_violations(fb.documents_from_lines(inputs.feedback_lines(spark, root)))
    return materialize(checked, wh, QUARANTINE_TABLE)


def select_feedback(spark: SparkSession, root: str) -> DataFrame:
    """The six parsed-feedback fields of the typed feedback documents."""
    return fb.select_feedback(inputs.feedback_documents(spark, root))


def read_feedback_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a long-form feedback CSV export written by :func:`export_feedback_by_tag`."""
    return read_export(spark, path, FEEDBACK_BY_TAG)


def export_feedback_by_tag(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write parsed feedback in long form as CSV; returns the rows read back from the files."""
    wh = inputs.warehouse_for(spark, "export_feedback_by_tag", warehouse)
    path = wh.path(FEEDBACK_BY_TAG_EXPORT)
    export_csv(fb.feedback_by_tag(_parsed(spark, root)), path, header=TAG_EXPORT_HEADER)
    return read_feedback_export(spark, path)


def run_feedback_analysis(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Feedback branch end to end; returns the per-variant summary.

    Stores the raw documents (quarantining malformed lines), publishes the
    parsed view over the stored documents, writes the tag frequency table and
    the long-form CSV export.
    """
    wh = inputs.warehouse_for(spark, "run_feedback_analysis", warehouse)
    raw = load_feedback_json(spark, root, wh)
    parsed = publish_view(fb.parse_feedback(raw), PARSED_VIEW)
    materialize(fb.tag_frequency(parsed), wh, TAG_FREQUENCY_TABLE)
    export_csv(fb.feedback_by_tag(parsed), wh.path(FEEDBACK_BY_TAG_EXPORT), header=TAG_EXPORT_HEADER)
    return fb.feedback_summary(parsed)


def comment_words_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Words of review comments per variant, with their share and how far it departs from all variants'."""
    from armature.operators.comment_words import comment_words_by_variant as by_variant

    return by_variant(_parsed(spark, root))



def _all_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed documents and parsed export lines together (the six parsed fields)."""
    return fb.select_feedback(inputs.feedback_documents(spark, root)).unionByName(_parsed(spark, root))


def feedback_tag_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn tags from comment text; held-out precision of the top predicted tag."""
    from armature.operators.models import tag_classifier_report

    return tag_classifier_report(_all_reviews(spark, root))


def rating_from_comment(spark: SparkSession, root: str) -> DataFrame:
    """Learn star ratings from comment text and variant; held-out accuracy and error."""
    from armature.operators.models import rating_model_report

    return rating_model_report(_all_reviews(spark, root))
