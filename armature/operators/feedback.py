"""Feedback documents: loading, parsing, checks and summaries per variant.

Feedback documents carry their own UUIDs, unrelated to event visitor ids, so
this branch never joins the events branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.functions import documents as doc
from armature.functions.time import epoch_seconds_date
from armature.operators.stats import independence_test
from armature.schemas import PARSED_FEEDBACK, VARIANT

RAW_FEEDBACK = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("data", T.VariantType()),
    ]
)
SCALARS = ["user_pseudo_id", "test_version", "comment_text", "star_rating", "time_to_convert_seconds"]


def documents_from_lines(lines: DataFrame, line: str = "document") -> DataFrame:
    """Every export line with ``data``: the parsed document, NULL for a malformed line.

    The parse runs once per line inside a generator: predicates on ``data``
    are then evaluated on the parsed value instead of being rewritten into
    repeated parses of the text.
    """
    once = F.inline(F.array(F.struct(doc.parse_wrapped(F.col(line)).alias("_wrapped"))))
    parsed = lines.select("*", once)
    return parsed.withColumn("data", doc.single_object(F.col(line), F.col("_wrapped"))).drop("_wrapped")


def loaded_documents(parsed_lines: DataFrame) -> DataFrame:
    """Raw feedback rows ``(export_file, line_number, data)`` of the valid lines."""
    return parsed_lines.where(F.col("data").isNotNull()).select("export_file", "line_number", "data")


def malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Quarantine rows for lines that are not one JSON object."""
    return parsed_lines.where(F.col("data").isNull()).select(
        "export_file", "line_number", F.col("document"), F.lit("malformed").alias("reason")
    )


def _parsed_fields(d):
    return [
        doc.as_text(d, "user_pseudo_id").alias("user_pseudo_id"),
        doc.as_text(d, "test_version").alias("test_version"),
        doc.as_text(d, "comment_text").alias("comment_text"),
        doc.as_rounded_int(d, "star_rating").alias("star_rating"),
        doc.as_number(d, "time_to_convert_seconds").alias("time_to_convert_seconds"),
        doc.as_string_array(d, "tags").alias("tags"),
    ]


def parse_feedback(raw: DataFrame, data: str = "data") -> DataFrame:
    """Parsed feedback: six typed fields per document.

    The fields are typed once per document inside a generator, so later
    filters on them (a rating present, a variant present) test the typed
    values instead of repeating the typing.
    """
    return raw.select(F.inline(F.array(F.struct(*_parsed_fields(F.col(data))))))


def select_feedback(documents: DataFrame) -> DataFrame:
    """The six parsed-feedback fields of already typed documents, unchanged."""
    return documents.select([F.col(f.name).cast(f.dataType) for f in PARSED_FEEDBACK.fields])


def feedback_summary(parsed: DataFrame) -> DataFrame:
    """Mean rating, mean seconds and review count per variant (NULL variant its own group)."""
    return parsed.groupBy(VARIANT).agg(
        F.avg("star_rating").alias("average_star_rating"),
        F.avg("time_to_convert_seconds").alias("average_conversion_time"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def feedback_time_totals(parsed: DataFrame) -> DataFrame:
    """Reviews with a time, their total and their mean seconds per variant."""
    return parsed.groupBy(VARIANT).agg(
        F.count("time_to_convert_seconds").alias("reviews_with_time"),
        F.sum("time_to_convert_seconds").alias("total_seconds"),
        F.avg("time_to_convert_seconds").alias("average_seconds"),
    )


def tag_frequency(parsed: DataFrame) -> DataFrame:
    """Tag occurrences per variant, most frequent first; every array element counts."""
    return (
        parsed.select(VARIANT, F.explode("tags").alias("feedback_tag"))
        .groupBy(VARIANT, "feedback_tag")
        .agg(F.count(F.lit(1)).alias("tag_count"))
        .orderBy(F.asc_nulls_last(VARIANT), F.desc("tag_count"), F.asc_nulls_last("feedback_tag"))
    )


def feedback_by_tag(parsed: DataFrame) -> DataFrame:
    """Long form: one row per review and tag element (NULL elements kept)."""
    return parsed.select(*SCALARS, F.explode("tags").alias("feedback_tag"))


def _tag_sets(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        VARIANT,
        F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("_set"),
    )


def tag_share_by_variant(parsed: DataFrame) -> DataFrame:
    """Share of a variant's reviews that carry each tag at least once.

    The review total comes from the same aggregation: every review adds one
    row with a NULL tag marker, so no second pass or join is needed.
    """
    sets = _tag_sets(parsed)
    marked = sets.select(
        VARIANT,
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("tag"))),
                F.transform(F.coalesce("_set", F.array().cast("array<string>")),
                            lambda t: F.struct(F.lit(False).alias("total"), t.alias("tag"))),
            )
        ).alias("_m"),
    )
    counted = marked.groupBy(VARIANT, "_m.total", "_m.tag").agg(F.count(F.lit(1)).alias("_n"))
    per_variant = Window.partitionBy(VARIANT)
    with_total = counted.withColumn(
        "total_reviews", F.max(F.when(F.col("total"), F.col("_n"))).over(per_variant)
    )
    return with_total.where(~F.col("total")).select(
        VARIANT,
        F.col("tag").alias("feedback_tag"),
        F.col("_n").alias("reviews_with_tag"),
        "total_reviews",
        (F.col("_n") / F.col("total_reviews")).alias("share"),
    )


def tag_cooccurrence(parsed: DataFrame) -> DataFrame:
    """Reviews holding both tags of each pair (tag_a < tag_b), per variant.

    Pairs come from each review's own distinct tag set, so the work grows with
    the square of a review's tag count (a handful), never with the number of
    reviews sharing a tag.
    """
    sets = _tag_sets(parsed).where(F.size("_set") >= 2)
    indexed = sets.select(VARIANT, "_set", F.posexplode("_set").alias("_i", "tag_a"))
    pairs = indexed.select(
        VARIANT,
        "tag_a",
        F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("tag_b"),
    )
    return pairs.groupBy(VARIANT, "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("reviews"))


def rating_distribution(parsed: DataFrame) -> DataFrame:
    """Reviews per (variant, rating) and their share of the variant's reviews."""
    counted = parsed.groupBy(VARIANT, "star_rating").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy(VARIANT))
    return counted.withColumn("share", F.col("reviews") / total)


def rating_chi_squared(parsed: DataFrame) -> DataFrame:
    """Test of independence between variant and star rating over reviews having both."""
    cells = (
        parsed.where(F.col(VARIANT).isNotNull() & F.col("star_rating").isNotNull())
        .groupBy(VARIANT, "star_rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tested = independence_test(cells, VARIANT, "star_rating", "n", by=(), correction=True)
    return tested.select("chi2", "dof", "p_value", F.col("n").alias("reviews"))


def feedback_daily_summary(raw: DataFrame, data: str = "data") -> DataFrame:
    """Reviews and mean rating per UTC day of the feedback timestamp and variant."""
    d = F.col(data)
    ts = doc.field(d, "timestamp")
    seconds = F.when(doc.is_number(ts), F.try_variant_get(ts, "$", "double"))
    parsed = raw.select(
        epoch_seconds_date(seconds).alias("feedback_day"),
        doc.as_text(d, "test_version").alias(VARIANT),
        doc.as_rounded_int(d, "star_rating").alias("star_rating"),
    )
    return parsed.groupBy("feedback_day", VARIANT).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("star_rating").alias("average_star_rating"),
    )


def deduplicate_feedback(raw: DataFrame, data: str = "data") -> DataFrame:
    """One parsed document per object id, from its first export line.

    ``min`` over a struct ordered by (file, line) picks the first copy in a
    partial aggregate, so copies collapse before the shuffle.
    """
    d = F.col(data)
    keyed = raw.select(
        F.try_variant_get(d, "$['_id']['$oid']", "string").alias("oid"),
        F.struct(F.col("export_file"), F.col("line_number"), *_parsed_fields(d)).alias("_r"),
    ).where(F.col("oid").isNotNull())
    first = keyed.groupBy("oid").agg(F.min("_r").alias("_r"))
    return first.select("oid", *[F.col(f"_r.{c}").alias(c) for c in SCALARS + ["tags"]])


def feedback_violations(parsed_lines: DataFrame) -> DataFrame:
    """One row per (export line, broken rule) with the rule's reason code.

    ``malformed`` lines are checked for nothing else. Strings holding numbers
    are not numbers here.
    """
    d = F.col("data")
    variant_t = doc.json_type(doc.field(d, "test_version"))
    rating = doc.field(d, "star_rating")
    rating_x = F.try_variant_get(rating, "$", "double")
    rating_ok = doc.is_number(rating) & (rating_x == F.floor(rating_x)) & (rating_x >= 1) & (rating_x <= 5)
    tags_types = doc.element_types(d, "tags")
    tags_text = doc.as_string_array(d, "tags")
    tags_ok = (
        tags_types.isNotNull()
        & F.forall(tags_types, lambda t: t == F.lit("STRING"))
        & (F.size(F.array_distinct(tags_text)) == F.size(tags_text))
    )
    seconds = doc.field(d, "time_to_convert_seconds")
    seconds_ok = doc.is_number(seconds) & (F.try_variant_get(seconds, "$", "double") >= 0)
    rules = F.when(
        d.isNull(), F.array(F.lit("malformed"))
    ).otherwise(
        F.filter(
            F.array(
                F.when(F.coalesce(variant_t, F.lit("")) != "STRING", F.lit("missing_variant")),
                F.when(~F.coalesce(rating_ok, F.lit(False)), F.lit("bad_rating")),
                F.when(~F.coalesce(tags_ok, F.lit(False)), F.lit("bad_tags")),
                F.when(~F.coalesce(seconds_ok, F.lit(False)), F.lit("bad_seconds")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return parsed_lines.select("export_file", "line_number", F.explode(rules).alias("reason"))


__all__ = [
    "deduplicate_feedback",
    "documents_from_lines",
    "feedback_by_tag",
    "feedback_daily_summary",
    "feedback_summary",
    "feedback_time_totals",
    "feedback_violations",
    "loaded_documents",
    "malformed_lines",
    "parse_feedback",
    "rating_chi_squared",
    "rating_distribution",
    "select_feedback",
    "tag_cooccurrence",
    "tag_frequency",
    "tag_share_by_variant",
]
