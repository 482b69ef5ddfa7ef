"""Which arm to adopt, from its conversion and from what visitors say."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.operators.stats import ALPHA
from armature.schemas import VARIANT


def top_tags(tags: DataFrame) -> DataFrame:
    """The most frequent tag of each variant; of equally frequent ones the first in code point order."""
    best = F.min(F.struct((-F.col("tag_count")).alias("rank"), F.col("feedback_tag").alias("tag")))
    return tags.where("feedback_tag IS NOT NULL").groupBy(VARIANT).agg(best["tag"].alias("top_tag"))


def decision_report(arms: DataFrame, significance: DataFrame, summary: DataFrame, tags: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One row per arm: conversion, p-value, rating, reviews, most frequent tag and whether it is recommended.

    The arm that converts best is recommended if the difference is significant, and
    otherwise the one rated best; arms that tie are all recommended. ``significance``,
    ``summary`` and ``tags`` hold a few rows per variant each.
    """
    p_value = significance.agg(F.max("p_value")).scalar()
    joined = (
        arms.select(VARIANT)
        .join(significance.select(VARIANT, "total_visitors", "total_conversions", "conversion_rate"), VARIANT, "left")
        .join(summary.select(VARIANT, "average_star_rating", "total_reviews"), VARIANT, "left")
        .join(top_tags(tags), VARIANT, "left")
        .withColumn("p_value", p_value)
    )
    score = F.when(F.col("p_value") < alpha, F.col("conversion_rate")).otherwise(F.col("average_star_rating"))
    return joined.withColumn("score", score).select(
        VARIANT,
        F.coalesce("total_visitors", F.lit(0)).alias("total_visitors"),
        F.coalesce("total_conversions", F.lit(0)).alias("total_conversions"),
        "conversion_rate", "p_value", "average_star_rating",
        F.coalesce("total_reviews", F.lit(0)).alias("total_reviews"),
        "top_tag",
        F.coalesce(F.col("score") == F.max("score").over(Window.partitionBy()), F.lit(False)).alias("is_recommended"),
    )
