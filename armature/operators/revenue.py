"""Revenue per visitor compared between the arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.stats import normal_two_sided_tail
from armature.operators.segments import NORMAL_975
from armature.operators.stats import ALPHA
from armature.schemas import UNIT, VARIANT


def revenue_per_visitor_test(results: DataFrame, purchases: DataFrame, control: str, alpha: float = ALPHA) -> DataFrame:
    """Per variant: visitors, revenue and its mean, compared with the control's mean.

    ``results`` holds one row per visitor and variant. A visitor's revenue is the sum of
    their purchases, refunds included, and 0 without any; it counts in every variant they
    saw. The arms may differ in variance (Welch's standard error), and the tail is that of
    the normal distribution. Interval and verdict are NULL for the control, where a side
    has fewer than two visitors, and where nothing varies.
    """
    booked = purchases.groupBy(UNIT).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    visitors = results.where(F.col(UNIT).isNotNull()).select(UNIT, VARIANT).join(booked, UNIT, "left")
    revenue = F.coalesce("revenue", F.lit(0.0))
    arms = visitors.groupBy(VARIANT).agg(
        F.count("*").alias("total_visitors"),
        F.sum(revenue).alias("total_revenue"),
        F.avg(revenue).alias("revenue_per_visitor"),
        (F.var_samp(revenue) / F.count("*")).alias("error2"),
    )
    # One row per variant, so the window is as small as the experiment has arms.
    everything = Window.partitionBy()
    of_control = lambda x: F.max(F.when(F.col(VARIANT) == control, F.col(x))).over(everything)
    error = F.sqrt(F.col("error2") + F.col("control_error2"))
    difference = F.col("revenue_difference")
    return (
        arms.withColumn("control_mean", of_control("revenue_per_visitor"))
        .withColumn("control_error2", of_control("error2"))
        .withColumn("error", F.when((F.col(VARIANT) != control) & (error > 0), error))
        .withColumn("revenue_difference", F.when(F.col("error").isNotNull(), F.col("revenue_per_visitor") - F.col("control_mean")))
        .withColumn("p_value", normal_two_sided_tail(difference / F.col("error")))
        .select(
            VARIANT, "total_visitors", "total_revenue", "revenue_per_visitor", "revenue_difference",
            (difference - NORMAL_975 * F.col("error")).alias("ci_lower"),
            (difference + NORMAL_975 * F.col("error")).alias("ci_upper"),
            "p_value", (F.col("p_value") < alpha).alias("is_significant"),
        )
    )
