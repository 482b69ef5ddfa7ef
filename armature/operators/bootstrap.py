"""Bootstrap confidence interval for the difference in conversion rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.schemas import UNIT, VARIANT

BUCKETS = 1000

# Cumulative probabilities of the Poisson(1) distribution for k = 0..9.
POISSON_ONE_CDF = [
    0.36787944117144233,
    0.7357588823428847,
    0.9196986029286058,
    0.9810118431238462,
    0.9963401531726563,
    0.9994058151824183,
    0.9999167588507065,
    0.9999897508033950,
    0.9999988747974228,
    0.9999998885745217,
]


def _poisson_one(u):
    k = F.lit(len(POISSON_ONE_CDF))
    for i in reversed(range(len(POISSON_ONE_CDF))):
        k = F.when(u < F.lit(POISSON_ONE_CDF[i]), F.lit(i)).otherwise(k)
    return k


def bootstrap_rate_difference(
    results: DataFrame,
    replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 17,
    unit: str = UNIT,
    variant: str = VARIANT,
) -> DataFrame:
    """Poisson bootstrap of each arm's conversion rate minus the control arm's.

    Visitors are hashed into a fixed number of buckets, so each costs the same
    whatever the number of replicates, and a visitor of several arms stays
    together. Every replicate gives each bucket a Poisson(1) weight, which
    resamples the buckets with replacement. Rows with NULL ids are not visitors
    and are left out. The control arm is the first variant in name order; each
    other arm gives one row with both rates, their difference and the percentile
    interval.
    """
    bucket = F.pmod(F.xxhash64(unit, F.lit(seed)), F.lit(BUCKETS))
    counts = (
        results.where(F.col(unit).isNotNull())
        .groupBy(bucket.alias("bucket"), F.col(variant).alias("arm"))
        .agg(F.count("*").alias("n"), F.sum(F.col("is_converted").cast("long")).alias("k"))
    )
    # Replicate -1 weighs every bucket once and gives the point estimate.
    draws = counts.withColumn("draw", F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))))
    uniform = F.pmod(F.xxhash64("bucket", "draw", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    weight = F.when(F.col("draw") < 0, F.lit(1)).otherwise(_poisson_one(uniform))
    rates = draws.groupBy("draw", "arm").agg(
        F.try_divide(F.sum(weight * F.col("k")), F.sum(weight * F.col("n"))).alias("rate")
    )
    first = F.min("arm").over(Window.partitionBy("draw"))
    control = F.max(F.when(F.col("arm") == F.col("arm_a"), F.col("rate"))).over(Window.partitionBy("draw"))
    pairs = rates.withColumn("arm_a", first).withColumn("control", control).where("arm <> arm_a")
    difference = F.col("rate") - F.col("control")
    estimate, replicate = F.col("draw") < 0, F.col("draw") >= 0
    tail = (1.0 - confidence) / 2.0
    return pairs.groupBy("arm_a", F.col("arm").alias("arm_b")).agg(
        F.max(F.when(estimate, F.col("control"))).alias("rate_a"),
        F.max(F.when(estimate, F.col("rate"))).alias("rate_b"),
        F.max(F.when(estimate, difference)).alias("rate_difference"),
        F.percentile(F.when(replicate, difference), F.lit(tail)).alias("ci_lower"),
        F.percentile(F.when(replicate, difference), F.lit(1.0 - tail)).alias("ci_upper"),
        F.count(F.when(replicate, difference)).alias("replicates"),
        F.lit(confidence).alias("confidence"),
    )
