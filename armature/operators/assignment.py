"""Reproducible random assignment of units to equal-sized arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.schemas import UNIT, VARIANT

# Number of hash-range buckets the global ranking is split into: each bucket
# is ranked by its own task, and only the bucket sizes (one row per bucket)
# meet in one place.
DEFAULT_BUCKET_BITS = 12


def assign_variants(
    units: DataFrame,
    arms: DataFrame,
    salt: str,
    unit: str = UNIT,
    arm: str = VARIANT,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """One arm per distinct non-NULL unit; arm sizes differ by at most one.

    Units are ordered by a salted 64-bit hash (ties by id), ranked, and dealt
    to the arms in turn: arm = rank mod (number of arms), arms in name order.
    The ranking is global without a single-partition sort: the top bits of
    the hash name a bucket, bucket sizes give each bucket's starting rank,
    and rows are ranked within their bucket. The result depends only on the
    unit set, the arm set and the salt; it shifts when the unit set changes,
    so callers store it.
    """
    distinct_units = units.where(F.col(unit).isNotNull()).select(F.col(unit).alias(UNIT)).distinct()
    hashed = distinct_units.withColumn("_h", F.xxhash64(F.lit(salt), F.col(UNIT))).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - bucket_bits)
    )
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most 2**bucket_bits rows: safe to order in one partition and broadcast.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", UNIT)
    ranked = hashed.join(F.broadcast(offsets), "_bucket").withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within) - 1
    )
    arm_list = arms.select(F.col(arm).alias("_arm")).where(F.col("_arm").isNotNull()).distinct()
    # The arms of one experiment: a short, fixed list.
    numbered = arm_list.withColumn("_index", F.row_number().over(Window.orderBy("_arm")) - 1).withColumn(
        "_arms", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    )
    dealt = ranked.join(
        F.broadcast(numbered),
        F.pmod(F.col("_rank"), F.col("_arms")) == F.col("_index"),
    )
    return dealt.select(F.col(UNIT), F.col("_arm").alias(VARIANT))
