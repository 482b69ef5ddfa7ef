"""Data-quality rules: duplicate delivery and rows the analysis cannot trust."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.functions.params import SESSION_KEY
from armature.schemas import UNIT, VARIANT
from armature.sources.events import SHARD

DAY_PARTS = 8


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per distinct raw event, comparing every column and nested value.

    NULLs compare equal for this purpose. Rows move once, to one of ``DAY_PARTS``
    parts of their shard day, so the result can be stored by day as it lies.
    """
    part = F.pmod(F.xxhash64(*events.columns), F.lit(DAY_PARTS))
    return events.withColumn("_part", part).repartition(SHARD, "_part").distinct().drop("_part")


def _reasons(*rules: tuple[str, Column]) -> Column:
    """Array of the codes of the rules a row breaks (NULL rule results count as not broken)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]),
        lambda r: r.isNotNull(),
    )


def raw_event_violations(events: DataFrame, arms: DataFrame, params: str = "event_params") -> DataFrame:
    """Each raw event with ``reasons``: the codes of the rules it breaks.

    Rules: ``null_user_id``, ``no_params`` (NULL or empty list),
    ``repeated_variant_key`` (two or more ``test_version`` elements),
    ``session_id_not_integer`` (a ``ga_session_id`` element without an
    integer), ``unknown_variant`` (variant not among ``arms``).

    Spark broadcasts the arms as long as their table is small.
    """
    p = F.col(params)

    def keyed(key: str) -> Column:
        return F.filter(p, lambda e: e["key"] == F.lit(key))

    var = F.get(keyed(VARIANT), 0)["value"]["string_value"]
    known = arms.select(F.col(VARIANT).alias("_arm")).distinct()
    tagged = events.withColumn("_variant", var).join(
        known, F.col("_variant") == F.col("_arm"), "left"
    )
    reasons = _reasons(
        ("null_user_id", F.col(UNIT).isNull()),
        ("no_params", p.isNull() | (F.size(p) == 0)),
        ("repeated_variant_key", F.size(keyed(VARIANT)) >= 2),
        ("session_id_not_integer", F.exists(keyed(SESSION_KEY), lambda e: e["value"]["int_value"].isNull())),
        ("unknown_variant", F.col("_variant").isNotNull() & F.col("_arm").isNull()),
    )
    return tagged.withColumn("reasons", reasons).drop("_variant", "_arm")


def quarantine_rows(violations: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, broken rule) with the columns ``keep`` and ``reason``."""
    return violations.select(*keep, F.explode("reasons").alias("reason"))


def clean_rows(violations: DataFrame) -> DataFrame:
    """The rows that break no rule, with their original columns."""
    return violations.where(F.size("reasons") == 0).drop("reasons")
