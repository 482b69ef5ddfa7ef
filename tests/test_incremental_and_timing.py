"""Incremental merges, assignment balance, time to convert and the cumulative report."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.params import variant
from armature.operators import conversion as conv
from armature.operators.assignment import assign_variants
from armature.operators.events import extract_experiment_events
from armature.operators.timing import time_to_convert, time_to_convert_summary
from armature.plans import incremental
from armature.sinks.tables import Warehouse
from tests.rows import event, frame

A, B = "Version A", "Version B"

SHARDED = [
    event("u1", "page_view", A, shard="20260901"),
    event("u2", "page_view", B, shard="20260901"),
    event("u1", "purchase_click", A, seconds=86400, shard="20260902"),
    event("u2", "page_view", A, seconds=86400, shard="20260902"),
    event(None, "page_view", B, seconds=86400, shard="20260902"),
    event("u3", "purchase_click", B, seconds=2 * 86400, shard="20260903"),
    event("u3", "page_view", B, seconds=2 * 86400 + 5, shard="20260903"),
]


def _tables(spark, scratch, rows):
    root = os.path.join(scratch, "tables")
    frame(spark, rows).write.mode("overwrite").parquet(os.path.join(root, "web_events.parquet"))
    return root


def _batch(spark, rows):
    return sorted(map(tuple, conv.label_conversions(extract_experiment_events(frame(spark, rows))).collect()), key=str)


def test_upsert_in_any_order_equals_rebuild(spark, scratch):
    root = _tables(spark, scratch, SHARDED)
    wh = Warehouse(os.path.join(scratch, "wh"))
    incremental.upsert_visitor_results(spark, root, wh, shards=["20260903"])
    mid = sorted(map(tuple, incremental.upsert_visitor_results(spark, root, wh, shards=["20260901"]).collect()), key=str)
    assert mid == _batch(spark, [r for r in SHARDED if r[0] in ("20260901", "20260903")])
    final = sorted(map(tuple, incremental.upsert_visitor_results(spark, root, wh).collect()), key=str)
    assert final == _batch(spark, SHARDED)
    assert sorted(map(tuple, incremental.upsert_visitor_results(spark, root, wh).collect()), key=str) == final


def test_merging_a_shard_leaves_the_others_alone(spark, scratch):
    root, wh = _tables(spark, scratch, SHARDED), Warehouse(os.path.join(scratch, "wh"))
    files = lambda: {str(x): x.stat().st_mtime_ns for x in Path(wh.path(incremental.VISITOR_STATE_TABLE)).rglob("*.parquet")}
    incremental.upsert_visitor_results(spark, root, wh, shards=["20260901", "20260903"])
    before = files()
    incremental.upsert_visitor_results(spark, root, wh)
    assert before.items() < files().items()


def test_ingest_new_shards_never_repeats(spark, scratch):
    first = SHARDED[:2]
    root = _tables(spark, scratch, first)
    wh = Warehouse(os.path.join(scratch, "wh"))
    assert incremental.ingest_new_shards(spark, root, wh).count() == 2
    root = _tables(spark, scratch, SHARDED)
    rows = incremental.ingest_new_shards(spark, root, wh)
    again = incremental.ingest_new_shards(spark, root, wh)
    expected = sorted(map(tuple, extract_experiment_events(frame(spark, SHARDED)).collect()), key=str)
    assert sorted(map(tuple, rows.collect()), key=str) == expected
    assert again.count() == len(expected)


def test_assignment_is_balanced_and_stable(spark):
    units = spark.range(0, 1001).select(F.format_string("%d.%d", F.col("id"), F.col("id") * 7).alias("user_pseudo_id"))
    noisy = units.unionByName(units.limit(50)).unionByName(spark.createDataFrame([(None,)], "user_pseudo_id string"))
    arms = spark.createDataFrame([(B,), (A,), ("Version C",)], "test_version string")
    one = assign_variants(noisy.repartition(7), arms, "salt-1")
    two = assign_variants(noisy.repartition(3).orderBy(F.rand(5)), arms, "salt-1", bucket_bits=4)
    got = {r[0]: r[1] for r in one.collect()}
    assert len(got) == 1001 and got == {r[0]: r[1] for r in two.collect()}
    sizes = sorted(one.groupBy("test_version").count().collect(), key=lambda r: r[1])
    assert sizes[-1][1] - sizes[0][1] <= 1
    other = {r[0]: r[1] for r in assign_variants(units, arms, "salt-2").collect()}
    assert other != got


def _brute_time_to_convert(rows):
    views, clicks = {}, {}
    for shard, ts, name, params, user, _, _ in rows:
        v = next((p["value"]["string_value"] for p in params if p["key"] == "test_version"), None)
        if user is None or v is None:
            continue
        if name == "page_view":
            views[(user, v)] = min(views.get((user, v), ts), ts)
        elif name == "purchase_click":
            clicks.setdefault(user, []).append(ts)
    out = {}
    for (user, v), seen in views.items():
        later = [c for c in clicks.get(user, []) if c >= seen]
        if later:
            micros = (min(later) - seen) // dt.timedelta(microseconds=1)
            out[(user, v)] = ((micros + 5000) // 10000) / 100
    return out


def test_time_to_convert_matches_brute_force(spark):
    rows = [
        event("u1", "page_view", A, seconds=0), event("u1", "purchase_click", B, seconds=1.234567),
        event("u1", "page_view", B, seconds=5), event("u1", "purchase_click", A, seconds=9.005),
        event("u2", "purchase_click", A, seconds=1), event("u2", "page_view", A, seconds=3),
        event("u3", "page_view", A, seconds=2), event("u3", "purchase_click", A, seconds=2),
        event(None, "page_view", A), event(None, "purchase_click", A, seconds=3),
    ]
    df = frame(spark, rows)
    got = {(r[0], r[1]): r[2] for r in time_to_convert(df.withColumn("test_version", variant(df))).collect()}
    assert got == _brute_time_to_convert(rows)


def test_median_from_histogram(spark):
    timed = spark.createDataFrame(
        [("a", A, 1.0), ("b", A, 3.0), ("c", A, 3.0), ("d", A, 10.0), ("e", B, 2.0), ("f", B, 2.0), ("g", B, 7.0)],
        "user_pseudo_id string, test_version string, time_to_convert_seconds double",
    )
    got = {r[0]: tuple(r[1:]) for r in time_to_convert_summary(timed).collect()}
    assert got[A] == (4, pytest.approx(4.25), 3.0) and got[B] == (3, pytest.approx(11 / 3), 2.0)
