"""Visitor labelling and conversion summaries on hand-built events."""

from __future__ import annotations

from armature.operators import conversion as conv
from armature.operators.events import extract_experiment_events, lookup_params
from tests.rows import event, frame, params

A, B = "Version A", "Version B"

LABEL_CASES = [
    event("u1", "page_view", A), event("u1", "page_view", A),
    event("u1", "purchase_click", A), event("u1", "purchase_click", A),
    event("u2", "page_view", A),
    event("u3", "page_view", A), event("u3", "page_view", B), event("u3", "purchase_click", B),
    event("u4", "purchase_click", B),
    event("u5", "page_view", B), event("u5", "purchase_click", None),
    event("u6", "page_view", None),
    event("u7", "scroll", A),
    event(None, "page_view", B), event(None, "purchase_click", B),
]


def _results(spark, rows):
    return conv.label_conversions(extract_experiment_events(frame(spark, rows)))


def test_labelling_rules(spark):
    got = sorted((tuple(r) for r in _results(spark, LABEL_CASES).collect()), key=str)
    expected = [("u1", A, True), ("u2", A, False), ("u3", A, True), ("u3", B, True), ("u5", B, False), (None, B, False)]
    assert got == sorted(expected, key=str)


def test_summary_excludes_null_ids(spark):
    summary = {r["test_version"]: r for r in conv.conversion_summary(_results(spark, LABEL_CASES)).collect()}
    assert (summary[A]["total_visitors"], summary[A]["total_conversions"]) == (3, 2)
    assert (summary[B]["total_visitors"], summary[B]["total_conversions"]) == (2, 1)


def test_duplicates_and_order_do_not_matter(spark):
    base = sorted(map(tuple, _results(spark, LABEL_CASES).collect()), key=str)
    shuffled = list(reversed(LABEL_CASES)) + LABEL_CASES[:5]
    again = sorted(map(tuple, _results(spark, shuffled).collect()), key=str)
    assert base == again


def test_rate_is_null_without_visitors(spark):
    rows = [event(None, "page_view", A)]
    (r,) = conv.conversion_summary(_results(spark, rows)).collect()
    assert r["total_visitors"] == 0 and r["conversion_rate"] is None


def test_parameter_lookup_edge_cases(spark):
    other_slot = [{"key": "ga_session_id", "value": {"string_value": "123", "int_value": None}}]
    repeated = params("Version A") + params("Version B") + params(None, 7) + params(None, 8)
    rows = [
        event("n", "page_view", raw_params=None),
        event("e", "page_view", raw_params=[]),
        event("m", "page_view", raw_params=params(None, 5)),
        event("r", "page_view", raw_params=repeated),
        event("s", "page_view", raw_params=other_slot),
    ]
    df = frame(spark, rows)
    got = {r["user_pseudo_id"]: (r["test_version"], r["ga_session_id"]) for r in lookup_params(df).collect()}
    assert got == {"n": (None, None), "e": (None, None), "m": (None, 5), "r": ("Version A", 7), "s": (None, None)}


def test_map_shaped_parameters(spark):
    from pyspark.sql import functions as F

    rows = [event("u", "page_view", A, session=3), event("v", "page_view", raw_params=[])]
    df = frame(spark, rows).withColumn("event_params", F.map_from_entries("event_params"))
    got = {r["user_pseudo_id"]: (r["test_version"], r["ga_session_id"]) for r in lookup_params(df).collect()}
    assert got == {"u": (A, 3), "v": (None, None)}


def test_by_segment_counts_visitor_in_each_segment(spark):
    from pyspark.sql import functions as F
    from armature.functions.params import variant

    rows = [
        event("u", "page_view", A, device="mobile"),
        event("u", "page_view", A, device="desktop"),
        event("u", "purchase_click", B, device="tablet"),
        event("w", "page_view", A, device=None),
    ]
    df = frame(spark, rows)
    df = df.withColumn("test_version", variant(df))
    seg = conv.label_conversions_by_segment(df, F.col("device.category"), "device_category")
    got = sorted(map(tuple, seg.collect()), key=str)
    assert got == sorted([("mobile", "u", A, True), ("desktop", "u", A, True), (None, "w", A, False)], key=str)
