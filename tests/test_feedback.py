"""Parsing and summarising feedback export lines, including broken ones."""

from __future__ import annotations

import pytest

from armature.operators import feedback as fb

# Made-up export lines for the test; the last ones are deliberately broken.
LINES = [
    ("f1", 1, '{"_id":{"$oid":"aa"},"user_pseudo_id":"x1","test_version":"Version A","comment_text":"ok, \\"fine\\"",'
              '"star_rating":4,"tags":["a","b","a"],"time_to_convert_seconds":3.25,"timestamp":1.7887e9}'),
    ("f1", 2, '{"_id":{"$oid":"bb"},"test_version":"Version B","star_rating":"4.5","tags":"a",'
              '"time_to_convert_seconds":"2.5"}'),
    ("f1", 3, '{"_id":{"$oid":"cc"},"test_version":"Version B","star_rating":2.5,"tags":[null,"b"],'
              '"time_to_convert_seconds":-1}'),
    ("f1", 4, '{"_id":{"$oid":"dd"},"test_version":null,"star_rating":true,"tags":[]}'),
    ("f2", 1, '{"_id":{"$oid":"aa"},"user_pseudo_id":"x1","test_version":"Version A","comment_text":"ok, \\"fine\\"",'
              '"star_rating":4,"tags":["a","b","a"],"time_to_convert_seconds":3.25,"timestamp":1.7887e9}'),
    ("f2", 2, '{"_id":{"$oid":"ee"},"test_version":"Version A","star_rating'),
    ("f2", 3, '{"a":1} trailing'),
    ("f2", 4, '[1, 2]'),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "export_file string, line_number long, document string")


def _parsed(lines):
    return fb.parse_feedback(fb.loaded_documents(fb.documents_from_lines(lines)))


def test_only_single_objects_load(lines):
    parsed = fb.documents_from_lines(lines)
    bad = sorted((r["export_file"], r["line_number"]) for r in fb.malformed_lines(parsed).collect())
    assert bad == [("f2", 2), ("f2", 3), ("f2", 4)]
    assert fb.loaded_documents(parsed).count() == 5


def test_field_typing(lines):
    rows = {(r["test_version"], r["star_rating"]): r for r in _parsed(lines).collect()}
    first = rows[("Version A", 4)]
    assert first["comment_text"] == 'ok, "fine"'
    assert first["tags"] == ["a", "b", "a"]
    assert first["time_to_convert_seconds"] == 3.25
    text_rating = rows[("Version B", 5)]  # "4.5" rounds half away from zero
    assert text_rating["tags"] is None and text_rating["time_to_convert_seconds"] == 2.5
    half = rows[("Version B", 3)]  # 2.5 rounds to 3
    assert half["tags"] == [None, "b"]
    boolean = rows[(None, None)]
    assert boolean["tags"] == []


def test_summary_counts_every_copy(lines):
    got = {r["test_version"]: r for r in fb.feedback_summary(_parsed(lines)).collect()}
    assert got["Version A"]["total_reviews"] == 2
    assert got[None]["total_reviews"] == 1 and got[None]["average_star_rating"] is None
    assert got["Version B"]["average_star_rating"] == pytest.approx(4.0)


def test_tag_counts_sum_to_array_lengths(lines):
    parsed = _parsed(lines)
    total = sum(r["tag_count"] for r in fb.tag_frequency(parsed).collect())
    assert total == sum(len(r["tags"] or []) for r in parsed.collect())


def test_cooccurrence_and_share(lines):
    parsed = _parsed(lines)
    pairs = {tuple(r[:3]): r["reviews"] for r in fb.tag_cooccurrence(parsed).collect()}
    assert pairs == {("Version A", "a", "b"): 2}
    share = {(r["test_version"], r["feedback_tag"]): r for r in fb.tag_share_by_variant(parsed).collect()}
    assert share[("Version A", "a")]["share"] == 1.0
    assert share[("Version B", "b")]["reviews_with_tag"] == 1 and share[("Version B", "b")]["total_reviews"] == 2


def test_violations(lines):
    got = {}
    for r in fb.feedback_violations(fb.documents_from_lines(lines)).collect():
        got.setdefault((r["export_file"], r["line_number"]), set()).add(r["reason"])
    assert got[("f1", 1)] == {"bad_tags"}
    assert got[("f1", 2)] == {"bad_rating", "bad_tags", "bad_seconds"}
    assert got[("f1", 3)] == {"bad_rating", "bad_tags", "bad_seconds"}
    assert got[("f1", 4)] == {"missing_variant", "bad_rating", "bad_seconds"}
    assert got[("f2", 2)] == {"malformed"}


def test_deduplicate_keeps_first_copy(lines):
    rows = {r["oid"]: r for r in fb.deduplicate_feedback(fb.loaded_documents(fb.documents_from_lines(lines))).collect()}
    assert sorted(rows) == ["aa", "bb", "cc", "dd"]


def test_rating_test_has_dof(lines):
    (r,) = fb.rating_chi_squared(_parsed(lines)).collect()
    assert r["reviews"] == 4 and r["dof"] == 2


def test_only_lines_of_one_object_are_documents(spark):
    from pyspark.sql import functions as F

    from armature.functions.documents import as_number, parse_document

    # Lines made up for the test, some deliberately malformed.
    lines = ['{"a":1}', '{"a":1}]', '{"a":1}] x', '{"a":1},{"a":2}', '{"a":1', '[1]', '{"a":"4d"}', '{"a":"0x1p3"}', '{"a":"4.5"}']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").withColumn("d", parse_document(F.col("line")))
    got = {r.i: (r.valid, r.a) for r in rows.select("i", F.col("d").isNotNull().alias("valid"), as_number(F.col("d"), "a").alias("a")).collect()}
    assert [got[i][0] for i in range(9)] == [True, False, False, False, False, False, True, True, True]
    assert [got[i][1] for i in (0, 6, 7, 8)] == [1.0, None, None, 4.5]
