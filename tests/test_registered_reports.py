"""Reports over the tables compared with plain Python loops, and round trips of loads and exports."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from armature.functions.documents import as_text, parse_document
from armature.operators.timing import time_to_convert_quantiles, time_to_convert_summary
from armature.plans import experiment, explore, feedback, inputs
from armature.schemas import FEEDBACK_BY_TAG, FEEDBACK_LINES
from armature.sinks.csv import export_csv
from armature.sinks.tables import Warehouse
from tests.test_visitor_labels import events, labels, summary


@pytest.fixture(scope="module", params=["odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def corrected_chi2(counts):
    """Statistic of (visitors, clicks) per arm, or None where it is not defined."""
    total, clicks = sum(n for n, _ in counts), sum(k for _, k in counts)
    if len(counts) < 2 or not all(n * min(clicks, total - clicks) for n, _ in counts):
        return None
    cut = 0.5 if len(counts) == 2 else 0
    cells = [(k, n * clicks / total) for n, k in counts] + [(n - k, n * (total - clicks) / total) for n, k in counts]
    return sum(max(abs(o - e) - cut, 0) ** 2 / e for o, e in cells)


def raw(folder):
    return pq.read_table(f"{folder}/web_events.parquet").to_pylist()


@pytest.mark.parametrize("job,place", [
    (experiment.run_experiment_analysis, None),
    (experiment.significance_by_device, lambda r: r["device"]["category"]),
    (experiment.significance_by_country, lambda r: r["geo"]["country"]),
    (experiment.conversion_by_device, lambda r: r["device"]["category"]),
    (experiment.contingency_table, None),
])
def test_reports_by_segment(spark, folder, job, place):
    rows = [(*x[:3], place(r) if place else None) for x, r in zip(events(folder), raw(folder), strict=True)]
    clicked = {x[0] for x in rows if x[1] == "purchase_click" and x[2] is not None and x[0] is not None}
    seen = {(x[3], x[2], x[0]) for x in rows if x[1] == "page_view" and x[2] is not None}
    counts = defaultdict(lambda: [0, 0])
    for segment, variant, visitor in seen:
        counts[segment, variant][0] += visitor is not None
        counts[segment, variant][1] += visitor in clicked
    got = {(r[0] if place else None, r.test_version): r.asDict() for r in job(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for (segment, variant), (n, k) in counts.items():
        r = got[segment, variant]
        if "converted" in r:
            assert (r["converted"], r["not_converted"]) == (k, n - k)
            continue
        assert (r["total_visitors"], r["total_conversions"], r["conversion_rate"]) == (n, k, k / n if n else None)
        if "chi2" in r:
            chi2 = corrected_chi2([x for (own, _), x in counts.items() if own == segment])
            assert r["chi2"] == (None if chi2 is None else pytest.approx(chi2, abs=1e-9))
            p = None if chi2 is None else math.erfc(math.sqrt(chi2 / 2))
            assert r["p_value"] == (None if p is None else pytest.approx(p)) and r["is_significant"] == (None if p is None else p < 0.05)


def test_sample_ratio(spark, folder):
    visitors = {variant: n for (_, variant), (n, _) in summary(labels(events(folder))).items()}
    total = sum(visitors.get(x, 0) for x in ("Version A", "Version B"))
    rows = experiment.sample_ratio_mismatch(spark, folder).collect()
    shares = {r["test_version"]: r["planned_share"] for r in pq.read_table(f"{folder}/arms.parquet").to_pylist()}
    chi2 = sum((visitors.get(x, 0) - share * total) ** 2 / (share * total) for x, share in shares.items())
    for r in rows:
        assert (r.visitors, r.expected_visitors, r.chi2) == (visitors.get(r.test_version, 0), pytest.approx(total * shares[r.test_version]), pytest.approx(chi2))
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
    assert len(rows) == len(shares)


def reach(folder, day=None):
    found = defaultdict(set)
    for (visitor, name, variant, *_), row in zip(events(folder), raw(folder), strict=True):
        if variant is not None and day in (None, row["event_date"]):
            found[variant, name] |= {visitor} - {None}
    return sorted(((v, n, len(x)) for (v, n), x in found.items()), key=lambda x: (x[0], -x[2], x[1]))


def test_reach_of_variants(spark, folder):
    last = max(r["event_date"] for r in raw(folder))
    assert [tuple(r) for r in explore.explore_variant_reach(spark, folder).collect()] == reach(folder, last)
    wanted = reach(folder)
    assert [tuple(r) for r in explore.variant_reach_all_shards(spark, folder).collect()] == wanted
    near = {(r[0], r[1]): r[2] for r in explore.approx_variant_reach(spark, folder).collect()}
    assert near == {(v, n): pytest.approx(x, rel=0.15, abs=2) for v, n, x in wanted}


def test_overview_of_all_shards(spark, folder):
    (r,) = explore.approx_event_overview(spark, folder).collect()
    rows = raw(folder)
    sessions = {next((x["value"] and x["value"]["int_value"] for x in row["event_params"] or [] if x["key"] == "ga_session_id"), None) for row in rows}
    exact = len(rows), len({x["user_pseudo_id"] for x in rows} - {None}), len(sessions - {None})
    assert r[0] == exact[0] and tuple(r)[1:] == pytest.approx(exact[1:], rel=0.1)


def test_preview_shows_rows_of_the_table(spark, folder):
    rows = explore.preview_table(spark, folder).collect()
    assert len(rows) == 10 and set(map(str, rows)) <= set(map(str, inputs.web_events(spark, folder).collect()))


def test_quantiles_lie_at_their_ranks(spark, folder):
    times = defaultdict(list)
    for r in experiment.time_to_convert(spark, folder).collect():
        times[r.test_version].append(r.time_to_convert_seconds)
    got = {r.test_version: r for r in experiment.approx_time_to_convert_quantiles(spark, folder).collect()}
    assert got.keys() == times.keys()
    for variant, own in times.items():
        own.sort()
        assert got[variant].converters == len(own)
        for share, value in zip((0.5, 0.9, 0.99), got[variant][2:], strict=True):
            rank = max(1, math.floor(share * len(own) + 0.5))
            assert value == own[rank - 1]


def test_quantiles_over_many_minutes(spark):
    rows = spark.range(1001).select(F.lit("A").alias("test_version"), (F.col("id") * 7.25 % 900).alias("s"))
    values = sorted(r.s for r in rows.collect())
    assert time_to_convert_quantiles(rows, "s").first()[1:] == (1001, *(values[i - 1] for i in (501, 901, 991)))
    assert time_to_convert_summary(rows, "s").first()[1:] == (1001, pytest.approx(sum(values) / 1001), values[500])
    assert time_to_convert_summary(rows.where("false"), "s").collect() == []


def whole_objects(folder):
    """(file, line) of every line that is one JSON object, with the object."""
    for r in pq.read_table(f"{folder}/feedback_lines.parquet").to_pylist():
        try:
            document = json.loads(r["document"])
        except ValueError:
            continue
        if isinstance(document, dict):
            yield (r["export_file"], r["line_number"]), document


def test_file_names_of_digits_and_files_without_documents(spark, scratch):
    """Made-up exports: a name that looks like a number, and at first only malformed lines."""
    wh = Warehouse(f"{scratch}/warehouse")

    def load(*lines):
        spark.createDataFrame(lines, FEEDBACK_LINES).write.mode("overwrite").parquet(f"{scratch}/tables/feedback_lines.parquet")
        return sorted((r.export_file, r.line_number) for r in feedback.load_feedback_json(spark, f"{scratch}/tables", wh).collect())

    broken = [("008", 1, "{"), ("008", 2, '{"a":1},"end of line"]'), ("008", 3, "")]
    assert load(*broken) == []
    assert load(*broken, ("007", 1, '{"a":1}'), ("007", 2, '{"a":1}')) == [("007", 1), ("007", 2)]
    assert load(*broken, ("007", 1, '{"a":1}')) == [("007", 1), ("007", 2)]


def test_exports_keep_empty_text_apart_from_null(spark, scratch):
    rows = [("u", "", None, 3, None, ""), ("", None, "a\r\nb", None, 1.5, None), (None, ' "', "é, ''", 1, 0.0, "\\"), ("x", "N", "\\N", 1, 0.0, "null")]
    export_csv(spark.createDataFrame(rows, FEEDBACK_BY_TAG), f"{scratch}/out", header=feedback.TAG_EXPORT_HEADER)
    assert sorted(map(tuple, feedback.read_feedback_export(spark, f"{scratch}/out").collect()), key=repr) == sorted(rows, key=repr)


def test_numbers_as_text_are_those_of_their_value(spark):
    rows = spark.createDataFrame([('{"a":12.50}',), ('{"a":1e3}',), ('{"a":7}',), ('{"a":true}',), ('{"a":"1.50"}',), ('{"a":null}',)], "line string")
    assert [r[0] for r in rows.select(as_text(parse_document(F.col("line")), "a")).collect()] == ["12.5", "1000.0", "7", "true", "1.50", None]
