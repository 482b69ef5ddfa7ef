"""Rate differences per segment, compared with plain Python loops over the same events."""

from __future__ import annotations

from math import sqrt

import pyarrow.parquet as pq
import pytest

from armature.plans import experiment


def expected(folder):
    seen, clicked = set(), set()
    for row in pq.read_table(f"{folder}/web_events.parquet").to_pylist():
        found = [x["value"] for x in row["event_params"] or [] if x["key"] == "test_version"]
        variant = found[0]["string_value"] if found and found[0] else None
        if variant is None or row["user_pseudo_id"] is None:
            continue
        device, geo = row["device"] or {}, row["geo"] or {}
        places = [
            ("device_category", device.get("category")), ("operating_system", device.get("operating_system")),
            ("browser", device.get("browser")), ("country", geo.get("country")),
        ]
        if row["event_name"] == "page_view":
            seen |= {(*place, variant, row["user_pseudo_id"]) for place in places}
        elif row["event_name"] == "purchase_click":
            clicked.add(row["user_pseudo_id"])
    counts = {}
    for *group, visitor in seen:
        n, k = counts.get(tuple(group), (0, 0))
        counts[tuple(group)] = n + 1, k + (visitor in clicked)
    return counts


def test_differences_match_counts(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    counts = expected(folder)
    rows = experiment.segment_rate_difference(spark, folder).collect()
    by_key = {(r.dimension, r.segment, r.test_version): r for r in rows}
    assert len(by_key) == len(rows)
    assert {k for k in counts if k[2] != "Version A"} <= set(by_key)
    sizes = [round(abs(r.rate_difference), 9) for r in rows if r.rate_difference is not None]
    for key, row in by_key.items():
        (n, k), (m, j) = counts.get(key, (0, 0)), counts.get((*key[:2], "Version A"), (0, 0))
        assert (row.total_visitors, row.control_visitors) == (n, m)
        if not n or not m:
            assert row.rate_difference is row.ci_lower is row.ci_upper is row.difference_rank is None
            continue
        difference = k / n - j / m
        margin = 1.959964 * sqrt(k / n * (1 - k / n) / n + j / m * (1 - j / m) / m)
        assert row.rate_difference == pytest.approx(difference, abs=1e-12)
        assert (row.ci_lower, row.ci_upper) == pytest.approx((difference - margin, difference + margin), abs=1e-9)
        assert row.difference_rank == 1 + sum(x > round(abs(row.rate_difference), 9) for x in sizes)
