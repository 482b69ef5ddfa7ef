"""Boundaries of daily looks checked by simulation and exact cases, and the report by plain formulas."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from armature.operators.sequential import boundaries, sequential_significance, spent_error
from armature.plans import experiment


def test_one_look_spends_everything():
    assert boundaries([1.0]) == pytest.approx([1.959964], rel=1e-4)
    assert boundaries([0.0, 1.0]) == pytest.approx([8.0, 1.959964], rel=1e-4)


def test_published_boundaries():
    # O'Brien-Fleming type spending at five equal looks, two-sided 0.05 (with halves spent on each side).
    found = boundaries([0.2, 0.4, 0.6, 0.8, 1.0])
    assert found == pytest.approx([4.8769, 3.3569, 2.6803, 2.2898, 2.0310], rel=2e-3)


@pytest.mark.parametrize("information", [np.linspace(0.3, 1, 8), np.array([0.5, 0.501, 0.5012, 0.9, 1.0]), np.cumsum(np.full(30, 1 / 30))])
def test_looks_spend_their_share(information):
    found = np.array(boundaries(information.tolist()))
    random, runs, chances = np.random.default_rng(3), 0, np.zeros(len(information))
    steps = np.sqrt(np.diff(information, prepend=0))
    for _ in range(20):
        paths = np.cumsum(random.normal(size=(100_000, len(steps))) * steps, axis=1) / np.sqrt(information)
        crossed = np.abs(paths) >= found
        chances += np.bincount(crossed.argmax(axis=1)[crossed.any(axis=1)], minlength=len(steps))
        runs += len(paths)
    wanted = np.diff([0, *map(spent_error, information)])
    assert np.abs(chances / runs - wanted).max() < 5 * math.sqrt(0.05 / runs) and found.max() <= 8


def test_looks_without_new_visitors_spend_nothing():
    found = boundaries([0.5, 0.5, 1.0])
    assert found[1] == 8 and found[0] == pytest.approx(boundaries([0.5, 1.0])[0]) and found[2] == pytest.approx(boundaries([0.5, 1.0])[1], rel=1e-3)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_daily_report(spark, tables_root, table):
    folder = f"{tables_root}/{table}"
    daily = {(r.through_day, r.test_version): (r.total_visitors, r.total_conversions) for r in experiment.cumulative_daily_significance(spark, folder).collect()}
    rows = experiment.sequential_significance(spark, folder).orderBy("through_day").collect()
    days = sorted({day for day, _ in daily})
    assert {r.test_version for r in rows} == {"Version B"} and [r.through_day for r in rows][-len(days) :] == days
    last, significant = sum(daily[days[-1], x][0] for x in ("Version A", "Version B")), False
    bounds = boundaries([r.information for r in rows])
    for r, bound in zip(rows, bounds, strict=True):
        (n, x), (m, y) = (daily.get((r.through_day, v), (0, 0)) for v in ("Version B", "Version A"))
        assert (r.total_visitors, r.total_conversions, r.information) == (n, x, pytest.approx((n + m) / last))
        expected = [a * b / (n + m) for a in (n, m) for b in (x + y, n + m - x - y)] if n + m else [0]
        if min(expected) == 0:
            assert r.z is None
        else:
            distances = [abs(a - b) for a, b in zip((x, n - x, y, m - y), expected, strict=True)]
            assert r.z == pytest.approx(math.sqrt(sum(max(d - 0.5, 0) ** 2 / e for d, e in zip(distances, expected, strict=True))))
        significant |= r.z is not None and r.z >= bound
        assert r.boundary == pytest.approx(bound) and r.is_significant == significant


def test_verdict_stays_once_reached(spark):
    day = lambda i: dt.date(2026, 9, i)
    rows = [(day(1), "A", 500, 10), (day(1), "B", 500, 90), (day(2), "A", 5000, 500), (day(2), "B", 5000, 500), (day(2), "C", 0, 0)]
    counts = spark.createDataFrame(rows, "through_day date, test_version string, total_visitors long, total_conversions long")
    got = {(r.through_day.day, r.test_version): r for r in sequential_significance(counts, "A").collect()}
    assert got[1, "B"].is_significant and got[2, "B"].z == 0 and got[2, "B"].is_significant
    assert got[2, "C"].z is None and not got[2, "C"].is_significant
