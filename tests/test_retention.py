"""Retention compared with plain Python loops over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from armature.plans import experiment
from tests.test_visitor_labels import events


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_visitors_who_come_back(spark, tables_root, table):
    rows = [row[:4] for row in events(f"{tables_root}/{table}")]
    last, visits, first = max(day for *_, day in rows), defaultdict(set), {}
    for visitor, name, variant, day in rows:
        if visitor is not None:
            visits[visitor].add(day)
            if name == "page_view" and variant is not None:
                first[variant, visitor] = min(day, first.get((variant, visitor), day))
    expected = {}
    for variant in {v for v, _ in first}:
        own = {visitor: day for (v, visitor), day in first.items() if v == variant}
        for since in range((last - min(own.values())).days + 1):
            eligible = [x for x, day in own.items() if (last - day).days >= since]
            back = sum(any((day - own[x]).days == since for day in visits[x]) for x in eligible)
            expected[variant, since] = (len(eligible), back, pytest.approx(back / len(eligible)))
    got = {(r.test_version, r.days_since_first): tuple(r)[2:] for r in experiment.retention_by_variant(spark, f"{tables_root}/{table}").collect()}
    assert got == expected and all(rate == 1 for (_, since), (*_, rate) in got.items() if since == 0)
