"""Visitor labels and the reports on them, compared with plain Python loops over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from armature.plans import connector, experiment


def events(folder, table="web_events"):
    """(visitor, event name, variant, day, device) of each raw event."""
    for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        found = [value for key, value in (
            item if isinstance(item, tuple) else (item["key"], item["value"]) for item in row["event_params"] or []
        ) if key == "test_version"]
        variant = found[0]["string_value"] if found and found[0] else None
        yield row["user_pseudo_id"], row["event_name"], variant, row["event_timestamp"].date(), row["device"]["category"]


def labels(rows, group=lambda row: None):
    """Whether each (group, visitor, variant) that saw the page also clicked."""
    seen, clicked = set(), set()
    for row in rows:
        visitor, name, variant = row[:3]
        if variant is not None and name == "page_view":
            seen.add((group(row), visitor, variant))
        if variant is not None and name == "purchase_click" and visitor is not None:
            clicked.add((group(row), visitor))
    return {key: (key[0], key[1]) in clicked for key in seen}


def summary(found):
    visitors, clicks = Counter(), Counter()
    for (group, visitor, variant), converted in found.items():
        visitors[group, variant] += visitor is not None
        clicks[group, variant] += converted
    return {key: (visitors[key], clicks[key]) for key in visitors}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def test_connector_results(spark, folder):
    got = Counter(tuple(r) for r in connector.run_connector_etl(spark, folder).select("user_pseudo_id", "test_version", "is_converted").collect())
    expected = labels(events(folder, "connector_events"))
    assert got == Counter((visitor, variant, x) for (_, visitor, variant), x in expected.items())


@pytest.mark.parametrize("job,column,group", [
    (experiment.conversion_summary, None, lambda row: None),
    (experiment.conversion_by_day, "event_day", lambda row: row[3]),
])
def test_conversion_counts(spark, folder, job, column, group):
    got = {
        (r[column] if column else None, r.test_version): (r.total_visitors, r.total_conversions, r.conversion_rate)
        for r in job(spark, folder).collect()
    }
    expected = summary(labels(events(folder), group))
    assert got.keys() == expected.keys()
    for key, (visitors, clicks) in expected.items():
        assert got[key] == (visitors, clicks, pytest.approx(clicks / visitors) if visitors else None)


def test_chi_squared_report(spark, folder):
    """The corrected statistic of a two by two table, from its counts."""
    counts = list(summary(labels(events(folder))).values())
    cells = [(clicks, visitors - clicks) for visitors, clicks in counts]
    columns = [sum(x) for x in zip(*cells)]
    chi2 = sum(
        max(abs(x - sum(row) * column / sum(columns)) - 0.5, 0) ** 2 / (sum(row) * column / sum(columns))
        for row in cells for x, column in zip(row, columns)
    )
    tests = {r.correction: r for r in experiment.chi_squared_test(spark, folder).collect()}
    assert len(cells) == 2 and tests[True].dof == 1
    assert tests[True].chi2 == pytest.approx(chi2)


def test_visitors_in_both_arms(spark, folder):
    arms = defaultdict(set)
    for _, visitor, variant in labels(events(folder)):
        arms[visitor].add(variant)
    got = {r.user_pseudo_id for r in experiment.visitors_in_both_arms(spark, folder).collect()}
    assert got == {visitor for visitor, seen in arms.items() if visitor is not None and len(seen) > 1}
