"""Sessions, revenue and funnel compared with plain Python loops over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from armature.operators import sessions as ses
from armature.operators.funnel import conversion_funnel
from armature.operators.revenue import revenue_per_visitor_test
from armature.plans import experiment, sessions
from tests.rows import T0, event, frame, params


@pytest.fixture(scope="module", params=["odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def naive(time):
    """The UTC time without its zone, as collected rows are compared."""
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


@pytest.fixture(scope="module", autouse=True)
def utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def parameter(row, key, slot="string_value"):
    for item in row["event_params"] or []:
        if item["key"] == key:
            return item["value"] and item["value"][slot]
    return None


def events_once(folder):
    seen = set()
    for row in pq.read_table(f"{folder}/web_events.parquet").to_pylist():
        if repr(row) not in seen:
            seen.add(repr(row))
            yield row


def sessions_by_loops(folder):
    groups = defaultdict(list)
    for row in events_once(folder):
        key = row["user_pseudo_id"], parameter(row, "ga_session_id", "int_value")
        if None not in key:
            groups[key].append(row)
    found = {}
    for key, rows in groups.items():
        first = lambda name, kept: min(
            ((r["event_timestamp"], parameter(r, name).encode()) for r in kept if parameter(r, name) is not None), default=(None, None)
        )[1]
        views = [r for r in rows if r["event_name"] == "page_view"]
        variant, page = first("test_version", views), first("page_location", rows)
        source = None
        if page is not None:
            for start in range(len(page)):
                if page[start : start + 1] in (b"?", b"&") and page[start + 1 :].startswith(b"utm_source="):
                    source = page[start + 12 :].split(b"&")[0].split(b"#")[0] or None
                    break
        times = [naive(r["event_timestamp"]) for r in rows]
        found[key] = (min(times), max(times), len(rows), len(views), sum(r["event_name"] == "purchase_click" for r in rows),
                      *[x and x.decode() for x in (variant, page, source)])
    return found


def test_sessions(spark, folder):
    got = {(r[0], r[1]): tuple(r[2:4]) + tuple(r[4:]) for r in sessions.build_sessions(spark, folder).collect()}
    expected = sessions_by_loops(folder)
    assert got.keys() == expected.keys()
    assert {k: v[2:] for k, v in got.items()} == {k: v[2:] for k, v in expected.items()}


def test_equal_times_take_the_first_text(spark):
    page = lambda url: {"key": "page_location", "value": {"string_value": url, "int_value": None}}
    rows = [
        event("u", "page_view", raw_params=params("B", 1, [page("b?utm_source=x")])),
        event("u", "page_view", raw_params=params("A", 1, [page("a?utm_source=&utm_source=y")])),
        event("u", "page_view", "C", 5, session=1),
    ]
    (row,) = ses.build_sessions(frame(spark, rows + rows[:1])).collect()
    assert (row.events, row.test_version, row.landing_page, row.traffic_source) == (3, "A", "a?utm_source=&utm_source=y", None)


def test_revenue_goes_to_the_last_session_before(spark, folder):
    starts = defaultdict(list)
    for (visitor, session), row in sessions_by_loops(folder).items():
        starts[visitor].append((row[0], session, row[7], row[5]))
    expected = []
    for p in pq.read_table(f"{folder}/purchases.parquet").to_pylist():
        before = [x for x in starts[p["user_pseudo_id"]] if x[0] <= naive(p["purchased_at"])] if p["user_pseudo_id"] else []
        expected.append((p["purchase_id"], p["amount"], *(max(before, key=lambda x: x[:2])[1:] if before else (None,) * 3)))
    got = [(r.purchase_id, r.amount, r.ga_session_id, r.traffic_source, r.test_version) for r in sessions.attribute_revenue(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_session_of_an_earlier_day(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    history = spark.createDataFrame([("u", at(h), i) for i, h in enumerate([0, 0, 30, 200])] + [("v", at(1), 9)], "k string, since timestamp, n long")
    rows = spark.createDataFrame([("u", at(h), h) for h in (-1, 0, 29, 30, 31, 100, 300)] + [(None, at(5), 0), ("w", at(5), 1)], "k string, at timestamp, h int")
    found = {(r.k, r.h): r.n for r in ses.last_before(rows, "at", history, "since", "n", ["n"], key="k").collect()}
    assert found == {("u", -1): None, ("u", 0): 1, ("u", 29): 1, ("u", 30): 2, ("u", 31): 2, ("u", 100): 2, ("u", 300): 3, (None, 0): None, ("w", 1): None}


def test_revenue_per_visitor(spark, folder):
    revenue = defaultdict(float)
    for p in pq.read_table(f"{folder}/purchases.parquet").to_pylist():
        revenue[p["user_pseudo_id"]] += p["amount"] or 0
    arms = defaultdict(list)
    for r in experiment.build_visitor_results(spark, folder).collect():
        if r.user_pseudo_id is not None:
            arms[r.test_version].append(revenue.get(r.user_pseudo_id, 0))
    got = {r.test_version: r for r in sessions.revenue_per_visitor_test(spark, folder).collect()}
    assert got.keys() == arms.keys()
    mean = {k: sum(v) / len(v) for k, v in arms.items()}
    for variant, own in arms.items():
        r = got[variant]
        assert (r.total_visitors, r.total_revenue, r.revenue_per_visitor) == (len(own), pytest.approx(sum(own)), pytest.approx(mean[variant]))
        if variant == "Version A":
            assert r[4:] == (None,) * 5
            continue
        error = math.sqrt(sum(statistics.variance(arms[x]) / len(arms[x]) for x in (variant, "Version A")))
        difference = mean[variant] - mean["Version A"]
        wanted = (difference, difference - 1.959964 * error, difference + 1.959964 * error, math.erfc(abs(difference) / error / math.sqrt(2)))
        assert r[4:8] == pytest.approx(wanted) and r.is_significant == (wanted[3] < 0.05)


def test_revenue_of_small_arms(spark):
    results = spark.createDataFrame([("a", "Version A"), ("b", "Version A"), ("a", "B"), ("b", "B"), ("c", "C"), (None, "B")], "user_pseudo_id string, test_version string")
    bought = spark.createDataFrame([("a", 5.0), ("a", -5.0), ("b", None), ("x", 7.0)], "user_pseudo_id string, amount double")
    got = {r.test_version: r for r in revenue_per_visitor_test(results, bought, "Version A").collect()}
    # Nothing varies in A and B, and C has one visitor.
    assert got["B"].total_visitors == 2 and all(r.total_revenue == 0 and r[4:] == (None,) * 5 for r in got.values())


def test_funnel(spark, folder):
    times = defaultdict(set)
    for row in events_once(folder):
        variant = parameter(row, "test_version")
        if variant is not None and row["user_pseudo_id"] is not None:
            times[row["user_pseudo_id"], variant, row["event_name"]].add(row["event_timestamp"])
            times[row["user_pseudo_id"], None, row["event_name"]].add(row["event_timestamp"])
    counts = defaultdict(lambda: [0, 0, 0])
    for visitor, variant, name in list(times):
        if name == "page_view" and variant is not None:
            at = min(times[visitor, variant, name])
            for step, later in enumerate([{at}, times.get((visitor, variant, "scroll"), ()), times.get((visitor, None, "purchase_click"), ())]):
                later = [x for x in later if x >= at]
                if not later:
                    break
                at = min(later)
                counts[variant][step] += 1
    got = {(r.test_version, r.step): r for r in experiment.conversion_funnel(spark, folder).collect()}
    assert len(got) == 3 * len(counts)
    for variant, own in counts.items():
        for step in (1, 2, 3):
            r = got[variant, step]
            previous = own[step - 2] if step > 1 else 0
            assert (r.visitors, r.share_of_first) == (own[step - 1], own[step - 1] / own[0])
            assert r.share_of_previous == (own[step - 1] / previous if previous else None)


def test_funnel_shows_steps_that_nobody_reached(spark):
    rows = frame(spark, [event("u", "page_view", "A", 10), event("u", "scroll", "A", 5), event("u", "purchase_click", "A", 20)])
    got = conversion_funnel(rows.withColumn("test_version", rows.event_params[0].value.string_value)).orderBy("step").collect()
    assert [(r.event_name, r.visitors, r.share_of_previous) for r in got] == [("page_view", 1, None), ("scroll", 0, 0.0), ("purchase_click", 0, None)]
