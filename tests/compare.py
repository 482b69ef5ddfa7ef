"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

INPUT_TABLES = [
    "web_events",
    "connector_events",
    "staged_exports",
    "feedback_lines",
    "feedback_documents",
    "tag_exports",
    "arms",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    actual = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = normalised(actual), normalised(expected)
        missing, extra = e - a, a - e
        assert not missing and not extra, (
            f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
        )
