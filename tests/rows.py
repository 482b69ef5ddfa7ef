"""Builders of small raw-event rows for tests."""

from __future__ import annotations

import datetime as dt

from armature.schemas import RAW_EVENTS

T0 = dt.datetime(2026, 9, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def params(variant=None, session=None, extra=None):
    out = []
    if variant is not None:
        out.append({"key": "test_version", "value": {"string_value": variant, "int_value": None}})
    if session is not None:
        out.append({"key": "ga_session_id", "value": {"string_value": None, "int_value": session}})
    return out + list(extra or [])


def event(user, name, variant=None, seconds=0, shard="20260901", session=None, raw_params=None,
          device="desktop", country="US"):
    return (
        shard,
        T0 + dt.timedelta(seconds=seconds),
        name,
        raw_params if raw_params is not None else params(variant, session),
        user,
        {"category": device, "operating_system": "os", "browser": "b"},
        {"country": country},
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)
