"""Flattening raw events into experiment events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.params import PARAMS, SESSION_KEY, event_param
from armature.schemas import UNIT, VARIANT


def lookup_params(
    events: DataFrame,
    variant_key: str = VARIANT,
    session_key: str = SESSION_KEY,
    params: str = PARAMS,
) -> DataFrame:
    """One row per event with the variant and session id lifted out of its parameters.

    Works for list- and map-shaped parameters. Duplicates are kept.
    """
    return events.select(
        F.col(UNIT),
        F.col("event_name"),
        F.col("event_timestamp"),
        event_param(events, variant_key, "string_value", params).alias(VARIANT),
        event_param(events, session_key, "int_value", params).alias(session_key),
    )


def extract_experiment_events(
    events: DataFrame,
    unit: str = UNIT,
    variant_key: str = VARIANT,
    params: str = PARAMS,
) -> DataFrame:
    """Base events: ``(user_pseudo_id, event_name, test_version)`` for events with a variant.

    A multiset: exact duplicates and NULL ids are kept, events without a
    variant (including NULL or empty parameter lists) are dropped. Only the
    three columns leave the scan, and the variant filter runs before any
    shuffle.
    """
    return (
        events.select(
            F.col(unit).alias(UNIT),
            F.col("event_name"),
            event_param(events, variant_key, "string_value", params).alias(VARIANT),
        )
        .where(F.col(VARIANT).isNotNull())
    )
