"""Sessions of raw events, and the session behind each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.params import event_param, session_id, url_parameter, variant
from armature.schemas import CONVERSION, EXPOSURE, UNIT, VARIANT

SESSION = "ga_session_id"
BUCKET_SECONDS = 86400


def _earliest(value: str, where: Column | None = None) -> Column:
    """The value at the earliest time it is not NULL; of several then, the first in code point order."""
    known = F.col(value).isNotNull() if where is None else F.col(value).isNotNull() & where
    return F.min(F.when(known, F.struct("at", value)))[value]


def build_sessions(events: DataFrame) -> DataFrame:
    """One row per visitor and session id: times, counts, variant, landing page, traffic source and device.

    Events that are equal in all columns count once; those without a visitor or session
    id are left out. Repeats collapse first, keyed by a digest of the whole row, so a
    session with very many events is spread over tasks and its pages' long addresses do
    not become keys.
    """
    row = F.md5(F.to_json(F.struct("event_date", "event_params", "device", "geo")).cast("binary"))
    slim = events.select(
        UNIT, session_id(events).alias(SESSION), F.col("event_timestamp").alias("at"), "event_name", row.alias("row"),
        variant(events).alias(VARIANT), event_param(events, "page_location").alias("landing_page"),
        F.col("device.category").alias("device_category"),
    ).where(F.col(UNIT).isNotNull() & F.col(SESSION).isNotNull())
    carried = [VARIANT, "landing_page", "device_category"]
    once = slim.groupBy(UNIT, SESSION, "at", "event_name", "row").agg(*[F.first(x).alias(x) for x in carried])
    is_view = F.col("event_name") == EXPOSURE
    return once.groupBy(UNIT, SESSION).agg(
        F.min("at").alias("session_start"),
        F.max("at").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(is_view).alias("page_views"),
        F.count_if(F.col("event_name") == CONVERSION).alias("purchase_clicks"),
        _earliest(VARIANT, is_view).alias(VARIANT),
        _earliest("landing_page").alias("landing_page"),
        _earliest("device_category").alias("device_category"),
    ).withColumn("traffic_source", url_parameter(F.col("landing_page"), "utm_source"))


def last_before(rows: DataFrame, at: str, history: DataFrame, since: str, order: str, keep: list[str], key: str = UNIT) -> DataFrame:
    """Each row with the columns ``keep`` of the latest ``history`` row of its key at or before its time.

    Of several history rows at that time, the one with the largest ``order`` counts.
    Rows without a match, or with a NULL key, get NULL. A key's rows are dealt out by
    day: the day's own history is searched first, then the last one of earlier days, of
    which only one row a day is kept. So no task meets the whole history of a busy key.
    """
    day = lambda time: F.floor(F.unix_seconds(time) / BUCKET_SECONDS).alias("day")
    found = F.struct(F.col(since).alias("since"), F.col(order).alias("order"), *[F.col(x).alias(f"kept_{x}") for x in keep])
    wanted = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), day(F.col(at)), F.col(at).alias("time"), F.struct(*rows.columns).alias("row")
    )
    keys = wanted.select("key").distinct()
    known = history.select(F.col(key).alias("key"), day(F.col(since)), F.col(since).alias("time"), found.alias("found")).join(
        keys, "key", "left_semi"
    )

    # At one time history comes first (row is NULL), in its own order.
    in_order = [F.col("time"), F.col("row").isNotNull(), F.col("found.order")]
    so_far = Window.partitionBy("key", "day").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    same_day = (
        wanted.unionByName(known, allowMissingColumns=True)
        .withColumn("same_day", F.last("found", ignorenulls=True).over(so_far))
        .where("row IS NOT NULL")
        .select("key", "day", "row", "same_day")
    )
    # One row per key and day, so a key's rows here are no more than the days there are.
    days = known.groupBy("key", "day").agg(F.max("found").alias("found"))
    asked = same_day.where("same_day IS NULL").select("key", "day").distinct()
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.join(asked.withColumn("asked", F.lit(True)), ["key", "day"], "full_outer")
        .withColumn("earlier", F.last("found", ignorenulls=True).over(earlier))
        .where("asked")
        .select("key", "day", "earlier")
    )
    match = F.coalesce("same_day", "earlier")
    matched = same_day.join(carried, ["key", "day"], "left").select("row.*", *[match[f"kept_{x}"].alias(x) for x in keep])
    types = {x: history.schema[x].dataType for x in keep}
    unmatched = rows.where(F.col(key).isNull()).select("*", *[F.lit(None).cast(types[x]).alias(x) for x in keep])
    return matched.unionByName(unmatched)


def attribute_revenue(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every purchase with the session that its buyer last began before it, or NULL where there is none."""
    booked = purchases.select("purchase_id", UNIT, "purchased_at", "amount")
    return last_before(booked, "purchased_at", sessions, "session_start", SESSION, [SESSION, "traffic_source", VARIANT])
