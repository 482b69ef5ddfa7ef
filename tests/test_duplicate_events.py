"""Repeated deliveries of raw events."""

from pyspark.sql import functions as F

from armature.operators import quality


def test_repeated_events_are_dropped_where_their_day_is_stored(spark):
    days = F.when(F.col("id") % 4 > 0, F.concat(F.lit("2024010"), F.col("id") % 4))
    events = spark.range(4000).select(
        days.alias("event_date"), F.array(F.struct(F.col("id").alias("key"), F.lit(None).cast("string").alias("value"))).alias("event_params")
    )
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = quality.deduplicate_events(events.union(events).union(events.limit(10)))
        placed = left.withColumn("place", F.spark_partition_id())
        places = placed.groupBy("event_date").agg(F.count("*").alias("n"), F.countDistinct("place").alias("parts")).collect()
        assert left.columns == events.columns
        assert left.exceptAll(events).count() == events.exceptAll(left).count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [x.n for x in places] == [1000] * 4
    assert max(x.parts for x in places) <= quality.DAY_PARTS
