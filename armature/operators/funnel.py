"""How far visitors go from viewing a variant to the purchase click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.schemas import CONVERSION, EXPOSURE, UNIT, VARIANT

#: The steps in order, and whether a step's event must carry the variant viewed.
STEPS = [(EXPOSURE, True), ("scroll", True), (CONVERSION, False)]
PARTS = 16


def _next_event(reached: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Visitors and variants with the earliest of ``events`` at or after ``at``, if there is one.

    ``reached`` has one row per visitor and variant, which is repeated for each of a fixed
    number of parts; a visitor's events are dealt over these, so that no task meets all
    events of a very busy one.
    """
    later = events.select(*keys, F.col("event_timestamp").alias("later")).distinct()
    later = later.withColumn("part", F.pmod(F.xxhash64("later"), F.lit(PARTS)))
    start = reached.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumn("part", F.col("part").cast("long"))
    return (
        start.join(later, [*keys, "part"])
        .where("later >= at")
        .groupBy(UNIT, VARIANT, "part").agg(F.min("later").alias("at"))
        .groupBy(UNIT, VARIANT).agg(F.min("at").alias("at"))
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per variant and step: visitors who reached it after the steps before, and their shares.

    ``events`` must carry the variant; those without one, and NULL visitors, are left out.
    A step counts from the earliest event at or after the step before it. A step that
    nobody reached still has its row.
    """
    events = events.where(F.col(VARIANT).isNotNull() & F.col(UNIT).isNotNull()).select(UNIT, VARIANT, "event_name", "event_timestamp")
    reached, counts = None, None
    for number, (name, same_variant) in enumerate(STEPS, 1):
        own = events.where(F.col("event_name") == name)
        if reached is None:
            reached = own.groupBy(UNIT, VARIANT).agg(F.min("event_timestamp").alias("at"))
        else:
            reached = _next_event(reached, own, [UNIT, VARIANT] if same_variant else [UNIT])
        of_step = reached.groupBy(VARIANT).agg(F.count("*").alias("n")).withColumn("step", F.lit(number))
        counts = of_step if counts is None else counts.unionByName(of_step)
    visitors = [F.coalesce(F.max(F.when(F.col("step") == i, F.col("n"))), F.lit(0)) for i in range(1, len(STEPS) + 1)]
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_name")) for i, (name, _) in enumerate(STEPS, 1)])
    in_order = Window.partitionBy(VARIANT).orderBy("step")
    return (
        counts.groupBy(VARIANT).agg(F.array(*visitors).alias("all"))
        .select(VARIANT, F.inline(steps), "all")
        .withColumn("visitors", F.get("all", F.col("step") - 1))
        .select(
            VARIANT, "step", "event_name", "visitors",
            F.try_divide("visitors", F.lag("visitors").over(in_order)).alias("share_of_previous"),
            F.try_divide("visitors", F.get("all", F.lit(0))).alias("share_of_first"),
        )
    )
