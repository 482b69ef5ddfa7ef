"""Daily looks at a running test, with boundaries that keep its total error rate.

The error rate is spent as data comes in: hardly any at first, all of it at the last
look. Between looks the test statistic, times the root of the information so far, moves
like a random walk. Its distribution over the paths that have crossed no boundary yet is
carried from look to look, and each boundary is set where the paths crossing it use up
what the look may spend.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.stats import two_by_two_chi2
from armature.schemas import VARIANT

#: Two-sided error 0.05: the standard normal point that 0.0125 lies above.
SPENDING_POINT = 2.241403
HIGHEST = 8.0
CELL = 1e-3


def spent_error(information: float) -> float:
    """Share of errors allowed up to a look, by the information gathered (0 to 1)."""
    return 2 * math.erfc(SPENDING_POINT / math.sqrt(2 * information)) if information > 0 else 0.0


def step_masses(variance: float) -> np.ndarray:
    """Chances that a normal step ends in each cell around its start."""
    spread = math.sqrt(2 * variance)
    reach = int(9 * spread / CELL) + 2
    above = np.array([math.erfc((i - 0.5) * CELL / spread) / 2 for i in range(1, reach + 2)])
    right = above[:-1] - above[1:]
    return np.concatenate([right[::-1], [1 - 2 * above[0]], right])


def boundaries(information: Sequence[float]) -> list[float]:
    """The boundary of each look, given the rising information at all looks."""
    found, before, masses = [], 0.0, np.ones(1)
    for now in information:
        if now <= 0:
            found.append(HIGHEST)
            continue
        allowed = spent_error(now) - spent_error(before)
        if now > before:
            masses = np.convolve(masses, step_masses(now - before))
        # Chance to lie beyond each cell's inner edge on either side, from the middle out.
        middle = len(masses) // 2
        beyond = 2 * np.cumsum(masses[middle:][::-1])[::-1]
        edge = HIGHEST * math.sqrt(now)
        if 0 < allowed and beyond[-1] < allowed:
            cell = max(int(np.searchsorted(-beyond, -allowed, side="right")) - 1, 0)
            rest = beyond[cell + 1] if cell + 1 < len(beyond) else 0.0
            edge = min(edge, (cell - 0.5 + (beyond[cell] - allowed) / (beyond[cell] - rest)) * CELL)
        found.append(float(edge) / math.sqrt(now))
        # Paths beyond the edge have stopped; of the cell that holds it a part goes on.
        places = np.abs(np.arange(-middle, middle + 1))
        masses = masses * np.clip(edge / CELL - places + 0.5, 0, 1)
        kept = np.flatnonzero(masses)
        width = int(np.abs(kept - middle).max()) if len(kept) else 0
        masses = masses[middle - width : middle + width + 1]
        before = now
    return found


def sequential_significance(counts: DataFrame, control: str) -> DataFrame:
    """Per look and variant other than the control: statistic, boundary and verdict so far.

    ``counts`` holds total_visitors and total_conversions of each variant for every
    through_day. A variant is significant from the first look on at which its statistic
    reaches the boundary. Each variant's looks, one a day, are solved together.
    """
    own = {x: F.col(x) for x in ("total_visitors", "total_conversions")}
    same_day, in_order = Window.partitionBy("through_day"), Window.partitionBy(VARIANT).orderBy("through_day")
    of_control = lambda x: F.coalesce(F.max(F.when(F.col(VARIANT) == control, F.col(x))).over(same_day), F.lit(0))
    looks = (
        counts.withColumn("control_visitors", of_control("total_visitors"))
        .withColumn("control_conversions", of_control("total_conversions"))
        .where(F.col(VARIANT) != control)
        .withColumn("both", F.col("total_visitors") + F.col("control_visitors"))
        .select(
            "through_day", VARIANT, *own,
            F.coalesce(
                F.try_divide("both", F.max("both").over(Window.partitionBy(VARIANT))), F.lit(0.0)
            ).alias("information"),
            F.sqrt(
                two_by_two_chi2(own["total_conversions"], own["total_visitors"], F.col("control_conversions"), F.col("control_visitors"))
            ).alias("z"),
        )
    )

    def solve(variant: pd.DataFrame) -> pd.DataFrame:
        variant = variant.sort_values("through_day")
        return variant.assign(boundary=boundaries(variant["information"].tolist()))

    schema = looks.withColumn("boundary", F.lit(0.0)).schema
    solved = looks.groupBy(VARIANT).applyInPandas(solve, schema)
    crossed = F.coalesce(F.col("z") >= F.col("boundary"), F.lit(False))
    return solved.withColumn("is_significant", F.max(crossed).over(in_order))
