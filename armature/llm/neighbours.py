"""Nearest neighbours by collision counting over query-centred windows.

Vectors are scaled to length one and projected on random lines. Each line keeps
its projections in one sorted array. A query opens a window around its own
projection on every line; virtual rehashing widens all windows by the same factor
until enough is found. A vector that lies in the windows of enough lines is
verified with its exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = 24
COLLISIONS = 17
FIRST_WINDOW = 0.06
WIDENING = 1.5
SHARD_ROWS = 8_192
QUERY_BLOCK = 4_096
NEIGHBOURS = 5
RESULT = "query_id long, vec_id long, score double"


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of the query with each row, in double precision and equal for equal rows."""
    dots = (vectors * query).sum(axis=1)
    return dots / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


class SortedLines:
    """Sorted projections of a block of distinct vectors on random lines."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = self._project(vectors)
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.directions

    def search(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that collided often enough, with their cosines, once the search may stop.

        It stops when ``wanted`` verified rows are nearer than the previous windows
        reached, or when every row is verified. A row at the very edge of a window's
        reach collides on enough lines only half the time; one step later hardly any
        such row is missed.
        """
        count, lines = len(self.vectors), len(self.sorted)
        centre = self._project(query[None])[0]
        low = np.array([np.searchsorted(x, c) for x, c in zip(self.sorted, centre, strict=True)])
        high, hits = low.copy(), np.zeros(count, np.int16)
        verified = np.zeros(count, bool)
        rows, scores, reach = np.zeros(0, int), np.zeros(0), FIRST_WINDOW
        while True:
            for i in range(lines):
                a, b = np.searchsorted(self.sorted[i], (centre[i] - reach, centre[i] + reach))
                a, b = min(a, low[i]), max(b, high[i])
                hits[self.order[i, a : low[i]]] += 1
                hits[self.order[i, high[i] : b]] += 1
                low[i], high[i] = a, b
            new = np.flatnonzero((hits >= min(COLLISIONS, lines)) & ~verified)
            verified[new] = True
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, cosines(query, self.vectors[new])])
            # Unit vectors at distance r have the cosine 1 - r * r / 2.
            if (scores >= 1 - (reach / WIDENING) ** 2 / 2).sum() >= wanted or len(rows) == count:
                return rows, scores
            reach *= WIDENING


def search_shard(
    queries: pd.DataFrame, candidates: pd.DataFrame, neighbours: int = NEIGHBOURS
) -> pd.DataFrame:
    """The best candidates of one shard for each query; equal vectors are searched as one."""
    found: list[tuple[int, int, float]] = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("vec_id")
        distinct, group = np.unique(np.stack(candidates["vector"]), axis=0, return_inverse=True)
        ids = candidates["vec_id"].to_numpy()[np.argsort(group, kind="stable")]
        ends = np.cumsum(np.bincount(group))
        index = SortedLines(distinct)
        for query_id, vector in zip(queries["vec_id"], queries["vector"], strict=True):
            rows, scores = index.search(vector, neighbours + 1)
            best = []
            cutoff = np.sort(scores)[-min(neighbours + 1, len(scores))]
            for row, score in zip(rows, scores, strict=True):
                if score >= cutoff:
                    # The smallest ids of equal vectors are enough: ties go to them.
                    own = ids[ends[row - 1] if row else 0 : ends[row]][: neighbours + 1]
                    best += [(-score, int(x)) for x in own if x != query_id]
            found += [(query_id, x, -score) for score, x in sorted(best)[:neighbours]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector and size of the rows that have a direction."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & finite & nonzero).select(
        "vec_id", vector.alias("vector"), F.size("embedding").alias("size")
    )


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each query the candidates with the largest cosine: query_id, rank, vec_id, score.

    Both frames hold vec_id and embedding. A query meets every row of ``vectors``
    of its own size but itself; ties go to the smaller vec_id. Vectors that are
    NULL, zero or hold a NULL or non-finite component take no part. Candidates are
    indexed in shards and queries go to each shard in blocks, both of bounded size.
    """
    candidates, asked = usable(vectors), usable(queries)
    shards = max(1, round(candidates.count() / SHARD_ROWS))
    blocks = max(1, round(asked.count() / QUERY_BLOCK))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "shard", "block"]
    placed = candidates.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    sent = asked.withColumn("block", part(blocks)).withColumn("shard", every(shards))

    def search(own_queries: pd.DataFrame, own_candidates: pd.DataFrame) -> pd.DataFrame:
        return search_shard(own_queries, own_candidates, neighbours)

    found = sent.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector id, among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
