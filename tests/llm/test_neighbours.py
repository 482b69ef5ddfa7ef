"""Nearest neighbours against brute force, with vectors that take no part."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from armature.llm.neighbours import nearest, search_shard


def test_recall_and_ties(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 16))
    vectors[1000:1400] = vectors[0]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5]
        hits += len(set(best) & set(found[query]))
    assert found.keys() == set(range(0, 1500, 50)) and hits >= 0.9 * 5 * 30
    assert found[0] == [1000, 1001, 1002, 1003, 1004]


@pytest.mark.parametrize("distance", [0.3, 0.45, 0.66, 0.96, 1.2])
def test_recall_at_several_neighbour_distances(distance):
    random = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    queries = unit(random.normal(size=(60, 64)))
    aside = random.normal(size=(60, 12, 64))
    aside = unit(aside - (aside * queries[:, None]).sum(axis=2, keepdims=True) * queries[:, None])
    cosine = 1 - (distance * random.uniform(0.9, 1.05, (60, 12, 1))) ** 2 / 2
    near = cosine * queries[:, None] + np.sqrt(1 - cosine**2) * aside
    vectors = np.concatenate([queries, near.reshape(-1, 64), unit(random.normal(size=(2000, 64)))])
    table = pd.DataFrame({"vec_id": np.arange(len(vectors)), "vector": list(vectors)})
    found = search_shard(table[:60], table).groupby("query_id")["vec_id"].agg(set)
    scores = vectors[:60] @ vectors.T
    scores[np.arange(60), np.arange(60)] = -2
    best = np.argsort(-scores, axis=1)[:, :5]
    assert sum(len(found[i] & set(best[i])) for i in range(60)) >= 0.97 * 5 * 60
