"""Quality grades by ordinal regression on hashed words.

A cumulative-link model gives each text one number, the sum of the weights of its
distinct words, and cuts the number line at ordered thresholds: the chance of at
least grade k is the logistic function of the text's number minus threshold k.
All grades share the word weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.words import Words, text_chunks

RATED_ROWS = 12_000
LEAST_DOCUMENTS = 5
PENALTY = 6e-4
#: Keeps most clean texts and rejects most others; lower values let many toxic texts through.
LEAST_CHANCE = 0.8


@dataclass
class GradeModel:
    """Weights of known word hashes (sorted), and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text has grade 1 or more, 2 or more, and so on."""
        text, word = distinct_words(texts, self.words)
        total = np.bincount(text, self.weights[word], len(texts))
        return logistic(total[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def distinct_words(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and known word, each pair once."""
    words = Words(texts, fold_case=False)
    place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    hit = known[place] == words.hashes
    pairs = np.unique(words.text_of_word()[hit] * len(known) + place[hit])
    return pairs // len(known), pairs % len(known)


def fit(texts: list[bytes], grades: np.ndarray) -> GradeModel:
    """Fit weights and thresholds by gradient steps on the likelihood.

    The first pass shrinks all weights towards zero and so drops words that do not
    tell grades apart; the second fits the words left without shrinking.
    """
    words = Words(texts)
    known, place = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(place * len(texts) + words.text_of_word())
    counts = np.bincount(pairs // len(texts), minlength=len(known))
    known = np.append(known[counts >= LEAST_DOCUMENTS], np.uint64(0xFFFFFFFFFFFFFFFF))
    del words, place, pairs
    above = np.array([(grades > k).mean() for k in range(int(grades.max()))]).clip(1e-3, 1 - 1e-3)
    model = GradeModel(known, np.zeros(len(known)), np.sort(-np.log(above / (1 - above))))
    for penalty in (PENALTY, 0.0):
        used = model.weights != 0
        used[-1] = True
        if not penalty:
            model = GradeModel(model.words[used], model.weights[used], model.thresholds)
        _descend(model, *distinct_words(texts, model.words), grades, penalty)
    return model


def _descend(
    model: GradeModel, text: np.ndarray, word: np.ndarray, grades: np.ndarray,
    penalty: float, steps: int = 300, rate: float = 0.05,
) -> None:
    weights, thresholds = model.weights, model.thresholds
    levels = len(thresholds)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, thresholds)]
    for step in range(1, steps + 1):
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        total = np.bincount(text, weights[word], len(grades))
        upper = logistic(edges[grades + 1] - total)
        lower = logistic(edges[grades] - total)
        chance = np.maximum(upper - lower, 1e-9)
        slope = 1 - upper - lower
        of_weights = np.bincount(word, slope[text], len(weights))
        of_edges = np.bincount(grades, lower * (1 - lower) / chance, levels + 1)[1:]
        of_edges -= np.bincount(grades, upper * (1 - upper) / chance, levels + 1)[:-1]
        for value, gradient, (mean, square) in zip(
            (weights, thresholds), (of_weights, of_edges), moments, strict=True
        ):
            gradient = gradient / len(grades)
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            pace = rate / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
            value -= pace * mean / (1 - 0.9**step)
            if penalty and value is weights:
                value[:] = np.sign(value) * np.maximum(np.abs(value) - pace * penalty, 0)
        thresholds.sort()


def train(documents: DataFrame, ratings: DataFrame, rated_rows: int = RATED_ROWS) -> GradeModel | None:
    """A model of the grades in ``ratings`` (doc_id, grade from 0).

    At most ``rated_rows`` rated documents are read, those with the smallest hashes.
    None if no rated document has a text.
    """
    chosen = (
        ratings.where("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rated_rows)
    )
    rows = (
        documents.select("doc_id", "text").where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
        .select(F.col("text").cast("binary"), "grade").toArrow()
    )
    if not rows.num_rows:
        return None
    return fit(rows["text"].to_pylist(), rows["grade"].to_numpy())


def grade(spark: SparkSession, documents: DataFrame, model: GradeModel | None) -> DataFrame:
    """doc_id, expected_grade, the chances of each grade or better, and ``selected``.

    ``selected`` marks texts whose chance of the best grade is at least 0.8.
    A NULL text counts as empty. Without a model every text has grade 0, no
    chances, and is not selected. Repeated rows are each graded.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch, texts in text_chunks(batches):
            chances = own.at_least(texts) if own else np.zeros((len(texts), 0))
            best = chances[:, -1] if chances.shape[1] else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(chances.sum(axis=1)),
                    pa.array(chances.tolist(), pa.list_(pa.float64())),
                    pa.array(best >= LEAST_CHANCE),
                ],
                ["doc_id", "expected_grade", "at_least", "selected"],
            )

    schema = "doc_id long, expected_grade double, at_least array<double>, selected boolean"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's grade: 0 poor, 1 well written but toxic, 2 well written and clean."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    ratings = labels.selectExpr("doc_id", "CASE WHEN quality = 0 THEN 0 WHEN toxic = 1 THEN 1 WHEN quality = 1 THEN 2 END AS grade")
    return grade(spark, documents, train(documents, ratings))
