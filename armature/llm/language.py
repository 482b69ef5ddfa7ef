"""Language identification by prediction by partial matching (PPM).

Per language, a variable-order byte context tree predicts the next byte from up
to ``order`` bytes before it. A byte that a context has not seen escapes to the
next shorter context with probability d / (n + d), where the context was seen n
times before d different bytes. The statistics are frozen after training, so
the trees of all languages become one table of exact code lengths, and a text
is given the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.llm.words import text_chunks

UNDETERMINED = "und"
ORDER = 4
ROWS_PER_LANGUAGE = 200
LEAST_CONTEXT_COUNT = 24
MOST_CONTEXTS = 20_000
LANE_BYTES = 256


@dataclass
class ContextTrees:
    """Code lengths of every language, indexed by context node and next byte.

    ``symbol`` numbers the bytes seen in training (0: any other byte).
    ``following`` leads from a context and the byte after it to the longest known
    context that ends there. ``bits`` holds, per language, the code length of each
    byte in each context.
    """

    languages: list[str]
    order: int
    symbol: np.ndarray
    following: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree takes for each whole text.

        A context depends on the last ``order`` bytes only, so the joined texts are
        cut into lanes that advance together, each warmed up on the bytes before it.
        """
        order, width = self.order, self.following.shape[1]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        size = int(lengths.sum()) + order * len(texts)
        lanes = -(-size // LANE_BYTES)
        data = np.zeros(order + lanes * LANE_BYTES, np.uint8)
        data[order : order + size] = np.frombuffer(b"".join(bytes(order) + x for x in texts), np.uint8)
        symbols = self.symbol[data]
        steps = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(symbols, LANE_BYTES + order)[::LANE_BYTES].T
        )
        following = self.following.ravel()
        places = np.empty((LANE_BYTES, lanes), np.int32)
        node = np.zeros(lanes, np.int32)
        for step, symbol in enumerate(steps):
            place = node * width + symbol
            if step >= order:
                places[step - order] = place
            node = following[place]
        places = np.ascontiguousarray(places.T).ravel()
        ends = np.cumsum(lengths + order)
        bounds = np.stack([ends - lengths, ends], axis=1).ravel()
        totals = np.zeros((len(texts), len(self.languages)))
        for k, bits in enumerate(self.bits):
            spent = np.append(bits[places], np.float32(0))
            totals[:, k] = np.add.reduceat(spent, bounds, dtype=np.float64)[::2]
        return np.where(lengths[:, None] > 0, totals, 0)


def _count_contexts(order: int):
    """Per language, counts of each byte after each context of up to ``order`` bytes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in np.unique(languages):
                own = [x for x, y in zip(texts, languages, strict=True) if y == language]
                data = np.frombuffer(b"".join(bytes(order) + x for x in own), np.uint8).astype(np.int64)
                ends = np.cumsum([len(x) + order for x in own])
                real = np.ones(len(data), bool)
                for k in range(order):
                    real[ends - [len(x) for x in own] - 1 - k] = False
                places = np.flatnonzero(real)
                context = np.zeros(len(places), np.int64)
                for length in range(order + 1):
                    if length:
                        context |= data[places - length] << (8 * (length - 1))
                    keys, n = np.unique((context << 8) | data[places], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "lang": pa.array([language] * len(keys), pa.string()),
                            "length": pa.array(np.full(len(keys), length, np.int32)),
                            "context": pa.array(keys >> 8),
                            "byte": pa.array((keys & 255).astype(np.int32)),
                            "n": pa.array(n.astype(np.int64)),
                        }
                    )

    return count


def train(
    labelled: DataFrame,
    order: int = ORDER,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    least_count: int = LEAST_CONTEXT_COUNT,
    most_contexts: int = MOST_CONTEXTS,
) -> ContextTrees | None:
    """Context trees of every language in ``labelled`` (doc_id, text, lang).

    The sample is bounded by ``rows_per_language`` whole texts, those with the
    smallest hashes of doc_id; the trees hold the ``most_contexts`` most frequent
    contexts seen at least ``least_count`` times. Rows with NULL text or lang are
    left out. None if no row is left.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        rows.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= rows_per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    sample = rows.join(chosen, ["doc_id", "lang"], "left_semi").select(F.lower("text").alias("text"), "lang")
    counts = (
        sample.mapInArrow(_count_contexts(order), "lang string, length int, context long, byte int, n long")
        .groupBy("lang", "length", "context", "byte")
        .agg(F.sum("n").alias("n"))
    )
    frequent = (
        counts.groupBy("length", "context")
        .agg(F.sum("n").alias("total"))
        .where((F.col("total") >= least_count) | (F.col("length") == 0))
        .orderBy(F.desc("total"), "length", "context")
        .limit(most_contexts)
    )
    kept = counts.join(frequent, ["length", "context"]).toPandas()
    return _build(kept, order) if len(kept) else None


def _build(counts: pd.DataFrame, order: int) -> ContextTrees:
    languages = sorted(counts["lang"].unique())
    seen = np.unique(counts["byte"])
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    if not symbol[0]:
        symbol[0] = len(seen) + 1
    width = int(symbol.max()) + 1

    nodes = counts[["length", "context"]].drop_duplicates().sort_values(["length", "context"])
    number = {key: i for i, key in enumerate(nodes.itertuples(index=False, name=None))}
    shorter = np.zeros(len(nodes), np.int32)
    longer: dict[int, list[tuple[int, int]]] = {}
    for (length, context), i in number.items():
        if length:
            shorter[i] = number[length - 1, context & ((1 << 8 * (length - 1)) - 1)]
            longer.setdefault(number[length - 1, context >> 8], []).append((symbol[context & 255], i))

    n = np.zeros((len(nodes), width, len(languages)))
    rows = [number[key] for key in zip(counts["length"], counts["context"], strict=True)]
    n[rows, symbol[counts["byte"]], np.searchsorted(languages, counts["lang"])] = counts["n"]
    total, different = n.sum(axis=1), (n > 0).sum(axis=1)
    whole = np.maximum(total + different, 1)
    escape = np.where(total > 0, different / whole, 1.0)
    chance = np.full(n.shape, 1 / 256)
    following = np.zeros((len(nodes), width), np.int32)
    for i in range(len(nodes)):
        chance[i] = np.where(n[i] > 0, n[i] / whole[i], escape[i] * chance[shorter[i]])
        following[i] = following[shorter[i]]
        for byte, longest in longer.get(i, []):
            following[i, byte] = longest
    bits = -np.log2(chance).astype(np.float32).transpose(2, 0, 1)
    return ContextTrees(languages, order, symbol, following, np.ascontiguousarray(bits).reshape(len(languages), -1))


def predict(spark: SparkSession, documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``documents`` (doc_id, text).

    ``score`` is the probability of the predicted language among the learned
    ones, given the text's code lengths and equal prior odds; equal lengths go to
    the first language by name. A text that is NULL or has no letter gets
    ``und`` and 0, as does every text when nothing was learned. Other columns
    play no part; repeated rows are each predicted.
    """
    rows = documents.select(
        "doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("text")
    )
    shared = spark.sparkContext.broadcast(trees)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in text_chunks(batches, limit=1 << 20):
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            spoken = [i for i, x in enumerate(texts) if x] if model else []
            if spoken:
                bits = model.code_lengths([texts[i] for i in spoken])
                best = bits.argmin(axis=1)
                shortest = bits.min(axis=1, keepdims=True)
                scores[spoken] = 1 / np.exp2(np.maximum(shortest - bits, -1000)).sum(axis=1)
                for i, k in zip(spoken, best, strict=True):
                    names[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double")


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter.

    A document is held out when crc32 of its id as text leaves 2 modulo 4.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = train(documents.where(~held_out))
    return predict(spark, documents, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
