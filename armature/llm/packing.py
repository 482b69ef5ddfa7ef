"""Packing documents into training sequences by cutting-stock column generation.

Documents are cut into full sequences and one remainder. Remainders are counted
by length class; a linear program finds how often to use which combination of
classes (a pattern) so that the fewest sequences hold all remainders, where a
knapsack dynamic program proposes the next pattern from the program's prices.
Shards of bounded size round the pattern counts to their own pieces, ranked by
length, and close the gaps with the largest piece that still fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.bpe import subwords, vocabulary_path
from armature.llm.words import Words, text_chunks
from armature.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
CLASS_TOKENS = 16
SHARD_PIECES = 20_000
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(documents: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each closed by an end token."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This vocabulary drops white space, so each word has its ids wherever it stands.
        vocabulary = subwords(path, END_OF_DOCUMENT, plain=False)
        for batch, texts in text_chunks(batches, limit=1 << 20):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), vocabulary.of(Words(texts)), strict=True):
                ids = found.tobytes()
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECE_COLUMNS.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_COLUMNS)


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1 to n with total size at most n (class i: size i)."""
    n = len(prices)
    value, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for size in range(1, n + 1):
        options = value[size - 1 :: -1] + prices[:size]
        last[size] = options.argmax() + 1
        value[size] = options[last[size] - 1]
        if value[size] <= value[size - 1]:
            value[size], last[size] = value[size - 1], 0
    pattern, left = np.zeros(n), n
    while left:
        if last[left]:
            pattern[last[left] - 1] += 1
        left -= max(int(last[left]), 1)
    return float(value[n]), pattern


def solve_patterns(demand: np.ndarray, rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, so that every class's demand is met.

    Primal simplex with generated columns; it starts from patterns of one class
    each. ``rounds`` only bounds how long the plan is improved: it is feasible
    after every round.
    """
    n = len(demand)
    sizes = np.arange(1, n + 1)
    basis = np.diag((n // sizes).astype(float))
    # Tiny unequal demands keep the simplex from cycling among equal plans.
    target = demand + 1e-6 * sizes
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(n))
        value, column = best_pattern(np.maximum(prices, 0))
        if value <= 1 + 1e-7:
            break
        use, change = np.linalg.solve(basis, np.stack([target, column], axis=1)).T
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = column
    return basis.T, np.maximum(np.linalg.solve(basis, target), 0)


def pack_shard(pieces: pd.DataFrame, patterns: np.ndarray, uses: np.ndarray, capacity: int) -> pd.DataFrame:
    """The pieces with sequence numbers from 0 and offsets without gaps."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    first = np.searchsorted(lengths, np.arange(capacity + 2))
    left = np.diff(first)
    unit = capacity // len(uses)
    sequences: list[list[int]] = []

    def take(most: int, least: int = 1) -> int | None:
        """The longest unused piece of ``least`` to ``most`` tokens."""
        found = np.flatnonzero(left[least : most + 1])
        if not len(found):
            return None
        length = least + int(found[-1])
        left[length] -= 1
        return int(first[length] + left[length])

    def fill(sequence: list[int]) -> None:
        gap = capacity - int(lengths[sequence].sum())
        while gap and (piece := take(gap)) is not None:
            sequence.append(piece)
            gap -= int(lengths[piece])
        sequences.append(sequence)

    opened = []
    for pattern, use in sorted(zip(patterns, uses, strict=True), key=lambda x: -x[1]):
        classes = np.repeat(np.arange(1, len(uses) + 1), pattern.astype(int))[::-1]
        for _ in range(int(use)):
            sequence = [take(int(c) * unit, (int(c) - 1) * unit + 1) for c in classes]
            if found := [x for x in sequence if x is not None]:
                opened.append(found)
    for sequence in opened:
        fill(sequence)
    while (piece := take(capacity)) is not None:
        fill([piece])

    order = np.concatenate(sequences).astype(int)
    counts = np.array([len(x) for x in sequences])
    packed = pieces.iloc[order].copy()
    before = np.cumsum(packed["length"]) - packed["length"]
    starts = np.cumsum(counts) - counts
    packed["sequence_id"] = np.repeat(np.arange(len(sequences)), counts)
    packed["offset"] = before.to_numpy() - np.repeat(before.to_numpy()[starts], counts)
    return packed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    One linear program over the lengths of all pieces serves every shard. Pieces
    go to shards of about ``shard_pieces`` by a hash of document and start.
    """
    pieces = pieces.withColumn("class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
    found = {row["class"]: row["count"] for row in pieces.groupBy("class").count().collect()}
    total = sum(found.values())
    shards = max(1, round(total / shard_pieces))
    demand = np.array([found.get(i, 0) for i in range(1, capacity // CLASS_TOKENS + 1)], float)
    patterns, uses = solve_patterns(demand / shards)

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_shard(group, patterns, uses, capacity)
        packed["sequence_id"] += packed["shard"].astype("int64") * (1 << 32)
        return packed.drop(columns=["shard", "class"])

    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).cast("int")
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(
        pack_group, f"{PIECE_COLUMNS}, sequence_id long, offset long"
    )


def pack_documents(documents: DataFrame, path: str) -> DataFrame:
    """One row for each piece of each document: where it came from and where it lies.

    ``documents`` holds doc_id and text; NULL counts as an empty text, which is one
    end token. Repeated rows are packed as documents of their own; other columns
    are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    return pack(cut_documents(documents, path).checkpoint())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_path("word_bpe_49k.json"))
