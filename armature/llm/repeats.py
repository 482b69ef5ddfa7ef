"""Removal of long word sequences that occur more than once in a corpus.

A window of consecutive words is repeated if the same words also start elsewhere,
in another document or in the same one. Every window names one short run of words
inside it, its anchor, by content alone, so equal windows have equal anchors.
About one word in fifteen is an anchor. Only windows whose anchor occurs at
several places are compared by their hashes; the words they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.llm.quality import words
from armature.llm.rows import broadcast_if_few, other_columns, with_document
from armature.llm.words import Words, mix, text_chunks, window_hashes, word_spans
from armature.session import ensure_checkpoint_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
BROADCAST_ENTRIES = 4_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def spread_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys with which to look for equal ones elsewhere, and which rows are known to be repeated.

    Of equal keys only the first is kept; the others, known to be repeated already,
    get keys of their own, so that a very common key does not meet in one task.
    """
    _, first, place, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = count[place] > 1
    others = known.copy()
    others[first] = False
    own = np.where(others, mix(keys + np.arange(len(keys), dtype=np.uint64) + np.uint64(1)), keys)
    return own, known


def _anchors(window: int):
    """Each anchor with the run of windows that name it."""
    anchor_words = min(ANCHOR_WORDS, window)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            words = Words(texts)
            counts = np.maximum(words.counts - window + 1, 0)
            starts = expand(words.bounds[:-1], counts)
            runs = window_hashes(words.hashes, anchor_words)
            # High bits order the runs by content; the place below them breaks ties to the left.
            keys = (runs >> np.uint64(32) << np.uint64(32)) | np.arange(len(runs), dtype=np.uint64)
            at = sliding_minimum(keys, window - anchor_words + 1)[starts] & np.uint64(0xFFFFFFFF) if len(starts) else starts
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.zeros(0, int)
            text = np.repeat(np.arange(len(texts)), counts)[first]
            anchors, known = spread_repeats(runs[at[first].astype(np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array(known),
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array((starts[first] - words.bounds[text]).astype(np.int32)),
                    pa.array(np.diff(first, append=len(at)).astype(np.int32)),
                ],
                ["anchor", "known", "doc_id", "start", "windows"],
            )

    return find


def _text_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches):
        words = Words(texts)
        place = (words.hashes * (2 * expand(np.zeros(len(texts), int), words.counts) + 1).astype(np.uint64)) ^ (words.hashes >> np.uint64(29))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(place, dtype=np.uint64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts), pa.array((sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64))],
            ["doc_id", "n_words", "text_hash"],
        )


def _window_rows(window: int):
    """The hash of every window listed with a text."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            words = Words(texts)
            hashes = window_hashes(words.hashes, window)
            starts, counts = batch.column("starts"), batch.column("windows")
            text = np.repeat(np.arange(len(texts)), np.diff(starts.offsets.to_numpy()))
            counts = counts.flatten().to_numpy()
            own = expand(starts.flatten().to_numpy().astype(np.int64), counts.astype(np.int64))
            text = np.repeat(text, counts)
            keys, known = spread_repeats(hashes[own + words.bounds[text]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(known),
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(own.astype(np.int32)),
                ],
                ["window", "known", "doc_id", "start"],
            )

    return hash_windows


def _with_lists(documents: DataFrame, lists: DataFrame, entries: str, how: str) -> DataFrame:
    """Join lists to their documents, without moving the texts while the lists are few."""
    size = lists.agg(F.sum(F.size(entries) + 4)).first()[0] or 0
    return documents.join(F.broadcast(lists) if size <= BROADCAST_ENTRIES else lists, "doc_id", how)


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, and the first words and lengths of the spans that repeated windows cover."""
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    texts = documents.mapInArrow(_text_hashes, "doc_id long, n_words long, text_hash long").where(F.col("n_words") >= window)
    by_text = Window.partitionBy("text_hash", "n_words").orderBy("doc_id")
    copies = texts.select(
        "doc_id", "n_words",
        F.lag("doc_id").over(by_text).isNotNull().alias("later"), F.lead("doc_id").over(by_text).isNotNull().alias("earlier"),
    ).where("later OR earlier").checkpoint()

    # One of several equal texts stands for all of them: they are removed as a whole.
    by_anchor = Window.partitionBy("anchor").orderBy("doc_id")
    anchors = documents.mapInArrow(_anchors(window), "anchor long, known boolean, doc_id long, start int, windows int")
    several = (
        anchors.select("doc_id", "start", "windows", "known", F.lag("anchor").over(by_anchor).alias("a"), F.lead("anchor").over(by_anchor).alias("b"))
        .where("known OR a IS NOT NULL OR b IS NOT NULL")
        .join(copies.where("later").select("doc_id"), "doc_id", "left_anti")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
        .select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.windows").alias("windows"))
        .checkpoint()
    )
    concerned = documents.join(broadcast_if_few(several.select("doc_id")), "doc_id", "left_semi")
    windows = concerned.join(several.hint("merge"), "doc_id").mapInArrow(
        _window_rows(window), "window long, known boolean, doc_id long, start int"
    )
    by_window = Window.partitionBy("window").orderBy("doc_id")
    repeated = (
        windows.select("doc_id", "start", "known", F.lag("window").over(by_window).alias("a"), F.lead("window").over(by_window).alias("b"))
        .where("known OR a IS NOT NULL OR b IS NOT NULL")
        .join(copies.where("earlier").select("doc_id"), "doc_id", "left_anti")
    )
    previous = F.lag("start").over(Window.partitionBy("doc_id").orderBy("start"))
    islands = repeated.withColumn("new", F.coalesce(F.col("start") - previous > window, F.lit(True)).cast("int")).withColumn(
        "island", F.sum("new").over(Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0))
    )
    partly = (
        islands.groupBy("doc_id", "island").agg(F.min("start").alias("first"), (F.max("start") - F.min("start") + window).alias("length"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "length")).alias("spans"))
    )
    wholly = copies.select("doc_id", F.array(F.struct(F.lit(0).alias("first"), F.col("n_words").cast("int").alias("length"))).alias("spans")).distinct()
    return partly.union(wholly).select("doc_id", F.col("spans.first").alias("firsts"), F.col("spans.length").alias("lengths"))


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches):
        counts, removed, kept = [], [], []
        spans = zip(batch.column("firsts").to_pylist(), batch.column("lengths").to_pylist(), strict=True)
        for text, (firsts, lengths) in zip(texts, spans, strict=True):
            counts.append(len(text.split()))
            removed.append(sum(lengths or []))
            if removed[-1]:
                starts, ends = word_spans(np.frombuffer(text, np.uint8))
                pieces, done = [], 0
                for first, length in sorted(zip(firsts, lengths, strict=True)):
                    pieces.append(text[done : starts[first]])
                    done = ends[first + length - 1]
                text = b"".join([*pieces, text[done:]])
            kept.append(text)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()), batch.column("document"),
            ],
            ["doc_id", "n_words", "n_removed", "kept", "document"],
        )


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and the text without repeated passages, as ``kept``.

    ``documents`` holds doc_id, unique and not NULL, and text; NULL and empty texts
    have no words, and texts shorter than ``window`` words keep all of them. All
    copies of a repeated passage go, also the first. Windows are judged on the
    input. Rows given twice count as copies of each other. ``document`` holds the
    other columns of the input.
    """
    spans = repeated_spans(documents, window).checkpoint()
    rows = documents.select("doc_id", "text", other_columns(documents))
    joined = _with_lists(rows, spans, "firsts", "left")
    return joined.mapInArrow(_remove_spans, with_document("doc_id long, n_words long, n_removed long, kept string", rows))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many words repeated passages took, and a digest of the words kept."""
    kept = F.array_join(words(F.col("kept")), " ")
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )
