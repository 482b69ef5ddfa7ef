"""Groups of similar documents by the Jaccard similarity of their word shingles.

Equal sets count as one. The range of shingle hashes is cut into more parts than two
similar sets can differ in, so such sets agree in all shingles of some part. A part
holds several shingles, so hardly any others agree by chance, however large the corpus.
Sets that agree in a part form a family; the product of its document by shingle matrix
with itself, done in blocks, gives all overlaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.llm.components import connected_components
from armature.llm.rows import broadcast_if_few
from armature.llm.words import Words, mix, text_chunks, window_hashes
from armature.session import ensure_checkpoint_dir

LARGEST_SET = 1 << 40
BLOCK_DOCUMENTS = 300
COLUMNS = 4096


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and where each text's begin.

    Each text's hashes are sorted. A text with fewer than ``width`` words has its
    whole word sequence as one shingle.
    """
    words = Words(texts, fold_case=True)
    hashes = window_hashes(words.hashes, width)
    text = words.text_of_word()
    inside = text[: len(hashes)] == text[width - 1 :] if len(hashes) else np.zeros(0, bool)
    hashes, owner = hashes[inside], text[: len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        whole = [window_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], int(words.counts[i]))[0] for i in short]
        hashes = np.concatenate([hashes, mix(np.array(whole, np.uint64) + words.counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    # Sorting each text's own part is several times faster than sorting all by text and hash.
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set of shingle hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def size_classes(percent: int) -> np.ndarray:
    """The first size of each class; sets of linked documents lie in one class or in two neighbours."""
    firsts = [1, 2]
    while firsts[-1] < LARGEST_SET:
        firsts.append(max(firsts[-1] + 1, 100 * (firsts[-1] - 1) // percent + 1))
    return np.array(firsts)


def part_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two different linked sets share at least one, and the index of each key's set.

    A key stands for all shingles of a set in one part of the range of hashes. The
    parts are as many as linked sets of a size class can differ in, and some more, so
    that each set can leave out those with the fewest shingles.
    """
    firsts, sizes = size_classes(percent), np.diff(bounds)
    own_class = np.searchsorted(firsts, sizes, side="right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    keys, owners = [], []
    # The smaller of two sets tells the class, so a set is also keyed as the larger one of a pair.
    for smaller in (own_class, own_class - 1):
        differ = np.where(smaller >= 0, (firsts[np.maximum(smaller, 0) + 1] - 1) * (100 - percent) // percent, 0)
        spare = np.where(differ > 0, differ // 5 + 1, 0)
        parts = np.where(differ > 0, differ + 1 + spare, 0)
        starts = np.cumsum(parts) - parts
        taken = np.repeat(parts > 0, sizes)
        part = (hashes[taken] >> np.uint64(32)) * np.repeat(parts, sizes)[taken].astype(np.uint64) >> np.uint64(32)
        held = np.bincount(np.repeat(starts, sizes)[taken] + part.astype(np.int64), minlength=parts.sum())
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(owner)) - starts[owner]
        # Shingles are sorted by hash, so those of a part lie side by side.
        first = bounds[owner] + np.cumsum(held) - held
        first -= np.concatenate([[0], np.cumsum(np.where(parts > 0, sizes, 0))])[owner]
        content = sums[first + held] - sums[first]
        key = mix(content + mix((number * len(firsts) + smaller[owner]).astype(np.uint64) + np.uint64(1)))
        order = np.lexsort((key, held, owner))
        kept = order[number >= spare[owner]]
        keys.append(key[kept])
        owners.append(owner[kept])
    return np.concatenate(keys), np.concatenate(owners)


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """Per document the size and a hash of its set."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            hashes, bounds = shingle_sets(texts, width)
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_hashes(hashes, bounds).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_hash long")


def keyed_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The keys of every document's set that another set has too: key and set_hash."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, limit=1 << 20):
            hashes, bounds = shingle_sets(texts, width)
            keys, owner = part_keys(hashes, bounds, percent)
            own = set_hashes(hashes, bounds)[owner]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own.view(np.int64))], ["key", "set_hash"])

    same = Window.partitionBy("key")
    return (
        documents.select("text").mapInArrow(describe, "key long, set_hash long")
        .select("key", "set_hash", F.min("set_hash").over(same).alias("least"), F.max("set_hash").over(same).alias("most"))
        .where("least <> most").select("key", "set_hash").distinct()
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, and on the diagonal their sizes."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles that several sets hold need a column.
    kept, place = count[column] > 1, np.cumsum(count > 1) - 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(sets), int(column[b - 1]) + 1 - first), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        found += (block @ block.T).astype(np.int64)
    np.fill_diagonal(found, sizes)
    return found


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that share at least ``percent`` percent of their union, just enough to reach all linked ones."""
    shared = overlaps(sets)
    sizes = shared.diagonal()
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    left = np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            x = reached.pop()
            near = np.flatnonzero(linked[x] & left).tolist()
            left[near] = False
            reached += near
            yield from ((x, y) for y in near)


def family_links(documents: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked documents of each family; ``members`` holds family and doc_id.

    A large family is cut into blocks, and every two of its blocks are compared together.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    large = broadcast_if_few(blocks.where("blocks > 1").checkpoint())
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))
    several = members.join(large, "family").withColumn("own", own).select("family", "doc_id", "own", F.explode(others).alias("other"))
    tasks = (
        members.join(large, "family", "left_anti").select("family", "doc_id", F.lit(0).alias("i"), F.lit(0).alias("j"))
        .union(several.select("family", "doc_id", F.least("own", other), F.greatest("own", other))).checkpoint()
    )

    # Compressed texts take a quarter of the room of their shingles, so these are what moves.
    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(pack, texts), pa.binary())], ["doc_id", "packed"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        task, held, found = None, {}, []

        def close() -> None:
            ids = list(held)
            found.extend((ids[x], ids[y]) for x, y in spanning_links(list(held.values()), percent))
            held.clear()

        for batch, packed in text_chunks(batches, "packed", limit=1 << 20):
            hashes, bounds = shingle_sets([unpack(x) for x in packed], width)
            tasks_ = zip(*(batch.column(x).to_pylist() for x in ("family", "i", "j")), strict=True)
            for its_task, doc_id, own in zip(tasks_, batch.column("doc_id").to_pylist(), np.split(hashes, bounds[1:-1]), strict=True):
                if its_task != task and held:
                    close()
                task = its_task
                held[doc_id] = own
            held = {x: own.copy() for x, own in held.items()}
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
            found.clear()
        if held:
            close()
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (
        documents.select("doc_id", "text").mapInArrow(compress, "doc_id long, packed binary")
        .join(broadcast_if_few(tasks), "doc_id").repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
        .mapInArrow(link, "a long, b long")
    )


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A document's set holds its distinct runs of ``width`` words, A-Z in lower case.
    Two documents are linked when their sets share at least ``percent`` percent of
    their union. ``documents`` holds doc_id (not NULL) and text; a text that is
    NULL or has no word has an empty set and no link. Repeated rows are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sets = describe_sets(documents, width).checkpoint()
    nodes = sets.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    shared = keyed_sets(documents, width, percent).join(nodes, "set_hash").select("key", "node").checkpoint()
    # The set that shares most keys is the likeliest origin of the others, and names their family.
    origin = shared.groupBy("node").agg((-F.count("*")).alias("order"))
    family = shared.join(origin, "node").groupBy("key").agg(F.min_by("node", F.struct("order", "node")).alias("family"))
    members = shared.join(family, "key").select("family", F.col("node").alias("doc_id")).distinct().checkpoint()
    component = connected_components(family_links(documents, members, width, percent))

    return (
        sets.select("doc_id", "n_shingles", "set_hash")
        .join(nodes.select("set_hash", "node"), "set_hash", "left").join(component, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), width=4, percent=85)
