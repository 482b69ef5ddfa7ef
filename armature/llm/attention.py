"""Text probabilities from a small causal self-attention model over subword ids.

The model sees a text as words with one space before each, cut into subwords. The
most frequent subwords are symbols of their own; the others share one symbol and
are told apart by their frequency. One attention layer over a window of symbols
corrects the log odds of symbol pairs. A word's probability mixes the model's with
the word's share of the whole training corpus, so the score rests on all of it. The
weights of the two are learned on texts that the layer was not trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.bpe import Subwords, coder, subwords, vocabulary_path
from armature.llm.words import Words, text_chunks
from armature.session import ensure_checkpoint_dir, new_run_folder

#: The chance of a symbol is that of its group times its own within the group.
GROUPS = 32
MEMBERS = 32
SYMBOLS = GROUPS * MEMBERS
WIDTH = 16
CONTEXT = 8
SCORED = 24
#: The layer sees every window of all texts once, and those of a small collection so often that it takes this many.
LEAST_WINDOWS = 64_000
TURNS = 5
TRAINED_WINDOWS = 128
SCORED_WINDOWS = 256
#: Targets of one group are multiplied by its weights so many at a time.
TILE = 32
FREQUENT_WORDS = 1_000_000
PARTIAL_WORDS = 1_000_000
#: This share of the texts, and so many at least, are left out of the training to find the layer's weight.
WEIGHED_SHARE = 0.002
LEAST_WEIGHED = 150
LAST = SYMBOLS - 1
#: Which inputs of a window each target may see.
SEEN = np.tri(SCORED, CONTEXT + SCORED - 1, CONTEXT - 1, dtype=np.float32)
#: Where each symbol's weights lie in a flat array.
PLACES = np.arange(SYMBOLS * WIDTH).reshape(SYMBOLS, WIDTH)


@dataclass
class AttentionModel:
    """Parameters of the layer, and what each subword id stands for.

    ``symbol`` and ``within`` give an id's symbol and its log probability among the
    ids of that symbol; ``opens`` marks ids that begin a word.
    """

    symbol: np.ndarray
    within: np.ndarray
    opens: np.ndarray
    pairs: np.ndarray
    weights: dict[str, np.ndarray]

    def attend(self, inputs: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """What the layer makes of the last ``SCORED`` inputs of every window, each seeing those before it."""
        w = self.weights
        x = np.take(w["symbols"], inputs, axis=0)
        x += w["places"]
        late = np.ascontiguousarray(x[:, CONTEXT - 1 :])
        # Late inputs meet the others through the product of query and key, and values are made of what they have seen.
        asked, turned = _times(late, w["query"] @ w["key"].T), np.ascontiguousarray(x.transpose(0, 2, 1))
        odds = _odds(asked @ turned, 30)
        odds *= SEEN
        total = _times(odds, np.ones((odds.shape[2], 1), odds.dtype))
        seen = odds @ x
        seen /= total
        hidden = _times(seen, w["value"])
        hidden += late
        return hidden, {"x": x, "turned": turned, "late": late, "asked": asked, "odds": odds, "total": total, "seen": seen}

    def odds(self, hidden: np.ndarray, targets: Targets) -> tuple[np.ndarray, np.ndarray]:
        """Odds of all groups, and of all members of each target's group."""
        tiles = hidden.reshape(-1, TILE, WIDTH) @ np.take(self.weights["members"], targets.groups, axis=0)
        members = tiles.reshape(-1, MEMBERS)
        members += np.take(self.pairs.reshape(-1, MEMBERS), targets.pair_places, axis=0)
        groups = hidden @ self.weights["groups"]
        groups += np.take(self.group_pairs, targets.before, axis=0)
        return _odds(groups, 80), _odds(members, 80)

    @cached_property
    def group_pairs(self) -> np.ndarray:
        """Log probability of each group after each symbol."""
        return np.log(np.exp(self.pairs).reshape(SYMBOLS, GROUPS, MEMBERS).sum(axis=2))

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of every id of every text, text after text."""
        rows = windows(texts, self.symbol)
        found = []
        for first in range(0, len(rows), SCORED_WINDOWS):
            some = rows[first : first + SCORED_WINDOWS]
            targets = sort_targets(some)
            hidden = self.attend(targets.inputs)[0].reshape(-1, WIDTH)
            groups, members = self.odds(np.take(hidden, targets.at, axis=0), targets)
            of_group = np.take(groups, targets.group_places) / _sums(groups)
            of_member = np.take(members, targets.member_places) / _sums(members)
            found.append(np.take(np.log(of_group * of_member), targets.rows[some[:, CONTEXT:].ravel() >= 0]))
        return np.concatenate(found) + self.within[np.concatenate(texts)]


@dataclass
class Targets:
    """The inputs of some windows, and their targets sorted by group.

    The targets of a group fill tiles of ``TILE`` rows, the last of them in part:
    ``real`` marks the rows that hold a target. ``groups`` has each tile's group. Each
    row has its place ``at`` among the windows' targets and the symbol ``before`` it.
    ``pair_places``, ``group_places`` and ``member_places`` tell where its pairs, its group
    and its member lie in flat arrays. ``rows`` has the row of each of the windows' places;
    one without a target has the last row, which holds none.
    """

    inputs: np.ndarray
    groups: np.ndarray
    real: np.ndarray
    at: np.ndarray
    before: np.ndarray
    pair_places: np.ndarray
    group_places: np.ndarray
    member_places: np.ndarray
    rows: np.ndarray


def sort_targets(windows_: np.ndarray) -> Targets:
    """The inputs and targets of some windows; places behind a text's end hold no target."""
    inputs, wanted = np.maximum(windows_[:, :-1], 0), windows_[:, CONTEXT:].ravel()
    # Short integers are sorted by counting.
    group = (wanted // MEMBERS).astype(np.int8)
    counts = np.bincount(group + 1, minlength=GROUPS + 1)
    order = np.argsort(group, kind="stable")[counts[0] :]
    counts = counts[1:]
    tiles = -(-counts // TILE)
    tiles[-1] += 1
    size = tiles.sum() * TILE
    own = np.arange(len(order)) + np.repeat((np.cumsum(tiles) - tiles) * TILE - np.cumsum(counts) + counts, counts)
    at, real, rows = np.zeros(size, np.int64), np.zeros(size, bool), np.full(len(wanted), size - 1)
    at[own], real[own], rows[order] = order, True, own
    groups = np.repeat(np.arange(GROUPS), tiles)
    by_row, each, before = np.repeat(groups, TILE), np.arange(size), np.take(inputs[:, CONTEXT - 1 :].ravel(), at)
    return Targets(
        inputs, groups, real, at, before, before * GROUPS + by_row, each * GROUPS + by_row,
        each * MEMBERS + np.take(wanted, at) % MEMBERS, rows,
    )


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Every row of every window times the matrix, in one product."""
    return (rows.reshape(-1, len(matrix)) @ matrix).reshape(*rows.shape[:-1], -1)


def _odds(log_odds: np.ndarray, limit: float) -> np.ndarray:
    """The odds, written over their logarithms."""
    return np.exp(np.clip(log_odds, -limit, limit, out=log_odds), out=log_odds)


def _sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones(rows.shape[1], rows.dtype)


def windows(texts: list[np.ndarray], symbol: np.ndarray) -> np.ndarray:
    """Overlapping windows: ``CONTEXT`` symbols, then ``SCORED`` targets.

    Each symbol of each text is a target once. Places behind a text's end hold -1.
    """
    counts = np.array([-(-len(x) // SCORED) for x in texts])
    sizes = CONTEXT + counts * SCORED
    starts = np.cumsum(sizes) - sizes
    stream = np.full(sizes.sum(), -1, np.int32)
    for start, ids in zip(starts.tolist(), texts, strict=True):
        stream[start : start + CONTEXT] = LAST
        stream[start + CONTEXT : start + CONTEXT + len(ids)] = symbol[ids]
    before = np.cumsum(counts) - counts
    first = np.repeat(starts - before * SCORED, counts) + np.arange(counts.sum()) * SCORED
    return stream[first[:, None] + np.arange(CONTEXT + SCORED)]


def tally(rows: DataFrame, size: int, numbers: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each number below ``size`` occurs among ``numbers`` of the subword ids of all rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, texts in text_chunks(batches, "ids"):
            total += np.bincount(numbers(np.frombuffer(b"".join(texts), "<u4")), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["number", "n"])

    found = rows.select("ids").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["number"].to_numpy()] = found["n"].to_numpy()
    return total


def initial_weights() -> dict[str, np.ndarray]:
    """Random weights of a layer that has no effect yet."""
    random = np.random.default_rng(11)
    shapes = {
        "symbols": (SYMBOLS, WIDTH), "places": (CONTEXT + SCORED - 1, WIDTH), "query": (WIDTH, WIDTH),
        "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "groups": (WIDTH, GROUPS), "members": (GROUPS, WIDTH, MEMBERS),
    }
    weights = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    weights["groups"] *= 0
    weights["members"] *= 0
    return weights


def untrained(rows: DataFrame, vocabulary_size: int, opens: np.ndarray, end: int) -> AttentionModel:
    """A model with the subword and symbol-pair counts of all rows, whose layer has no effect yet.

    ``rows`` holds ids, the subword ids of a text, the last of them ``end``.
    """
    counts = tally(rows, vocabulary_size, lambda ids: ids) + 0.01
    symbol = np.zeros(vocabulary_size, np.int32)
    frequent = np.argsort(-counts, kind="stable")
    frequent = frequent[frequent != end][: SYMBOLS - 2]
    symbol[frequent], symbol[end] = np.arange(1, len(frequent) + 1), LAST
    rest = symbol == 0
    within = np.zeros(vocabulary_size, np.float32)
    within[rest] = np.log(counts[rest] / counts[rest].sum())

    def pair(ids: np.ndarray) -> np.ndarray:
        # The end of a text comes before the first symbol of the next.
        after = symbol[ids]
        return np.concatenate([[LAST], after[:-1]])[: len(after)] * SYMBOLS + after

    seen = tally(rows, SYMBOLS**2, pair).reshape(SYMBOLS, SYMBOLS)
    alone = (seen.sum(axis=0) + 0.5) / (seen.sum() + SYMBOLS / 2)
    pairs = np.log((seen + 20 * alone) / (seen.sum(axis=1, keepdims=True) + 20)).astype(np.float32)

    return AttentionModel(symbol, within, opens, pairs, initial_weights())


def descend(model: AttentionModel, chunks: Iterable[np.ndarray], turn: int, passes: int) -> int:
    """Training steps on all windows of all chunks; returns how many windows there were."""
    random = np.random.default_rng([11, turn])
    moments = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in model.weights.items()}
    pace, step, seen = 0.01 * min(1, 2 * (1 - turn / TURNS)), 0, 0
    for rows in chunks:
        seen += len(rows)
        for _ in range(passes):
            order = random.permutation(len(rows))
            for first in range(0, len(rows), TRAINED_WINDOWS):
                step += 1
                for name, gradient in gradients(model, rows[order[first : first + TRAINED_WINDOWS]]).items():
                    mean, square = moments[name]
                    mean *= 0.9
                    mean += 0.1 * gradient
                    square *= 0.99
                    square += 0.01 * gradient * gradient
                    change = np.sqrt(square)
                    change /= (1 - 0.99**step) ** 0.5
                    change += 1e-6
                    np.divide(mean, change, out=change)
                    change *= pace / (1 - 0.9**step)
                    model.weights[name] -= change
    return seen


def _improve(model: AttentionModel, turn: int, passes: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def improve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changed = replace(model, weights={name: x.copy() for name, x in model.weights.items()})
        chunks = (windows([np.frombuffer(x, "<u4") for x in texts], model.symbol) for _, texts in text_chunks(batches, "ids", limit=1 << 20))
        if seen := descend(changed, chunks, turn, passes):
            flat = np.concatenate([x.ravel() for x in changed.weights.values()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), seen))], ["place", "value", "n"])

    return improve


def train(model: AttentionModel, rows: DataFrame, passes: int) -> None:
    """Fit the layer to every window of all ``rows`` (doc_id, ids), each seen ``passes`` times.

    Each turn takes a share of the texts. Every task takes steps from the same weights
    on its own texts; the mean of their weights begins the next turn.
    """
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    for turn in range(TURNS):
        own = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("turn")), F.lit(TURNS)) == turn).select("ids")
        found = own.mapInArrow(_improve(model, turn, passes), "place long, value double, n long")
        values = found.groupBy("place").agg(mean.alias("value")).toPandas().sort_values("place")["value"].to_numpy(np.float32)
        if not len(values):
            continue
        ends = np.cumsum([x.size for x in model.weights.values()])[:-1]
        new = zip(model.weights.items(), np.split(values, ends), strict=True)
        model.weights = {name: x.reshape(old.shape) for (name, old), x in new}


def gradients(model: AttentionModel, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean negative log probability of the targets of some windows."""
    w, targets = model.weights, sort_targets(rows)
    late, at = model.attend(targets.inputs)
    hidden = np.take(late.reshape(-1, WIDTH), targets.at, axis=0)
    groups, members = model.odds(hidden, targets)
    share = targets.real / late.dtype.type(np.count_nonzero(targets.real))
    for odds, places in ((groups, targets.group_places), (members, targets.member_places)):
        odds *= (share / _sums(odds))[:, None]
        odds.ravel()[places] -= share
    tiles = members.reshape(-1, TILE, MEMBERS)
    back = (tiles @ np.take(w["members"].transpose(0, 2, 1), targets.groups, axis=0)).reshape(-1, WIDTH)
    back += groups @ w["groups"].T
    by_tile = hidden.reshape(-1, TILE, WIDTH).transpose(0, 2, 1) @ tiles
    of_group = (targets.groups == np.arange(GROUPS)[:, None]).astype(late.dtype)
    of_members = (of_group @ by_tile.reshape(len(by_tile), -1)).reshape(w["members"].shape)
    of_late = np.take(back, targets.rows, axis=0).reshape(late.shape)

    of_seen = _times(of_late, w["value"].T)
    of_seen /= at["total"]
    of_scores = of_seen @ at["turned"]
    of_scores -= _times(of_seen * at["seen"], np.ones((WIDTH, 1), late.dtype))
    of_scores *= at["odds"]
    of_asked = of_scores @ at["x"]
    of_x = at["odds"].transpose(0, 2, 1) @ of_seen
    of_x += of_scores.transpose(0, 2, 1) @ at["asked"]
    flat = lambda x: x.reshape(-1, WIDTH)
    of_value, of_product = flat(at["seen"]).T @ flat(of_late), flat(at["late"]).T @ flat(of_asked)
    of_late += _times(of_asked, w["key"] @ w["query"].T)
    of_x[:, CONTEXT - 1 :] += of_late
    of_symbols = np.zeros_like(w["symbols"])
    np.add.at(of_symbols.ravel(), np.take(PLACES, targets.inputs, axis=0).ravel(), of_x.ravel())
    return {
        "symbols": of_symbols,
        "places": of_x.sum(axis=0),
        "query": of_product @ w["key"],
        "key": of_product.T @ w["query"],
        "value": of_value,
        "groups": hidden.T @ groups,
        "members": of_members,
    }


def _encode(path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the subword ids of each text."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, limit=1 << 20):
            ids = [x.tobytes() for x in subwords(path).of(Words(texts, fold_case=True))]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    return encode


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word hashes, merged within the task as far as memory allows."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

    def batch() -> pa.RecordBatch:
        keys, n = merged()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])

    for _, texts in text_chunks(batches):
        held.append(np.unique(Words(texts, fold_case=True).hashes, return_counts=True))
        if sum(len(x) for x, _ in held) > PARTIAL_WORDS:
            held = [merged()]
            if len(held[0][0]) > PARTIAL_WORDS // 2:
                yield batch()
                held = []
    if held:
        yield batch()


@dataclass
class WordCounts:
    """Counts of the most frequent words, by sorted hash, and the totals of all."""

    hashes: np.ndarray
    counts: np.ndarray
    texts: int
    total: int
    distinct: int

    def find(self, words: np.ndarray) -> np.ndarray:
        """The count of each word hash, 0 for those not held."""
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[place] == words, self.counts[place], 0)

    def shares(self, counts: np.ndarray, words_of_text: np.ndarray) -> np.ndarray:
        """Smoothed share of every word and, after each text, of its end."""
        ends = np.cumsum(words_of_text + 1) - 1
        found = np.full(len(counts) + len(ends), float(self.texts))
        inside = np.ones(len(found), bool)
        inside[ends] = False
        found[inside] = counts
        return (found + 1) / (self.total + self.distinct + 1)


def word_chances(model: AttentionModel, ids: list[np.ndarray]) -> np.ndarray:
    """The model's probability of every word and every end, text after text."""
    spent = model.log_probabilities(ids).astype(np.float64)
    return np.exp(np.add.reduceat(spent, np.flatnonzero(model.opens[np.concatenate(ids)])))


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]


def fit_weight(learned: DataFrame, counts: DataFrame, model: AttentionModel, known: WordCounts) -> float:
    """The model's weight that makes the texts of ``learned`` (text, ids) likeliest, to two hundredths.

    A word's own occurrence is taken off its count.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, limit=1 << 20):
            parts = Words(texts, fold_case=True)
            ends = np.cumsum(parts.counts + 1) - 1
            inside = np.ones(len(parts.hashes) + len(ends), bool)
            inside[ends] = False
            words, n = np.zeros(len(inside), np.int64), np.full(len(inside), float(known.texts))
            words[inside], n[inside] = parts.hashes.view(np.int64), known.find(parts.hashes)
            chances = word_chances(model, _ids(batch))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(chances)], ["word", "n", "chance"])

    measured = learned.select("text", "ids").mapInArrow(measure, "word long, n double, chance double").checkpoint()
    rare = measured.where("n = 0").drop("n").join(counts, "word").select("n", "chance")
    share = F.greatest("n", F.lit(1)) / float(known.total + known.distinct + 1)
    weights = [i / 50 for i in range(1, 50)]
    sums = measured.where("n > 0").select("n", "chance").union(rare).agg(
        *[F.sum(F.log(w * F.col("chance") + (1 - w) * share)) for w in weights]
    ).first()
    return 0.5 if sums[0] is None else weights[int(np.argmax(sums))]


def score_texts(documents: DataFrame, learned: DataFrame, path: str) -> DataFrame:
    """Log10 probabilities of every text under the model and under word frequencies alone.

    Both frames hold doc_id and text; the model and all counts come from
    ``learned``. doc_id must be unique. A NULL text counts as empty and has one
    token, its end. Returns doc_id, n_tokens, n_known (tokens found in
    ``learned``), train_tokens, base_score (each token's add-one smoothed share)
    and score. Counts of words, subwords and symbol pairs cover all of ``learned``, and
    the attention layer learns from every window of all its texts but a few, which serve
    to find the layer's weight.
    """
    marked = documents.select("doc_id", "text", F.lit(True).alias("scored"), F.lit(False).alias("learned")).union(
        learned.select("doc_id", "text", F.lit(False), F.lit(True))
    )
    return score_marked_texts(marked, path)


def score_marked_texts(marked: DataFrame, path: str) -> DataFrame:
    """``score_texts`` for one table whose columns ``scored`` and ``learned`` mark the rows of either kind.

    A row of both kinds is encoded once.
    """
    spark, learned = marked.sparkSession, marked.where("learned")
    ensure_checkpoint_dir(spark)
    folder = new_run_folder(spark, "text_scores")
    learned.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")
    ).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    texts = learned.count()
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = tokens + texts, words + (texts > 0)

    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    known = WordCounts(
        np.append(hashes[order], np.uint64(0xFFFFFFFFFFFFFFFF)),
        np.append(frequent["n"].to_numpy()[order], 0).astype(np.float64),
        texts, total, distinct,
    )

    vocabulary = coder(path)
    end = vocabulary.special["<|endoftext|>"]
    opens = np.array([x[:1] == b" " for x in vocabulary.token_bytes])
    opens[end] = True
    marked.select("doc_id", "scored", "learned", "text").mapInArrow(
        _encode(path), "doc_id long, scored boolean, learned boolean, text string, ids binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/subwords")
    encoded = spark.read.parquet(f"{folder}/subwords")
    trained = encoded.where("learned")
    model = untrained(trained, vocabulary.size, opens, end)
    # At most half of a small collection is left out of the training.
    left_out = min(0.5, max(LEAST_WEIGHED / max(texts, 1), WEIGHED_SHARE))
    weighed = F.pmod(F.xxhash64("doc_id", F.lit("weight")), F.lit(1_000_000)) < int(left_out * 1_000_000)
    n_windows = trained.agg(F.coalesce(F.sum(F.ceil(F.octet_length("ids") / (4 * SCORED))), F.lit(0))).first()[0]
    train(model, trained.where(~weighed), -(-LEAST_WINDOWS // max(n_windows, LEAST_WINDOWS // 500)))
    weight = fit_weight(trained.where(weighed), counts, model, known)
    shared = spark.sparkContext.broadcast((model, known))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_model, own_words = shared.value
        for batch, texts_ in text_chunks(batches, limit=1 << 20):
            parts = Words(texts_, fold_case=True)
            n = own_words.find(parts.hashes)
            hit = n > 0
            by_model = word_chances(own_model, _ids(batch))
            mixed = np.log10(weight * by_model + (1 - weight) * own_words.shares(n, parts.counts))
            firsts = np.cumsum(parts.counts + 1) - 1 - parts.counts
            inside = np.ones(len(by_model), bool)
            inside[firsts + parts.counts] = False
            rare = pa.StructArray.from_arrays(
                [pa.array(parts.hashes[~hit].view(np.int64)), pa.array(by_model[inside][~hit])], ["word", "chance"]
            )
            bounds = np.concatenate([[0], np.cumsum(~hit)])[parts.bounds].astype(np.int32)
            smoothed = np.concatenate([[0], np.cumsum(np.log10(n + 1))])
            found = np.concatenate([[0], np.cumsum(hit)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(parts.counts + 1),
                    pa.array(found[parts.bounds[1:]] - found[parts.bounds[:-1]] + int(texts > 0)),
                    pa.array(smoothed[parts.bounds[1:]] - smoothed[parts.bounds[:-1]] + np.log10(texts + 1)),
                    pa.array(np.add.reduceat(mixed, firsts)),
                    pa.ListArray.from_arrays(pa.array(bounds), rare),
                ],
                ["doc_id", "n_tokens", "n_known", "smoothed", "score", "rare"],
            )

    schema = "doc_id long, n_tokens long, n_known long, smoothed double, score double, rare array<struct<word: long, chance: double>>"
    encoded.where("scored").select("doc_id", "text", "ids").mapInArrow(score, schema).write.parquet(f"{folder}/texts")
    scored = spark.read.parquet(f"{folder}/texts")
    # Words beyond the broadcast table meet their counts in a join.
    mixed = lambda n: F.log10(weight * F.col("chance") + (1 - weight) * (n + 1) / float(total + distinct + 1))
    rare = (
        scored.select("doc_id", F.inline("rare")).join(counts, "word").groupBy("doc_id").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_smoothed"),
            F.sum(mixed(F.col("n")) - mixed(F.lit(0))).alias("rare_score"),
        )
    )
    smoothed = F.col("smoothed") + F.coalesce("rare_smoothed", F.lit(0.0))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (smoothed - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned without the held-out seventh.

    A document is held out when crc32 of its id as text leaves 2 modulo 7.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    marked = documents.select("doc_id", "text", F.lit(True).alias("scored"), (~held_out).alias("learned"))
    scores = score_marked_texts(marked, vocabulary_path("byte_bpe_50k.json"))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
