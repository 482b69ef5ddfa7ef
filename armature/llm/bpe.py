"""Byte-pair encoding and decoding in batched numpy merge rounds.

Merges stay within pieces of text, and the pieces of many texts lie in one flat
array of symbols. Each round merges, in every piece, its pair of lowest rank, and looks
the new neighbours up by binary search over the sorted pair keys. Words seen before
come from a bounded cache.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from armature.llm.words import Words, text_chunks

CACHED_WORDS = 1_200_000
HELD_WORDS = 1_500_000
BYTES_PER_STEP = 1 << 16
NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairCoder:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file.

    Two forms are known: one that keeps white space inside its pieces, and one in
    lower case that drops white space and marks the end of each piece.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        model = description["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.size = max(vocabulary.values()) + 1 + len(description["added_tokens"])
        self.first = np.array([vocabulary[x] for x in letters], np.int64)
        self.last = np.array([vocabulary[x + suffix] for x in letters], np.int64)
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)[self.rank]
        self.special = {x["content"]: x["id"] for x in description["added_tokens"]}
        self.between_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.folds = description["normalizer"] is not None
        contractions = "'s|'t|'re|'ve|'m|'ll|'d|"
        pattern = (
            contractions + r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
            if self.folds
            else contractions + r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        )
        self.pieces = regex.compile(pattern).findall
        self.pieces_of_lines = regex.compile(pattern + r"|\n").findall
        self.unusual = regex.compile(r"<\||[^\S\n ]").search
        value = {x: b for b, x in enumerate(letters)}
        self.token_bytes = [b""] * self.size
        for token, i in vocabulary.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(value[x] for x in token.removesuffix(suffix))
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.cache: dict[str, bytes | None] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each non-empty piece, as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, sizes = self._merge(np.frombuffer(b"".join(pieces), np.uint8), lengths)
        ids, bounds = ids.tobytes(), np.concatenate([[0], np.cumsum(sizes)]) * 4
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pieces of the given lengths, piece after piece, and how many each has."""
        firsts = np.searchsorted(np.cumsum(lengths), np.arange(0, len(data), BYTES_PER_STEP), side="right")
        bounds = np.unique(np.append(firsts, len(lengths)))
        bounds[0] = 0
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        parts = [
            self._merge_step(data[i:j], lengths[a:b])
            for (a, b), (i, j) in zip(pairwise(bounds.tolist()), pairwise(ends.tolist()), strict=True)
        ]
        ids, sizes = zip(*parts, strict=True)
        return np.concatenate(ids), np.concatenate(sizes)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols, and the symbol it merges to."""
        keys = left * self.size + right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.rank[found], NO_MERGE), self.merged[found]

    def _merge_step(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols, ends = self.first[data], np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        piece = np.repeat(np.arange(len(lengths)), lengths)
        # What each symbol and the next one merge to; the last one of a piece has no next.
        rank, merged = self._ranks(symbols, np.append(symbols[1:], 0))
        rank[ends] = NO_MERGE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(piece)))
            open_ = lowest < NO_MERGE
            done.append((piece[~open_], symbols[~open_]))
            # In a run such as a a a the pairs overlap: take every other one from the left.
            at = np.flatnonzero(open_ & (rank == lowest))
            if not len(at):
                break
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - run) % 2 == 0]
            symbols[at] = merged[at]
            # A merged pair ends its piece if its second symbol did.
            last = np.append(piece[1:] != piece[:-1], True)[at + 1]
            open_[at + 1] = False
            place = np.cumsum(open_)[at] - 1
            symbols, piece, rank, merged = symbols[open_], piece[open_], rank[open_], merged[open_]
            rank[place[last]] = NO_MERGE
            # Only pairs with a merged symbol have changed.
            before = place[place > 0] - 1
            changed = np.concatenate([place[~last], before[piece[before] == piece[before + 1]]])
            rank[changed], merged[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        piece, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(piece, kind="stable")].astype("<u4"), np.bincount(piece, minlength=len(lengths))

    def encode_lines(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the lines of a text, with the place and number of each line's ids.

        Each line is one word, after one space if the vocabulary keeps white space.
        """
        unusual = []
        if self.unusual(text):
            # Special tokens and further white space: these lines are encoded apart.
            lines = text.split("\n")
            unusual = [i for i, x in enumerate(lines) if self.unusual(x)]
            apart = self.encode_parts([lines[i] for i in unusual])
            for i in unusual:
                lines[i] = " x"
            text = "\n".join(lines)
        pieces = self.pieces_of_lines(self._fold(text))
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        if ends[-1] < len(data):
            ends = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[ends]
        lengths = np.diff(ends, prepend=0)
        breaks = data[ends - 1] == ord("\n")
        ids, sizes = self._merge(data[data != ord("\n")], lengths[~breaks])
        sizes = np.bincount(np.cumsum(breaks)[~breaks], sizes, int(breaks.sum()) + 1).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        if unusual:
            sizes[unusual] = [len(x) // 4 for x in apart]
            starts[unusual] = len(ids) + np.cumsum(sizes[unusual]) - sizes[unusual]
            ids = np.concatenate([ids, np.frombuffer(b"".join(apart), "<u4")])
        return ids, starts, sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers.

        Texts are cut before single spaces, which no piece spans, and the parts are
        looked up in the cache. A text with white space next to such a cut has no
        entry for that part and is encoded in one.
        """
        cut = [x.split(" ") for x in texts]
        unknown = set().union(*cut).difference(self.cache)
        if len(self.cache) + len(unknown) > CACHED_WORDS:
            self.cache.clear()
            unknown = set().union(*cut)
        words = [x for x in unknown if x and not x[0].isspace() and not x[-1].isspace()]
        self.cache.update(dict.fromkeys(unknown))
        self.cache.update(zip(words, self.encode_parts([" " + x for x in words]), strict=True))
        ids: list[bytes | None] = self.encode_parts([x[0] for x in cut])
        whole = []
        for i, words in enumerate(cut):
            rest = list(map(self.cache.__getitem__, words[1:]))
            if len(words) > 1 and (None in rest or not words[0] or words[0][-1].isspace()):
                whole.append(i)
            else:
                ids[i] += b"".join(rest)
        for i, x in zip(whole, self.encode_parts([texts[i] for i in whole]), strict=True):
            ids[i] = x
        return ids

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each text as ``encode`` gives them, without the cache."""
        split = [self._split(x) for x in parts]
        pieces = list(set().union(*split).difference(self.special))
        known = dict(zip(pieces, self.encode_pieces([x.encode() for x in pieces]), strict=True))
        known.update({x: i.to_bytes(4, "little") for x, i in self.special.items()})
        return [b"".join(map(known.__getitem__, x)) for x in split]

    def _split(self, text: str) -> list[str]:
        if "<|" not in text:
            return self.pieces(self._fold(text))
        parts = self.between_special.split(text)
        return [y for x in parts for y in ([x] if x in self.special else self.pieces(self._fold(x)))]

    def _fold(self, text: str) -> str:
        """Composed lower case, one character at a time, for the form that asks for it."""
        if not self.folds:
            return text
        text = unicodedata.normalize("NFC", text)
        return text.lower() if "Σ" not in text else "".join(map(str.lower, text))

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


class Subwords:
    """Subword ids of words, found by the word's hash once it has been encoded.

    The words held lie in a few flat arrays, and when they are too many the table
    starts anew. ``end`` follows each text. With ``plain`` a word has A-Z in lower case
    and a space before it, and an end mark that stands in a text is read as ordinary
    characters; otherwise words are read as they stand.
    """

    def __init__(self, vocabulary: BytePairCoder, end: int | None = None, plain: bool = True):
        self.vocabulary, self.plain = vocabulary, plain
        self.end = vocabulary.special["<|endoftext|>"] if end is None else end
        self._start_anew()

    def _start_anew(self) -> None:
        self.hashes, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.array([self.end], "<u4")

    def _learn(self, words: Words, hashes: np.ndarray, places: np.ndarray) -> None:
        """Add the words at ``places``, whose hashes are sorted and new."""
        data = words.data.tobytes()
        spans = zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)
        text = (b"\n " if self.plain else b"\n").join([data[a:b] for a, b in spans])
        if self.plain:
            text = b" " + text.lower().replace(b"<|", "<¦".encode())
        ids, starts, sizes = self.vocabulary.encode_lines(text.decode("utf-8", "replace"))
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + starts)
        self.sizes, self.hashes = np.insert(self.sizes, at, sizes), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def of(self, words: Words) -> list[np.ndarray]:
        """The ids of each text, and after them the end id."""
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > HELD_WORDS:
            self._start_anew()
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            self._learn(words, distinct[new], first[new])
            place = np.searchsorted(self.hashes, distinct)
        ends = np.cumsum(words.counts + 1) - 1
        starts, sizes = np.zeros(len(which) + len(ends), np.int64), np.ones(len(which) + len(ends), np.int64)
        inside = np.ones(len(starts), bool)
        inside[ends] = False
        starts[inside], sizes[inside] = self.starts[place][which], self.sizes[place][which]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        return np.split(ids, after[ends[:-1]])


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """The coder of a vocabulary file, kept for the life of the worker."""
    return BytePairCoder(path)


@lru_cache(maxsize=1)
def subwords(path: str, end: int | None = None, plain: bool = True) -> Subwords:
    """The subwords of a vocabulary file, kept for the life of the worker."""
    return Subwords(coder(path), end, plain)


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, the ids of the whole text as little-endian uint32, and the text decoded from them.

    ``documents`` holds doc_id and text; NULL counts as an empty text, which has no
    ids. Repeated rows are each encoded; further columns are left out. ``path``
    must be readable on every executor.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = coder(path)
        for batch, texts in text_chunks(batches, limit=1 << 20):
            ids = vocabulary.encode([x.decode("utf-8", "replace") for x in texts])
            decoded = [vocabulary.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return encode_documents(documents, vocabulary_path("byte_bpe_50k.json")).selectExpr(
        "doc_id",
        "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(CAST(decoded AS BINARY), 256) AS decoded_sha256",
    )
