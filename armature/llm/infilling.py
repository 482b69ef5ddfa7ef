"""Fill-in-the-middle training texts, cut from stored compressed frames.

Texts are stored as independent zstandard frames, each with the number of units
and characters before it. A unit is a run of the letters A-Z and a-z, or any other
single character. A cut is found by binary search over the unit counts and by
decompressing only the frame that holds it, so one stored corpus serves any number
of epochs with other cuts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.words import CHUNK_BYTES, text_chunks

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

STORED = "doc_id long, units long, chars long, marked boolean, frames array<struct<unit: long, char: long, data: binary>>"
REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
NAMES = [x.split(" ")[0] for x in REARRANGED.split(", ")]
TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
FRAMES_TYPE = pa.list_(pa.struct([("unit", pa.int64()), ("char", pa.int64()), ("data", pa.binary())]))

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Bytes that begin a character in UTF-8.
CHAR_START = (np.arange(256) & 0xC0) != 0x80


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where each unit begins in the UTF-8 bytes of a text."""
    letter = LETTER[data]
    begins = CHAR_START[data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def to_frames(text: bytes, compress, size: int = FRAME_BYTES) -> tuple[int, int, list[dict]]:
    """Units, characters and frames of a text; each frame ends where a unit does."""
    frames, unit, char, start = [], 0, 0, 0
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    while start < len(text):
        after = int(np.searchsorted(starts, start + size))
        end = int(starts[after]) if after < len(starts) else len(text)
        frames.append({"unit": unit, "char": char, "data": compress(text[start:end])})
        unit, char, start = after, char + int(np.count_nonzero(CHAR_START[data[start:end]])), end
    return len(starts), char, frames


class FramedText:
    """A stored text, of which single frames are decompressed as they are needed."""

    def __init__(self, units: int, chars: int, frames: list[dict], decompress):
        self.units, self.chars, self.frames, self.decompress = units, chars, frames, decompress

    def locate(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte within it and characters before the given unit (the end, after the last one)."""
        if unit >= self.units:
            return len(self.frames), 0, self.chars
        number = bisect_right(self.frames, unit, key=lambda x: x["unit"]) - 1
        frame = self.frames[number]
        data = np.frombuffer(self.decompress(frame["data"]), np.uint8)
        byte = int(unit_starts(data)[unit - frame["unit"]])
        return number, byte, frame["char"] + int(np.count_nonzero(CHAR_START[data[:byte]]))

    def read(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> Iterator[bytes]:
        """The bytes between two located places, frame by frame."""
        for number in range(start[0], min(end[0] + 1, len(self.frames))):
            data = self.decompress(self.frames[number]["data"])
            yield data[start[1] if number == start[0] else 0 : end[1] if number == end[0] else len(data)]


def store_frames(documents: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """doc_id, counts of units and characters, whether a mark occurs in the text, and its frames.

    NULL counts as an empty text, which has no frames. Repeated rows are each stored;
    columns other than doc_id and text are left out. A frame is longer than
    ``frame_bytes`` only where a single run of letters is.
    """

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
        for batch, texts in text_chunks(batches):
            units, chars, frames = zip(*[to_frames(x, compress, frame_bytes) for x in texts], strict=True)
            marked = [any(m in x for m in marks) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(units, pa.int64()), pa.array(chars, pa.int64()),
                 pa.array(marked), pa.array(frames, FRAMES_TYPE)],
                ["doc_id", "units", "chars", "marked", "frames"],
            )

    return documents.select("doc_id", "text").mapInArrow(store, STORED)


def draws(doc_id: int | None, epoch: int) -> list[int]:
    """Four unsigned 32-bit numbers that depend on the document and the epoch alone."""
    digest = hashlib.sha256(f"{epoch}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(stored: DataFrame, epoch: int = 1) -> DataFrame:
    """Each stored text with its middle moved to the end, or as it is.

    A document's id and the epoch decide its two cuts, drawn evenly over its units,
    and its form: ``plain`` (one in ten, and texts that are empty or hold a mark),
    ``spm`` with the suffix first (a fifth of the others) or ``psm`` with the prefix
    first. Columns: doc_id, n (units), form, prefix_chars and middle_chars (NULL if
    plain), output, and output_sha256 of its UTF-8 bytes. Rows with a NULL id share
    their draws.
    """

    def rearranged(doc_id: int | None, text: FramedText, marked: bool) -> tuple:
        first, second, form, order = draws(doc_id, epoch)
        start, end = text.locate(0), text.locate(text.units)
        if not text.units or marked or form % 100 >= 100 - PLAIN_PERCENT:
            form, parts, sizes = "plain", [text.read(start, end)], (None, None)
        else:
            a, b = (text.locate(x) for x in sorted((first % (text.units + 1), second % (text.units + 1))))
            prefix = [[PREFIX.encode()], text.read(start, a)]
            suffix = [[SUFFIX.encode()], text.read(b, end)]
            form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
            parts = (suffix + prefix if form == "spm" else prefix + suffix) + [[MIDDLE.encode()], text.read(a, b)]
            sizes = a[2], b[2] - a[2]
        digest, output = hashlib.sha256(), bytearray()
        for part in parts:
            for piece in part:
                digest.update(piece)
                output += piece
        return doc_id, text.units, form, *sizes, output.decode("utf-8", "replace"), digest.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        rows, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                (x,) = batch.slice(i, 1).to_pylist()
                rows.append(rearranged(x["doc_id"], FramedText(x["units"], x["chars"], x["frames"], decompress), x["marked"]))
                size += len(rows[-1][5])
                if size > CHUNK_BYTES or i == len(batch) - 1:
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, NAMES)
                    rows, size = [], 0

    return stored.mapInArrow(run, REARRANGED)


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from its output and form."""
    middle = F.substring_index(output, MIDDLE, -1)
    others = F.substring_index(output, MIDDLE, 1)
    prefix_first = F.substring_index(F.substring_index(others, SUFFIX, 1), PREFIX, -1)
    suffix_last = F.substring_index(others, SUFFIX, -1)
    prefix_last = F.substring_index(others, PREFIX, -1)
    suffix_first = F.substring_index(F.substring_index(others, PREFIX, 1), SUFFIX, -1)
    return (
        F.when(form == "psm", F.concat(prefix_first, middle, suffix_last))
        .when(form == "spm", F.concat(prefix_last, middle, suffix_first))
        .otherwise(output)
    )


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Cuts and form of every document, with digests of the output and of the text restored from it."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return rearrange(store_frames(documents)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
