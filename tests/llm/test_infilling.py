"""Fill-in-the-middle texts compared with a plain version that cuts whole strings."""

from __future__ import annotations

import hashlib
import re

import pytest

from armature.llm import infilling

#: Made-up texts: NULL, empty, marks, odd characters, a run of letters longer than a frame, repeated rows.
TEXTS = [
    None, "", "a", "<", "<S", "P><P", "Plain words, in a line.\r\n\tNext", "holds <P> a mark", "<M>", "é日本 😀 abc\x00d",
    "x" * 500, "word é " * 400, "a<b>c < S > <s>", "same", "same", *[f"text {i} <S of many, S>" for i in range(200)],
]


def by_strings(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [7, infilling.FRAME_BYTES])
def test_outputs_equal_those_cut_from_strings(spark, frame_bytes):
    rows = spark.createDataFrame([(i, x, "other") for i, x in enumerate(TEXTS)], "doc_id int, text string, output string")
    found = infilling.rearrange(infilling.store_frames(rows, frame_bytes))
    found = found.withColumn("restored", infilling.restored(found.output, found.form)).collect()
    assert len(found) == len(TEXTS) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_strings(r.doc_id, TEXTS[r.doc_id])
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored == (TEXTS[r.doc_id] or "")


def test_other_epochs_cut_elsewhere(spark):
    stored = infilling.store_frames(spark.createDataFrame([(i, "some words to cut " * 9) for i in range(20)], "doc_id long, text string"))
    outputs = [[r.output for r in infilling.rearrange(stored, x).orderBy("doc_id").collect()] for x in (1, 2)]
    assert sum(a != b for a, b in zip(*outputs, strict=True)) > 15


def test_only_the_cut_frame_is_read():
    read = []
    _, _, frames = infilling.to_frames(b"ab cd " * 100, bytes, 30)
    text = infilling.FramedText(400, 600, frames, lambda x: read.append(x) or x)
    assert text.locate(203)[2] == 305 and len(read) == 1


def test_empty_table_and_null_id(spark):
    rows = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert infilling.rearrange(infilling.store_frames(rows)).count() == 1
    assert infilling.rearrange(infilling.store_frames(rows.where("false"))).collect() == []
