"""Texts cut for infilling, against a plain computation over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import zstandard
from pyspark.sql import functions as F

from orderlake.llm import infill


def _plainly(i: int | None, text: str | None, rearranged: int = 100) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    first, second = sorted(d % (len(lines) + 1) for d in draw[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if draw[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rng = random.Random(1)
    texts = [None, "", "\n", "one line", "a\nb", "with <P> mark\nx", "é\r\n\n𝄞", "long " * 90_000, "x\n" * 200_000]
    texts += ["".join(rng.choice(["ab", "é", "\n", " "]) for _ in range(rng.randrange(60))) for _ in range(40)]
    rows = [*enumerate(texts), (None, "no id\nhere"), (3, "one line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash")).withColumn("lines", F.lit(1))
    for rearranged in (100, 40):
        made = infill.read_frames(infill.fill_in_middle(docs, rearranged=rearranged))
        found = made.withColumn("restored", infill.restored_text("text", "form")).collect()
        got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in found]
        assert sorted(got, key=repr) == sorted(((i, *_plainly(i, t, rearranged)) for i, t in rows), key=repr)
        assert sorted(r["restored"] for r in found) == sorted(t or "" for _, t in rows)
        whole = next(r for r in found if r["doc_id"] == 8)
        assert zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(b"".join(map(bytes, whole["output"]))).decode() == whole["text"]
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_only_cut_frames_are_decompressed(monkeypatch):
    text = "".join(f"line {i}\n" for i in range(1000))
    framed = infill.frame(text, frame_chars=100)
    opened = []
    monkeypatch.setattr(infill, "_decompressed", lambda data, read=infill._decompressed: opened.append(data) or read(data))
    first, second = infill.end_of_line(framed, 300), infill.end_of_line(framed, 700)
    parts = [list(infill.section(framed, *ends)) for ends in ((0, first), (first, second), (second, len(text)))]
    assert len(opened) <= 6
    monkeypatch.undo()
    assert ["".join(map(infill._decompressed, p)) for p in parts] == [text[:first], text[first:second], text[second:]]
    assert text[:first].count("\n") == 300 and text[:second].count("\n") == 700
