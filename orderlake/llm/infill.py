"""Rearrange texts so that a model learns to fill in their middle.

Texts are kept as zstandard frames that can be read one by one. A cut only
decompresses the frame it falls into; all other frames go into the new order as
they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from orderlake.sources.tables import read_table

FRAME_CHARS = 65_536
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Texts of up to this many rows are in memory at once.
SLICE_ROWS = 256
FRAMED = "struct<data: array<binary>, lines: array<long>, chars: array<long>>"


def _with_column(df: DataFrame, inputs: list[str], name: str, kind: str, each: Callable) -> DataFrame:
    """``df`` with the column ``name``, which ``each`` makes from the values of ``inputs``."""
    df = df.drop(name)
    added = T.StructType.fromDDL(f"`{name}` {kind}").fields
    schema, arrow = T.StructType([*df.schema.fields, *added]), to_arrow_type(added[0].dataType)
    at = [df.columns.index(i) for i in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, SLICE_ROWS) for i in range(0, batch.num_rows, SLICE_ROWS)):
                values = zip(*(rows.column(i).to_pylist() for i in at), strict=True)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([each(*v) for v in values], arrow)], names=schema.names)

    return df.mapInArrow(run, schema)


def _compressed(text: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(text.encode())


def _decompressed(frame: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(frame).decode()


def frame(text: str | None, frame_chars: int = FRAME_CHARS) -> dict[str, list]:
    """``text`` as frames of ``frame_chars`` characters.

    ``lines`` and ``chars`` count what lies before each frame; their last
    values are the totals. A last line without a line break counts too.
    """
    text = text or ""
    parts = [text[i : i + frame_chars] for i in range(0, len(text), frame_chars)]
    lines, chars = [0], [0]
    for part in parts:
        lines.append(lines[-1] + part.count("\n"))
        chars.append(chars[-1] + len(part))
    lines[-1] += bool(text) and not text.endswith("\n")
    return {"data": [_compressed(p) for p in parts], "lines": lines, "chars": chars}


def end_of_line(framed: dict[str, list], line: int) -> int:
    """Number of characters up to the end of the ``line``-th line, from 1."""
    lines, chars = framed["lines"], framed["chars"]
    if line in (0, lines[-1]):
        return chars[-1] if line else 0
    i = next(i for i, before in enumerate(lines[1:]) if before >= line)
    text, at = _decompressed(framed["data"][i]), -1
    for _ in range(line - lines[i]):
        at = text.index("\n", at + 1)
    return chars[i] + at + 1


def section(framed: dict[str, list], start: int, end: int) -> Iterator[bytes]:
    """Frames of the characters from ``start`` to ``end``; whole frames stay compressed."""
    chars = framed["chars"]
    for i, data in enumerate(framed["data"]):
        low, high = max(start, chars[i]), min(end, chars[i + 1])
        if (low, high) == (chars[i], chars[i + 1]):
            yield data
        elif low < high:
            yield _compressed(_decompressed(data)[low - chars[i] : high - chars[i]])


def store_in_frames(docs: DataFrame, text: str = "text", into: str = "framed") -> DataFrame:
    """``docs`` with each whole text as frames in place of the text.

    A null text has no frames. An input column named ``into`` is replaced.
    """
    return _with_column(docs.withColumnRenamed(text, "\0text"), ["\0text"], into, FRAMED, frame).drop("\0text")


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rearranged: int = 100, suffix_first: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with texts cut into prefix, middle and suffix and put in a new order.

    Texts are cut at ends of lines that a hash of ``seed`` and the id draws.
    Of the texts ``rearranged`` percent change; of these ``suffix_first``
    percent have the form ``spm`` (suffix, prefix, middle) and the others
    ``psm`` (prefix, suffix, middle), each part after its mark. The rest is
    ``plain``: as it was. So are empty texts and those that hold a mark. A null
    text counts as empty, a null id as an empty one.

    In place of the text come ``n`` (its lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``, zstandard frames to be read
    one after the other; together they are one valid zstandard stream. Input
    columns of these names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col(text).contains(PREFIX) | F.col(text).contains(SUFFIX) | F.col(text).contains(MIDDLE)
    plain = F.coalesce(marked | (F.col(text) == ""), F.lit(True)) | (draw[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")

    docs = docs.drop("n", "form", "prefix_chars", "middle_chars", "output", "framed").withColumn("form", form)
    framed = store_in_frames(docs, text).withColumn("n", F.element_at("framed.lines", -1))
    cuts = [d % (F.col("n") + 1) for d in draw[:2]]
    framed = framed.withColumn("cuts", F.array(F.least(*cuts), F.greatest(*cuts)))

    def each(framed: dict[str, list], form: str, cuts: list[int]) -> dict:
        if form == "plain":
            return {"output": framed["data"]}
        first, second = (end_of_line(framed, line) for line in cuts)
        prefix = [_compressed(PREFIX), *section(framed, 0, first)]
        suffix = [_compressed(SUFFIX), *section(framed, second, framed["chars"][-1])]
        middle = [_compressed(MIDDLE), *section(framed, first, second)]
        output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
        return {"prefix_chars": first, "middle_chars": second - first, "output": output}

    made = "struct<prefix_chars: long, middle_chars: long, output: array<binary>>"
    return _with_column(framed, ["framed", "form", "cuts"], "made", made, each).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in (text, "form")], "n", "form", "made.*"
    )


def read_frames(df: DataFrame, frames: str = "output", into: str = "text") -> DataFrame:
    """``df`` with the text that lies in its ``frames``."""
    return _with_column(df, [frames], into, "string", lambda data: "".join(map(_decompressed, data or [])))


def digest_frames(df: DataFrame, frames: str = "output", into: str = "sha256") -> DataFrame:
    """``df`` with the hexadecimal SHA-256 of the text in its ``frames``, of which one is decompressed at a time."""

    def each(data: list[bytes] | None) -> str:
        digest = hashlib.sha256()
        for part in data or []:
            digest.update(zstandard.ZstdDecompressor().decompress(part))
        return digest.hexdigest()

    return _with_column(df, [frames], into, "string", each)


def restored_text(text: str | Column, form: str | Column) -> Column:
    """The text as it was before ``fill_in_middle`` gave it its ``form``."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text)


def infilling_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Form, sizes and digests of every stored document cut for infilling, and of the text rebuilt from it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    made = read_frames(digest_frames(fill_in_middle(docs), into="output_sha256"))
    restored = F.sha2(restored_text("text", "form").cast("binary"), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored)
