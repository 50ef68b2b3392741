"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384

# No piece of SPLIT runs on from a character that isn't white space into a
# space, so a piece always starts at the space. (Unicode and Python differ on
# whether the excluded control characters are white space.)
FIXED_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85]) ")


def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines() or ())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def encode_tree(text: str, encode: Callable[[str], list[int]], leaf: int = LEAF_CHARS) -> list[int]:
    """Tokens of ``text``, encoded in halves that are joined pairwise.

    Two neighbours are joined by encoding a window around their boundary
    again. The window grows until it begins and ends at places where a piece
    starts whatever surrounds it. Tokens beyond such a place can't change, so
    the result equals that of encoding the whole text at once.
    """
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left, right = encode_tree(text[:middle], encode, leaf), encode_tree(text[middle:], encode, leaf)
    reach, start, end = 64, 0, len(text)
    while reach < len(text):
        before = [m.start() for m in FIXED_CUT.finditer(text, max(0, middle - reach), middle)]
        after = FIXED_CUT.search(text, middle + 1, min(len(text), middle + reach))
        start, end = before[-1] if before else 0, after.start() if after else len(text)
        if (before or reach >= middle) and (after or middle + reach >= len(text)):
            break
        reach *= 2
    settled = len(left) - len(encode(text[start:middle]))
    return left[:settled] + encode(text[start:end]) + right[len(encode(text[middle:end])) :]


def decode_tree(tokens: list[int], decode: Callable[[list[int]], bytes], leaf: int = LEAF_CHARS) -> bytes:
    """Bytes of ``tokens``: those of both halves, one after the other."""
    if len(tokens) <= leaf:
        return decode(tokens)
    middle = len(tokens) // 2
    return decode_tree(tokens[:middle], decode, leaf) + decode_tree(tokens[middle:], decode, leaf)


def _with_column(
    df: DataFrame, source: str, name: str, kind: T.DataType, arrow: pa.DataType, vocabulary: str, each: Callable
) -> DataFrame:
    """``df`` with the column ``name``, made by ``each`` from the encoding and a value of ``source``."""
    with open(vocabulary, "rb") as f:
        ranks = f.read()
    df = df.drop(name) if name != source else df
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                made = pa.array([each(encoding, v) for v in rows.column(at).to_pylist()], arrow)
                yield pa.RecordBatch.from_arrays([*rows.columns, made], names=schema.names)

    return df.mapInArrow(run, schema)


def encode_text(df: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``df`` with the token ids of every whole ``text``, as an int array.

    ``vocabulary`` is the path of a file of base64 tokens and ranks, read once
    by the caller's process. Strings of special tokens are ordinary text. A
    null or empty text has no tokens. An input column named ``into`` is
    replaced.
    """

    def each(encoding, value: str | None) -> list[int]:
        return encode_tree(value or "", encoding.encode_ordinary)

    return _with_column(df, text, into, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()), vocabulary, each)


def decode_tokens(df: DataFrame, vocabulary: str, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that its token ids stand for.

    Null or empty ids give empty bytes. An input column named ``into`` is
    replaced.
    """

    def each(encoding, value: list[int] | None) -> bytes:
        return decode_tree(value or [], encoding.decode_bytes)

    return _with_column(df, tokens, into, T.BinaryType(), pa.binary(), vocabulary, each)


def vocabulary_path() -> str:
    """The default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each stored document's tokens, and of the bytes they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = decode_tokens(encode_text(docs, vocabulary_path()).drop("text"), vocabulary_path())
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
