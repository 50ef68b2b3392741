"""Lenient parsing and ordering expressions.

Sales files arrive as text, and the cleaning rules read that text leniently:
a value that does not parse becomes null instead of failing the job. Spark 4
runs with ANSI semantics, where a plain ``cast`` of bad text raises, so every
parse here uses the ``try_`` forms and leaves the session's ANSI setting
alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schema import ACCEPTED_SUFFIXES, NULL_TOKENS, RAW_PREFIX


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    """Text read as a double; NaN and Infinity parse, anything else is null.

    Surrounding whitespace is ignored.
    """
    return _c(c).try_cast("double")


def as_quantity(c: str | Column) -> Column:
    """Text read as a decimal number and truncated toward zero to an int.

    Going through a wide decimal keeps scientific notation (``1e1``) and
    truncates fractions (``2.7`` gives 2); values outside the int range and
    unparseable text give null.
    """
    return _c(c).try_cast("decimal(38,18)").try_cast("int")


def as_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Value cast to ``decimal(precision, scale)``, rounded half up.

    NaN, Infinity, unparseable text and overflow give null.
    """
    return _c(c).try_cast(f"decimal({precision},{scale})")


def strict_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null unless the text is exactly four
    digits, two digits and two digits joined by ``-`` naming a real day."""
    col = _c(c)
    shaped = (F.length(col) == 10) & col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(col, "yyyy-MM-dd"))


def null_if_token(c: str | Column) -> Column:
    """Null for the profiler's missing-value spellings, matched exactly."""
    col = _c(c)
    return F.when(~col.isin(NULL_TOKENS), col)


def decode_key(c: str | Column) -> Column:
    """URL-decode an object key as notifications carry it.

    ``+`` becomes a space and ``%XX`` sequences become UTF-8 bytes, in one
    pass, so ``%2B`` yields a literal plus. A key with a malformed escape is
    kept as it was sent.
    """
    col = _c(c)
    return F.coalesce(F.try_url_decode(col), col)


def is_admitted_key(decoded: str | Column) -> Column:
    """True for keys under the raw zone with an accepted suffix
    (case-sensitive)."""
    col = _c(decoded)
    suffix_ok = F.lit(False)
    for s in ACCEPTED_SUFFIXES:
        suffix_ok = suffix_ok | col.endswith(s)
    return F.coalesce(col.startswith(RAW_PREFIX) & suffix_ok, F.lit(False))


def key_format(decoded: str | Column) -> Column:
    """``csv``, ``json`` or ``parquet`` from the key's suffix, else null."""
    col = _c(decoded)
    out = None
    for s in ACCEPTED_SUFFIXES:
        cond = col.endswith(s)
        out = F.when(cond, F.lit(s[1:])) if out is None else out.when(cond, F.lit(s[1:]))
    return out


def size_mb(size_bytes: str | Column) -> Column:
    """Bytes as megabytes (2^20 bytes), rounded half-even to 2 places."""
    return F.bround(_c(size_bytes) / F.lit(1048576.0), 2)


def utf8_bytes(c: str | Column) -> Column:
    """Length of text in UTF-8 bytes."""
    return F.octet_length(_c(c))


def first_per_key(df, keys: Sequence[str], order_cols: Sequence[str]):
    """One row per key: the least by ``order_cols`` ascending, nulls last.

    A ``row_number() == 1`` filter, which Spark plans as a window group limit
    on both sides of the shuffle: each task keeps only its best row per key
    before the exchange, so a key repeated in a third of all rows still sends
    one row per task, not its whole group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def greatest_row(order_cols: Sequence[str | Column], payload: Sequence[str]) -> Column:
    """Aggregate: the payload of the greatest row by ``order_cols``.

    Nulls in the ordering columns sort lowest, so a row with a null key only
    wins when no other row exists.
    """
    fields = [(_c(c)).alias(f"_k{i}") for i, c in enumerate(order_cols)]
    best = F.max(F.struct(*fields, *[F.col(p).alias(p) for p in payload]))
    return F.struct(*[best[p].alias(p) for p in payload])


def avg_as_double(c: str | Column) -> Column:
    """Aggregate: exact decimal sum divided by the non-null count, as a double.

    Summing in decimal and dividing once keeps the result independent of how
    rows are split across partitions.
    """
    col = _c(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def rows_with_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among the one-column frame ``keys``; nulls match nothing.

    The null-safe comparison keeps a later grouping by ``column`` from reusing
    the join's partitioning. That grouping then combines rows before its own
    shuffle, and Spark can split a hot key's rows over several tasks.
    """
    wanted = keys.toDF("_key").where("_key IS NOT NULL")
    return rows.join(wanted, F.col(column).eqNullSafe(F.col("_key")), "left_semi")
