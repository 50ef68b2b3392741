"""Column expressions shared by the operators: lenient parsing, null
spellings, key decoding and ordering keys. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from orderlake.functions.parsing import (
    as_double,
    as_quantity,
    as_decimal,
    strict_date,
    null_if_token,
    decode_key,
    is_admitted_key,
    key_format,
    size_mb,
    utf8_bytes,
    first_per_key,
    rows_with_keys,
    greatest_row,
    avg_as_double,
)

__all__ = [
    "as_double",
    "as_quantity",
    "as_decimal",
    "strict_date",
    "null_if_token",
    "decode_key",
    "is_admitted_key",
    "key_format",
    "size_mb",
    "utf8_bytes",
    "first_per_key",
    "rows_with_keys",
    "greatest_row",
    "avg_as_double",
]
