"""The fact table's declared types, widths, NOT NULL and CHECK constraints as
data operators.

Parquet tables do not enforce CHECK or key constraints and accept nulls into
NOT NULL columns, while one over-wide value can fail a whole warehouse load.
So each batch is split into accepted rows and rejects that carry the names
of every constraint they break. Checks run after the decimal casts, since an
amount such as 0.004 passes the cleaning filter and becomes 0.00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import as_decimal, rows_with_keys, utf8_bytes
from orderlake.schema import FACT_COLUMNS, REQUIRED_COLUMNS, TEXT_WIDTHS

# Decimal columns of the fact table: (column, precision, scale).
DECIMAL_COLUMNS = [("unit_price", 10, 2), ("sales_amount", 12, 2), ("revenue", 12, 2)]

POSITIVE_QUANTITY = "positive_quantity"
POSITIVE_AMOUNT = "positive_amount"


def conform_to_fact(processed: DataFrame) -> DataFrame:
    """Cast processed rows to the fact table's decimal types and flag misfits.

    ``unit_price``, ``sales_amount`` and ``revenue`` become decimals rounded
    half up; NaN, Infinity, unparseable text and overflow become null.
    ``fit_errors`` names, in table column order, every column whose non-null
    value became null and every text column wider than its declared width in
    UTF-8 bytes. The original values are kept as ``<column>_in``.
    """
    out = processed
    for c, p, s in DECIMAL_COLUMNS:
        out = out.withColumn(f"{c}_in", F.col(c)).withColumn(c, as_decimal(F.col(c), p, s))
    checks = []
    for c in FACT_COLUMNS:
        if c in TEXT_WIDTHS:
            checks.append(F.when(utf8_bytes(c) > TEXT_WIDTHS[c], F.lit(c)))
        elif any(c == d for d, _, _ in DECIMAL_COLUMNS):
            checks.append(F.when(F.col(f"{c}_in").isNotNull() & F.col(c).isNull(), F.lit(c)))
    return out.withColumn("fit_errors", F.array_compact(F.array(*checks)))


def missing_required(columns=REQUIRED_COLUMNS):
    """Names of the required columns that are null, in table order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def not_null_violations(processed: DataFrame) -> DataFrame:
    """Rows missing a value the fact table requires, with the missing names."""
    return processed.withColumn("missing", missing_required()).filter(F.size("missing") > 0)


def check_failures(quantity: str = "quantity", amount: str = "sales_amount"):
    """Names of the CHECK constraints a row breaks; null passes both."""
    return F.array_compact(
        F.array(
            F.when(F.col(quantity) <= 0, F.lit(POSITIVE_QUANTITY)),
            F.when(F.col(amount) <= 0, F.lit(POSITIVE_AMOUNT)),
        )
    )


def check_violations(conformed: DataFrame) -> DataFrame:
    """Rows breaking ``quantity > 0`` or ``sales_amount > 0`` (as decimal)."""
    return conformed.withColumn("violations", check_failures()).filter(F.size("violations") > 0)


def constraint_rejects(processed: DataFrame) -> DataFrame:
    """Every processed row with all its violations and an ``accepted`` flag.

    Violations list the missing required columns, then the CHECK failures,
    then the type and width misfits, without repeats.
    """
    conformed = conform_to_fact(processed)
    violations = F.array_distinct(F.concat(missing_required(), check_failures(), F.col("fit_errors")))
    return conformed.withColumn("violations", violations).withColumn("accepted", F.size("violations") == 0)


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per violation name; a row counts under each name."""
    return (
        rejects.filter(~F.col("accepted"))
        .select(F.explode("violations").alias("violation"))
        .groupBy("violation")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def to_fact_rows(conformed: DataFrame) -> DataFrame:
    """Conformed rows in the fact table's column order and types."""
    return conformed.select(*FACT_COLUMNS)


def enforce_primary_key(
    batch: DataFrame, existing: DataFrame, key: str = "order_id", checked: str | None = None
) -> DataFrame:
    """Batch rows whose key occurs nowhere in the existing table.

    With ``checked``, a boolean column, only rows where it is true are held to
    that; the others stay.

    Ids stored more than once still block. The stored keys that the batch
    also holds are found first with a semi-join whose build side is the
    batch's keys: a batch below the broadcast threshold is broadcast and the
    table's key column (the only column read) streams past it without a
    shuffle; a larger batch falls back to a shuffled join. The batch is then
    anti-joined with that small set of matches, each id once, so an id stored
    many times sends one row per task.
    """
    matched = rows_with_keys(existing.select(key), batch.select(key), key).distinct()
    if checked is None:
        return batch.join(matched, key, "left_anti")
    matched = matched.toDF("_stored_key")
    return batch.join(matched, (F.col(key) == F.col("_stored_key")) & F.col(checked), "left_anti")


def flag_stored_keys(batch: DataFrame, existing: DataFrame, key: str = "order_id", flag: str = "already_stored") -> DataFrame:
    """Every batch row, with ``flag`` telling whether the existing table holds its key.

    A batch that was just deduplicated by ``key`` is already divided by it. Then
    only the stored keys are shuffled, and the batch's rows stay where they are.
    """
    return batch.withColumn(flag, F.coalesce(F.col(key).isin(existing.select(key)), F.lit(False)))


def reject_rate_by_file(judged: DataFrame, by: str = "source_file") -> DataFrame:
    """Per source file of a judged batch: surviving lines, rejected lines and
    the rejected share."""
    agg = judged.groupBy(by).agg(
        F.count(F.lit(1)).alias("survivors"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    return agg.withColumn("reject_share", F.col("rejected") / F.col("survivors"))
