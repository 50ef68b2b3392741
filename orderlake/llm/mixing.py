"""Interleave sources so that every stretch of the output keeps target weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table

# Target slots per cycle of 100: the large crawl is held to a fifth.
SOURCE_SHARES = {"src0": 20} | {f"src{i}": 4 for i in range(1, 20)}
REST_SHARE = 4


def cycle_slots(shares: list[int]) -> list[list[int]]:
    """Slots of each source in one cycle of ``sum(shares)`` slots.

    Block ``k`` of a source with weight ``w`` may take a slot from its release
    time ``floor(k / w)`` and must take one before its deadline
    ``ceil((k + 1) / w)``. Each slot goes to the released block with the
    earliest deadline. All windows are met because the weights add up to one,
    so no source is ever a whole block ahead of or behind its weight.
    """
    cycle = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    for slot in range(cycle):
        released = [
            (-(-(len(taken) + 1) * cycle // share), source)
            for source, (taken, share) in enumerate(zip(slots, shares, strict=True))
            if len(taken) < share and len(taken) * cycle // share <= slot
        ]
        slots[min(released)[1]].append(slot)
    return slots


def mix_sources(
    docs: DataFrame, shares: dict[str, int], rest_share: int, source: str = "source", block_rows: int = 8
) -> DataFrame:
    """All rows of ``docs`` in mixed order, with their ``position`` in it.

    ``shares`` gives each source's whole number of blocks per cycle. Sources
    that it doesn't name, and rows without a source, together get
    ``rest_share``. A block is ``block_rows`` rows of one source; rows of a
    source are taken in a fixed pseudo-random order. While all sources last,
    the rows before any block boundary hold each source's weight to within one
    block. When a source runs out, its positions stay free and the others keep
    theirs, so no row is dropped or repeated.

    The output is range-partitioned and sorted by position; the ends of
    neighbouring partitions may overlap. Rows equal in every column are
    interchangeable. An input column named ``position`` is replaced. An empty
    table gives an empty result.

    The rows are shuffled once: a first pass counts the rows of each source in
    narrow ranges of its order, which tells where each range begins.
    """
    docs = docs.drop("position")
    names, cycle = list(shares), sum(shares.values()) + rest_share
    slots = cycle_slots([*shares.values(), rest_share])
    ranges = max(1, math.isqrt(docs.count()))

    kinds = dict(docs.dtypes)
    order = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if "map<" not in kinds[c] and kinds[c] != "variant"])
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col(source)), F.lit(0))
    keyed = docs.select(
        F.struct("*").alias("row"),
        order.alias("order"),
        F.when(number > 0, number - 1).otherwise(len(names)).cast("int").alias("number"),
    ).withColumn("range", F.floor((F.col("order") / 2.0**64 + 0.5) * ranges))

    def position(index):
        block, share = F.floor(index / block_rows), F.element_at(F.lit([len(s) for s in slots]), F.col("number") + 1)
        of_source = F.element_at(F.array(*[F.lit(s) for s in slots]), F.col("number") + 1)
        slot = F.floor(block / share) * cycle + F.element_at(of_source, (block % share + 1).cast("int"))
        return slot * block_rows + index % block_rows

    before = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("number", "range").count()
    starts = stored(counts.select("number", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    placed = keyed.join(starts, ["number", "range"]).withColumn("start", position(F.col("before")))
    within = Window.partitionBy("start").orderBy("order")
    return (
        placed.repartitionByRange("start")
        .withColumn("position", position(F.col("before") + F.row_number().over(within) - 1))
        .sortWithinPartitions("position")
        .select("row.*", "position")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents in training order."""
    return mix_sources(read_table(spark, tables, "documents"), SOURCE_SHARES, REST_SHARE)
