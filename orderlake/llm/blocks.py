"""Search all stored vectors for the best matches of many queries, in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sinks.staging import stored

SAMPLE_ROWS, CELLS = 2_000, 256


def finite(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, usable)


class Best:
    """The ``k`` matches with the lowest costs of each query, ties to the smaller id.

    ``worst`` is the cost that a match of each query has to reach: the kth
    lowest so far, or a bound known beforehand.
    """

    def __init__(self, worst: np.ndarray, k: int):
        self.worst, self.k, self.waiting = worst.copy(), k, 0
        none = np.zeros(0, np.int64)
        self.found = [(none, none, none.astype(worst.dtype))]

    def offer(self, rows: np.ndarray, ids: np.ndarray, costs: np.ndarray) -> None:
        """Add matches of the queries ``rows``."""
        self.found.append((rows, ids, costs))
        self.waiting += len(rows)
        if self.waiting > len(self.worst) * self.k:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, ids and costs of what is among the best so far."""
        rows, ids, costs = (np.concatenate(part) for part in zip(*self.found, strict=True))
        order = np.lexsort((ids, costs, rows))
        rows, ids, costs = rows[order], ids[order], costs[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == self.k - 1
        self.worst[rows[last]] = np.minimum(self.worst[rows[last]], costs[last])
        keep = place < self.k
        self.found, self.waiting = [(rows[keep], ids[keep], costs[keep])], 0
        return self.found[0]


@dataclass
class Measure:
    """What a search needs to know of its measure; lower costs are better.

    ``numbers`` turns rows of components into what is compared, ``costs`` gives
    those of all queries against all points, ``least`` the lowest that two
    balls of given centres and radii allow, and ``search`` fills a ``Best``
    from one block of queries, their ids, points and their ids. A search that
    may miss matches has ``cost``, that of each query with the point in the
    same place; the matches known from a sample then fill up its results.
    """

    numbers: Callable[[np.ndarray], np.ndarray]
    costs: Callable[[np.ndarray, np.ndarray], np.ndarray]
    least: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Best], None]
    cost_type: str
    cost: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


def best_matches(data: DataFrame, is_query: Column, k: int, measure: Measure, block_rows: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``cost`` of each query's ``k`` best rows.

    ``data`` has ``vec_id`` and ``embedding``, all finite; vectors whose length
    differs from the most common one take no part. A query doesn't find rows
    with its own id. Repeated rows are each found; of queries that share an id
    the least vector counts.

    Rows go to the nearest of up to 256 centres drawn from the data. Large
    cells are cut further, into blocks of about ``block_rows``. A fixed-size
    sample, sent to all tasks, gives each query a cost that its kth best can't
    exceed. Cells that can't hold anything so good for any query of another
    cell are left out before rows are sent; each other pair of blocks is
    searched in a task of its own. Of many equal vectors only those with the
    smallest ids can be among the best, so the others aren't sent either.
    """
    rows = data.select("vec_id", F.col("embedding").alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.withColumn("width", F.size("v")).where("width > 0")
    sizes = rows.groupBy("width").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"))
    common = sizes.orderBy(F.desc("n"), "width").first()
    fields = f"query_id long, vec_id long, cost {measure.cost_type}"
    empty = data.sparkSession.createDataFrame([], fields.replace("vec_id", "rank int, vec_id"))
    if common is None or not common["queries"]:
        return empty
    rows = rows.where(F.col("width") == common["width"]).drop("width")

    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    sample, sample_ids = measure.numbers(np.stack(drawn["v"])), drawn["vec_id"].to_numpy()
    centres = np.unique(sample[: min(CELLS, -(-common["n"] // block_rows))], axis=0)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Nearest centre of each row, its distance, and for queries the cost known from the sample."""
        for batch in (b.iloc[i : i + 2048] for b in batches for i in range(0, len(b), 2048)):
            vectors, ids = measure.numbers(np.stack(batch["v"])), batch["vec_id"].to_numpy()
            squares = (centres**2).sum(1) - 2 * vectors @ centres.T
            cell = squares.argmin(1)
            known = np.zeros(len(ids))
            asked = batch["is_query"].to_numpy(bool)
            if asked.any():
                known[asked] = np.partition(own_costs(vectors[asked], ids[asked]), k - 1)[:, k - 1] if len(sample) >= k else np.inf
            yield batch.assign(cell=cell, away=np.linalg.norm(vectors - centres[cell], axis=1), known=known)

    def own_costs(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        costs = measure.costs(vectors, sample).astype(float)
        costs[ids[:, None] == sample_ids] = np.inf
        return costs

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best matches of each query in the sample."""
        for batch in (b.iloc[i : i + 2048] for b in batches for i in range(0, len(b), 2048)):
            vectors, ids = measure.numbers(np.stack(batch["v"])), batch["vec_id"].to_numpy()
            costs = own_costs(vectors, ids)
            row, at = np.repeat(np.arange(len(ids)), min(k, len(sample))), np.argsort(costs)[:, :k].ravel()
            row, at = row[costs[row, at] < np.inf], at[costs[row, at] < np.inf]
            yield pd.DataFrame({"query_id": ids[row], "vec_id": sample_ids[at], "cost": measure.cost(vectors[row], sample[at])})

    kind = rows.schema["v"].dataType.simpleString()
    placed_fields = f"vec_id long, v {kind}, is_query boolean, cell long, away double, known double"
    queries = rows.where("is_query").groupBy("vec_id").agg(F.min("v").alias("v"), F.first("is_query").alias("is_query"))
    queries = stored(queries.mapInPandas(placed, placed_fields))
    alike = [F.xxhash64("v"), F.col("v")]
    first = rows.withColumn("place", F.dense_rank().over(Window.partitionBy(*alike).orderBy("vec_id"))).where(F.col("place") <= k + 1)
    copy = F.row_number().over(Window.partitionBy(*alike, "vec_id").orderBy("vec_id"))
    points = first.withColumn("copy", copy).where(F.col("copy") <= k).select("vec_id", "v", F.lit(False).alias("is_query"))
    points = stored(points.mapInPandas(placed, placed_fields))

    def cells(side: DataFrame) -> pd.DataFrame:
        of_cell = side.groupBy("cell").agg(F.max("away").alias("radius"), F.max("known").alias("known"), F.count("*").alias("n"))
        return of_cell.toPandas().assign(parts=lambda c: -(-c["n"] // block_rows))

    pairs = cells(queries).merge(cells(points), "cross", suffixes=("_q", "_p"))
    a, b = pairs["cell_q"].to_numpy(), pairs["cell_p"].to_numpy()
    least = measure.least(centres[a], pairs["radius_q"].to_numpy(), centres[b], pairs["radius_p"].to_numpy())
    pairs = pairs[least <= pairs["known_q"]][["cell_q", "parts_q", "cell_p", "parts_p"]]
    tasks = int((pairs["parts_q"] * pairs["parts_p"]).sum())
    if not tasks:
        return empty
    chosen = F.broadcast(data.sparkSession.createDataFrame(pairs.astype("int64")))
    block = ["cell_q", "part_q", "cell_p", "part_p"]

    def sent(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side that it meets."""
        met = side.withColumnRenamed("cell", f"cell_{own}").join(chosen, f"cell_{own}")
        part = F.pmod(F.xxhash64("vec_id"), f"parts_{own}")
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"parts_{other}") - 1))
        met = met.withColumn(f"part_{own}", part).withColumn(f"part_{other}", each)
        return met.select("vec_id", "v", "known", *block).repartition(2 * tasks, *block).groupBy(*block)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "cost": []})
        query_ids, known = left["vec_id"].to_numpy(), left["known"].to_numpy()
        best = Best(known, k)
        measure.search(measure.numbers(np.stack(left["v"])), query_ids, measure.numbers(np.stack(right["v"])), right["vec_id"].to_numpy(), best)
        found, ids, costs = best.settle()
        return pd.DataFrame({"query_id": query_ids[found], "vec_id": ids, "cost": costs})

    found = sent(queries, "q", "p").cogroup(sent(points, "p", "q")).applyInPandas(search, fields)
    if measure.cost:
        found = found.union(queries.mapInPandas(sampled, fields)).groupBy("query_id", "vec_id").agg(F.min("cost").alias("cost"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "cost")
