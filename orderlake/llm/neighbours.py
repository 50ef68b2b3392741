"""Approximate search for the nearest vectors with vantage-point trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.blocks import Best, Measure, best_matches, finite
from orderlake.sources.tables import read_table

LEAF = 256
STRETCH = 6.0
# Distances by matrix product are off by less than this share of the vectors' lengths.
SLACK, PAIRS = 1e-6, 1 << 16


@dataclass
class Node:
    """``rows`` whose distance from the parent's vantage point lies from ``low`` to ``high``.

    Unless it is a leaf, its own vantage point parts them into a near and a far half.
    """

    rows: np.ndarray
    low: float
    high: float
    vantage: np.ndarray | None = None
    border: float = 0.0
    halves: tuple[Node, ...] = ()


def distances(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Euclidean distances between all rows of ``a`` and ``b``, and what rounding can add or take away."""
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1)
    return np.sqrt(np.maximum(squares - 2 * a @ b.T, 0)), SLACK * np.sqrt(squares)


def vantage_tree(points: np.ndarray, rows: np.ndarray | None = None, low: float = 0.0, high: float = 0.0) -> Node:
    """Tree over ``points``, halved at the median distance from a vantage point of each node."""
    rows = np.arange(len(points)) if rows is None else rows
    node = Node(rows, low, high)
    if len(rows) <= LEAF:
        return node
    node.vantage = points[rows[len(rows) // 2]]
    away = np.linalg.norm(points[rows] - node.vantage, axis=1)
    order = np.argsort(away, kind="stable")
    middle = len(rows) // 2
    node.border = float(away[order[middle]])
    node.halves = tuple(vantage_tree(points, rows[half], float(away[half[0]]), float(away[half[-1]])) for half in (order[:middle], order[middle:]))
    return node


def search_tree(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, best: Best, stretch: float) -> None:
    """Offer ``best`` the ``points`` near each query, with exact distances.

    By the triangle inequality nothing in a half is nearer to a query than the
    gap between the half's ring and the query's own distance from the vantage
    point. A half is left out for the queries whose kth distance is below
    ``stretch`` times that gap. At 1 the search is exact.
    """
    steps = [(vantage_tree(points), np.arange(len(queries)), np.zeros(len(queries)))]
    while steps:
        node, asked, gap = steps.pop()
        open_ = gap * stretch <= best.worst[asked] * (1 + SLACK)
        asked, gap = asked[open_], gap[open_]
        if not len(asked):
            continue
        if node.halves:
            away = np.linalg.norm(queries[asked] - node.vantage, axis=1)
            near, far = node.halves
            for group, order in ((away < node.border, (far, near)), (away >= node.border, (near, far))):
                for half in order:  # the last one is searched first
                    own = np.maximum(half.low - away[group], away[group] - half.high)
                    steps.append((half, asked[group], np.maximum(gap[group], own)))
            continue
        close, slack = distances(queries[asked], points[node.rows])
        at, of = np.nonzero((close - slack <= best.worst[asked][:, None]) & (query_ids[asked][:, None] != ids[node.rows]))
        for i in range(0, len(at), PAIRS):
            found, row = asked[at[i : i + PAIRS]], node.rows[of[i : i + PAIRS]]
            best.offer(found, ids[row], np.linalg.norm(queries[found] - points[row], axis=1))


def nearest_neighbours(data: DataFrame, is_query: Column, k: int = 10, stretch: float = STRETCH, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest rows of ``data`` found for each query, by Euclidean distance.

    ``data`` has ``vec_id`` and ``embedding``; queries are the rows where
    ``is_query`` holds. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the exact distance, ties to the smaller id; fewer rows where
    there are fewer candidates. A query doesn't find rows with its own id.
    Vectors or ids that are null, zero vectors, vectors with null or non-finite
    components and those whose length differs from the most common one take no
    part. Repeated rows count once.

    Every shard of about ``shard_rows`` neighbouring rows has a tree of its
    own. ``stretch`` trades recall for time: at 1 all true neighbours are
    found, and the larger it is, the more of the trees is left out.
    """

    def least(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
        return stretch * np.maximum(np.linalg.norm(a - b, axis=1) - a_radius - b_radius, 0) * (1 - SLACK)

    measure = Measure(
        numbers=lambda vectors: vectors.astype(float),
        costs=lambda queries, points: sum(distances(queries, points)),
        least=least,
        search=lambda *sides: search_tree(*sides, stretch),
        cost_type="double",
        cost=lambda queries, points: np.linalg.norm(queries - points, axis=1),
    )
    usable = data.where(F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    return best_matches(usable, is_query, k, measure, shard_rows).withColumnRenamed("cost", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest stored vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
