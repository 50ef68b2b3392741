"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.blocks import Best, Measure, best_matches, finite
from orderlake.sources.tables import read_table

LEAF, FAN_OUT = 256, 16
CHUNK = 4096


@dataclass
class Node:
    """A ball around ``centre`` that covers ``rows``, and the smaller balls in it."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, first: int = 0) -> Node:
    """Tree of balls whose radii shrink from each level to the next.

    Each child's centre is the point farthest from the centres before it, and
    every point joins its nearest centre, so the children spread over the node
    and overlap little. A node stays whole where it has few points or where
    the children's balls would hardly be smaller than its own.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    nearest = np.linalg.norm(own - own[first], axis=1)
    node = Node(rows, own[first], float(nearest.max()), [])
    if len(rows) <= LEAF or node.radius == 0:
        return node
    member, centres = np.zeros(len(rows), int), [first]
    while len(centres) < FAN_OUT and nearest.max() > node.radius / 8:
        centres.append(int(nearest.argmax()))
        away = np.linalg.norm(own - own[centres[-1]], axis=1)
        member[away < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, away)
    if np.median(nearest) > 0.7 * node.radius:
        return node
    for k, centre in enumerate(centres):
        inside = np.flatnonzero(member == k)
        node.children.append(cover_tree(points, rows[inside], int(np.searchsorted(inside, centre))))
    return node


def largest_product(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
    """Upper bounds of the inner products between balls around the rows of ``a`` and ``b``."""
    a_norm, b_norm = np.linalg.norm(a, axis=-1), np.linalg.norm(b, axis=-1)
    most = (a * b).sum(-1) + b_radius * a_norm + a_radius * b_norm + a_radius * b_radius
    return most + 1e-9 * (a_radius + a_norm) * (b_radius + b_norm)  # more than rounding can take away


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of whole-number vectors.

    Doubles hold them exactly up to 2**53; larger ones are computed with
    Python's integers and held to the range of a long.
    """
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    return np.clip(whole(a) @ whole(b).T, 1 - 2**63, 2**63 - 1).astype(np.int64)


def search_trees(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer ``best`` all ``points`` that can be among the best of a query.

    Both sides are trees. A pair of nodes is left out if even the largest
    inner product that their centres and radii allow lies below the worst kth
    score of every query in the node.
    """
    pairs = [(cover_tree(queries), cover_tree(points))]
    bound = lambda q, p: largest_product(q.centre, q.radius, p.centre, p.radius)
    while pairs:
        q, p = pairs.pop()
        if -bound(q, p) > best.worst[q.rows].max():
            continue
        if q.children and (q.radius >= p.radius or not p.children):
            pairs += [(child, p) for child in q.children]
        elif p.children:
            pairs += sorted(((q, child) for child in p.children), key=lambda pair: bound(*pair))
        else:
            for asked in (q.rows[i : i + CHUNK] for i in range(0, len(q.rows), CHUNK)):
                for part in (p.rows[i : i + CHUNK] for i in range(0, len(p.rows), CHUNK)):
                    costs = -exact_products(queries[asked], points[part])
                    at, of = np.nonzero((costs <= best.worst[asked][:, None]) & (query_ids[asked][:, None] != ids[part]))
                    best.offer(asked[at], ids[part[of]], costs[at, of])


def top_products(data: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each query.

    ``data`` has ``vec_id`` and ``embedding``; queries are the rows where
    ``is_query`` holds. Components ``x`` count as ``floor(scale * x)``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    id; fewer rows where there are fewer candidates. A query doesn't find rows
    with its own id. Vectors or ids that are null, vectors with null or
    non-finite components and those whose length differs from the most common
    one take no part. Repeated rows are each found.
    """
    measure = Measure(
        numbers=lambda vectors: np.floor(vectors.astype(float) * scale),
        costs=lambda queries, points: -exact_products(queries, points),
        least=lambda a, a_radius, b, b_radius: -largest_product(a, a_radius, b, b_radius),
        search=search_trees,
        cost_type="long",
    )
    usable = data.where(F.col("vec_id").isNotNull() & finite("embedding"))
    found = best_matches(usable, is_query, k, measure, block_rows)
    return found.select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth stored vector among all others."""
    return top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
