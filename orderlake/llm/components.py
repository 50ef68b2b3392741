"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sinks.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node.

    ``links`` has the long columns ``a`` and ``b``; the result has ``node``
    and ``component``, for the nodes that occur in a link to another node.

    Each pass points every node at whichever node at most two links away comes
    first in an order drawn anew for the pass, and contracts the links
    accordingly. A star of any size goes in one pass, and of a long chain about
    a third of the nodes stay after each.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    found, turn = links.selectExpr("a AS node", "b AS component"), 0
    while not links.isEmpty():

        def drawn(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("draw"), F.col(node).alias("to"))

        both = links.union(links.select("b", "a"))
        near = stored(both.groupBy("a").agg(F.least(drawn("a"), F.min(drawn("b"))).alias("first")))
        step = stored(both.join(near.toDF("b", "first"), "b").groupBy("a").agg(F.min("first")["to"].alias("to")))
        if turn == 0:
            found = step.toDF("node", "component")
        else:
            onward = found.join(step.toDF("component", "to"), "component", "left")
            found = stored(onward.select("node", F.coalesce("to", "component").alias("component")))
        moved = links.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
        links = stored(moved.where("to_a <> to_b").selectExpr("to_a AS a", "to_b AS b").distinct())
        turn += 1
    smallest = stored(found.groupBy("component").agg(F.min("node").alias("smallest")))
    return found.join(smallest, "component").selectExpr("node", "smallest AS component")


def local_roots(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a link matrix is connected with.

    ``rows`` and ``columns`` are the ids. Linking every id with its root keeps
    what the matrix connects, with one link per id instead of one per pair.
    """
    top = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns[None, :], top).min(1, initial=top))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], top).min(0, initial=top))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns
