"""Find vectors that are near copies of each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.blocks import finite
from orderlake.llm.components import connected_components, local_roots
from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table

SAMPLE_ROWS = 10_000
TABLES, KEY_BITS = 12, 12


def learn_codes(vectors: np.ndarray, bits: int = 64, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are balanced binary codes.

    The vectors are turned to their principal axes, then by the rotation that
    brings them closest to the corners of a cube: in turns, the nearest corners
    are taken for the rotation and the best rotation for the corners.
    """
    mean = vectors.mean(0)
    axes = np.linalg.svd(np.cov((vectors - mean).T).reshape(len(mean), -1))[0][:, :bits]
    flat = (vectors - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, axes @ turn


def hamming_keys(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Each vector's keys in the hash tables: windows of its code, evenly spread."""
    signs = ((vectors - mean) @ projection >= 0).astype(np.int64)
    width = signs.shape[1]
    windows = [[(t * width // TABLES + i) % width for i in range(KEY_BITS)] for t in range(TABLES)]
    return np.stack([signs[:, w] @ (1 << np.arange(KEY_BITS)) for w in windows], axis=1)


def compare_bucket(unit_a, keys_a, unit_b, keys_b, table: int, threshold: float) -> np.ndarray:
    """Which pairs reach the cosine and share no bucket of an earlier table."""
    near = unit_a @ unit_b.T >= threshold
    if near.any():
        for earlier in range(table):
            near &= keys_a[:, earlier, None] != keys_b[None, :, earlier]
    return near


def near_duplicates(data: DataFrame, threshold: float = 0.98, block_rows: int = 1000) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    ``data`` has ``vec_id``, ``embedding`` and ``label``. Returns for each row
    ``vec_id``, ``n_links`` (other rows it links with directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether
    that is its own). Rows without an id or a label, and vectors that are null, empty,
    zero or hold null or non-finite components, link with nothing.

    Equal vectors are compared once and counted by their number. Binary codes
    learnt from a sample of 10,000 vectors place each vector in 12 hash tables
    by 12 bits each; vectors that share a bucket are compared exactly. Of pairs
    at a cosine of just 0.98 over 99 in 100 share one, of closer pairs more. A
    large bucket is compared in pairs of blocks of ``block_rows``, which pass on
    counts and one link per vector, never the pairs. For much larger tables
    raise ``KEY_BITS`` with the logarithm of the rows.
    """
    zero = F.forall("embedding", lambda x: x == 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding") & ~zero
    ids = data.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("v"))
    alike = ids.where("v IS NOT NULL AND label IS NOT NULL").groupBy("label", "v")
    alike = stored(alike.agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")))
    drawn = alike.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count")).first()
    width = drawn["width"] if drawn else 0
    sample = alike.where(F.size("v") == width).orderBy(F.xxhash64("class")).limit(SAMPLE_ROWS).select("v").toPandas()

    def unit(vectors: pd.Series) -> np.ndarray:
        rows = np.stack(vectors).astype(float)
        rows = rows / np.abs(rows).max(1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    model = learn_codes(unit(sample["v"])) if len(sample) > 1 else (np.zeros(width), np.eye(width))

    def coded(batches):
        for rows in batches:
            yield rows[["class"]].assign(keys=list(hamming_keys(unit(rows["v"]), *model)))

    keys = alike.where(F.size("v") == width).select("class", "v").mapInPandas(coded, "class long, keys array<long>")
    keyed = stored(alike.join(keys, "class"))
    placed = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    sizes = stored(placed.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / block_rows)
    own = F.pmod(F.xxhash64("class"), blocks)
    cells = (
        placed.join(sizes, bucket)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    # Small buckets share tasks' groups; pairs of blocks have their own.
    shelves = max(1, keyed.count() * TABLES // (4 * block_rows))
    shelf = F.when(blocks == 1, F.pmod(F.xxhash64(*bucket), F.lit(shelves))).otherwise(-F.shiftrightunsigned(F.xxhash64(*bucket, "low", "high"), 1) - 1)
    cells = cells.select("class", "copies", "v", "keys", *bucket, "own", "low", "high", shelf.alias("shelf"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units, codes = unit(rows["v"]), np.stack(rows["keys"])
        ids, copies, own = (rows[c].to_numpy() for c in ("class", "copies", "own"))
        found = []
        for (_, table, _, low, high), at in rows.groupby([*bucket, "low", "high"]).indices.items():
            a, b = at[own[at] == low], at[own[at] == high]
            near = compare_bucket(units[a], codes[a], units[b], codes[b], table, threshold)
            if low == high:
                np.fill_diagonal(near, False)
            if near.any():
                roots = local_roots(near, ids[a], ids[b])
                sides = [(a, near, roots[0], b), (b, near.T, roots[1], a)][: 1 if low == high else 2]
                found += [pd.DataFrame({"class": ids[x], "links": n @ copies[y], "root": r}) for x, n, r, y in sides]
        return pd.concat(found) if found else pd.DataFrame({"class": [], "links": [], "root": []}).astype("int64")

    links = stored(cells.groupBy("shelf").applyInPandas(compare, "class long, links long, root long").where("links > 0"))
    groups = connected_components(links.selectExpr("class AS a", "root AS b")).toDF("class", "component")
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    of_class = stored(alike.join(counts, "class", "left").join(groups, "class", "left"))
    own_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component", "class", "vec_id")
    return ids.join(of_class, ["label", "v"], "left").select(
        "vec_id",
        own_links.cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and keeper of every stored vector."""
    return near_duplicates(read_table(spark, tables, "embeddings"))
