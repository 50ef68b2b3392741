"""Join texts whose sets of word n-grams nearly agree."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components, local_roots
from orderlake.llm.shingles import ORDER, Shingler, mixed
from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table

ORDERS, MISSED = 4, 1e-7
CHUNK_SETS, CHUNK_NGRAMS = 1_000, 300_000
QUERY_SLICE = 256
# Bits of the table that tells most texts outside any group from the others: 8 MB.
TABLE_BITS = 1 << 26


def prefix_tree_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of ``sets`` have a Jaccard similarity of at least ``percent``.

    The n-grams are put in one order, the most frequent first, so that similar
    sets share long beginnings. Sorted in that order the sets form a prefix
    tree. The walk adds up the overlap of all sets with a path once, for every
    set below it. At each node those sets are dropped whose overlap so far,
    plus the most that can follow in the subtree, stays under what is needed.
    """
    sizes = np.array([len(s) for s in sets])
    values, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(values), np.int64)
    place[order] = np.arange(len(values))
    shared = int((counts > 1).sum())  # the others come last and overlap with nothing
    paths = [np.sort(p[p < shared]) for p in np.split(place[ranks], np.cumsum(sizes)[:-1])]
    rows = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    size, length = sizes[rows], np.array([len(paths[i]) for i in rows])
    needed = lambda a, b: -(-(a + b) * percent // (100 + percent))

    linked = np.zeros((len(sets), len(sets)), bool)
    for begin in range(0, len(sets), QUERY_SLICE):
        queries = np.arange(begin, min(len(sets), begin + QUERY_SLICE))
        holds = np.zeros((shared, len(queries)), np.uint8)
        for q in queries:
            holds[paths[q], q - begin] = 1
        nodes = [(0, len(rows), 0, queries, np.zeros(len(queries), np.int64))]
        while nodes:
            low, high, depth, active, overlap = nodes.pop()
            first, last = paths[rows[low]], paths[rows[high - 1]]
            common = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:common] != last[depth:common])
            end = depth + int(differ[0]) if len(differ) else common
            overlap = overlap + holds[first[depth:end]][:, active - begin].sum(0, dtype=np.int64)
            rest = np.minimum(length[low:high].max() - end, sizes[active] - overlap)
            keep = overlap + rest >= needed(sizes[active], size[low:high].min())
            active, overlap = active[keep], overlap[keep]
            if not len(active):
                continue
            while low < high and length[low] == end:
                linked[rows[low], active] = overlap >= needed(sizes[active], size[low])
                low += 1
            if low < high:
                following = np.array([paths[i][end] for i in rows[low:high]])
                cuts = [low, *(np.flatnonzero(np.diff(following)) + low + 1), high]
                nodes += [(a, b, end, active, overlap) for a, b in zip(cuts, cuts[1:])]
    np.fill_diagonal(linked, False)
    return linked


class Bands:
    """Marks of which any two sets of at least ``percent`` similarity share one.

    A mark stands for the smallest n-grams in four random orders, all of which
    two sets of similarity ``s`` share with probability ``s ** 4``. There are so
    many marks that a pair at the limit shares none once in ten million times,
    and a closer pair still more rarely. Their number doesn't depend on the
    length of the text.
    """

    def __init__(self, percent: int):
        self.count = math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** ORDERS)))
        drawn = np.random.default_rng(4).integers(0, 2**32, (2, ORDERS * self.count, 1), np.uint32)
        self.shift, self.factor = drawn[0], drawn[1] | np.uint32(1)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return grams
        least = (((grams >> np.uint64(32)).astype(np.uint32) ^ self.shift) * self.factor).min(1)
        bands = least.reshape(self.count, ORDERS).astype(np.uint64) * ORDER[:ORDERS]
        return mixed(bands.sum(1, dtype=np.uint64) + np.arange(self.count, dtype=np.uint64))


def _likely(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` isn't among ``chosen``.

    The chosen ids set bits of a table of fixed size, which all tasks get. So the
    other texts need not be shuffled to find out that nothing joins them. The
    more ids are chosen, the more others pass, too.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(TABLE_BITS)) + 1
    at = F.bitmap_bit_position(bit)
    table = chosen.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(table), F.bitmap_bucket_number(bit) == F.col("bucket"))
    return found.where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(docs.columns)


def _dealt(members: DataFrame, by: str) -> DataFrame:
    """Number of bounded chunks that each ``by`` needs, as ``chunks``."""
    most = F.greatest(F.sum("size") / CHUNK_NGRAMS, F.count("*") / CHUNK_SETS)
    return members.groupBy(by).agg(F.ceil(most).alias("chunks"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent``.

    Returns for each row ``doc_id``, ``n_shingles`` (its number of distinct
    ``words``-word n-grams) and ``component_id`` (smallest id reachable by
    links). Texts that are null or have no words link with nothing; neither do
    rows without an id. Repeated ids are one document with several texts.

    Equal sets are joined once. Sets that share a mark may be similar; each goes
    to the group of the first set with that mark, and a group is joined by
    walking its prefix tree. Groups too large for a task are cut into chunks.
    Sets that their chunk leaves outside the group's largest component are then
    joined with every chunk, so a large group of copies costs little more than
    its size.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle, bands = Shingler(words), Bands(percent)
        for rows in batches:
            sets = [shingle(t) for t in rows["text"]]
            one, two = ([int(mixed(s ^ ORDER[i]).sum(dtype=np.uint64).view(np.int64)) for s in sets] for i in (1, 2))
            marks = [bands(s).view(np.int64) for s in sets]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "size": [len(s) for s in sets], "one": one, "two": two, "marks": marks})

    fields = "doc_id long, size long, one long, two long, marks array<long>"
    described = stored(docs.mapInPandas(describe, fields))
    equal = ["size", "one", "two"]
    classes = described.where("size > 0 AND doc_id IS NOT NULL").groupBy(equal).agg(F.min("doc_id").alias("class"))
    classes = stored(classes)

    marks = described.where("doc_id IS NOT NULL").select("one", F.explode("marks").alias("mark"))
    repeated = marks.groupBy("mark").agg(F.min("one").alias("first"), F.max("one").alias("last"))
    repeated = stored(repeated.where("first <> last").select("mark", "first"))
    candidates = marks.join(repeated, "mark").selectExpr("one", "first AS group").distinct()
    members = stored(classes.join(candidates, "one"))
    members = stored(members.join(_dealt(members, "group"), "group"))

    def with_sets(chosen: DataFrame) -> DataFrame:
        """``chosen`` members with their n-grams, taken anew from the texts."""
        cells = stored(chosen.groupBy(F.col("class").alias("doc_id"), "one").agg(F.flatten(F.collect_list("cell")).alias("cell")))
        texts = _likely(docs, cells).join(cells.hint("merge"), "doc_id").select("doc_id", "text", "one", "cell")

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shingle = Shingler(words)
            for rows in batches:
                sets = [shingle(t) for t in rows["text"]]
                same = [int(mixed(s ^ ORDER[1]).sum(dtype=np.uint64).view(np.int64)) == one for s, one in zip(sets, rows["one"])]
                found = pd.DataFrame({"class": rows["doc_id"], "cell": rows["cell"], "grams": [s.tobytes() for s in sets]})
                yield found[same].explode("cell")

        return texts.mapInPandas(run, "class long, cell string, grams binary")

    def join_cell(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in rows.drop_duplicates(["class", "cell", "grams"]).groupby("cell"):
            ids = own["class"].to_numpy()
            linked = prefix_tree_links([np.frombuffer(g, np.uint64) for g in own["grams"]], percent)
            found.append(pd.DataFrame({"a": ids, "b": local_roots(linked, ids, ids)[0]})[linked.any(1)])
        return pd.concat(found)

    total = members.agg(F.sum("size")).first()[0] or 0
    shelves = F.lit(-(-total // CHUNK_NGRAMS) + 1)

    def joined(chosen: DataFrame) -> DataFrame:
        """Links within each cell; cells that hold a whole small group share a call."""
        shelf = F.pmod(F.xxhash64("cell"), shelves).cast("string")
        shelf = F.when(F.col("cell").contains("/"), F.col("cell")).otherwise(shelf)
        return stored(with_sets(chosen).groupBy(shelf).applyInPandas(join_cell, "a long, b long"))

    chunk = F.pmod(F.xxhash64("class"), "chunks")
    cell = F.when(F.col("chunks") > 1, F.concat_ws("/", "group", chunk)).otherwise(F.col("group").cast("string"))
    links = joined(members.withColumn("cell", F.array(cell)))
    groups = connected_components(links).toDF("class", "component")

    large = members.where("chunks > 1")
    if not large.isEmpty():
        large = stored(large.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class")))
        parts = large.groupBy("group", "component").count()
        main = stored(parts.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        outside = stored(large.join(main, "group").where("component <> main").drop("main"))
        dealt = stored(_dealt(outside, "group").withColumnRenamed("chunks", "outside"))
        upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
        outer = F.pmod(F.xxhash64("class", F.lit(1)), "outside")
        rows = outside.join(dealt, "group").withColumn("cell", F.transform(upto("chunks"), lambda j: F.concat_ws("/", "group", outer, j)))
        columns = large.join(dealt, "group").withColumn("cell", F.transform(upto("outside"), lambda i: F.concat_ws("/", "group", i, chunk)))
        groups = connected_components(links.union(joined(rows.union(columns)))).toDF("class", "component")

    of_set = stored(classes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class")))
    found = described.select("doc_id", *equal).join(of_set.select(*equal, "component"), equal, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents grouped by three-word n-grams that agree to nine tenths."""
    return similar_texts(read_table(spark, tables, "documents"), words=3, percent=90)
