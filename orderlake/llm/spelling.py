"""Group words that are spelling variants of each other."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shingles import mixed
from orderlake.sinks.staging import stored

WORD = "[A-Za-zÀ-ÿ]+"
SHELF_LETTERS = 500_000
# So many states are followed at once.
CHUNK = 100_000


@dataclass
class Acceptor:
    """The least automaton that accepts a sorted list of words from given states on.

    State ``s`` has the arcs from ``first[s]`` up to ``first[s + 1]``, sorted by
    ``label``; 0 ends a word. ``before`` counts the words that go through the
    state's earlier arcs, so that the sum along a path is a word's place in the
    list. ``starts`` are the states that the shared beginnings lead to, and
    ``places`` where their words begin.
    """

    first: np.ndarray
    label: np.ndarray
    target: np.ndarray
    before: np.ndarray
    size: np.ndarray
    starts: np.ndarray
    places: np.ndarray


def accept(codes: np.ndarray, shared: int) -> Acceptor:
    """Acceptor of the sorted, distinct rows of ``codes`` behind their first ``shared`` columns.

    The rows are a tree of beginnings. From the ends backwards each node gets a
    64-bit hash of all that can follow; nodes with the same one are one state.
    """
    rows, width = codes.shape
    differ = np.ones((rows, width), bool)
    differ[1:] = codes[1:] != codes[:-1]
    new = np.logical_or.accumulate(differ, axis=1)  # column d: whether the first d + 1 codes differ from the row before
    hashes, sizes, arcs = np.ones(rows, np.uint64), np.ones(rows, np.int64), []
    below = np.arange(rows)  # first rows of the nodes one column further on
    for depth in range(width - 1, shared - 1, -1):
        at = np.flatnonzero(new[:, depth - 1]) if depth else np.zeros(1, int)
        parent = np.searchsorted(at, below, "right") - 1
        labels = codes[below, depth]
        following = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + labels.astype(np.uint64))
        starts = np.searchsorted(below, at)
        above = mixed(np.add.reduceat(following, starts))
        arcs.append((above[parent], labels, hashes, sizes))
        hashes, sizes, below = above, np.add.reduceat(sizes, starts), at
    source, label, target, size = (np.concatenate(part) for part in zip(*arcs, strict=True))
    order = np.lexsort((label, source))
    order = order[np.concatenate([[True], (np.diff(source[order]) != 0) | (np.diff(label[order]) != 0)])]
    source, label, target, size = source[order], label[order], target[order], size[order]
    states, first = np.unique(source, return_index=True)
    total = np.cumsum(size) - size
    before = total - np.repeat(total[first], np.diff(np.append(first, len(source))))
    ended = np.searchsorted(states, target)  # the end of a word has no arcs; its arcs are never followed
    return Acceptor(
        np.append(first, len(source)), label, ended, before, np.add.reduceat(size, first), np.searchsorted(states, hashes), below
    )


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``low`` up to its ``high``, and whose they are."""
    counts = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(low)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - low, counts)


def one_edit_pairs(words: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words that a one-edit transducer between two copies of the acceptor accepts.

    Both copies start in the same state. Until the edit they read the same
    letters, so they stay in one state. The edit takes them along two different
    arcs, or the second copy along an arc while the first stays. From there on
    both have to read the same letters again and end together.
    """
    first, label, target, before = words.first, words.label, words.target, words.before
    keys = np.repeat(np.arange(len(first) - 1), np.diff(first)) << 32 | label
    ends = label[first[:-1]] == 0  # the end sorts before all letters
    inner = first[:-1] + ends
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def after_edit(p: np.ndarray, q: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
        while len(p):
            both = ends[p] & ends[q]
            found.append((i[both], j[both]))
            row, arc = _spread(inner[p], first[p + 1])
            sought = q[row] << 32 | label[arc]
            other = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            same = keys[other] == sought
            row, arc, other = row[same], arc[same], other[same]
            p, q, i, j = target[arc], target[other], i[row] + before[arc], j[row] + before[other]

    waiting = [(words.starts, words.places)]
    while waiting:
        state, place = waiting.pop()
        several = words.size[state] > 1
        state, place = state[several], place[several]
        if len(state) > CHUNK:
            half = len(state) // 2
            waiting += [(state[:half], place[:half]), (state[half:], place[half:])]
        elif len(state):
            row, arc = _spread(inner[state], first[state + 1])
            gone, behind = target[arc], place[row] + before[arc]
            after_edit(state[row], gone, place[row], behind)
            for part in np.array_split(np.arange(len(arc)), 1 + len(arc) // CHUNK):
                one, other = _spread(arc[part] + 1, first[state[row[part]] + 1])
                one = part[one]
                after_edit(gone[one], target[other], behind[one], place[row[one]] + before[other])
            waiting.append((gone, behind))
    pairs = np.unique(np.concatenate([np.stack(f, 1) for f in found]), axis=0)
    return pairs[:, 0], pairs[:, 1]


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each ``word`` of every whole text in place of the text.

    Words are runs of Latin letters, A-Z in lower case. A null text has none.
    """
    docs = docs.drop("word") if text != "word" else docs
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def lower(run: Column) -> Column:
        # Without other letters the plain function does the same, much faster.
        return F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, upper, upper.lower()))

    runs = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lower)
    return docs.withColumn(text, F.explode(runs)).withColumnRenamed(text, "word")


def _near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """All pairs ``word``, ``near`` that differ by one letter, in both directions, with the count ``n`` of ``near``."""
    letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    shelves = -(-4 * letters // SHELF_LETTERS) + 1
    # Two such words agree in the first or in the second half of the shorter one.
    length = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda m: m >= min_length))
    meets = vocabulary.withColumn("length", length).withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("length") / 2).cast("int")
    part = F.when(F.col("backwards"), F.right("word", F.col("length") - half)).otherwise(F.left("word", half))
    group = ["length", "backwards", "shelf"]
    meets = meets.withColumn("shelf", F.pmod(F.xxhash64(part), F.lit(shelves))).repartition(shelves, *group)

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        length, backwards = int(rows["length"].iloc[0]), rows["backwards"].iloc[0]
        half = length // 2
        letters = np.array([w[::-1] for w in rows["word"]] if backwards else list(rows["word"]), f"<U{length + 2}")
        order = np.argsort(letters)
        words, n = rows["word"].to_numpy()[order], rows["n"].to_numpy()[order]
        codes = letters[order].view(np.uint32).reshape(len(words), -1).astype(np.int64)
        i, j = one_edit_pairs(accept(codes, length - half if backwards else half))
        own = codes[i, length - 1 :].astype(bool).sum(1) == 1  # pairs of longer words have a call of their own
        if backwards:  # words that begin alike have met forwards
            begins = np.array([w[:half] for w in words])
            own &= begins[i] != begins[j]
        i, j = i[own], j[own]
        return pd.DataFrame({"word": np.append(words[i], words[j]), "near": np.append(words[j], words[i]), "n": np.append(n[j], n[i])})

    return meets.groupBy(*group).applyInPandas(find, "word string, near string, n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to; every pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, "root", "left"))
        if moved.where("onward IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Which words are variants of a more frequent one.

    ``words`` has one row for each occurrence of a ``word``. Words of at least
    ``min_length`` letters that occur ``min_count`` times take part; nulls
    don't. Two are near if they differ by one letter more, less or other.
    Returns for each ``word`` its ``form``, the most frequent near word (ties to
    the first in code-point order) if that is at least ``ratio`` times as
    frequent, else null; ``root``, the last word that the forms lead to, or the
    word itself; its count ``n``, the number of near words ``n_near`` and the
    count ``form_n`` of its form. Other columns are ignored.

    The words that agree in one half lead the vocabulary's automaton to one
    state. From each such state on, near words are found by composing the
    automaton with a one-edit transducer and with itself, in separate tasks.
    """
    counts = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    # Spark would move a test of the length before the count, to every single word.
    vocabulary = stored(counts.where(F.col("n") >= min_count)).where(F.length("word") >= min_length)
    best = F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    near = _near_words(vocabulary, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = vocabulary.join(near, "word", "left")
    form_n = -F.col("best.less")
    form_n = F.when(form_n >= ratio * F.col("n"), form_n)
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n"), F.col("best.near").alias("form")))
    found = found.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("form")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
