"""Spelling variants against a plain computation over small made-up words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from orderlake.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plainly(words: list[str], min_length: int, min_count: int) -> list[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = []
    for _ in range(400):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(3, 9)))
        words += [word] * rng.choice([1, 2, 3, 5, 9, 30])
    words += ["long" * 500 + "a"] * 9 + ["long" * 500 + "b"] * 3 + ["long" * 500] * 40
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    found = spelling.spelling_variants(table, min_length=4, min_count=2)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _plainly(words, 4, 2)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {r["word"]: r["root"] for r in found.collect()} == dict.fromkeys(chain, "bbbbb")


def test_words_of_whole_texts(spark):
    rows = [(0, "The ÉTÉ isn't THE end"), (1, None), (2, "12 !"), (0, "x" * 70_000)]
    words = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash")))
    assert sorted(map(tuple, words.collect())) == sorted([(0, w) for w in ["the", "ÉtÉ", "isn", "t", "the", "end", "x" * 70_000]])
    assert spelling.spelling_variants(words.limit(0)).count() == 0
