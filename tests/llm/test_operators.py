"""Each corpus operator against a plain computation over small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
import zipfile

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import archives, components, language, links, mixing, ngrams, search, spans, surrogates, tokens, vectors
from orderlake.llm.components import connected_components
from orderlake.sinks.staging import stored

WORDS = "the a river stone walks under bright seven old houses of green light and quiet rain falls again near us".split()


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(20)}


def test_a_star_takes_one_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df: written.append(df) or stored(df))
    star = spark.range(1, 3001).selectExpr("id AS a", "7L AS b")
    assert connected_components(star).where("component = 1").count() == 3000
    assert len(written) == 5


def test_mix_stays_within_one_block(spark):
    rows = [(i, s) for s, n in (("a", 60), ("b", 30), ("c", 10), (None, 20)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("position", F.lit("clash"))
    mixed = mixing.mix_sources(docs, {"a": 5, "b": 3}, rest_share=2, block_rows=2).orderBy("position").collect()
    assert sorted((r["doc_id"], r["source"] or "") for r in mixed) == sorted((i, s or "") for i, s in rows)
    weights, taken = {"a": 0.5, "b": 0.3, "rest": 0.2}, {"a": 0, "b": 0, "rest": 0}
    for n, row in enumerate(mixed[:100], 1):  # until b runs out
        taken[row["source"] if row["source"] in ("a", "b") else "rest"] += 1
        if n % 2 == 0:
            assert all(abs(taken[s] - n * w) < 2 for s, w in weights.items())
    assert mixing.mix_sources(docs.limit(0), {"a": 1}, 1).count() == 0


def test_the_mix_outlasts_storage_in_many_files(spark):
    rows = [(i, "en", "src0" if i % 10 else "src1", "word " * (i % 37 + 1)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    mixed = corpus_pipeline.in_target_mix(spark, docs, "")
    order = [r["doc_id"] for r in mixing.mix_sources(docs, mixing.SOURCE_SHARES, mixing.REST_SHARE).orderBy("position").collect()]
    coded = corpus_pipeline.as_tokens(spark, stored(mixed.repartition(7)), "")
    assert [r["doc_id"] for r in coded.orderBy("position").collect()] == order


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    data = np.round(rng.normal(size=(300, 6)), 2)
    data[200:260] = data[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6)]
    found = search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, block_rows=90)
    whole, expected = np.floor(64 * data).astype(int), []
    for q in range(0, 300, 20):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, n, i, -score) for n, (score, i) in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert search.exact_products(np.array([[2.0**40]]), np.array([[2.0**20]]))[0, 0] == 2**60


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    data = np.concatenate([base[i % 20] + rng.normal(size=16) * 0.05 for i in range(160)]).reshape(160, 16)
    data[100:110] = data[0]
    label = [i % 20 % 3 if i % 40 else None for i in range(160)]
    rows = [(i, [float(x) for x in v], lab) for i, (v, lab) in enumerate(zip(data, label, strict=True))] + [(900, [0.0] * 16, 1), (901, None, 1)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=7)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    near &= np.array([[a == b and a is not None for b in label] for a in label])
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in found.collect()}
    assert sum(got[i]["n_links"] for i in range(160)) >= 0.9 * near.sum() > 0
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(160))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901))


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one", "two words", "TWO  words"]
    for _ in range(12):
        words = _text(rng, rng.choice([12, 60, 200])).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngrams.similar_texts(docs, words=3, percent=90).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeated_passage_stays_once(spark):
    rng = random.Random(4)
    passage = " ".join(_text(rng, 15).capitalize() + "." for _ in range(5))
    own = [" ".join(_text(rng, 12).capitalize() + "." for _ in range(3)) for _ in range(3)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\nEnd here.", None, "", "No repeats. At all."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("removed", F.lit(1))
    found = {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(docs).collect()}
    assert found == {0: texts[0], 1: f"{own[2]}\nEnd here.", 2: None, 3: "", 4: texts[4]}


def test_repeated_passage_of_short_lines_stays_once(spark):
    verse = "".join(f"{w} {i}.\n" for i, w in enumerate(WORDS * 2))
    counted = "".join(f"{c}\n" for c in "abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz")
    texts = [f"First one.\n{verse}{counted}", f"Second here.\n{verse}Its end.", f"Third text.\n{counted}Last words.", "Oh no.\nNot yet.\nOne.", "Oh no.\nNot yet.\nTwo."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in spans.remove_repeated_spans(docs).orderBy("doc_id").collect()]
    assert found == [texts[0], "Second here.\nIts end.", "Third text.\nLast words.", *texts[3:]]


def test_only_long_shared_stretches_go(spark):
    notice = "All rights are reserved. Ask before you copy. "
    passage = "".join(f"Sentence number {i} has six words. " for i in range(9))
    texts = [f"{notice}One. {passage}", f"{notice}Two.", f"{passage}Three. {passage}Four.", "x. " * 60_000 + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = spans.remove_repeated_spans(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in found[:3]] == [texts[0], texts[1], "Three. Four."]
    assert found[2]["removed"] == [*range(9), *range(10, 19)] and found[3]["text"] == "x. " and found[3]["sentences"] == 60_009
    assert spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_zip_members_are_found_and_read_by_range():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z, z.open("a", "w", force_zip64=True) as member:
        member.write(b"hello")
    raw = packed.getvalue()
    start, size = archives.stored_members(len(raw), lambda n, at: raw[at : at + n])["a"]
    assert raw[start : start + size] == b"hello"


def test_archived_pages_round_trip(spark, scratch_dir):
    html = ["<p>é</p>", None, "same", "same", "", "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = archives.read_archives(archives.write_archives(pages, f"file://{scratch_dir}/archives")).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    last = {digest(h): i for i, h in enumerate(html)}
    for r in found:
        i, d = r["page_id"], digest(html[r["page_id"]])
        revisit = last[d] != i
        assert (r["payload_bytes"], r["payload_digest"]) == (len((html[i] or "").encode()), d)
        assert (r["record_type"], r["refers_to"]) == (("revisit", last[d]) if revisit else ("response", None))
    assert len(found) == len(html)


def test_pages_are_judged_by_rules_then_links(spark):
    link = '<a href="http://{}/">x</a>'
    rows = [
        (0, "HTTP://A.Example.NET/en/1?q#f", link.format("friend.com")),
        (1, "http://bad.net/x", ""),
        (2, "http://linker.com/", link.format("bad.net")),
        (3, "http://friend.com/", None),
        (4, None, None),
        (5, "no address", ""),
        (6, "http://bad.net", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in links.judge_pages(pages, links.URL_RULES).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("bad.net", "/x", "net/", "block"),
        2: ("linker.com", "/", None, "block"),
        3: ("friend.com", "/", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("bad.net", "", None, "block"),
    }


def test_languages_are_told_apart(spark):
    known = {"en": "the weather was fine and they walked home through the fields", "de": "das Wetter war schön und sie gingen durch die Felder nach Hause"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.sample(known[lang].split(), 8)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(0, "they walked through the weather"), (1, "sie gingen nach Hause"), (2, None), (3, ""), (4, "12 !")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_languages(asked, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(0, "they walked home"), (1, "sie gingen"), (2, None), (3, ""), (4, "12 !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.with_language(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"]) for r in found] == [(0, "und"), (1, "und")]


def test_surrogates_are_consistent_and_distinct(spark):
    # All personal data here is made up for the test.
    texts = ["Mail jo.12@mail.test.org now", "JO.12@MAIL.TEST.ORG, +1 (988) 555-2485", "+1-988-555-2485 and 10.1.2.3.", "Frau Weber, Mr. Stone", None, "", "nothing 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()]
    assert found[4:] == texts[4:]
    mail = found[0].split()[1]
    assert mail != "jo.12@mail.test.org" and found[1].startswith(mail.upper() + ", +1 (")
    digits = lambda t: "".join(c for c in t if c.isdigit())
    assert digits(found[1].split(", ")[1]) == digits(found[2].split(" and ")[0]) != "19885552485"
    assert "10.1.2.3" not in found[2] and found[2].endswith(".")
    assert found[3].startswith("Frau ") and found[3].split(",")[0].endswith("a") and "Weber" not in found[3] and "Stone" not in found[3]
    same = surrogates.draw_surrogates(spark.range(300).selectExpr("'phone' AS kind", "lpad(id, 4, '0') AS identity"), "k")
    assert same.count() == same.select("surrogate").distinct().count() == 300


def test_names_are_replaced_as_wholes_and_alone(spark):
    # All names here are made up for the test.
    texts = ["Mrs. Smith-Jones met Mr O'Neil.", "Mr. John Stone and Mr. Stone; Mrs. Stone's", "Frau Weber called. Weber was late.", "Dr. Anna Lee, Frau Dr. Lee", "Weber and Lee stay here 1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("names", F.lit("clash"))
    found = [r["text"] for r in surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()]
    for text, names in zip(found, ["Smith Jones Neil", "John Stone", "Weber", "Anna Lee"], strict=False):
        assert not any(name in text for name in names.split())
    assert re.fullmatch(r"Mrs\. \w+a-\w+a met Mr \w+\.", found[0])
    man, woman = re.fullmatch(r"Mr\. \w+ (\w+) and Mr\. \1; Mrs\. (\w+)'s", found[1]).groups()
    assert woman == man + "a"
    assert re.fullmatch(r"Frau (\w+a) called\. \1 was late\.", found[2])
    assert re.fullmatch(r"Dr\. \w+ (\w+), Frau Dr\. \1a", found[3]) and found[4] == texts[4]


def test_very_long_values_are_replaced(spark):
    # All personal data and secrets here are made up for the test.
    long = ["x@" + "a." * 20_000 + "org", "ab12" * 5_000, "word " * 50_000 + "me@mail.test.org"]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    found = surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()
    assert [r["replaced"] for r in found] == [1, 1, 1] and not any(r["text"] in long for r in found)
    assert found[2]["text"].startswith("word " * 50_000) and "a.a" not in found[0]["text"]
    assert surrogates.replace_entities(docs.limit(0), "k").count() == 0


def test_secrets_are_found_in_any_case_and_quotes(spark):
    # All secrets here are made up for the test.
    secrets = ["9233A8EC" * 5, "hunter-zwei", "s3cretvalue", "correct horse battery", "ABCDEFAB" * 4, "AKIA" + "QWERTYUI" * 2, "ghp_" + "abcdef" * 6]
    forms = ['TOKEN = "{}"', "Password = '{}'", '{{"api_key": "{}"}}', 'secret="{}"', "key {} here", "{}", "{}"]
    docs = spark.createDataFrame([(i, f.format(s)) for i, (f, s) in enumerate(zip(forms, secrets, strict=True))], "doc_id long, text string")
    found = surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()
    for row, form, secret in zip(found, forms, secrets, strict=True):
        before, after = form.format("|").split("|")
        new = row["text"][len(before) : len(row["text"]) - len(after)]
        assert row["text"] == before + new + after and row["replaced"] == 1
        assert len(new) == len(secret) and not set(secret.split()) & set(new.split())


def test_values_of_any_script_get_surrogates(spark):
    # All personal data and secrets here are made up for the test.
    values = ["********", "______", "пароль", "密码密码密码", "٩٨٨-٥٥٥-٢٤٨٥", "१२३-४५-६७८९"]
    texts = [f"password: {v}" for v in values[:4]] + [f"call {v} now" for v in values[4:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["text"], r["replaced"]) for r in surrogates.replace_entities(docs, "k").orderBy("doc_id").collect()]
    assert all(n == 1 and v not in text for v, (text, n) in zip(values, found, strict=True))
    assert all(text.startswith("password: ") for text, _ in found[:4])
    assert all(text[5] == v[0] and text.endswith(" now") and len(text) == len(old) for v, old, (text, _) in zip(values[4:], texts[4:], found[4:], strict=True))
    crowded = surrogates.draw_surrogates(spark.range(10).selectExpr("'phone' AS kind", "concat('1', id) AS identity"), "k")
    assert crowded.select("surrogate").distinct().count() == 10


def test_token_tree_equals_whole_encoding(spark):
    with open(tokens.vocabulary_path(), "rb") as f:
        whole = tokens._encoding(f.read())
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b ", " ", "\n", "é", "12", "'s", "!", "\x1c", "　", " the"]) for _ in range(rng.randrange(50)))
        ids = tokens.encode_tree(text, whole.encode_ordinary, leaf=rng.choice([1, 3, 8]))
        assert ids == whole.encode_ordinary(text)
        assert tokens.decode_tree(ids, whole.decode_bytes, leaf=2) == text.encode()
    docs = spark.createDataFrame([(0, "one two"), (1, None), (2, "")], "doc_id long, text string")
    coded = tokens.decode_tokens(tokens.encode_text(docs, tokens.vocabulary_path()), tokens.vocabulary_path())
    assert [bytes(r["decoded"]) for r in coded.orderBy("doc_id").collect()] == [b"one two", b"", b""]
