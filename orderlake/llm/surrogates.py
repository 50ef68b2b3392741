"""Replace personal data and secrets in texts by made-up values of the same kind."""

from __future__ import annotations

import itertools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Forms of address that tell a woman, a man or neither. "Frau Dr. Weber" has two.
TITLES = {
    "woman": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|г-жа",
    "man": "Mr|Herr|Monsieur|Señor|Sr|Г-н|г-н",
    "person": "Dr|Prof|Professor|Doctor|Doktor",
}
PART = r"(?:\p{Lu}['’]\p{L}+|\p{Lu}\p{L}+)(?:-\p{L}+|['’]\p{Lu}\p{L}*)*+"
NAME = rf"[. ] ?(?:(?:{TITLES['person']})[. ] ?){{0,3}}+{PART}(?: {PART})?"
SECRET_NAME = r"(?i:password|passwd|secret|api_key|token)[\"']? ?[=:] ?"
# The kinds of values, in the order in which they are tried at a place in the text.
PATTERNS = {
    # Possessive, so that Java matches the labels in a loop; otherwise each takes a part of its stack.
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    "address": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    "secret": r"(?<!\w)(?:AKIA[A-Z\d]{16}|[\da-fA-F]{32,}+|gh[pousr]_\w{36})(?!\w)"
    rf"|(?<!\w){SECRET_NAME}(?:\"[^\"\r\n]{{6,100}}+(?=\")|'[^'\r\n]{{6,100}}+(?=')|[\"']?[^\s\"',;]{{6,}})",
    **{kind: rf"(?<!\w)(?:{titles}){NAME}" for kind, titles in TITLES.items()},
}
ENTITY = "(?U)" + "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of these holds no such value.
HINT = (
    rf"[\p{{Nd}}@]|\b(?:{'|'.join(TITLES.values())})\b"
    r"|(?iu:passw|secret|api_key|token)|AKIA|gh[pousr]_|[a-fA-F]{32}"
)
# What comes before the part to replace: a form of address, or the name of a secret.
LEAD = rf"(?U)^(?:{SECRET_NAME}[\"']?|(?:(?:{'|'.join(TITLES.values())})[. ] ?){{1,4}}+)"
# Digits stand for the same number however they are grouped.
GROUPED = ["iban", "card", "social", "phone"]
# The decimal digits of all scripts, in runs from 0 to 9.
DIGITS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
FEMININE = "aа"  # Latin and Cyrillic
LETTERS = {"latin": ("bcdfghklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрстфхч", "аеиоу")}


def _found(text: str) -> Column:
    none = F.array().cast("array<string>")
    return F.when(F.col(text).rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(none)


def _described(found: DataFrame) -> DataFrame:
    """The parts of the ``found`` values: ``kind``, ``lead``, ``core`` and the ``identity`` that all spellings share.

    A name has a part for each word, all others have one. ``lead`` comes before
    the part and stays. ``gender`` is that of a name's form of address.
    """
    kind = F.lit("secret")
    for name in [*TITLES, "secret", "phone", "social", "card", "iban", "address", "email"]:
        kind = F.when(F.col("value").rlike(f"(?U)^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    lead = F.when(F.col("kind").isin("secret", *TITLES), F.regexp_extract("value", LEAD, 0)).otherwise("")
    found = found.withColumn("kind", kind).withColumn("lead", lead).withColumn("core", F.expr("substring(value, length(lead) + 1)"))
    named = F.col("kind").isin(*TITLES)
    words = F.regexp_extract_all("core", F.lit("[ -]?[^ -]+"), F.lit(0))
    found = found.select(
        *[c for c in found.columns if c not in ("value", "kind", "lead", "core")],
        F.when(named, F.col("kind")).alias("gender"),
        F.when(named, "name").otherwise(F.col("kind")).alias("kind"),
        "lead",
        F.posexplode(F.when(named, words).otherwise(F.array("core"))).alias("part", "core"),
    )
    between = F.when(F.col("part") > 0, F.left("core", F.lit(1))).otherwise(F.col("lead"))
    found = found.withColumn("lead", between).withColumn("core", F.when(F.col("part") > 0, F.expr("substring(core, 2)")).otherwise(F.col("core")))
    identity = (
        F.when(F.col("kind").isin(GROUPED), F.regexp_replace("core", r"[^\p{Nd}A-Za-z]", ""))
        .when(F.col("kind") == "secret", F.col("core"))
        .otherwise(F.lower("core"))
    )
    return found.withColumn("identity", identity)


def _drawn(key: str) -> Column:
    """A surrogate for ``identity``, drawn by the key, the kind and the number of the ``attempt``.

    Each character gives way to one of its class: a digit of its script, a
    letter (Latin but for Cyrillic ones) or, in secrets, a sign; white space,
    ``_`` and ``-`` stay beside letters or digits. Numbers keep their first digit, which tells the
    country or the issuer. Mail goes to a reserved domain. Names are drawn in
    their own script; ``-a`` makes them a woman's. Names, numbers and
    secrets get longer with the attempts, so that a free one is always found.
    """
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity", "attempt").cast("binary"), 256)

    def pick(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), (F.pmod(F.xxhash64(seed, i), F.lit(len(letters))) + 1).cast("int"), F.lit(1))

    def alike(value: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            return (
                F.when((i == 0) & F.col("kind").isin(GROUPED), c)
                .when(c.rlike("[0-9]"), pick("0123456789", i))
                .when(c.rlike("[a-f]") & value.rlike("^[0-9A-Fa-f]+$"), pick("abcdef", i))
                .when(c.rlike("[A-F]") & value.rlike("^[0-9A-Fa-f]+$"), pick("ABCDEF", i))
                .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i))
                .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
                .when(c.rlike(r"[\s_-]") & value.rlike(r"[\p{L}\p{Nd}]"), c)
                .when(c.rlike(r"\p{Nd}"), native_digit(c, i))
                .when(c.rlike("[А-ЯЁ]"), F.upper(pick(cyrillic, i)))
                .when(c.rlike(r"\p{IsCyrillic}"), pick(cyrillic, i))
                .when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
                .when(c.rlike(r"[\p{L}\p{M}]"), pick("abcdefghijklmnopqrstuvwxyz", i))
                .when(F.col("kind") == "secret", pick("!#$%&*+./=?@^~", i))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(value, ""), one), "")

    cyrillic = "".join(LETTERS["cyrillic"])

    def native_digit(c: Column, i: Column) -> Column:
        run = F.floor((F.instr(F.lit(DIGITS), c) - 1) / 10) * 10
        return F.substring(F.lit(DIGITS), (run + F.pmod(F.xxhash64(seed, i), F.lit(10)) + 1).cast("int"), F.lit(1))

    more = F.transform(F.sequence(F.lit(0), F.floor(F.col("attempt") / 4).cast("int")), lambda i: F.when(i > 0, pick("0123456789", -100 - i)).otherwise(""))

    def name(script: str) -> Column:
        consonants, vowels = LETTERS[script]
        pairs = F.sequence(F.lit(1), F.greatest(F.lit(2), F.length("identity") / 2).cast("int") + F.floor(F.col("attempt") / 4).cast("int"))
        stem = F.array_join(F.transform(pairs, lambda i: F.concat(pick(consonants, i), pick(vowels, -i))), "")
        return F.concat(stem, F.lit(consonants[8]))

    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    host = F.array_join(F.transform(F.sequence(F.lit(-8), F.lit(-1)), lambda i: pick("abcdefghijklmnopqrstuvwxyz", i)), "")
    return (
        F.when(F.col("kind") == "email", F.concat(alike(F.substring_index("identity", "@", 1)), F.lit("@"), host, F.lit(".example")))
        .when(F.col("kind") == "address", F.array_join(octets, "."))
        .when(F.col("kind") == "name", F.when(F.col("identity").rlike("[а-я]"), name("cyrillic")).otherwise(name("latin")))
        .otherwise(F.concat(alike(F.col("identity")), F.array_join(more, "")))
    )


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One ``surrogate`` for each row of ``entities`` (``kind``, ``identity``), all different.

    A surrogate that another entity has, or that is itself a value found in
    the texts, is drawn again with the next attempt. Few are, so the later
    passes are small, and as surrogates get longer there is always an end.
    """
    entities = stored(entities.distinct())
    names = entities.where("kind = 'name'").select(F.regexp_replace("identity", f"[{FEMININE}]$", ""))
    values = entities.select(F.col("identity").alias("surrogate")).union(names)
    waiting, settled = entities, None
    for attempt in itertools.count():
        drawn = stored(waiting.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _drawn(key)).drop("attempt"))
        winner = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "identity")).alias("w")).select("w.*", "surrogate")
        winner = winner.join(values, "surrogate", "left_anti")
        if settled is not None:
            winner = winner.join(settled.select("surrogate"), "surrogate", "left_anti")
        winner = stored(winner.select("kind", "identity", "surrogate"))
        settled = winner if settled is None else settled.union(winner)
        waiting = stored(drawn.drop("surrogate").join(winner, ["kind", "identity"], "left_anti"))
        if waiting.isEmpty():
            return settled


def replace_entities(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all personal data and secrets in ``text`` replaced by surrogates.

    Found are mail and IP addresses, phone, card, social security and account
    numbers, access keys, passwords, and names after a form of address. Parts of
    such names are also replaced where they occur alone in the same text. A value
    gets the same surrogate wherever it occurs and however it is spaced or
    capitalised, and so does each part of a name, but for a woman's ending; two
    values never share one, nor does a surrogate equal a value of the texts. Without ``key`` the surrogates can't be traced back. What
    surrounds the values stays as it is.

    Adds ``replaced``, the number of values (names alone don't count); an input column of that name is
    replaced. Null texts stay null with 0. Null or repeated ids do no harm.
    """
    docs = docs.drop("replaced")
    places = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(_found(text)).alias("at", "value")
    )
    places = stored(_described(places.distinct()))
    surrogates = draw_surrogates(places.select("kind", "identity"), key)

    upper = (F.col("core") == F.upper("core")) & (F.col("core") != F.lower("core"))
    ending = F.when(F.col("surrogate").rlike(r"\p{IsCyrillic}"), FEMININE[1]).otherwise(FEMININE[0])
    drawn = F.concat("surrogate", F.when(F.col("gender") == "woman", ending).otherwise(""))
    grouped = F.expr(
        r"array_join(transform(sequence(1, length(core)), i -> CASE WHEN substring(core, i, 1) RLIKE r'[\p{Nd}A-Za-z]' THEN "
        r"substring(surrogate, length(regexp_replace(left(core, i), r'[^\p{Nd}A-Za-z]', '')), 1) ELSE substring(core, i, 1) END), '')"
        " || substring(surrogate, length(identity) + 1)"
    )
    shaped = (
        F.when(F.col("kind").isin(GROUPED), grouped)
        .when(F.col("kind") == "secret", drawn)
        .when(upper, F.upper(drawn))
        .when(F.col("kind") == "name", F.initcap(drawn))
        .otherwise(drawn)
    )
    parts = places.join(surrogates, ["kind", "identity"]).withColumn("new", shaped)
    named = F.when(F.col("kind") == "name", F.struct("core", "new"))
    values = parts.groupBy("id", "text_hash", "at").agg(
        F.array_sort(F.collect_list(F.struct("part", F.concat("lead", "new").alias("new"))))["new"].alias("new"),
        F.collect_list(named).alias("names"),
    )
    values = values.select("id", "text_hash", F.struct("at", F.array_join("new", "").alias("new")).alias("new"), "names")
    names = F.array_sort(F.flatten(F.collect_list("names")))
    new = values.groupBy("id", "text_hash").agg(F.array_sort(F.collect_list("new"))["new"].alias("new"), names.alias("names"))
    new = stored(new)

    same = F.col(f"d.{doc_id}").eqNullSafe(F.col("n.id")) & (F.xxhash64(F.col(f"d.{text}")) == F.col("n.text_hash"))
    # Only texts with such values are shuffled.
    holds = F.coalesce(F.col(text).rlike(HINT) & F.col(text).rlike(ENTITY), F.lit(False))
    joined = docs.where(holds).alias("d").join(new.alias("n"), same, "left").select("d.*", F.when(F.col("n.new").isNotNull(), F.struct("n.new", "n.names")).alias("replaced"))

    def woven(between: Column, values: Column) -> Column:
        return F.array_join(F.zip_with(between, values, lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), "")

    # Names without their form of address, replaced in what lies between the values.
    alone = F.concat(F.lit(r"(?U)(?<![\w-])(?:"), F.array_join(F.array_distinct("replaced.names.core"), "|"), F.lit(r")(?![\w-])"))

    def without_names(between: Column, names: Column) -> Column:
        found = F.regexp_extract_all(between, names, F.lit(0))
        return woven(F.split(between, names, -1), F.transform(found, lambda w: F.filter("replaced.names", lambda n: n["core"] == w)[0]["new"]))

    between = F.split(text, ENTITY, -1)
    between = F.when(F.size("replaced.names") > 0, F.transform(F.array(alone), lambda names: F.transform(between, lambda b: without_names(b, names)))[0]).otherwise(between)
    cut = F.when(F.col("replaced").isNotNull(), woven(between, F.col("replaced.new"))).otherwise(F.col(text))
    columns = [cut.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    changed = joined.select(*columns, F.coalesce(F.size("replaced.new"), F.lit(0)).alias("replaced"))
    return changed.union(docs.where(~holds).select("*", F.lit(0)))


def documents_without_personal_data(spark: SparkSession, tables: str, key: str = "orderlake") -> DataFrame:
    """The stored documents with surrogates for personal data; pass a secret ``key`` for real data."""
    return replace_entities(read_table(spark, tables, "documents"), key)
