"""Remove passages that were seen before, found by runs of whole sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table

# A sentence with the white space that follows it. Points inside numbers and
# addresses don't end one; a line break does.
SENTENCE = r"(?s).+?(?:[.!?]+\s+|\n\s*|$)"
RUN_SENTENCES = 2
# A passage of over 50 words that begins and ends inside a sentence still has
# about as many in whole ones; what is shorter is mostly a phrase or a notice.
PASSAGE_WORDS = 30


def remove_repeated_spans(
    docs: DataFrame,
    run: int = RUN_SENTENCES,
    passage_words: int = PASSAGE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the passages that occur earlier in the table.

    Every run of ``run`` consecutive sentences, however short, is hashed and
    matched over the whole table. The first occurrence, by ``key`` and then by
    place in the text, stays. Sentences covered by any other occurrence are cut
    from ``text``, also when both lie in one document, unless all covered
    sentences in a row together have under ``passage_words`` words: a shared
    phrase or heading isn't a passage. Spaces tell words apart. White space around sentences
    doesn't count. A passage that holds fewer whole sentences than a run stays.

    Adds ``sentences`` (their number) and ``removed`` (positions, from 0, of
    those removed); input columns of these names are replaced. What stays is
    unchanged to the byte. A null text stays null, with no sentences. Texts
    with fewer sentences than a run are kept. Rows that agree in ``key`` and
    text are treated as one occurrence; a null key sorts first.
    """
    docs = docs.drop("sentences", "removed")
    text_hash = F.xxhash64(text)
    found = F.filter(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0)), lambda s: s != "")
    bare = lambda s: F.btrim(s, F.lit(" \t\n\r\f\v"))
    words = lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit(""))) + 1
    hashed = docs.select(
        F.col(key).alias("key"),
        text_hash.alias("text_hash"),
        F.transform(found, lambda s: F.struct(F.xxhash64(bare(s)).alias("h"), words(bare(s)).alias("n"))).alias("s"),
    ).where(F.size("s") >= run)

    members = [F.expr(f"s[at + {i}]") for i in range(run)]
    hashes = [m["h"] for m in members]
    runs = hashed.select("*", F.explode(F.sequence(F.lit(0), F.size("s") - run)).alias("at")).select(
        F.xxhash64(*hashes).alias("span"), F.hash(*hashes).alias("span2"), "key", "text_hash", "at", F.array(*[m["n"] for m in members]).alias("words")
    )
    place = F.struct("key", "text_hash", "at")
    repeated = runs.groupBy("span", "span2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = stored(repeated.where("first <> last").drop("last"))
    later = runs.join(repeated, ["span", "span2"]).where(place != F.col("first"))
    covered = later.select("key", "text_hash", "at", F.posexplode("words").alias("i", "words"))
    covered = covered.select("key", "text_hash", (F.col("at") + F.col("i")).alias("at"), "words").distinct()
    in_text = Window.partitionBy("key", "text_hash").orderBy("at")
    stretches = covered.withColumn("passage", F.col("at") - F.row_number().over(in_text)).groupBy("key", "text_hash", "passage")
    stretches = stretches.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("words").alias("words"))
    long = stretches.where(F.col("words") >= passage_words).groupBy("key", "text_hash")
    removed = stored(long.agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed")))

    same = F.col(f"d.{key}").eqNullSafe(F.col("r.key")) & (F.xxhash64(F.col(f"d.{text}")) == F.col("r.text_hash"))
    joined = docs.alias("d").join(removed.alias("r").hint("merge"), same, "left").select("d.*", "r.removed")

    # What lies between the passages, each sentence touched once. Spark would
    # split the text anew for every passage if the sentences weren't bound here.
    start, end = F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last")), F.struct(F.lit(2**31 - 1).alias("first"), F.lit(0).alias("last"))
    before, after = F.concat(F.array(start), "removed"), F.concat("removed", F.array(end))

    def without_passages(sentences: Column) -> Column:
        between = lambda a, b: F.array_join(F.slice(sentences, a["last"] + 2, b["first"] - a["last"] - 1), "")
        return F.array_join(F.zip_with(before, after, between), "")

    cut = F.when(F.col("removed").isNotNull(), F.transform(F.array(found), without_passages)[0]).otherwise(F.col(text))
    positions = F.flatten(F.transform("removed", lambda r: F.sequence(r["first"], r["last"])))
    columns = [cut.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.size(found).alias("sentences"), F.coalesce(positions, F.array().cast("array<int>")).alias("removed"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents, each repeated passage left only where it comes first."""
    return remove_repeated_spans(read_table(spark, tables, "documents"))
