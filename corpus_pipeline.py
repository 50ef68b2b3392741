"""Prepare a training corpus from stored documents, stage by stage.

Texts without a letter go, one text of each group of near copies stays,
personal data gives way to surrogates, sources are mixed to target weights and
the texts are encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import language, mixing, ngrams, surrogates, tokens
from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are null or have no letter; name the language where it was missing.

    Without any labelled text to learn from, the missing ones are named ``und``.
    """
    told = language.predict_languages(docs.where(F.col("text").rlike(r"\p{L}")), language.learn_languages(docs))
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    groups = ngrams.similar_texts(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    safe = surrogates.replace_entities(docs, key="orderlake")
    return safe.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def in_target_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give the documents a ``position`` in an order that keeps each source's weight throughout."""
    return mixing.mix_sources(docs, mixing.SOURCE_SHARES, mixing.REST_SHARE)


def as_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every text, with its ``position`` in the mix.

    Stored rows are read back in any order, so training sorts by the position.
    """
    coded = tokens.encode_text(docs.select("position", "doc_id", "lang", "source", "text"), tokens.vocabulary_path())
    return coded.select("position", "doc_id", "lang", "source", "tokens")


STAGES = [
    ("language", with_language),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("mixing", in_target_mix),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents, each written before the next reads it."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
