"""Tell the language of whole texts by the letter sequences they contain."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

UNKNOWN = "und"
LONGEST = 3
BINS = 1 << 17
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def spectrum(text: str) -> np.ndarray:
    """Bins of all n-grams of 1 to 3 bytes that occur in ``text``, each once.

    A-Z count as a-z. Only presence counts, so the size is bounded by the
    number of bins however long the text.
    """
    codes = LOWER[np.frombuffer(text.encode(), np.uint8)]
    seen, grams = np.zeros(BINS, bool), codes
    for n in range(1, LONGEST + 1):
        seen[((grams + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(15)] = True
        grams = (grams[:-1] << np.uint32(8)) + codes[n:]
    return np.flatnonzero(seen)


def presence(texts: list[np.ndarray]) -> np.ndarray:
    """Spectra as rows of a matrix, scaled to length one."""
    rows = np.zeros((len(texts), BINS), np.float32)
    for row, bins in zip(rows, texts, strict=True):
        row[bins] = 1 / max(1, len(bins)) ** 0.5
    return rows


@dataclass
class LanguageModel:
    """Languages, and the weight of every n-gram bin for each of them."""

    languages: list[str]
    weights: np.ndarray


def fit(spectra: list[np.ndarray], languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression with Nyström landmarks.

    The kernel of two texts is the number of n-grams that occur in both,
    divided by the geometric mean of their numbers of n-grams. It is a product
    of the scaled presence vectors, so the landmarks' coefficients fold into
    one weight per n-gram and language, and scoring needs no landmark.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BINS, 0), np.float32))
    chosen = presence(spectra[:: max(1, len(spectra) // landmarks)][:landmarks])
    blocks = [presence(spectra[i : i + 256]) @ chosen.T for i in range(0, len(spectra), 256)]
    kernel, among = np.concatenate(blocks).astype(float), (chosen @ chosen.T).astype(float)
    target = np.array([[1.0 if lang == name else -1.0 for name in names] for lang in languages])
    normal = kernel.T @ kernel + ridge * len(spectra) * among + 1e-6 * np.eye(len(among))
    coefficients = np.linalg.lstsq(normal, kernel.T @ target, rcond=None)[0]
    return LanguageModel(names, (chosen.T @ coefficients.astype(np.float32)).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on up to ``per_language`` texts of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows lacking text or
    language don't count. The sample is drawn by a hash of the id, the same in
    every run. Only it reaches the caller's process, as n-gram sets of bounded
    size.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("n", F.row_number().over(draw)).where(F.col("n") <= per_language)
    sample = known.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"]).select("doc_id", "lang", "text")

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pa.array([spectrum(t) for t in batch.column(2).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], bins], names=["doc_id", "lang", "bins"])

    found = sample.mapInArrow(spectra, "doc_id long, lang string, bins array<int>").toArrow().sort_by("doc_id")
    return fit([np.asarray(b.values) for b in found["bins"]], found["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1.

    Each whole text gets the language with the highest regression value, which
    is near 1 for the right one and near -1 for the others; the score maps it
    to 0..1. A text that is null or has no letter gets ``und`` with score 0, as
    does every text if the model has no language. Ties go to the language that
    sorts first. Input columns named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score").withColumn("has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    at, names = docs.columns.index(text), docs.columns[:-1]
    schema = docs.drop("has_letter").schema.add("lang_pred", "string").add("score", "double")
    languages, weights = model.languages, model.weights

    def score(texts: list[str]) -> np.ndarray:
        spectra = [spectrum(t) for t in texts]
        ends = np.cumsum([0, *map(len, spectra)])[:-1]
        sums = np.add.reduceat(weights[np.concatenate(spectra)], ends)
        return sums / np.sqrt([[len(s)] for s in spectra])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                told = np.flatnonzero(rows.column(len(names)).to_numpy(zero_copy_only=False)) if languages else []
                best, scores = [UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows)
                if len(told):
                    values = score(rows.column(at).take(pa.array(told)).to_pylist())
                    scores[told] = np.clip((values.max(1) + 1) / 2, 0, 1)
                    for i, k in zip(told, values.argmax(1), strict=True):
                        best[i] = languages[k]
                columns = [*rows.columns[:-1], pa.array(best), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every stored document, learnt from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
