"""Language identification: multinomial naive Bayes over hashed character trigrams.

Trigrams lie within words, with one blank at each word's edge; letters are
lower-cased and everything else counts as blank. The model is a matrix of
log-probabilities, hash bucket x language, that Spark broadcasts to the tasks;
a batch of texts is scored by one lookup and one segmented sum.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

BUCKET_BITS = 16
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Code point -> lower-case letter, or 0 for anything that is not a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every trigram of the texts, in order, and how many precede each text (and the end)."""
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    middle = np.flatnonzero(letters[1:-1])
    a, b, c = letters[middle], letters[middle + 1], letters[middle + 2]
    hashed = ((a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA6B) + c) * np.uint32(0xC2B2AE35)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashed >> np.uint32(32 - BUCKET_BITS), np.searchsorted(middle, starts)


def fit(labelled: DataFrame, texts_per_language: int = 10_000, smoothing: float = 0.5) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn from ``labelled`` (columns text, lang).

    About ``texts_per_language`` texts of each language are read whole, chosen by a hash of
    the text; rows without text or language teach nothing. Returns the languages, the
    log-probability matrix and the log prior of each language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0)
    place = {lang: k for k, lang in enumerate(languages)}
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, texts_per_language / sizes[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(batches):
        totals = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for batch in chunks(batches):
            buckets, bounds = trigram_buckets(batch.column("text").to_pylist())
            rows = np.array([place[lang] for lang in batch.column("lang").to_pylist()], np.int64)
            keys = np.repeat(rows << BUCKET_BITS, np.diff(bounds)) + buckets[bounds[0] : bounds[-1]]
            totals += np.bincount(keys, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.record_batch({"key": used, "n": totals[used]})

    counts = np.full(len(languages) << BUCKET_BITS, smoothing)
    for row in chosen.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect():
        counts[row["key"]] += row["n"]
    counts = counts.reshape(len(languages), -1).T
    prior = np.array([sizes[k] for k in languages], float)
    return languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(prior / prior.sum())


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], id_column: str = "doc_id") -> DataFrame:
    """Language of each row's whole text: (id, lang_pred, score), score being its posterior probability.

    A text that is null or has no letter gets ``und`` with score 0, as does every
    text when nothing was learned. Rows are scored one by one, so repeated rows repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(model)

    def score(batches):
        languages, logs, prior = shipped.value
        for batch in chunks(batches, limit=max(1 << 16, (1 << 23) // max(4, len(languages)))):
            buckets, bounds = trigram_buckets([t or "" for t in batch.column("text").to_pylist()])
            names, best = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            known = np.flatnonzero(np.diff(bounds))
            if len(known) and languages:
                sums = np.add.reduceat(logs[buckets], bounds[known], axis=0, dtype=np.float64) + prior
                top = sums.argmax(1)
                best[known] = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                names[known] = np.array(languages, object)[top]
            yield pa.record_batch({"id": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": best})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; documents with crc32(doc_id) mod 3 = 1 are held out of the training."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = predict(docs, fit(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
