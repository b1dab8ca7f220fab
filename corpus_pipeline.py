"""Turn a table of raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns of ``docs``; the last one returns where each document's tokens go. A null or empty
text fails the quality rules. Rows that repeat a document, id included, count as one document
and stay or go together. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm import decontaminate, lines, near_documents, packing, quality
from digitspark.llm.graph import saved, unused_name
from digitspark.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge(docs, read_table(spark, tables_dir, "labels"))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents that this leaves with fewer words than the quality rules ask for.

    What is left of a near copy is such a fragment: its edited lines without their context.
    """
    removed = unused_name(docs, "n_removed")
    cleaned = lines.remove_repeated_lines(docs, removed)
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return cleaned.where((F.col(removed) == 0) | (n_words >= quality.MIN_WORDS)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    copies = near_documents.near_documents(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "stage")
    return docs
