"""The corpus pipeline over a small made-up corpus with exact and near copies and benchmark passages."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")


def text(seed, lines=10, words=14):
    """Invented lines of invented words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"]) for _ in range(rng.randint(2, 4)))
    return "\n".join(" ".join(word() for _ in range(words)).capitalize() + "." for _ in range(lines))


def written(spark, folder, texts):
    rows = [(k, t, "kept", k % 3, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, places string, _id int, n_removed string").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(bool(t) and "###" not in t)) for k, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(999, 2))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_copies_junk_and_benchmark_passages_go(spark, tmp_path):
    originals = [text(k) for k in range(30)]
    edited = originals[3].split("\n")
    edited[4] = text(77, 1)
    copies = [originals[0], "\n".join(edited), originals[5].replace(" ", "  ", 3)]
    junk = ["### " * 60, None, "", "short"]
    leaked = [f"{text(50)}\n{text(999, 2)}\n{text(51)}"]
    folder = written(spark, tmp_path, [*originals, *copies, *junk, *leaked])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "places", "_id", "n_removed"], name
        docs = corpus_pipeline.saved(docs, "stage")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == dict(enumerate(originals))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == set(range(30))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0
