"""Hard negatives against a comparison of all rows, and whitening against the covariance matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from digitspark.llm import hard_negatives, whitening
from digitspark.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string, n string"
ODD = [(9001, None, 1), (9002, [None, 1.0], 1), (9003, [float("nan"), 1.0], 2), (9004, [float("inf"), 1.0], 2), (9005, [0.1] * 12, None)]


def table(spark, folder, vectors, labels, odd=ODD):
    rows = [(k, [float(x) for x in v], int(label)) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    spark.createDataFrame([(*r, "own", "own") for r in [*rows, *odd]], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def made_vectors(seed=3, n=600):
    """Made-up vectors: close groups, many copies of one vector, and rows far from all others."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (12, 12))
    vectors = centres[rng.integers(0, 12, n)] + rng.normal(0, 0.05, (n, 12))
    vectors[100:220] = vectors[100]
    return vectors.astype(np.float32), rng.integers(0, 4, n)


def hard_negatives_of_all_pairs(vectors, labels):
    ids, whole = np.arange(len(vectors)), np.floor(256 * vectors.astype(float)).astype(np.int64)
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    found = []
    for k in ids[ids % 50 == 0]:
        scores = whole @ whole[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k]
        for p in [j for j in order if labels[j] == labels[k]][:5]:
            window = [j for j in order if labels[j] != labels[k] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(k, p, rank, j, scores[p], scores[j]) for rank, j in enumerate(window[:3], 1)]
    return sorted(tuple(map(int, r)) for r in found)


def test_hard_negatives_match_all_pairs(spark, tmp_path):
    vectors, labels = made_vectors()
    got = hard_negatives.embedding_negatives(spark, table(spark, tmp_path, vectors, labels))
    assert sorted(map(tuple, got.collect())) == hard_negatives_of_all_pairs(vectors, labels)


def test_many_trees_find_the_same(spark, tmp_path, monkeypatch):
    vectors, labels = made_vectors()
    rows = spark.read.parquet(f"{table(spark, tmp_path, vectors, labels, odd=[])}/embeddings.parquet")
    rows, width = whole_vectors(rows.select("vec_id", F.col("label").cast("long"), F.col("embedding").alias("vector")), "vector", 256)
    one = sorted(map(tuple, hard_negatives.mine(rows, F.col("vec_id") % 5 == 0, width).collect()))
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", 3 * 8 * width * hard_negatives.TREE_ANCHORS)
    monkeypatch.setattr(hard_negatives.plant, "__defaults__", (10,))
    assert one and sorted(map(tuple, hard_negatives.mine(rows, F.col("vec_id") % 5 == 0, width).collect())) == one


def test_bounds_spare_most_scores_of_close_anchors():
    vectors, _ = made_vectors()
    close = pd.DataFrame({"vector": list(np.floor(256 * vectors[100:200]))})
    tree = hard_negatives.spanning_tree(close)
    points = np.stack(tree["vector"].to_numpy())
    asked = []

    def wanted(k, low, high):
        scores = vectors.astype(float) @ points[k]
        assert (low <= scores + 1e-6).all() and (scores <= high + 1e-6).all()
        asked.append(int((high >= np.sort(scores)[-3]).sum()))
        return high >= np.sort(scores)[-3]

    parts = {"vectors": points, "parents": tree["parent"].to_numpy(), "edges": tree["edge"].to_numpy()}
    lengths = np.sqrt(np.square(vectors.astype(float)).sum(1))
    assert len(list(hard_negatives.bounded_scores(parts, vectors.astype(float), lengths, wanted))) == 100
    assert np.median(asked) < len(vectors) / 4


@pytest.mark.parametrize("n", [0, 1])
def test_hard_negatives_of_nothing(spark, tmp_path, n):
    vectors, labels = made_vectors(n=600)
    assert hard_negatives.embedding_negatives(spark, table(spark, tmp_path, vectors[:n], labels[:n])).count() == 0


def test_whitened_components(spark, tmp_path):
    vectors, labels = made_vectors()
    got = whitening.whitened_embeddings(spark, table(spark, tmp_path, vectors, labels, odd=ODD[:4])).toPandas()
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    n, centred = len(x), x - x.mean(0)
    sizes, axes = np.linalg.eigh(centred.T @ centred / n)
    for c in range(1, 9):
        rows = got[got["component"] == c].sort_values("vec_id")
        assert rows["vec_id"].tolist() == list(range(n)) and (rows["n"] == n).all()
        expected = centred @ axes[:, -c] / np.sqrt(sizes[-c])
        assert min(np.abs(rows["whitened"] - s * expected).max() for s in (1, -1)) < 1e-7
        assert np.allclose(rows["explained"], sizes[-c] / sizes.sum(), rtol=1e-9)
        assert rows["deviation"].tolist() == [int(d) for d in np.square(n * x - x.sum(0)).sum(1)]
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-8 and len(got) == 8 * n


def test_whitening_of_dependent_and_equal_vectors(spark, tmp_path):
    vectors, labels = made_vectors()
    vectors[:, 3:] = vectors[:, :3].repeat(3, axis=1)
    got = whitening.whitened_embeddings(spark, table(spark, tmp_path / "flat", vectors, labels, odd=[])).toPandas()
    assert got["component"].max() == 3 and abs(got[got["vec_id"] == 0]["explained"].sum() - 1) < 1e-9 and got["identity_error"][0] < 1e-6
    same = table(spark, tmp_path / "same", vectors[:1].repeat(9, axis=0), labels[:9], odd=[])
    assert whitening.whitened_embeddings(spark, same).count() == 0
    assert whitening.whitened_embeddings(spark, table(spark, tmp_path / "none", vectors[:0], labels[:0], odd=ODD[:4])).count() == 0
