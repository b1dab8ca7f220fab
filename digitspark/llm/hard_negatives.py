"""Hard negatives of anchor vectors by bounds along a spanning tree of the anchors.

Anchors that lie near each other share a tree, whose edges are the shortest ones
that connect them. For a candidate c, the scores of two anchors differ by at most
their distance times the length of c. So once a parent's scores are known, they
bound those of its child, and only candidates whose bounds reach into the wanted
window of scores are scored again.

Candidates stay where Spark has put them. The trees come to them in passes of
bounded size, and each task returns its best few candidates for each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digitspark.llm.vectors import matrix, whole_vectors
from digitspark.runtime import new_work_dir, ship_package
from digitspark.sources.tables import read_table

TREE_ANCHORS = 1024
PASS_BYTES = 32 << 20  # of the anchors' vectors that tasks get at once
CANDIDATES = 2048  # scored at a time
SLACK = 1 + 1e-9  # above the rounding error of a distance
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Windows:
    """Wanted scores: for each anchor (row) some windows from ``least`` to ``most``, of which the best ``keep`` candidates count.

    Candidates have the anchor's own label if ``same_label``, else another one.
    """

    least: np.ndarray
    most: np.ndarray
    keep: int
    same_label: bool


def spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """Anchors of one tree in an order that puts parents first, with the parent's place (-1: root) and its distance."""
    points = np.stack(anchors["vector"].to_numpy()).astype(float)
    near = np.full(len(points), np.inf)
    parent = np.full(len(points), -1)
    place = np.full(len(points), -1)
    near[0] = 0
    order, edges = [], []
    for step in range(len(points)):
        k = int(np.where(place < 0, near, np.inf).argmin())
        place[k] = step
        order.append(k)
        edges.append(near[k])
        away = np.sqrt(np.square(points - points[k]).sum(1))
        closer = (place < 0) & (away < near)
        near[closer], parent[closer] = away[closer], step
    tree = anchors.iloc[order]
    return tree.assign(place=np.arange(len(tree)), parent=parent[order], edge=edges)


def plant(anchors: DataFrame, width: int, tree_anchors: int = TREE_ANCHORS) -> tuple[DataFrame, int]:
    """Spanning trees of about ``tree_anchors`` anchors each, and their number.

    Anchors whose first entries have the same signs go together. A group too large for one tree,
    such as many copies of a vector, is dealt over several by the hash of the id.
    """
    bits = min(width, 12, max(0, (anchors.count() // tree_anchors).bit_length() - 1))
    signs = sum((F.when(F.col("vector")[k] < 0, 1 << k).otherwise(0) for k in range(bits)), F.lit(0))
    grouped = anchors.withColumn("_signs", signs)
    dealt, trees = [], 0
    for row in grouped.groupBy("_signs").count().orderBy("_signs").collect():  # at most 4,096 groups
        dealt.append((row["_signs"], trees, -(-row["count"] // tree_anchors)))
        trees += dealt[-1][2]
    plan = anchors.sparkSession.createDataFrame(dealt, "_signs int, _first long, _trees long")
    tree = F.col("_first") + F.pmod(F.xxhash64("vec_id"), F.col("_trees"))
    placed = grouped.join(F.broadcast(plan), "_signs").select(tree.alias("tree"), "vec_id", "label", "vector")
    schema = "tree long, vec_id long, label long, vector array<long>, place int, parent int, edge double"
    return placed.groupBy("tree").applyInPandas(spanning_tree, schema), trees


def bounded_scores(tree: dict, vectors: np.ndarray, lengths: np.ndarray, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of a tree, the candidates that may be wanted and their exact scores.

    ``wanted(k, low, high)`` marks the candidates whose score for anchor k, between low and high, may be.
    """
    low = np.empty((len(tree["vectors"]), len(vectors)))
    high = np.empty_like(low)
    for k, (anchor, parent, edge) in enumerate(zip(tree["vectors"], tree["parents"], tree["edges"], strict=True)):
        if parent < 0:
            low[k] = high[k] = vectors @ anchor
            rows = np.flatnonzero(wanted(k, low[k], high[k]))
        else:
            reach = lengths * (edge * SLACK)
            np.subtract(low[parent], reach, out=low[k])
            np.add(high[parent], reach, out=high[k])
            rows = np.flatnonzero(wanted(k, low[k], high[k]))
            if 4 * len(rows) > len(vectors):  # then one product for all is cheaper, and gives the children exact bounds
                low[k] = high[k] = vectors @ anchor
                rows = rows[wanted(k, low[k], high[k])[rows]]
            else:
                low[k, rows] = high[k, rows] = vectors[rows] @ anchor
        yield k, rows, low[k, rows]


def best_candidates(candidates: DataFrame, trees: list[dict], windows: list[Windows]) -> DataFrame:
    """(anchor_id, slot, vec_id, score, rank): the best candidates in each window of each anchor, higher scores and then smaller ids first."""
    shared = candidates.sparkSession.sparkContext.broadcast((trees, windows))
    keep = windows[0].keep

    def search(batches):
        forest, asked = shared.value
        found = [np.full((*w.least.shape, keep), -np.inf) for w in asked]
        ids = [np.full(f.shape, -1, np.int64) for f in found]
        for batch in batches:
            for at in range(0, len(batch), CANDIDATES):
                part = batch.slice(at, CANDIDATES)
                names, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                vectors = matrix(part.column("vector")).astype(float)
                lengths = np.sqrt(np.square(vectors).sum(1))
                for tree, window, best, best_ids in zip(forest, asked, found, ids, strict=True):

                    def wanted(k, low, high, tree=tree, window=window, best=best):
                        least = np.maximum(window.least[k], best[k, :, -1]).min(initial=np.inf)
                        fits = (high >= least) & (low <= window.most[k].max(initial=-np.inf))
                        return fits & ((labels == tree["labels"][k]) == window.same_label) & (names != tree["ids"][k])

                    for k, rows, scores in bounded_scores(tree, vectors, lengths, wanted):
                        for slot in range(best.shape[1]):
                            fits = (scores >= max(window.least[k, slot], best[k, slot, -1])) & (scores <= window.most[k, slot])
                            if fits.any():
                                both = np.concatenate([best[k, slot], scores[fits]])
                                both_ids = np.concatenate([best_ids[k, slot], names[rows[fits]]])
                                order = np.lexsort((both_ids, -both))[:keep]
                                best[k, slot], best_ids[k, slot] = both[order], both_ids[order]
        for tree, best, best_ids in zip(forest, found, ids, strict=True):
            k, slot, place = np.nonzero(best > -np.inf)
            yield pa.record_batch({"anchor_id": tree["ids"][k], "slot": slot.astype(np.int32), "vec_id": best_ids[k, slot, place],
                                   "score": best[k, slot, place].astype(np.int64)})

    partial = candidates.select("vec_id", "label", "vector").mapInArrow(search, "anchor_id long, slot int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine(rows: DataFrame, is_anchor: Column, width: int, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    ``rows`` (vec_id, label, and vector: whole numbers of length ``width``) must be a written table with one row for
    each vec_id. A row's score is its inner product with the anchor. An anchor's positives are its ``positives``
    best-scored other rows of its label; a positive's negatives are the ``negatives`` best-scored rows of other labels
    whose score is between ``percent`` of the positive's. Ties go to the smaller vec_id. An anchor alone in its label,
    and a positive without such rows, have no result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    planted, count = plant(rows.where(is_anchor), width)
    forest_folder = new_work_dir(spark, "trees")
    planted.write.parquet(forest_folder)
    planted = spark.read.parquet(forest_folder)
    at_once = max(1, PASS_BYTES // (8 * max(1, width) * TREE_ANCHORS))
    for first in range(0, count, at_once):
        anchors = planted.where(F.col("tree").between(first, first + at_once - 1)).toPandas()
        trees = []
        for _, tree in anchors.sort_values(["tree", "place"]).groupby("tree"):
            trees.append({"ids": tree["vec_id"].to_numpy(), "labels": tree["label"].to_numpy(), "vectors": np.stack(tree["vector"].to_numpy()).astype(float),
                          "parents": tree["parent"].to_numpy(), "edges": tree["edge"].to_numpy()})
        anywhere = [np.full((len(t["ids"]), 1), np.inf) for t in trees]
        nearest = best_candidates(rows, trees, [Windows(-w, w, positives, True) for w in anywhere]).toPandas()
        windows = []
        for tree in trees:
            own = nearest[nearest["anchor_id"].isin(tree["ids"])]
            places = pd.Series(np.arange(len(tree["ids"])), tree["ids"])[own["anchor_id"]].to_numpy()
            least, most = np.full((len(tree["ids"]), positives), np.inf), np.full((len(tree["ids"]), positives), -np.inf)
            score = own["score"].to_numpy()
            least[places, own["rank"] - 1] = -(-percent[0] * score // 100)
            most[places, own["rank"] - 1] = percent[1] * score // 100
            windows.append(Windows(least, most, negatives, False))
        pairs = spark.createDataFrame(nearest.assign(slot=nearest["rank"] - 1)[["anchor_id", "slot", "vec_id", "score"]],
                                      "anchor_id long, slot int, positive_id long, positive_score long")
        found = best_candidates(rows, trees, windows).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found.join(pairs, ["anchor_id", "slot"]).selectExpr("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives in the embeddings table, with every fiftieth row as an anchor.

    To have rows that lie among those of another label, every seventh row takes the label after its own. Entries are
    compared in steps of 1/256. Rows without a label or a whole vector take no part.
    """
    table = read_table(spark, tables_dir, "embeddings").where("label is not null").dropDuplicates(["vec_id"])
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    rows, width = whole_vectors(table.select("vec_id", label.alias("label"), F.col("embedding").alias("vector")), "vector", scale=256)
    return mine(rows, F.col("vec_id") % 50 == 0, width)
