"""Similar members of buckets, and connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks
from digitspark.runtime import new_work_dir

BLOCK = 2048  # members on each side of one comparison
Likely = Callable[[int, np.ndarray], np.ndarray]
Similar = Callable[[int, int], bool]
Comparer = Callable[[int, int], tuple[Likely, Similar]]


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint folder and read again: cuts lineage, survives lost executors."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from the columns of ``df`` in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones and itself) to the least of them."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = edges.join(least, "a")
    if large:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a, b); a component is named by its least node.

    Nodes are combined before each shuffle, so one node with very many edges does not
    meet them all in one task. Steps repeat until the edges no longer change.
    """
    edges = saved(edges.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long")), "edges")
    before = None
    while True:
        edges = saved(_star(_star(edges, True), False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``cell``; a group may span many batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if held and (last or held[-1].column("cell")[-1].as_py() != cells[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _connect(sides: np.ndarray, likely: Likely, similar: Similar) -> list[tuple[int, int]]:
    """Edges of a spanning forest of one group's similar pairs, by union-find; only pairs not yet connected are compared.

    ``likely(i, rows)`` marks the rows worth comparing with row i. If both values of ``sides`` occur, only rows of different sides are.
    """
    labels, edges = np.arange(len(sides)), []
    mixed = (sides != sides[0]).any()
    for i in range(len(sides) - 1):
        if len(edges) == len(sides) - 1:
            break
        apart = labels[i + 1 :] != labels[i]
        if mixed:
            apart &= sides[i + 1 :] != sides[i]
        rows = np.flatnonzero(apart) + i + 1
        for j in rows[likely(i, rows)]:
            if labels[j] != labels[i] and similar(i, j):
                labels[labels == labels[j]] = labels[i]
                edges.append((i, j))
    return edges


def shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, id, n): distinct members (bucket, id) of the buckets that hold two or more, written once.

    Of buckets with the same members only one is kept; n is its size.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("_set")).where("n > 1")
    return saved(members.join(sizes.groupBy("_set", "n").agg(F.min("bucket").alias("bucket")).drop("_set"), "bucket"), "buckets")


def bucket_edges(members: DataFrame, payload: DataFrame, comparer: Callable[[pa.ChunkedArray], Comparer]) -> DataFrame:
    """Edges (a, b) that connect all similar members of each bucket, without listing every pair.

    ``members`` comes from ``shared_buckets``; ``payload`` has one row per id with what is compared (binary column
    ``value``). A bucket is cut into blocks of ``BLOCK`` members and each pair of blocks is compared in one
    task, so a large bucket is shared by many. ``comparer`` takes the values of some rows and returns, for a group's bounds
    among them, the two functions that ``_connect`` asks.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = members.select("bucket", "id", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("side"), other).select(
        F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("cell"), "side", "id")

    def compare(batches):
        for table in _whole_groups(chunks(batches, "value")):
            cells, sides, ids = (table.column(c).to_numpy() for c in ("cell", "side", "id"))
            within = comparer(table.column("value"))
            bounds = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]]).tolist()
            edges = [(start + i, start + j) for start, stop in zip(bounds[:-1], bounds[1:], strict=True) if stop - start > 1
                     for i, j in _connect(sides[start:stop], *within(start, stop))]
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": ids[a], "b": ids[b]})

    grouped = dealt.join(payload, "id").repartition("cell").sortWithinPartitions("cell")
    return grouped.select("cell", "side", "id", "value").mapInArrow(compare, "a long, b long")
