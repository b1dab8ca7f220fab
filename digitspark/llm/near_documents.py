"""Documents that share most of their word 5-grams: a Jaccard self-join by chosen paths.

Signatures stand for the sets of 5-grams. A run starts with all documents in one bucket and
splits every large bucket on sampled signature elements that its members share; similar
sets stay together with a known probability, and runs repeat until the target recall. Small
buckets are compared directly, and so are those whose members are mostly alike, which splitting
would only copy. Groups found this way are then compared exactly, block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks, flat_bytes, lower_ascii, mix, span_hashes, window_hashes, word_bounds
from digitspark.llm.graph import bucket_edges, components, saved, shared_buckets
from digitspark.llm.sketches import own_values, signatures
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

GRAM = 5
SIZE = 64  # elements of a signature
MIN_SIMILARITY = 0.8
LIKELY = 0.62  # estimated similarity from which a pair is compared exactly: three standard errors below
FEW = 48  # signature values of its own under which a set's estimates scatter too much: two of them are compared by their sizes
TARGET_RECALL = 0.99
SMALL = 32  # members of a bucket that is split no further
DENSE = 0.6  # part of its parent from which a bucket is split no further: members that share so much are mostly alike
DEPTH = 6
BLOCK = 256  # sets on each side of one exact comparison


def runs_needed(recall: float = TARGET_RECALL, similarity: float = MIN_SIMILARITY) -> int:
    """Runs after which a pair has shared a bucket with probability ``recall``.

    A shared bucket passes on 1 shared child on average (a Poisson number), ``DEPTH`` times at most.
    """
    lost = 0.0
    for _ in range(DEPTH):
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def gram_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word 5-grams, one text after the other, and their bounds.

    A text of fewer words has one gram of all its words; a text without words has none.
    """
    flat, offsets = flat_bytes(column)
    flat = lower_ascii()[flat]
    starts, ends, bounds = word_bounds(flat, offsets)
    words, counts = span_hashes(flat, starts, ends), np.diff(bounds)
    grams = window_hashes(np.concatenate([words, np.zeros(GRAM, np.uint64)]), GRAM)
    sizes = np.where(counts >= GRAM, counts - GRAM + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(sizes)])
    out = grams[np.repeat(bounds[:-1] - edges[:-1], sizes) + np.arange(edges[-1])]
    for k in np.flatnonzero((counts > 0) & (counts < GRAM)):
        out[edges[k]] = window_hashes(words[bounds[k] : bounds[k + 1]], int(counts[k]))[0]
    return out, edges


def _sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, grams, signature): a hash of the whole set, and its signature, followed by the set's size where that is small."""

    def sketch(batches):
        for batch in chunks(batches):
            grams, edges = gram_hashes(batch.column("text"))
            some = np.flatnonzero(np.diff(edges))
            table = signatures(grams, edges, SIZE)[some]
            sizes = np.zeros((len(some), 1), np.uint32)
            for k in np.flatnonzero(own_values(table).sum(1) < FEW):
                sizes[k] = len(np.unique(grams[edges[some[k]] : edges[some[k] + 1]]))
            whole = np.add.reduceat(grams, edges[some]) if len(some) else grams[:0]
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array(some)), "grams": mix(whole).view(np.int64),
                "signature": pa.array([row.tobytes() for row in np.hstack([table, sizes])], pa.binary())})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sketch, "doc_id long, grams long, signature binary")


# How often a member's element is sampled when a bucket is split: similar sets then share one child on average.
_CHANCE = np.uint64(int(2**64 / (MIN_SIMILARITY * SIZE)))
_ELEMENTS = mix(np.arange(1, SIZE + 1, dtype=np.uint64))


def _child(sampled: np.ndarray, elements: np.ndarray) -> np.ndarray:
    return mix(sampled + elements.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(len(signatures), -1)


def _tables(batches, rows: int = 4096):
    """Batches in slices with their signatures as a matrix, without the sizes."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, _matrix(part.column("signature"))[:, :SIZE]


def _first_buckets(sets: DataFrame) -> DataFrame:
    """(bucket, id, parent) after every run has split all sets (id, signature) once; parent is the size of the bucket that was split."""

    def split(batches):
        for part, table in _tables(batches):
            for run in range(runs_needed()):
                sampled = mix(_ELEMENTS ^ np.uint64(run))
                for element in np.flatnonzero(sampled < _CHANCE):
                    yield pa.record_batch({"bucket": _child(sampled[element], table[:, element]), "id": part.column("id")})

    return sets.select("id", "signature").mapInArrow(split, "bucket long, id long").withColumn("parent", F.lit(sets.count()))


def _children(members: DataFrame) -> DataFrame:
    """Split buckets: each member (bucket, id, n, signature) moves to the buckets of the sampled elements it holds."""

    def split(batches):
        for part, table in _tables(batches):
            sampled = mix(np.array(part.column("bucket"), np.int64).view(np.uint64)[:, None] ^ _ELEMENTS[None, :])
            row, element = np.nonzero(sampled < _CHANCE)
            rest = part.select(["id", "n"]).take(pa.array(row))
            yield pa.record_batch({"bucket": _child(sampled[row, element], table[row, element]), "id": rest.column("id"), "parent": rest.column("n")})

    return members.select("bucket", "id", "n", "signature").mapInArrow(split, "bucket long, id long, parent long")


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges (a, b) connecting sets (id, signature) that are likely similar."""
    members, leaves = saved(_first_buckets(sets), "paths"), None
    for depth in range(DEPTH):
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = members.join(sizes, "bucket")
        done = F.lit(depth == DEPTH - 1) | (F.col("n") <= SMALL) | (F.col("n") >= DENSE * F.col("parent"))
        whole = sized.where(done).select("bucket", "id")
        leaves = whole if leaves is None else leaves.unionByName(whole)
        if depth == DEPTH - 1:
            break
        members = saved(_children(sized.where(~done).join(sets, "id")), "paths")
        if members.isEmpty():
            break

    return bucket_edges(shared_buckets(leaves.distinct()), sets.withColumnRenamed("signature", "value"), _signature_comparer)


def _signature_comparer(values: pa.ChunkedArray):
    """Compares sets by how many elements of their signatures agree, and two small sets by how many rule the similarity out.

    Similar sets differ in no more elements than a quarter of the smaller one. Each bin whose own values differ takes one
    such element, so small similar sets are always found, and hardly any others. A set of unknown size may differ in every bin.
    """
    matrix = _matrix(values)
    table, own_only = matrix[:, :SIZE], own_values(matrix[:, :SIZE])
    few = own_only.sum(1) < FEW
    own_only = np.where(own_only, table, 0)
    most = matrix[:, SIZE] * (1 / MIN_SIMILARITY - 1) if matrix.shape[1] > SIZE else np.full(len(matrix), SIZE)

    def within(start: int, stop: int):
        every, own, small, differing = (x[start:stop] for x in (table, own_only, few, most))

        def likely(i: int, rows: np.ndarray) -> np.ndarray:
            both = small[rows] & small[i]
            found = np.zeros(len(rows), bool)
            found[~both] = (every[rows[~both]] == every[i]).mean(1) >= LIKELY
            found[both] = (own[rows[both]] != own[i]).sum(1) <= np.minimum(differing[rows[both]], differing[i])
            return found

        return likely, lambda i, j: True

    return within


def similar_rows(sets: list[np.ndarray]) -> np.ndarray:
    """Boolean matrix: which sets have ``MIN_SIMILARITY`` of their union in common."""
    sizes = np.array([len(s) for s in sets], np.float32)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common >= MIN_SIMILARITY * (sizes[:, None] + sizes[None, :] - common)


def least_connected(similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the least id among all rows connected to it."""
    least = ids
    while True:
        now = np.minimum(least, np.where(similar, least[None, :], ids.max()).min(1))
        if (now == least).all():
            return now
        least = now


def _exact_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, partner, links) from comparing all sets within each group; groups has id, component and copies.

    A group is cut into blocks of ``BLOCK`` sets and each pair of blocks is one task's work, so that
    no task holds a large group. links counts documents; partner, the least id connected to id in a task, ties similar ones.
    """

    def grams(batches):
        for batch in chunks(batches):
            found, edges = gram_hashes(batch.column("text"))
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.record_batch({"id": batch.column("id"), "set": pa.array(sets, pa.binary())})

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(groups.select("id"), "id", "left_semi").dropDuplicates(["id"])
    members = groups.join(sizes, "component").join(texts.mapInArrow(grams, "id long, set binary"), "id")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other")
    dealt = members.withColumn("block", block).select("*", other).select(
        "component", F.least("block", "_other").alias("x"), F.greatest("block", "_other").alias("y"), "block", "id", "copies", "set")

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, blocks = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        similar = similar_rows([np.frombuffer(s, np.uint64) for s in table.column("set").to_pylist()])
        if table.column("x")[0] != table.column("y")[0]:
            similar &= blocks[:, None] != blocks[None, :]
        np.fill_diagonal(similar, False)
        return pa.table({"id": ids, "partner": least_connected(similar, ids), "links": (similar @ copies).astype(np.int64)})

    return dealt.groupBy("component", "x", "y").applyInArrow(compare, "id long, partner long, links long")


def near_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row with an id: its group's least id, and how many other documents it is similar to.

    Two documents are linked if the Jaccard similarity of their 5-gram sets is 0.8 or more; linked
    documents share a class. Texts without words are linked to nothing, as are null ones. Rows that repeat an id are one document.
    """
    ship_package(docs.sparkSession)
    sketched = saved(_sketch(docs), "signatures")
    sets = saved(sketched.groupBy("grams").agg(F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies"), F.first("signature").alias("signature")), "sets")
    likely = components(candidate_edges(sets.select("id", "signature"))).withColumnRenamed("node", "id")
    links = saved(_exact_links(docs, likely.join(sets.select("id", "copies"), "id")), "links")
    classes = components(links.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (sets.select("grams", "id", "copies").join(counts, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
             .select("grams", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    per_doc = sketched.select("doc_id", "grams").dropDuplicates(["doc_id"]).join(found, "grams").drop("grams")
    return docs.select("doc_id").where("doc_id is not null").join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_documents(read_table(spark, tables_dir, "documents"))
