"""An interpolated modified Kneser-Ney bigram model, counted in Spark and read by memory mapping.

Three kinds of sorted arrays make up a model, cut into shards in the checkpoint
folder: word hashes with their counts, word pairs with their counts, and what each word
needs as a context and as a continuation. Tasks send sorted, combined runs of
counts to the shard that owns their range, so a frequent word or pair arrives once per task.
Scoring tasks map the shards and touch only the pages they need.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks, flat_bytes, lower_ascii, span_hashes, word_bounds
from digitspark.runtime import filesystem, new_work_dir, ship_package
from digitspark.sources.tables import read_table

END = np.uint64(0x5DEECE66D1234567)  # the token that closes every text
RUN_KEYS = 4_000_000
MIN_SHARDS = 64
SHARD_BYTES = 64 << 20  # of text for each shard


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end, one text after the other, and their bounds."""
    flat, offsets = flat_bytes(column)
    flat = lower_ascii()[flat]
    starts, ends, bounds = word_bounds(flat, offsets)
    tokens = np.full(len(starts) + len(column), END, np.uint64)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    tokens[np.arange(len(starts)) + row] = span_hashes(flat, starts, ends)
    return tokens, bounds + np.arange(len(bounds))


def pack_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys as differences, all by byte position, so that Spark's compression removes their zeros."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = [a.view(np.uint8).reshape(len(a), -1).T.tobytes() for a in (steps, counts.astype(np.uint64))]
    return b"".join(planes)


def unpack_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(run, np.uint8).reshape(2, 8, -1)
    steps, counts = (np.ascontiguousarray(p.T).view(np.uint64)[:, 0] for p in planes)
    return np.cumsum(steps, dtype=np.uint64), counts


def _runs(keys: np.ndarray, weights: np.ndarray | None, edges: np.ndarray) -> pa.RecordBatch:
    """Combine equal keys and cut them at ``edges`` into one run per shard."""
    if weights is None:
        keys, counts = np.unique(keys, return_counts=True)
    else:
        counts = weights
    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    runs = [(k, pack_run(keys[a:b], counts[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.record_batch({"shard": pa.array([k for k, _ in runs], pa.int32()), "run": pa.array([r for _, r in runs], pa.binary())})


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a shard as distinct sorted keys with their total counts."""
    keys, counts = map(np.concatenate, zip(*map(unpack_run, table.column("run").to_pylist()), strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _write(folder: str, array: np.ndarray) -> str:
    """Write an array to a new file; a repeated task writes another one and only the reported one is used."""
    path = f"{folder}/{uuid.uuid4().hex}"
    system, place = filesystem(path)
    with system.open_output_stream(place) as out:
        out.write(array.tobytes())
    return path


@cache
def mapped(path: str, kind: str) -> np.ndarray:
    """A shard's array, memory-mapped; from a remote store by way of an unlinked local copy."""
    system, place = filesystem(path)
    if system.get_file_info(place).size == 0:
        return np.zeros(0, kind)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(place, kind, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(place) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r")


class Shard(NamedTuple):
    """Where a shard's keys and counts are, and how many there are."""

    keys: str
    counts: str
    size: int
    total: int
    low_counts: list[int]


SHARD = "shard int, keys string, counts string, size long, total long, low_counts array<long>"


def _count(runs: DataFrame, folder: str) -> dict[int, Shard]:
    """Merge the runs of each shard into its sorted arrays."""

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = _merge(table)
        low = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({"shard": table.column("shard")[:1], "keys": [_write(folder, keys)], "counts": [_write(folder, counts)],
                         "size": [len(keys)], "total": [int(counts.sum())], "low_counts": [low]})

    return {r["shard"]: Shard(*r[1:]) for r in runs.groupBy("shard").applyInArrow(merge, SHARD).collect()}


class Lookup:
    """Values of sorted keys that lie in several shards."""

    def __init__(self, shards: dict[int, Shard], edges: np.ndarray):
        self.shards, self.edges = shards, edges
        sizes = [shards[k].size if k in shards else 0 for k in range(len(edges) + 1)]
        self.first = np.concatenate([[0], np.cumsum(sizes)])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position among all keys (-1: absent) and count of each of the sorted ``keys``."""
        place, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        cuts = np.concatenate([[0], np.searchsorted(keys, self.edges), [len(keys)]])
        for k, shard in self.shards.items():
            part = keys[cuts[k] : cuts[k + 1]]
            if len(part):
                known = mapped(shard.keys, "uint64")
                at = np.minimum(np.searchsorted(known, part), len(known) - 1)
                hit = known[at] == part
                place[cuts[k] : cuts[k + 1]][hit] = self.first[k] + at[hit]
                count[cuts[k] : cuts[k + 1]][hit] = mapped(shard.counts, "uint64")[at[hit]]
        return place, count


def discounts(low: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many keys have count 1 to 4."""
    n1, n2, n3, n4 = (max(1, n) for n in low)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(k - (k + 1) * y * b / a, 0.1), k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


class Model(NamedTuple):
    """Words, pairs, and per word its totals as a context and its number of distinct predecessors."""

    words: dict[int, Shard]
    word_edges: np.ndarray
    pairs: dict[int, Shard]
    pair_edges: np.ndarray
    contexts: dict[int, str]
    followed: dict[int, Shard]
    followed_edges: np.ndarray


def _pair_keys(tokens: np.ndarray, bounds: np.ndarray, words: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Key (context number, word number) of each token, and the training count of its word.

    Numbers are positions among the sorted word hashes; the start of a text has the number
    after the last word, an unknown word the one after that.
    """
    size = int(words.first[-1])
    distinct, which = np.unique(tokens, return_inverse=True)
    place, count = words.find(distinct)
    number = np.where(place < 0, size + 1, place)[which].astype(np.uint64)
    before = np.roll(number, 1)
    before[bounds[:-1]] = size
    return before << np.uint64(32) | number, count[which]


def fit(docs: DataFrame) -> Model:
    """Count the words and word pairs of every text (null: empty) of ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "ngrams")
    filesystem(folder)[0].create_dir(filesystem(folder)[1])
    docs = docs.select("text")
    shards = max(MIN_SHARDS, (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // SHARD_BYTES)
    even = np.arange(1, shards, dtype=np.uint64) * np.uint64(2**64 // shards)

    def gather(keys_of, edges):
        def run(batches):
            held, size = [], 0
            for batch in chunks(batches):
                held.append(keys_of(*token_hashes(batch.column("text"))))
                size += len(held[-1])
                if size >= RUN_KEYS:
                    yield _runs(np.concatenate(held), None, edges)
                    held, size = [], 0
            if size:
                yield _runs(np.concatenate(held), None, edges)
        return docs.mapInArrow(run, "shard int, run binary")

    words = _count(gather(lambda tokens, bounds: tokens, even), folder)
    lookup = Lookup(words, even)
    size = int(lookup.first[-1])
    if size + 2 > 1 << 32:
        raise ValueError(f"{size} distinct words are more than a pair of word numbers holds")
    numbers = (np.arange(1, shards) * (size + 2) // shards).astype(np.uint64)
    pair_edges = numbers << np.uint64(32)
    pairs = _count(gather(lambda tokens, bounds: _pair_keys(tokens, bounds, lookup)[0], pair_edges), folder)

    starts = np.concatenate([[0], numbers, [size + 2]]).astype(np.int64)
    listed = spark.createDataFrame([(k, s.keys, s.counts) for k, s in pairs.items()] or [(-1, "", "")], "shard int, keys string, counts string").where("shard >= 0")

    def summarize(batches):
        for batch in batches:
            for k, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("shard", "keys", "counts")), strict=True):
                keys, counts = mapped(keys, "uint64"), mapped(counts, "uint64")
                context = (keys >> np.uint64(32)).astype(np.int64) - starts[k]
                table = np.zeros((starts[k + 1] - starts[k], 4), np.uint64)
                table[:, 0] = np.bincount(context, counts, len(table))
                for level in (1, 2, 3):
                    table[:, level] = np.bincount(context[np.minimum(counts, 3) == level], minlength=len(table))
                path = _write(folder, table)
                runs = _runs(keys & np.uint64(0xFFFFFFFF), None, numbers)
                yield pa.record_batch({"shard": runs.column(0), "run": runs.column(1), "context": pa.array([k] * len(runs), pa.int32()), "path": [path] * len(runs)})

    summary = new_work_dir(spark, "contexts")
    listed.repartition(max(1, len(pairs)), "shard").mapInArrow(summarize, "shard int, run binary, context int, path string").write.parquet(summary)
    read = spark.read.parquet(summary)
    contexts = {r["context"]: r["path"] for r in read.select("context", "path").distinct().collect()}
    return Model(words, even, pairs, pair_edges, contexts, _count(read.select("shard", "run"), folder), numbers)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id") -> DataFrame:
    """Log10 probability of each row's whole text (null: empty): (id, n_tokens, n_known, train_tokens, base_score, score).

    n_tokens counts the words and one end, n_known those met in training, and base_score
    is the text's score by word counts alone with 0.1 added to each.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches):
        m = shared.value
        words, pairs, followed = Lookup(m.words, m.word_edges), Lookup(m.pairs, m.pair_edges), Lookup(m.followed, m.followed_edges)
        size, total = int(words.first[-1]), sum(s.total for s in m.words.values())
        low = lambda shards: [sum(s.low_counts[k] for s in shards.values()) for k in range(4)]
        cut, cut_below = discounts(low(m.pairs)), discounts(low(m.followed))
        distinct_pairs = max(1, int(pairs.first[-1]))
        kinds = low(m.followed)
        spared = cut_below[1] * kinds[0] + cut_below[2] * kinds[1] + cut_below[3] * (int(followed.first[-1]) - kinds[0] - kinds[1])
        starts = np.concatenate([[0], m.followed_edges, [size + 2]]).astype(np.int64)
        for batch in chunks(batches):
            tokens, bounds = token_hashes(batch.column("text"))
            keys, count = _pair_keys(tokens, bounds, words)
            distinct, which = np.unique(keys, return_inverse=True)
            seen = pairs.find(distinct)[1]
            context, word = (distinct >> np.uint64(32)).astype(np.int64), distinct & np.uint64(0xFFFFFFFF)
            some, back = np.unique(word, return_inverse=True)
            before = followed.find(some)[1]
            below = ((before - cut_below[np.minimum(before, 3)]) / distinct_pairs + max(spared / distinct_pairs, 1e-9) / (size + 1))[back]
            stats = np.zeros((len(distinct), 4))
            cuts = np.searchsorted(context, starts)
            for k, path in m.contexts.items():
                if cuts[k + 1] > cuts[k]:
                    stats[cuts[k] : cuts[k + 1]] = mapped(path, "uint64").reshape(-1, 4)[context[cuts[k] : cuts[k + 1]] - starts[k]]
            times = np.maximum(stats[:, 0], 1)
            chance = np.where(stats[:, 0] > 0, (seen - cut[np.minimum(seen, 3)]) / times + stats[:, 1:] @ cut[1:] / times * below, below)
            base = np.log10((count + 0.1) / (total + 0.1 * (size + 1)))
            yield pa.record_batch({
                "id": batch.column(0), "n_tokens": np.diff(bounds), "n_known": np.add.reduceat((count > 0).astype(np.int64), bounds[:-1]),
                "train_tokens": np.full(len(batch), total), "base_score": np.add.reduceat(base, bounds[:-1]),
                "score": np.add.reduceat(np.log10(chance)[which], bounds[:-1])})

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(rate, schema).withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; those with crc32(doc_id) mod 10 = 0 are held out of the counts."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score(docs, fit(docs.where(F.coalesce(~held_out, F.lit(True)))))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
