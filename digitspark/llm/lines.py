"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared as sets of character shingles. MinHash signatures are cut into
bands, and lines that share a band are compared exactly unless they are already
connected. Connected lines form a component, of which the first occurrence stays.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks, flat_bytes, lower_ascii, mix, span_hashes, word_bounds
from digitspark.llm.graph import bucket_edges, components, saved, shared_buckets, unused_name
from digitspark.llm.sketches import jaccard, signatures
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

SHINGLE = 8  # bytes of a shingle
BANDS, ROWS = 10, 4  # finds a pair of similarity 0.8 with probability 0.995
SKETCHED_BYTES = 1 << 18  # text hashed at a time, which takes many times its size in memory
MIN_SIMILARITY = 0.8
MIN_BYTES = SHINGLE + 3  # shorter lines have under four shingles, so that only equal ones reach the similarity
LIKELY = 0.6  # estimated similarity from which longer lines are compared exactly: three standard errors below


def compared(flat: np.ndarray) -> np.ndarray:
    """The bytes by which lines are compared: A to Z lower-cased and white space as blanks."""
    table = lower_ascii().copy()
    table[9:14] = 32
    return table[flat]


def shingles(flat: np.ndarray) -> np.ndarray:
    """Hash of the ``SHINGLE`` compared bytes from each position."""
    padded = np.concatenate([compared(flat), np.zeros(SHINGLE, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, SHINGLE)[: len(flat)]
    return mix(np.ascontiguousarray(windows).view(np.uint64).reshape(-1))


def sketch_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place, line, bands) for each line with a word; line is a 64-bit hash of its bytes.

    Lines under ``MIN_BYTES`` have no bands: they are only compared exactly, by the hash of their compared bytes.
    """

    def sketch(batches):
        for batch in chunks(batches, limit=SKETCHED_BYTES):
            flat, offsets = flat_bytes(batch.column("text"))
            starts, ends, bounds = word_bounds(flat, offsets, b"\n")
            words = np.diff(np.searchsorted(word_bounds(flat, offsets)[0], np.concatenate([starts, [len(flat)]])))
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            # A line's place counts every newline before it in its text, empty lines included.
            breaks = np.flatnonzero(flat == 10)
            place = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[row])
            keep = words > 0
            starts, ends, row, place = starts[keep], ends[keep], row[keep], place[keep]
            long = ends - starts >= MIN_BYTES
            lengths = (ends - starts)[long] - SHINGLE + 1
            edges = np.concatenate([[0], np.cumsum(lengths)])
            hashes = shingles(flat)[np.repeat(starts[long] - edges[:-1], lengths) + np.arange(edges[-1])]
            table = signatures(hashes, edges, BANDS * ROWS).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.zeros(table.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + table[:, :, k])
            lines = np.where(long, span_hashes(flat, starts, ends), span_hashes(compared(flat), starts, ends))
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array(row)), "place": place.astype(np.int32), "line": lines.view(np.int64),
                "bands": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(long * BANDS)]).astype(np.int32), keys.ravel().view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, place int, line long, bands array<long>")


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, bytes) for the line hashes of ``wanted``, each once."""

    def cut(batches):
        for batch in chunks(batches):
            flat, offsets = flat_bytes(batch.column("text"))
            starts, ends, _ = word_bounds(flat, offsets, b"\n")
            hashes, first = np.unique(span_hashes(flat, starts, ends), return_index=True)  # a very common line leaves once
            lines = [flat[a:b].tobytes() for a, b in zip(starts[first], ends[first], strict=True)]
            yield pa.record_batch({"line": hashes.view(np.int64), "bytes": pa.array(lines, pa.binary())})

    lines = docs.select("text").mapInArrow(cut, "line long, bytes binary")
    return lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.first("bytes").alias("bytes"))


def _line_comparer(lines: pa.ChunkedArray):
    """Compares lines exactly if their sizes and signatures leave a similarity of ``MIN_SIMILARITY`` possible."""
    flat, offsets = flat_bytes(pa.array(lines.to_pylist(), pa.binary()).cast(pa.string()))
    lengths = np.maximum(1, np.diff(offsets) - SHINGLE + 1)
    edges = np.concatenate([[0], np.cumsum(lengths)])
    hashes = shingles(flat)[np.repeat(offsets[:-1] - edges[:-1], lengths) + np.arange(edges[-1])]
    table = signatures(hashes, edges, BANDS * ROWS)
    distinct = cache(lambda k: np.unique(hashes[edges[k] : edges[k + 1]]))

    def within(start: int, stop: int):
        own, short = table[start:stop], lengths[start:stop] < 2 * BANDS * ROWS
        return (lambda i, rows: ((own[rows] == own[i]).mean(1) >= LIKELY) | short[rows],
                lambda i, j: _alike(distinct(start + i), distinct(start + j)))

    return within


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    return min(len(a), len(b)) >= MIN_SIMILARITY * max(len(a), len(b)) and jaccard(a, b) >= MIN_SIMILARITY


def similar_lines(docs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the hashes of all lines with ``MIN_SIMILARITY`` of their shingles in common."""
    lines = sketched.where(F.size("bands") > 0).groupBy("line").agg(F.first("bands").alias("bands"))
    members = lines.select(F.explode("bands").alias("bucket"), F.col("line").alias("id"))
    members = shared_buckets(members)
    texts = _line_texts(docs, members.select(F.col("id").alias("line")).distinct())
    return bucket_edges(members, texts.select(F.col("line").alias("id"), F.col("bytes").alias("value")), _line_comparer)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, places): the lines of each document that repeat an earlier one, by document id and place."""
    sketched = saved(sketch_lines(docs.where("doc_id is not null")), "sketches")
    groups = components(similar_lines(docs, sketched)).withColumnRenamed("node", "line")
    # Each line's first place, then each component's: a very common line meets itself in no join.
    first = sketched.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first")).join(groups, "line", "left")
    first = first.groupBy(F.coalesce("component", "line")).agg(F.min("first").alias("first")).select("first.*")
    again = sketched.select("doc_id", "place").join(first, ["doc_id", "place"], "left_anti")
    return again.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(docs: DataFrame, removed: str = "n_removed") -> DataFrame:
    """``docs`` with every line that repeats an earlier one taken out, and how many went as column ``removed``.

    Lines without a word always stay, as do rows without an id. Rows that share an
    id count as one document. All columns are kept, but for one named ``removed``; n_chars, where there is one, is counted anew.
    """
    ship_package(docs.sparkSession)
    key, places = unused_name(docs, "id"), unused_name(docs, "places")
    drop = repeated_lines(docs).select(F.col("doc_id").alias(key), F.col("places").alias(places))
    joined = docs.join(drop, F.col("doc_id") == F.col(key), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text, removed: F.coalesce(F.size(places), F.lit(0))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changed).select(*[c for c in docs.columns if c != removed], removed)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
