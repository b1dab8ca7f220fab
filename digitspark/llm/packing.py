"""Pack token streams into fixed-length training sequences by cutting-stock column generation.

A document longer than a sequence is cut into full pieces and a remainder; no
other document is cut. The length histogram of all pieces is a cutting-stock
problem: a linear program over patterns (how many pieces of each length class
share a sequence), whose useful patterns a knapsack recursion finds. The rounded
pattern counts are then handed out to the pieces by their rank in their class.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from digitspark.llm.flat_text import chunks
from digitspark.llm.tokens import word_tokenizer
from digitspark.operators.ordering import positions
from digitspark.runtime import new_work_dir, ship_package
from digitspark.sources.tables import read_table

END_ID = 2
SEQUENCE_TOKENS = 4096
LENGTH_CLASSES = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each whole text (null: empty), append ``END_ID`` and cut at multiples of ``size``.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of its ids as
    little-endian 32-bit integers) and doc_tokens. Repeated rows are packed as often as they stand there.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        tokenizer = word_tokenizer(definition.value)
        for batch in chunks(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = tokenizer.encode(text or "") + END_ID.to_bytes(4, "little")
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            columns[0] = columns[0].cast(batch.column(0).type)
            yield pa.record_batch(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable multiset of class sizes 1..capacity that fits, and its value."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        totals = values[:room] + best[room - 1 :: -1]
        last[room] = totals.argmax() + 1
        best[room] = totals[last[room] - 1]
    pattern, room = np.zeros(capacity, int), capacity
    while room and best[room] > 0:
        pattern[last[room] - 1] += 1
        room -= last[room]
    return best[capacity], pattern


def inverted(matrix: np.ndarray) -> np.ndarray:
    """Inverse by Gauss-Jordan elimination, without the threads of a linear algebra library, which can hang beside a Spark session."""
    size = len(matrix)
    both = np.hstack([matrix, np.eye(size)])
    for k in range(size):
        pivot = k + int(np.abs(both[k:, k]).argmax())
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        factors = both[:, k].copy()
        factors[k] = 0
        both -= np.outer(factors, both[k])
    return both[:, size:]


def cutting_patterns(counts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use each, covering ``counts[s - 1]`` pieces of every size s exactly.

    Sizes and the sequence's capacity, ``len(counts)``, are in the same unit. The
    program is solved by the simplex method with generated columns; what rounding
    down leaves over is packed first-fit by falling size.
    """
    capacity, sizes = len(counts), np.flatnonzero(counts) + 1
    if not len(sizes):
        return []
    fits = capacity // sizes
    columns = np.zeros((len(sizes), capacity), int)
    columns[np.arange(len(sizes)), sizes - 1] = fits
    inverse, used = np.diag(1.0 / fits), counts[sizes - 1] / fits
    for step in range(20 * capacity):
        prices = np.full(capacity, -1.0)
        prices[sizes - 1] = inverse.sum(0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern[sizes - 1]
        limits = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        leaving = int(limits.argmin())
        used = np.maximum(used - limits[leaving] * change, 0)
        used[leaving] = limits[leaving]
        columns[leaving] = pattern
        if step % 100 == 99:
            inverse = inverted(columns[:, sizes - 1].T)
        else:
            row = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, row)
            inverse[leaving] = row
    patterns, left = [], counts.copy()
    for column, times in zip(columns, np.floor(used + 1e-6).astype(int), strict=True):
        times = min([times, *(left[s] // column[s] for s in np.flatnonzero(column))])
        if times:
            patterns.append((int(times), column))
            left = left - times * column
    bins: list[list] = []
    for size in range(capacity, 0, -1):
        for _ in range(left[size - 1]):
            place = next((b for b in bins if b[0] >= size), None)
            if place is None:
                bins.append(place := [capacity, Counter()])
            place[0] -= size
            place[1][size] += 1
    for _, content in bins:
        patterns.append((1, np.array([content[s + 1] for s in range(capacity)])))
    return patterns


def assign_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS, classes: int = LENGTH_CLASSES) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, start, length, ...), which must be a written table.

    Lengths are rounded up to one of ``classes`` classes for the program, so the driver
    sees at most that many counts. Sequences hold at most ``size`` tokens, without gaps.
    """
    spark = pieces.sparkSession
    unit = size // classes
    pieces = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    counts = np.zeros(classes, int)
    for row in pieces.groupBy("_class").count().collect():
        counts[row["_class"] - 1] = row["count"]
    slots, first, ranks = [], 0, np.zeros(classes, int)
    for times, pattern in cutting_patterns(counts):
        for k in np.flatnonzero(pattern):
            slots.append((int(k) + 1, int(ranks[k]), int(ranks[k] + pattern[k] * times), first, times))
            ranks[k] += pattern[k] * times
        first += times
    plan = spark.createDataFrame(slots, "_class int, _from long, _to long, _first long, _times long")
    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1024))
    ranked = positions(pieces, ["_class"], spread, ["doc_id", "start"], out="_rank")
    rank = F.col("_rank")
    placed = ranked.join(F.broadcast(plan), "_class").where((rank >= F.col("_from")) & (rank < F.col("_to")))
    placed = placed.withColumn("sequence_id", F.col("_first") + (rank - F.col("_from")) % F.col("_times"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return placed.withColumn("offset", offset).drop("_class", "_rank", "_from", "_to", "_first", "_times")


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: the pieces of ``token_pieces`` with sequence_id and offset.

    Pieces are written to the checkpoint folder once, so that texts are tokenized once.
    An empty table gives no pieces; an empty or null text is the single ``END_ID``.
    """
    folder = new_work_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_file, size).write.parquet(folder)
    return assign_sequences(docs.sparkSession.read.parquet(folder), size)


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), default_tokenizer())
