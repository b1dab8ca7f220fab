"""Passages of a benchmark in a corpus, by edit distance.

An item with at most k edits is cut into k + 1 pieces, of which every copy keeps at
least one unedited. The pieces are looked up at every character of the corpus. Around
each hit, the copy must also share enough of the item's short runs of letters; what
passes is verified by the exact edit distance. No step loses a copy.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks, flat_bytes, lower_ascii, word_bounds
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

PIECE = 8  # characters of a piece that are looked up
GRAM = 4  # characters of the runs counted around a hit; one edit changes at most as many runs
GRAM_BITS = 12
COUNTED = 1 << 22  # characters around hits that are counted at a time
BLOCK_ITEMS = 20_000  # benchmark items searched for in one pass


def plain(text: str) -> str:
    """Lower-cased (A to Z) with single spaces: the form in which distances are counted."""
    return re.sub(r"[ \t-\r]+", " ", text).strip().translate({c: c + 32 for c in range(65, 91)})


def _squeeze(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in plain form, each with one blank before and after."""
    flat = lower_ascii()[flat]
    starts, ends, bounds = word_bounds(flat, offsets)
    space = np.ones(len(flat), bool)
    inside = np.zeros(len(flat) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    space = np.cumsum(inside[:-1]) == 0
    keep = ~space
    keep[starts[starts > 0] - 1] = True
    flat = np.where(space, np.uint8(32), flat)
    return flat[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _letters(text: str) -> np.ndarray:
    """One byte per character: equal for equal characters, and rarely for others."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (codes ^ codes >> np.uint32(8)).astype(np.uint8)


def _windows(letters: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` (up to 8) letters from each position as one number, zeros after the end."""
    padded = np.concatenate([letters, np.zeros(8, np.uint8)])
    whole = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(letters)]).view(np.uint64).reshape(-1)
    return whole << np.uint64(64 - 8 * width)


def _grams(letters: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` letters from each position."""
    return (_windows(letters, GRAM) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BITS)).astype(np.uint16)


class Pieces(NamedTuple):
    """Pieces of one width, sorted by key: the item each is from and where it stands there."""

    width: int
    keys: np.ndarray
    item: np.ndarray
    at: np.ndarray

    def hits(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each piece found in ``letters``: its item, where the item would begin, and the piece's own place."""
        bits = max(20, len(self.keys).bit_length() + 5)
        slot = lambda keys: keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
        taken = np.zeros(1 << bits, bool)
        taken[slot(self.keys)] = True
        windows = _windows(letters, self.width)
        maybe = np.flatnonzero(taken[slot(windows)])
        low, high = (np.searchsorted(self.keys, windows[maybe], side) for side in ("left", "right"))
        times = high - low
        piece = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.repeat(maybe, times)
        return self.item[piece], place - self.at[piece], place


def cut_items(texts: list[str], edits: list[int]) -> list[Pieces]:
    """Each text in one piece more than it may have edits."""
    by_width: dict[int, list[tuple[int, int, int]]] = {}
    for k, (text, most) in enumerate(zip(texts, edits, strict=True)):
        size = len(text) // (most + 1)
        width = min(size, PIECE)
        windows = _windows(_letters(text), width)
        by_width.setdefault(width, []).extend((int(windows[at]), k, at) for at in range(0, size * (most + 1), size))
    return [Pieces(width, *(np.array(x, kind) for x, kind in zip(zip(*sorted(rows), strict=True), (np.uint64, np.int64, np.int64), strict=True)))
            for width, rows in by_width.items()]


def edit_distance_within(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text`` and that part's end; None above ``most``."""
    at = text.find(item)
    if at >= 0:
        return 0, at + len(item)
    masks: dict[str, int] = {}
    for k, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << k
    size = len(item)
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, distance, best = every, 0, size, (size, 0)
    for end, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        cross = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(cross | up) & every, up & cross
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        line = same | down
        up, down = fall | ~(line | rise) & every, rise & line
        best = min(best, (distance, end))
    return best if best[0] <= most else None


def _rows_of_hits(item: np.ndarray, begin: np.ndarray, at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, begin and text of each hit, once for all pieces that agree; ``at`` is where the piece stands in the corpus."""
    row = np.searchsorted(offsets, at, side="right") - 1
    order = np.lexsort((item, row, begin))
    item, begin, row = item[order], begin[order], row[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (begin[1:] != begin[:-1]) | (row[1:] != row[:-1])
    return item[new], begin[new], row[new]


def _enough_grams(grams: np.ndarray, around: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Hits with at least ``least`` of their item's runs between ``low`` and ``high``."""
    passed = np.zeros(len(item), bool)
    sizes = high - low
    step = max(1, COUNTED // int(sizes.max(initial=1)))
    for start in range(0, len(item), step):
        part = slice(start, start + step)
        ends = np.cumsum(sizes[part])
        places = np.repeat(low[part] - ends + sizes[part], sizes[part]) + np.arange(ends[-1])
        shared = np.concatenate([[0], np.cumsum(grams.reshape(-1)[np.repeat(item[part] << GRAM_BITS, sizes[part]) + around[places]])])
        passed[part] = shared[ends] - shared[ends - sizes[part]] >= least[item[part]]
    return passed


def find_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, id_column: str = "doc_id") -> DataFrame:
    """Benchmark items in each row's whole text: (id, item_id, distance), one row per text row and item.

    An item is found within ``max_edits`` of its length, wherever its copy stands; one too short for a
    single edit is found as whole words. Items are taken in blocks of
    ``BLOCK_ITEMS``, so what is sent to the tasks stays bounded for a benchmark of any size. Null or
    empty texts and items match nothing; equal items are all reported.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        hits = _search(docs, [(r["item_id"], plain(r["text"])) for r in part], max_edits, id_column, benchmark)
        found = hits if found is None else found.unionByName(hits)
    return found


def _search(docs: DataFrame, items: list[tuple], max_edits: float, id_column: str, benchmark: DataFrame) -> DataFrame:
    items = [x for x in items if x[1]]
    edits = [min(int(max_edits * len(text)), len(text) - 1) for _, text in items]
    # Items too short for an edit are looked for as whole words.
    long = [k for k, most in enumerate(edits) if most > 0]
    texts, allowed = [items[k][1] for k in long], np.array([edits[k] for k in long], np.int64)
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast((items, np.array(long, np.int64), allowed, cut_items(texts, allowed.tolist())))

    def search(batches):
        items, long, allowed, pieces = index.value
        short = [(k, items[k][1]) for k in np.setdiff1d(np.arange(len(items)), long).tolist()]
        sizes = np.array([len(items[k][1]) for k in long], np.int64)
        least = sizes - GRAM + 1 - GRAM * allowed
        runs = [_grams(_letters(items[which][1]))[: max(0, size - GRAM + 1)] for which, size in zip(long, sizes, strict=True)]
        grams = np.zeros((len(long), 1 << GRAM_BITS), bool)
        for k, own in enumerate(runs):
            grams[k, own] = True
        seen = np.zeros(1 << GRAM_BITS, bool)
        for batch in chunks(batches):
            flat, offsets = _squeeze(*flat_bytes(batch.column("text")))
            whole = flat.tobytes().decode()
            offsets = np.concatenate([[0], np.cumsum(flat & 0xC0 != 0x80)])[offsets]
            letters = _letters(whole)
            around = _grams(letters)
            best: dict[tuple[int, int], int] = {}
            for group in pieces:
                item, begin, row = _rows_of_hits(*group.hits(letters), offsets)
                low = np.maximum(offsets[row], begin - allowed[item])
                high = np.minimum(offsets[row + 1], begin + sizes[item] + allowed[item])
                passed = _enough_grams(grams, around, item, low, high, least)
                for k, r, a, b in zip(*(x[passed].tolist() for x in (item, row, low, high)), strict=True):
                    which = int(long[k])
                    if best.get((r, which)) == 0:
                        continue
                    # Text that repeats a few of the item's runs lacks the others.
                    seen[around[a:b]] = True
                    enough = np.count_nonzero(seen[runs[k]]) >= least[k]
                    seen[around[a:b]] = False
                    if enough:
                        near = edit_distance_within(items[which][1], whole[a:b], int(allowed[k]))
                        if near:
                            best[r, which] = min(near[0], best.get((r, which), near[0]))
            if short:
                for r in range(len(batch)):
                    text = f" {whole[offsets[r] : offsets[r + 1]]} "
                    for which, words in short:
                        if f" {words} " in text:
                            best[r, which] = 0
            pairs = sorted(best)
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array([r for r, _ in pairs], pa.int64())),
                "item_id": pa.array([items[w][0] for _, w in pairs], item_type),
                "distance": pa.array([best[p] for p in pairs], pa.int64())})

    kind, item_kind = docs.schema[id_column].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    from pyspark.sql.pandas.types import to_arrow_type
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = docs.select(F.col(id_column).alias("id"), "text").mapInArrow(search, f"id {kind}, item_id {item_kind}, distance long")
    return found.withColumnRenamed("id", id_column)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, exactly or with a few edits, and the item."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
