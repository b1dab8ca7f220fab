"""Quality rules: text statistics in Spark SQL and a decision list learned from labelled documents.

Sequential covering grows one conjunction of thresholds at a time on two thirds
of the labelled rows, prunes it on the other third, and removes what it covers.
The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.runtime import new_work_dir
from digitspark.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED = 0.5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def repeated_words(words: Column) -> Column:
    """How many words of an array stand in a three-word window that the array holds twice or more."""
    three = F.lit(3).cast("long")

    def sorted_windows(hashes: Column, bits: Column) -> Column:
        # One long per window: its hash above, its position in the lowest bits; sorting brings equal windows together.
        window = lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2))
        keys = F.transform(hashes, lambda x, i: _shift("shiftleft", window(x, i), bits).bitwiseOR(i.cast("long")))
        return F.sort_array(F.slice(keys, F.lit(1), F.size(keys) - 2))

    def covered(keys: Column, bits: Column) -> Column:
        same = lambda x, y: _shift("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0
        twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | same(x, F.get(keys, i - 1)))
        low = _shift("shiftleft", F.lit(1).cast("long"), bits) - 1
        return _let(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low))), lambda places: F.aggregate(
            F.transform(places, lambda x, i: F.least(three, F.coalesce(F.get(places, i + 1) - x, three))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    counted = _let(F.length(F.bin(F.size(words).cast("long"))), lambda bits: _let(
        F.transform(words, lambda x: F.xxhash64(x)), lambda hashes: _let(
            sorted_windows(hashes, bits), lambda keys: covered(keys, bits))))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(counted)


def text_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts over each row's whole text (null: no words), with the id and nothing else of the row.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words as the base rules use
    them; n_capitals, n_marks (exclamation marks, bars and the like) and n_lines for the learned ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(F.col(id_column), text.alias("text")).select(
        "*", F.array_remove(F.split("text", SPACES + "+"), "").alias("_words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    return words.select(
        id_column,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s.,;:?'()-]")).cast("long").alias("n_marks"),
        F.size("_lines").cast("long").alias("n_lines"),
    )


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def measures() -> dict[str, Column]:
    """What the learned conditions compare, as shares of the text, for texts with a word."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "mark_share": F.col("n_marks") / chars,
        "repeated_share": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "words_per_line": F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


class Condition(NamedTuple):
    """A measure's bin is at least, or below, a threshold."""

    measure: int
    above: bool
    bin: int

    def holds(self, bins: tuple[int, ...]) -> bool:
        return (bins[self.measure] >= self.bin) == self.above


Cell = tuple[tuple[int, ...], int, int]  # bins of the measures, rejected rows, accepted rows


def _covered(cells: list[Cell], rule: list[Condition]) -> tuple[int, int]:
    bad = good = 0
    for bins, b, g in cells:
        if all(c.holds(bins) for c in rule):
            bad, good = bad + b, good + g
    return bad, good


def _precision(counts: tuple[int, int]) -> float:
    return (counts[0] + 1) / (sum(counts) + 2)


def grow(cells: list[Cell], n_bins: int, longest: int) -> list[Condition]:
    """Add the condition that most raises the rule's precision until it is pure or ``longest`` conditions long."""
    rule: list[Condition] = []
    while cells and len(rule) < longest and any(g for _, _, g in cells):
        best, best_gain = None, 0.0
        now = _precision(_covered(cells, []))
        for m in range(len(cells[0][0])):
            by_bin = [[0, 0] for _ in range(n_bins + 1)]
            for bins, b, g in cells:
                by_bin[bins[m]][0] += b
                by_bin[bins[m]][1] += g
            bad, good = 0, 0
            all_bad, all_good = sum(b for b, _ in by_bin), sum(g for _, g in by_bin)
            for k in range(1, n_bins + 1):
                bad, good = bad + by_bin[k - 1][0], good + by_bin[k - 1][1]
                for above, counts in ((False, (bad, good)), (True, (all_bad - bad, all_good - good))):
                    gain = counts[0] * (_precision(counts) - now)
                    if gain > best_gain:
                        best, best_gain = Condition(m, above, k), gain
        if best is None:
            break
        rule.append(best)
        cells = [c for c in cells if best.holds(c[0])]
    return rule


def learn_rules(growing: list[Cell], pruning: list[Cell], n_bins: int, min_precision: float = 0.9, longest: int = 4, most: int = 16) -> list[list[Condition]]:
    """Ordered rejecting rules; a rule counts only if it rejects two pruning rows or more, ``min_precision`` of them rightly."""
    rules: list[list[Condition]] = []
    while len(rules) < most and any(b for _, b, _ in growing):
        rule = grow(growing, n_bins, longest)
        worth = lambda r: (lambda bad, good: (bad - good) / (bad + good + 1))(*_covered(pruning, r))
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        bad, good = _covered(pruning, rule)
        if not rule or bad < max(2, min_precision * (bad + good)):
            break
        rules.append(rule)
        growing, pruning = ([c for c in cells if not all(x.holds(c[0]) for x in rule)] for cells in (growing, pruning))
    return rules


def fit_rules(labelled: DataFrame, max_rows: int = 20_000, n_bins: int = 16) -> Column:
    """The verdict "keep" as a conditional expression over ``text_statistics`` columns.

    ``labelled`` has those columns and ``quality`` (1 good, 0 bad). At most about ``max_rows``
    rows are used, chosen by a hash; without labels of both kinds every text is kept.
    """
    rows = labelled.where(~base_failed() & F.col("quality").isNotNull())
    share = min(1.0, max_rows / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64(*COUNTS), F.lit(1_000_003)) < share * 1_000_003)
    named = measures()
    rows = rows.select("quality", F.pmod(F.xxhash64("word_chars", "n_words"), F.lit(3)).alias("fold"), *[c.alias(k) for k, c in named.items()])
    bounds = rows.approxQuantile(list(named), [k / n_bins for k in range(1, n_bins)], 0.001)
    cuts = [sorted(set(b)) for b in bounds]
    # A value's bin is the number of cuts below it, so a condition "bin >= k" reads "above cut k".
    bins = [sum(((F.col(k) > c).cast("int") for c in cut), F.lit(0)).alias(f"b{i}") for i, (k, cut) in enumerate(zip(named, cuts, strict=True))]
    cells = rows.select("fold", "quality", *bins).groupBy("fold", *[f"b{i}" for i in range(len(cuts))]).agg(
        F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") != 0).alias("good")).collect()
    folds: tuple[list[Cell], list[Cell]] = ([], [])
    for row in cells:
        folds[row["fold"] == 0].append((tuple(row[1:-2]), row["bad"], row["good"]))
    verdict = F.lit(True)
    names = list(named)
    for rule in reversed(learn_rules(*folds, n_bins)):
        held = F.lit(True)
        for c in rule:
            value, cut = named[names[c.measure]], F.lit(cuts[c.measure][c.bin - 1])
            held = held & ((value > cut) if c.above else (value <= cut))
        verdict = F.when(held, F.lit(False)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Statistics, base_failed and kept for every row of ``docs``; ``labels`` has the id and ``quality``.

    Texts are read once: their statistics are written to the checkpoint folder and
    serve both learning and judging. A null text has no words and is not kept.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "statistics")
    text_statistics(docs, id_column).write.parquet(folder)
    stats = spark.read.parquet(folder)
    verdict = fit_rules(stats.join(labels.select(id_column, "quality"), id_column))
    return stats.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & verdict)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document, learned from the labels table."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
