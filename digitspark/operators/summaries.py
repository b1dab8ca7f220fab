"""Headerless summary CSV lines: parsing, per-entity totals and reports.

A summary line holds 11 comma-separated fields: an entity id (letters then
7 digits), a tag (one non-ASCII character then 6 ASCII letters or digits) and
nine non-negative integer measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digitspark.functions.text import nfkc_array, strip_unicode_space
from digitspark.runtime import checkpoint_root
from digitspark.operators.ordering import value_ranks

MEASURES = [f"m{i}" for i in range(1, 10)]
N_FIELDS = 2 + len(MEASURES)
SUMMARY_SCHEMA = "entity_id STRING, tag STRING, " + ", ".join(f"{m} BIGINT" for m in MEASURES)


def _is_bigint(x: Column) -> Column:
    """An optional minus sign and ASCII digits that fit a BIGINT."""
    return x.rlike("^-?[0-9]+$") & x.try_cast("bigint").isNotNull()


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, ``reason``, ``entity_id``, ``tag`` and ``m1..m9`` to every line.

    Fields are NFKC-normalised and trimmed before checking, so case of the
    entity id, stray spaces and full-width digits do not matter.
    """
    raw = F.split(clean_line(F.col(line_col)), ",", -1)
    parts = lines.withColumn("_f", F.transform(nfkc_array(raw), strip_unicode_space))
    f = F.col("_f")
    measures = F.slice(f, 3, len(MEASURES))
    reason = (
        F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
        .when(F.exists(f, lambda x: x == ""), F.lit("empty_field"))
        .when(~F.lower(f[0]).rlike("^[a-z]+[0-9]{7}$"), F.lit("bad_entity"))
        .when(~f[1].rlike("^[^\\x00-\\x7F][A-Za-z0-9]{6}$"), F.lit("bad_tag"))
        .when(~F.forall(measures, _is_bigint), F.lit("not_integer"))
        .when(F.exists(measures, lambda x: x.try_cast("bigint") < 0), F.lit("negative"))
    )
    parts = parts.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    cols = [
        F.when(ok, F.lower(f[0])).alias("entity_id"),
        F.when(ok, f[1]).alias("tag"),
        *[F.when(ok, f[i + 2].try_cast("bigint")).alias(m) for i, m in enumerate(MEASURES)],
    ]
    return parts.select(*[c for c in lines.columns], "valid", "reason", *cols)


def distinct_lines(summary_lines: DataFrame) -> DataFrame:
    """One row per line_id (copies of a delivered file count once)."""
    return summary_lines.dropDuplicates(["line_id"])


def csv_parse(summary_lines: DataFrame) -> DataFrame:
    """One parsed row per distinct line with its first failing check, or typed fields when valid."""
    parsed = parse_lines(distinct_lines(summary_lines))
    return parsed.select("line_id", "file_name", "line_no", "valid", "reason", "entity_id", "tag", *MEASURES)


def keyed_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per key with the sum of every measure (combined map-side)."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def keyed_summary(parsed: DataFrame) -> DataFrame:
    """Totals of m1..m9 per (entity_id, tag) over valid parsed lines."""
    return keyed_totals(parsed.where(F.col("valid")), ["entity_id", "tag"], MEASURES)


def top_entities(summary: DataFrame, measure: str = "m6", top: int = 10) -> DataFrame:
    """The ``top`` rows with the largest ``measure``, ties by entity_id then tag, numbered from 1."""
    best = summary.orderBy(F.col(measure).desc(), "entity_id", "tag").limit(top)
    # At most ``top`` rows: numbering them in one partition is bounded.
    w = Window.orderBy(F.col(measure).desc(), "entity_id", "tag")
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "entity_id", "tag", F.col(measure).alias("value")
    )


def rollup_by_tag_char(summary: DataFrame) -> DataFrame:
    """Rows, distinct entities and measure totals per first character of the tag, plus a grand total."""
    with_char = summary.withColumn("tag_char", F.substring("tag", 1, 1))
    return with_char.rollup("tag_char").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.countDistinct("entity_id").alias("n_entities"),
        *[F.sum(m).alias(m) for m in MEASURES],
    )


def measure_ranks(summary: DataFrame) -> DataFrame:
    """Competition rank of every (entity_id, tag) row by the sum of its measures.

    The totals feed three branches (quantile buckets, ranks, row count), so they
    are written once to the checkpoint folder instead of being recomputed.
    """
    total = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))
    checkpoint_root(summary.sparkSession)
    with_total = summary.select("entity_id", "tag", total.alias("total")).checkpoint(eager=True)
    ranks = value_ranks(with_total.select("total"), "total", descending=True)
    n_rows = with_total.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_k", F.lit(0))
    out = (
        with_total.join(ranks.select("total", "rank"), "total")
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(n_rows), "_k")
    )
    pr = F.when(F.col("_rows") <= 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (F.col("_rows") - 1))
    return out.select("entity_id", "tag", "total", "rank", pr.alias("percent_rank"))


def tag_changes(parsed: DataFrame) -> DataFrame:
    """Entities with more than one distinct tag in valid lines, with the tag of their last line."""
    valid = parsed.where(F.col("valid"))
    return (
        valid.groupBy("entity_id")
        .agg(
            F.array_sort(F.collect_set("tag")).alias("tags"),
            F.max(F.struct("file_name", "line_no", "tag")).alias("_last"),
        )
        .where(F.size("tags") > 1)
        .select("entity_id", F.size("tags").cast("bigint").alias("n_tags"), "tags", F.col("_last.tag").alias("latest_tag"))
    )


def approx_distinct_entities(parsed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per file and overall: exact line count and an HLL estimate of distinct entities."""
    valid = parsed.where(F.col("valid"))
    per_file = valid.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("entity_id", lg_config_k).alias("_sk")
    )
    overall = per_file.agg(F.sum("lines").alias("lines"), F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias("file_name"), "lines", "_sk"
    )
    both = per_file.unionByName(overall)
    return both.select("file_name", "lines", F.hll_sketch_estimate("_sk").alias("entities"))


def file_report(summary_lines: DataFrame) -> DataFrame:
    """Per file: stored rows, distinct lines, most copies of a line, valid and rejected lines, BOM and CR counts."""
    per_line = summary_lines.groupBy("file_name", "line_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("line").alias("line"), F.first("line_no").alias("line_no")
    )
    parsed = parse_lines(per_line)
    return parsed.groupBy("file_name").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.max("_copies").alias("deliveries"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        F.coalesce(F.max(F.when(F.col("line_no") == 0, F.col("line").startswith("\ufeff"))), F.lit(False)).alias("bom"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("cr_lines"),
    )
