"""Jobs over headerless summary CSV lines and part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.operators import summaries as ops
from digitspark.sources import csv_parts
from digitspark.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "summary_lines")


def csv_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every distinct line; rejected lines also go to a quarantine table."""
    runtime.ship_package(spark)
    out = out_dir or runtime.new_work_dir(spark, "csv-parse")
    ops.csv_parse(_lines(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    texts = _lines(spark, tables_dir).select("line_id", "line").dropDuplicates(["line_id"])
    rejected = parsed.where(~F.col("valid")).select("line_id", "file_name", "line_no", "reason")
    rejected.join(texts, "line_id").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return parsed


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    runtime.ship_package(spark)
    return ops.csv_parse(_lines(spark, tables_dir))


def keyed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer totals of m1..m9 per (entity_id, tag) over valid summary lines, each line once."""
    return ops.keyed_summary(_parsed(spark, tables_dir))


def csv_write(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the keyed summary as headerless CSV part files and read them back."""
    folder = folder or runtime.new_work_dir(spark, "summary-csv")
    csv_parts.write_csv_parts(keyed_summary(spark, tables_dir), folder)
    return csv_parts.read_csv_strict(spark, folder, ops.SUMMARY_SCHEMA).drop("file_name")


def summary_top_entities(spark: SparkSession, tables_dir: str, measure: str = "m6") -> DataFrame:
    """The ten (entity_id, tag) rows with the largest total of one measure."""
    return ops.top_entities(keyed_summary(spark, tables_dir), measure)


def summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure totals per first character of the tag, with a grand total."""
    return ops.rollup_by_tag_char(keyed_summary(spark, tables_dir))


def summary_measure_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every (entity_id, tag) row by the sum of its nine measures."""
    return ops.measure_ranks(keyed_summary(spark, tables_dir))


def tag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities seen with more than one tag, with the tags and the latest one."""
    return ops.tag_changes(_parsed(spark, tables_dir))


def approx_distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part file and overall: exact line counts and HLL estimates of distinct entities."""
    return ops.approx_distinct_entities(_parsed(spark, tables_dir))


def summary_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part file: rows, lines, deliveries, valid and rejected lines, byte-order mark and carriage returns."""
    runtime.ship_package(spark)
    return ops.file_report(_lines(spark, tables_dir))


def summary_job(spark: SparkSession, in_folder: str, out_folder: str, quarantine_folder: str) -> DataFrame:
    """The summary job end to end over a folder of headerless CSV part files.

    Reads every line with its file name and line number, parses and checks it,
    writes rejected lines (file name, line number, reason) to
    ``quarantine_folder``, totals valid lines per (entity_id, tag), writes the
    totals as headerless CSV parts to ``out_folder`` and returns them read back.
    """
    runtime.ship_package(spark)
    lines = csv_parts.read_lines(spark, in_folder)
    parsed = ops.parse_lines(lines)
    staged = runtime.new_work_dir(spark, "summary-job-parsed")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    parsed.where(~F.col("valid")).select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(
        quarantine_folder
    )
    csv_parts.write_csv_parts(ops.keyed_summary(parsed), out_folder)
    return csv_parts.read_csv_strict(spark, out_folder, ops.SUMMARY_SCHEMA).drop("file_name")
