"""Headerless UTF-8 CSV part files: strict reading, exact writing, and reading
raw lines with their file name and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.operators.ordering import positions


def read_csv_strict(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read every part file of ``folder`` with a declared schema; any malformed
    line (wrong field count, a value that does not fit its type) fails the read.
    Adds ``file_name``, the part file each row came from."""
    df = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("columnPruning", "false")  # else a query of few columns would pass over bad values in the others
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .csv(folder)
    )
    return df.select(F.col("_metadata.file_name").alias("file_name"), *df.columns)


def write_csv_parts(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headerless, unquoted UTF-8 CSV part files with LF line ends,
    replacing whatever ``folder`` held. Each line's bytes are its fields joined by commas."""
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every file in ``folder`` as (file_name, line_no, line).

    Lines are split on LF only, so a trailing carriage return stays in the line.
    Line numbers come from each file's byte blocks: rows of a block keep their
    order, and a small table of per-block line counts gives each block its
    first line number, so no file is funnelled through a single task.
    """
    raw = spark.read.option("lineSep", "\n").option("wholetext", "false").text(folder)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = positions(tagged, ["_path"], F.col("_block"), [F.col("_seq")], out="line_no")
    return numbered.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")
