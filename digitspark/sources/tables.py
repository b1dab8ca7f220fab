"""The service's Parquet tables, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "digit_images",
    "digit_labels",
    "digit_classes",
    "train_runs",
    "progress_log",
    "param_checkpoints",
    "checkpoint_files",
    "summary_lines",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
