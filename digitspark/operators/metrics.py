"""Metrics over scored rows (``label``, ``prediction``, ``correct``, ``loss``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, by: Sequence[str] = (), with_total: bool = False) -> DataFrame:
    """Rows, correct rows and their share per group of ``by`` columns.

    With ``with_total`` and one grouping column, a row with that column null
    covers all groups (a roll-up).
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("correct"), 1)).alias("n_correct")]
    grouped = scored.rollup(*by) if with_total else scored.groupBy(*by)
    return grouped.agg(*aggs).withColumn("accuracy", F.col("n_correct") / F.col("n"))
