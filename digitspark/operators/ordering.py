"""Distributed ordinal positions without a single-partition window.

``row_number()`` over a window with no partitioning moves every row into one
task. Here rows are first split into buckets that follow the sort order (a hex
prefix of a uniform hash, a range of a numeric key, a file block). Each bucket
is numbered by its own window, and a small table of bucket sizes — one row per
(group, bucket) — gives every bucket its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[Column | str],
    out: str = "pos",
    weight: str | None = None,
) -> DataFrame:
    """Add ``out``: rows (or total ``weight``) before each row within its group.

    ``bucket`` must not decrease along ``order_cols`` within a group; ties in
    ``order_cols`` should be broken by a unique column so positions are
    repeatable under any partitioning.
    """
    b = "_bucket"
    with_b = df.withColumn(b, bucket)
    local_w = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    if weight is None:
        local = (F.row_number().over(local_w) - 1).cast("bigint")
        size = F.count(F.lit(1))
    else:
        local = F.coalesce(
            F.sum(weight).over(local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("bigint")
        size = F.sum(weight)
    sizes = with_b.groupBy(*group_cols, b).agg(size.alias("_size"))
    offset_w = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, b, F.coalesce(F.sum("_size").over(offset_w), F.lit(0)).alias("_offset"))
    return (
        with_b.withColumn("_local", local)
        .join(offsets, [*group_cols, b])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop(b, "_local", "_offset")
    )


def value_ranks(
    values: DataFrame, value_col: str, descending: bool = True, n_buckets: int = 256, rel_error: float = 0.001
) -> DataFrame:
    """Competition rank (1 + rows with a strictly better value) for each distinct value.

    ``values`` holds one row per input row. Values are counted first, so a value
    shared by many rows is one row here; buckets come from approximate
    quantiles of the distinct values.
    """
    counts = values.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(counts.approxQuantile(value_col, probs, rel_error))) if n_buckets > 1 else []
    v = F.col(value_col)
    bounds_arr = F.array(*[F.lit(x) for x in bounds]) if bounds else F.array().cast("array<double>")
    if descending:
        bucket = F.size(F.filter(bounds_arr, lambda x: x >= v))
        order = [v.desc()]
    else:
        bucket = F.size(F.filter(bounds_arr, lambda x: x < v))
        order = [v.asc()]
    ranked = positions(counts, [], bucket, order, out="_before", weight="_n")
    return ranked.select(value_col, (F.col("_before") + 1).alias("rank"), "_n")
