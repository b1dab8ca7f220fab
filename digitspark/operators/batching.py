"""Repeatable shuffling, mini-batching and shard assignment of examples.

The shuffle key is the MD5 of ``'<seed>:<image_id>'``: it is the same under
any partitioning or input order (``rand(seed)`` is not), and its hex prefix is
uniform, so it doubles as the bucket that lets positions be numbered by many
tasks at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digitspark.functions.columns import md5_key
from digitspark.operators.ordering import positions


def seeded_shuffle(
    df: DataFrame, id_col: str = "image_id", seed: int = 10, group_cols: Sequence[str] = (), bucket_digits: int = 3
) -> DataFrame:
    """Add ``pos``: rank of (md5('<seed>:<id>'), id) within each group, from 0.

    ``bucket_digits`` hex digits of the key give 16**digits buckets per group;
    raise it as groups grow so each bucket stays small.
    """
    keyed = df.withColumn("_key", md5_key(seed, F.col(id_col)))
    out = positions(
        keyed,
        list(group_cols),
        F.substring("_key", 1, bucket_digits),
        [F.col("_key"), F.col(id_col)],
        out="pos",
    )
    return out.drop("_key")


def minibatch(shuffled: DataFrame, batch_size: int = 128, drop_last: bool = True, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``batch = pos div batch_size``; with ``drop_last`` a short last batch is removed."""
    out = shuffled.withColumn("batch", F.floor(F.col("pos") / batch_size).cast("bigint"))
    if drop_last:
        keys = list(group_cols) or ["_all"]
        if not group_cols:
            out = out.withColumn("_all", F.lit(0))
            shuffled = shuffled.withColumn("_all", F.lit(0))
        # One row per group: small enough to broadcast whatever the data size.
        counts = shuffled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        if not group_cols:
            counts = F.broadcast(counts)
        full = F.floor(F.col("_n") / batch_size)
        out = out.join(counts, keys).where(F.col("batch") < full).drop("_n")
        if not group_cols:
            out = out.drop("_all")
    return out


def assign_shards(batched: DataFrame, shards: int) -> DataFrame:
    """Add ``shard = batch mod shards`` and ``order_in_shard = batch div shards``."""
    return batched.withColumn("shard", (F.col("batch") % shards).cast("int")).withColumn(
        "order_in_shard", F.floor(F.col("batch") / shards).cast("bigint")
    )


def shard_plan(batched: DataFrame, shards: int) -> DataFrame:
    """One row per batch: its shard, size, first and last position, and training order."""
    return (
        assign_shards(batched, shards)
        .groupBy("batch", "shard", "order_in_shard")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
        .select("batch", "shard", "n_rows", "first_pos", "last_pos", "order_in_shard")
    )
