"""Stream sinks and bounded runs.

``UpsertLog`` keeps the changing rows of a stateful stream: every micro-batch
is written to its own folder ``batch=<id>`` (overwritten if the batch is
replayed after a failure, so a replay never doubles rows), and readers take
the last version of each key from the folders marked complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from digitspark import runtime


class UpsertLog:
    def __init__(self, path: str, key_cols: Sequence[str], deleted_col: str | None = None):
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)
        self.deleted_col = deleted_col

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        folders = [
            f"{self.path}/{d}"
            for d in runtime.list_dirs(self.path)
            if d.startswith("batch=") and runtime.exists(f"{self.path}/{d}/_SUCCESS")
        ]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no completed batch under {self.path}")
            return spark.createDataFrame([], schema)
        df = spark.read.option("basePath", self.path).parquet(*folders)
        value_cols = [c for c in df.columns if c not in self.key_cols and c != "batch"]
        latest = df.groupBy(*self.key_cols).agg(F.max(F.struct("batch", *value_cols)).alias("_v"))
        out = latest.select(*self.key_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
        if self.deleted_col:
            out = out.where(~F.col(self.deleted_col)).drop(self.deleted_col)
        return out


def read_parquet_stream(reader: DataStreamReader, path: str) -> DataFrame:
    """A Parquet file stream over a table folder, or over a table stored as one
    file (then its folder is watched for that file name)."""
    fsys, local = runtime.filesystem(path)
    info = fsys.get_file_info(local)
    if info.type == runtime.pafs.FileType.File:
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
# Disk-backed state: the watermark-free de-duplications keep every key seen.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; state lives in ``checkpoint``.

    A new query starts on the RocksDB state store unless the session names a
    provider of its own; the choice is then kept in the query's checkpoint.
    """
    previous = spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE)
    if previous == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE_KEY, previous)
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
