"""Watching checkpoint file records as they arrive: the latest committed epoch per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.streaming.sinks import UpsertLog, read_parquet_stream, run_available

FILES_SCHEMA = (
    "file_id BIGINT, run_id BIGINT, epoch INT, rank INT, path STRING, written_at TIMESTAMP, "
    "committed BOOLEAN, n_params BIGINT"
)


def committed_epochs(stream: DataFrame) -> DataFrame:
    """Per run: largest committed rank-0 epoch (by epoch number), its latest file row,
    and the set of committed epochs (bounded by the run's epochs)."""
    committed = stream.where((F.col("rank") == 0) & F.col("committed"))
    return committed.groupBy("run_id").agg(
        F.max(F.struct("epoch", "written_at", "path")).alias("_best"),
        F.collect_set("epoch").alias("_epochs"),
    )


def run_checkpoint_watch(spark: SparkSession, source: str, work_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process the file-record stream available now; return the latest committed epoch per run."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    agg = committed_epochs(read_parquet_stream(reader, source))
    sink = UpsertLog(f"{work_dir}/latest", ["run_id"])
    run_available(spark, sink.attach(agg.writeStream.outputMode("update")), f"{work_dir}/state")
    t = sink.read(spark, "run_id BIGINT, _best STRUCT<epoch: INT, written_at: TIMESTAMP, path: STRING>, _epochs ARRAY<INT>")
    return t.select(
        "run_id",
        F.col("_best.epoch").alias("epoch"),
        F.col("_best.path").alias("path"),
        F.col("_best.written_at").alias("written_at"),
        F.size("_epochs").cast("bigint").alias("n_committed"),
    )
