"""Streaming reports over the progress log as records arrive.

Every job reads the progress log as a file stream (new files are new
records), keeps its state in a checkpoint folder so a restart neither loses
nor doubles rows, and writes either appended rows or per-key updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.functions.columns import safe_ratio
from digitspark.operators.progress import LOG_COLUMNS, with_block
from digitspark.streaming.sinks import UpsertLog, read_parquet_stream, run_available

PROGRESS_SCHEMA = (
    "log_id BIGINT, run_id BIGINT, worker INT, epoch INT, step BIGINT, n BIGINT, n_correct BIGINT, "
    "elapsed_s DOUBLE, event_time TIMESTAMP, logged_at TIMESTAMP"
)


def progress_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The progress log read as a file stream."""
    reader = spark.readStream.schema(PROGRESS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return read_parquet_stream(reader, path)


def minute_windows(stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Per (run, 1-minute event-time window): batches, samples and correct rows.

    Re-sent copies count once; rows later than the watermark are dropped.
    """
    deduped = stream.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["log_id"])
    return deduped.groupBy("run_id", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("n").alias("samples"), F.sum("n_correct").alias("n_correct")
    ).select("run_id", F.col("w.start").alias("window_start"), "batches", "samples", "n_correct")


WINDOW_SCHEMA = "run_id BIGINT, window_start TIMESTAMP, batches BIGINT, samples BIGINT, n_correct BIGINT"


def run_progress_windows(spark: SparkSession, source: str, work_dir: str, watermark: str = "10 minutes", files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute counts per run.

    Two outputs: ``final/`` receives each window once the watermark has passed
    its end (append mode, exactly once through the stream checkpoint), and
    ``windows/`` keeps every window's latest value as it changes (update mode).
    The returned table is the latest value of every window, final or not yet.
    """
    final = minute_windows(progress_stream(spark, source, files_per_trigger), watermark)
    run_available(
        spark,
        final.writeStream.format("parquet").option("path", f"{work_dir}/final").outputMode("append"),
        f"{work_dir}/state_final",
    )
    sink = UpsertLog(f"{work_dir}/windows", ["run_id", "window_start"])
    agg = minute_windows(progress_stream(spark, source, files_per_trigger), watermark)
    run_available(spark, sink.attach(agg.writeStream.outputMode("update")), f"{work_dir}/state")
    return sink.read(spark, WINDOW_SCHEMA)


def run_progress_dedupe(spark: SparkSession, source: str, work_dir: str, watermark: str = "10 minutes", files_per_trigger: int | None = None) -> DataFrame:
    """Append each progress record once (per ``log_id``) to a Parquet table."""
    stream = progress_stream(spark, source, files_per_trigger)
    deduped = stream.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["log_id"])
    out = f"{work_dir}/table"
    run_available(spark, deduped.writeStream.format("parquet").option("path", out).outputMode("append"), f"{work_dir}/state")
    return spark.read.schema(PROGRESS_SCHEMA).parquet(out).select(*LOG_COLUMNS)


def run_totals_stream(stream: DataFrame) -> DataFrame:
    """Per run: distinct records, samples, correct counts and latest epoch and event time."""
    deduped = stream.dropDuplicates(["log_id"])
    return deduped.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").alias("samples"),
        F.sum("n_correct").alias("_correct"),
        F.sum(F.when(F.col("n_correct").isNotNull(), F.col("n"))).alias("_scored"),
        F.max("epoch").alias("last_epoch"),
        F.max("event_time").alias("last_event"),
    )


def run_run_monitor(spark: SparkSession, source: str, work_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process the progress stream available now; return per-run totals."""
    sink = UpsertLog(f"{work_dir}/totals", ["run_id"])
    agg = run_totals_stream(progress_stream(spark, source, files_per_trigger))
    run_available(spark, sink.attach(agg.writeStream.outputMode("update")), f"{work_dir}/state")
    t = sink.read(spark)
    return t.select(
        "run_id", "batches", "samples", safe_ratio(F.col("_correct"), F.col("_scored")).alias("accuracy"), "last_epoch", "last_event"
    )


def block_stream(stream: DataFrame, disp_batches: DataFrame, default_every: int = 20) -> DataFrame:
    """Streaming blocks of ``disp_batches`` steps per (run, epoch, worker); every record counts."""
    rows = with_block(stream.dropDuplicates(["log_id"]), disp_batches, default_every)
    return rows.groupBy("run_id", "epoch", "worker", "block").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n").alias("samples"),
        F.sum("elapsed_s").alias("seconds"),
        F.sum(F.when(F.col("elapsed_s").isNotNull(), F.col("n"))).alias("_timed"),
        F.sum("n_correct").alias("_correct"),
        F.sum(F.when(F.col("n_correct").isNotNull(), F.col("n"))).alias("_scored"),
    )


def run_speedometer(spark: SparkSession, source: str, disp_batches: DataFrame, work_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process the progress stream available now; return the block report."""
    sink = UpsertLog(f"{work_dir}/blocks", ["run_id", "epoch", "worker", "block"])
    agg = block_stream(progress_stream(spark, source, files_per_trigger), disp_batches)
    run_available(spark, sink.attach(agg.writeStream.outputMode("update")), f"{work_dir}/state")
    t = sink.read(spark)
    return t.select(
        "run_id", "epoch", "worker", "block", "n_batches", "samples", "seconds",
        safe_ratio(F.col("_timed"), F.col("seconds")).alias("speed"),
        safe_ratio(F.col("_correct"), F.col("_scored")).alias("accuracy"),
    )
