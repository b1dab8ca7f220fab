"""Jobs over the training progress log and the submitted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from digitspark import runtime
from digitspark.operators import progress as ops
from digitspark.operators.runs import run_options as parse_run_options
from digitspark.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "progress_log")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_runs")


def run_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed training options parsed from every submitted command line, defaults and option rules applied."""
    return parse_run_options(_runs(spark, tables_dir))


def progress_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the progress log without re-sent copies and return the written table."""
    out = out_dir or runtime.new_work_dir(spark, "progress-dedup")
    ops.dedupe_log(_log(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*ops.LOG_COLUMNS)


def training_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per second and training accuracy per block of disp_batches logged batches per run, epoch and worker."""
    opts = run_options(spark, tables_dir).select("run_id", "disp_batches")
    return ops.block_report(_log(spark, tables_dir), opts)


def epoch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch: workers, batches, samples, training accuracy, speed and wall-clock span."""
    return ops.epoch_summary(_log(spark, tables_dir))


def run_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's configured epochs against the epochs, workers and samples its workers logged."""
    return ops.run_completion(_log(spark, tables_dir), run_options(spark, tables_dir))


def missing_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each worker's logged step sequence within an epoch."""
    return ops.missing_steps(_log(spark, tables_dir))


def straggler_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workers slower than half the median speed of their run and epoch."""
    return ops.straggler_workers(_log(spark, tables_dir))


def throughput_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of per-batch speed per run."""
    return ops.throughput_quantiles(_log(spark, tables_dir))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten runs with the best training accuracy in their last logged epoch."""
    return ops.run_leaderboard(_log(spark, tables_dir), _runs(spark, tables_dir))


def lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how late progress records arrived after their batch ended."""
    return ops.lateness_report(_log(spark, tables_dir))


def daily_owner_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, batches, samples and seconds of training per account and UTC day."""
    return ops.daily_owner_usage(_log(spark, tables_dir), _runs(spark, tables_dir))


def approx_active_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact progress records and an HLL estimate of distinct active (run, worker) pairs."""
    return ops.active_workers_per_day(_log(spark, tables_dir))
