"""Streaming jobs run over the stored tables: each table folder is read as a file
stream, everything available is processed, and the job's result table is
returned. State and outputs live under a fresh folder of the checkpoint root,
or under ``work_dir`` to continue an earlier run after new files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from digitspark import runtime
from digitspark.operators.runs import run_options
from digitspark.plans.scoring import default_model
from digitspark.sources.tables import read_table
from digitspark.streaming import checkpoint_watch, classify_images, examples_ingest, progress_streams


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_progress_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming per-minute batches, samples and correct rows per run, late rows beyond the watermark dropped."""
    work = work_dir or runtime.new_work_dir(spark, "stream-windows")
    return progress_streams.run_progress_windows(spark, _path(tables_dir, "progress_log"), work)


def stream_progress_dedupe(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming removal of re-sent progress records into an append-only table."""
    work = work_dir or runtime.new_work_dir(spark, "stream-dedupe")
    return progress_streams.run_progress_dedupe(spark, _path(tables_dir, "progress_log"), work)


def stream_run_monitor(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continuously updated per-run totals from the progress stream; no record is dropped for lateness."""
    work = work_dir or runtime.new_work_dir(spark, "stream-monitor")
    return progress_streams.run_run_monitor(spark, _path(tables_dir, "progress_log"), work)


def stream_speedometer(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming version of the batch-block speed and accuracy report."""
    work = work_dir or runtime.new_work_dir(spark, "stream-speedometer")
    every = run_options(read_table(spark, tables_dir, "train_runs")).select("run_id", "disp_batches")
    return progress_streams.run_speedometer(spark, _path(tables_dir, "progress_log"), every, work)


def stream_checkpoint_watch(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The latest committed epoch of every run, tracked from the stream of checkpoint file records."""
    work = work_dir or runtime.new_work_dir(spark, "stream-ckpt-watch")
    return checkpoint_watch.run_checkpoint_watch(spark, _path(tables_dir, "checkpoint_files"), work)


def stream_examples_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The clean examples table built incrementally from image and label streams, surviving restarts."""
    work = work_dir or runtime.new_work_dir(spark, "stream-examples")
    return examples_ingest.run_examples_ingest(
        spark, _path(tables_dir, "digit_images"), _path(tables_dir, "digit_labels"), work
    )


def stream_classify_images(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every arriving image's predicted digit and the model's confidence; labels are not needed."""
    work = work_dir or runtime.new_work_dir(spark, "stream-classify")
    choose = lambda: default_model(spark, tables_dir)
    return classify_images.run_classify_images(spark, _path(tables_dir, "digit_images"), work, choose)
