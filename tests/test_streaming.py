"""Streaming jobs over tables split into several files, with stops and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from digitspark.operators import model
from digitspark.operators import progress as progress_ops
from digitspark.operators import records
from digitspark.plans import scoring, streams
from digitspark.streaming import checkpoint_watch, classify_images, examples_ingest, progress_streams

from .helpers import assert_same_rows


def split_table(src, n_parts):
    """Copy a Parquet table into a new folder as ``n_parts`` files, in stored order."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="stream-src-")
    step = -(-table.num_rows // n_parts)
    paths = []
    for k in range(n_parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        paths.append((path, table.slice(k * step, step)))
    return folder, paths


def write_parts(parts):
    for path, t in parts:
        pq.write_table(t, path)


@pytest.fixture(scope="module")
def tables(sf0001):
    return sf0001


def test_run_monitor_equals_batch_totals_across_restarts(spark, tables):
    folder, parts = split_table(f"{tables}/progress_log.parquet", 4)
    work = tempfile.mkdtemp(prefix="stream-work-")
    write_parts(parts[:2])
    progress_streams.run_run_monitor(spark, folder, work, files_per_trigger=1)
    write_parts(parts[2:])
    got = progress_streams.run_run_monitor(spark, folder, work, files_per_trigger=1)
    log = progress_ops.dedupe_log(spark.read.parquet(f"{tables}/progress_log.parquet"))
    expect = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").alias("samples"),
        (F.sum("n_correct") / F.sum(F.when(F.col("n_correct").isNotNull(), F.col("n")))).alias("accuracy"),
        F.max("epoch").alias("last_epoch"),
        F.max("event_time").alias("last_event"),
    )
    assert_same_rows(got.collect(), expect.select(*got.columns).collect())


def test_dedupe_stream_has_each_record_once(spark, tables):
    folder, parts = split_table(f"{tables}/progress_log.parquet", 3)
    write_parts(parts)
    got = progress_streams.run_progress_dedupe(spark, folder, tempfile.mkdtemp(prefix="sd-"), files_per_trigger=1)
    ids = [r.log_id for r in got.select("log_id").collect()]
    assert len(ids) == len(set(ids))
    full = progress_ops.dedupe_log(spark.read.parquet(f"{tables}/progress_log.parquet"))
    assert set(ids) <= {r.log_id for r in full.select("log_id").collect()}
    on_time = full.where((F.unix_micros("logged_at") - F.unix_micros("event_time")) <= 600_000_000)
    assert {r.log_id for r in on_time.select("log_id").collect()} <= set(ids)


def test_windows_lie_between_on_time_and_all_rows(spark, tables):
    folder, parts = split_table(f"{tables}/progress_log.parquet", 3)
    write_parts(parts)
    got = {(r.run_id, r.window_start): r.batches for r in
           progress_streams.run_progress_windows(spark, folder, tempfile.mkdtemp(prefix="sw-"), files_per_trigger=1).collect()}
    log = progress_ops.dedupe_log(spark.read.parquet(f"{tables}/progress_log.parquet")).withColumn(
        "w", F.window("event_time", "1 minute").start)
    all_rows = {(r.run_id, r.w): r["count"] for r in log.groupBy("run_id", "w").count().collect()}
    on_time = {(r.run_id, r.w): r["count"] for r in log.where(
        (F.unix_micros("logged_at") - F.unix_micros("event_time")) <= 600_000_000).groupBy("run_id", "w").count().collect()}
    for k, v in on_time.items():
        assert v <= got.get(k, 0) <= all_rows[k]


def test_checkpoint_watch_latest_committed(spark, tables):
    folder, parts = split_table(f"{tables}/checkpoint_files.parquet", 1)
    write_parts(parts)
    got = checkpoint_watch.run_checkpoint_watch(spark, folder, tempfile.mkdtemp(prefix="cw-"))
    files = spark.read.parquet(f"{tables}/checkpoint_files.parquet").where("rank = 0 AND committed")
    expect = files.groupBy("run_id").agg(
        F.max(F.struct("epoch", "written_at", "path")).alias("b"), F.countDistinct("epoch").alias("n_committed")
    ).select("run_id", "b.epoch", "b.path", "b.written_at", "n_committed")
    assert_same_rows(got.collect(), expect.collect())


def test_examples_ingest_equals_batch_build_after_restarts(spark, tables):
    img_folder, img_parts = split_table(f"{tables}/digit_images.parquet", 3)
    lab_folder, lab_parts = split_table(f"{tables}/digit_labels.parquet", 3)
    work = tempfile.mkdtemp(prefix="ingest-")
    # Labels arrive ahead of their images in the first run.
    write_parts(lab_parts[:2] + img_parts[:1])
    examples_ingest.run_examples_ingest(spark, img_folder, lab_folder, work, files_per_trigger=1)
    write_parts(img_parts[1:] + lab_parts[2:])
    got = examples_ingest.run_examples_ingest(spark, img_folder, lab_folder, work, files_per_trigger=1)
    expect = records.build_examples(
        spark.read.parquet(f"{tables}/digit_images.parquet"), spark.read.parquet(f"{tables}/digit_labels.parquet")
    )
    assert_same_rows(got.collect(), expect.select(*got.columns).collect())


def test_final_windows_are_appended_once(spark, tables):
    folder, parts = split_table(f"{tables}/progress_log.parquet", 4)
    work = tempfile.mkdtemp(prefix="sw-final-")
    write_parts(parts[:2])
    progress_streams.run_progress_windows(spark, folder, work, files_per_trigger=1)
    write_parts(parts[2:])
    latest = {(r.run_id, r.window_start): r.batches for r in
              progress_streams.run_progress_windows(spark, folder, work, files_per_trigger=1).collect()}
    final = spark.read.schema(progress_streams.WINDOW_SCHEMA).parquet(f"{work}/final").collect()
    keys = [(r.run_id, r.window_start) for r in final]
    assert len(keys) == len(set(keys))
    for r in final:
        assert latest[(r.run_id, r.window_start)] == r.batches


def test_arriving_images_are_classified_once_with_the_first_model(spark, tables):
    folder, parts = split_table(f"{tables}/digit_images.parquet", 4)
    work = tempfile.mkdtemp(prefix="stream-work-")
    net = model.initial_model(spark)
    write_parts(parts[:2])
    classify_images.run_classify_images(spark, folder, work, lambda: net, files_per_trigger=1)
    write_parts(parts[2:])

    def another():
        raise AssertionError("a restarted job keeps its model")

    got = classify_images.run_classify_images(spark, folder, work, another, files_per_trigger=1)
    images = spark.read.parquet(f"{tables}/digit_images.parquet").dropDuplicates(["image_id"])
    checked = records.validate_images(images)
    valid = images.join(checked.where("valid").select("image_id"), "image_id").withColumn("model", F.lit(0))
    expect = model.predictions(valid, {0: net}, ["image_id", "image_set", "record_no"]).drop("probability")
    assert_same_rows(got.collect(), expect.collect())
    rejected = spark.read.parquet(f"{work}/quarantine")
    assert_same_rows(rejected.select("image_id", "reason").collect(), checked.where("not valid").select("image_id", "reason").collect())


def test_stream_and_batch_predict_the_same(spark, sf001):
    got = streams.stream_classify_images(spark, sf001).select("image_set", "record_no", "image_id", "prediction")
    scored = scoring.score_images(spark, sf001).select("image_set", "record_no", "prediction")
    examples = records.build_examples(*(spark.read.parquet(f"{sf001}/digit_{t}.parquet") for t in ("images", "labels")), with_pixels=False)
    both = examples.select("image_id", "image_set", "record_no").join(scored, ["image_set", "record_no"])
    assert both.count() == both.join(got, ["image_set", "record_no", "image_id", "prediction"]).count() > 0


def test_current_examples_follow_the_latest_image_and_label(spark):
    import datetime

    from digitspark.streaming import examples_ingest

    # Invented deliveries: record 0 gets a newer label, record 1 ends with an invalid one, record 2 has no image.
    day = [datetime.datetime(2026, 3, d) for d in (1, 2)]
    images = spark.createDataFrame(
        [(1, "s", 0, 28, 28, bytes(784), day[0]), (2, "s", 0, 28, 28, bytes(9), day[1]), (3, "s", 1, 28, 28, bytes(784), day[0])], examples_ingest.IMAGES_SCHEMA)
    labels = spark.createDataFrame([(1, "s", 0, 4, day[1]), (2, "s", 0, 5, day[0]), (3, "s", 1, 1, day[0]), (4, "s", 1, 99, day[1]), (5, "s", 2, 3, day[0])], examples_ingest.LABELS_SCHEMA)
    got = examples_ingest.current_examples(examples_ingest.tagged_union(images, labels)).drop("pixels").collect()
    assert {tuple(r) for r in got} == {("s", 0, 1, 4, False), ("s", 1, None, None, True), ("s", 2, None, None, True)}
