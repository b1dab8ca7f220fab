"""Classifying images as they arrive with a saved model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import image_checks
from digitspark.operators import model, network
from digitspark.sources import checkpoint_store
from digitspark.streaming.examples_ingest import IMAGES_SCHEMA
from digitspark.streaming.sinks import UpsertLog, read_parquet_stream, run_available

PREDICTIONS = "image_id BIGINT, image_set STRING, record_no BIGINT, prediction INT, confidence DOUBLE"


def kept_model(spark: SparkSession, work_dir: str, choose: Callable[[], network.Network]) -> network.Network:
    """The model that the job began with: ``choose()`` at the first start, its saved copy afterwards."""
    root = f"{work_dir}/model"
    if checkpoint_store.latest_complete_epoch(root, 0) is None:
        checkpoint_store.write_model(spark, model.model_frame(spark, choose()), root, 0, 0)
    return model.collect_model(checkpoint_store.read_models(spark, root, {0: 0}))


def run_classify_images(
    spark: SparkSession, images_path: str, work_dir: str, choose: Callable[[], network.Network], files_per_trigger: int | None = None
) -> DataFrame:
    """Classify all image files available now; return every distinct valid image's prediction and confidence so far.

    An image counts once, by its id, however often it is delivered. Invalid images go to ``quarantine`` with
    the reason. A batch that is repeated after a failure overwrites what it wrote before.
    """
    net = kept_model(spark, work_dir, choose)
    reader = spark.readStream.schema(IMAGES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    images = read_parquet_stream(reader, images_path).dropDuplicates(["image_id"])
    _, reason = image_checks(F.col("pixels"), F.col("height"), F.col("width"))
    predicted = UpsertLog(f"{work_dir}/predictions", ["image_id"])
    rejected = UpsertLog(f"{work_dir}/quarantine", ["image_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where("reason is null").withColumn("model", F.lit(0))
        scored = model.predictions(valid, {0: net}, ["image_id", "image_set", "record_no"]).drop("probability")
        predicted.write_batch(scored, batch_id)
        rejected.write_batch(batch.where("reason is not null").drop("pixels"), batch_id)
        batch.unpersist()

    run_available(spark, images.withColumn("reason", reason).writeStream.foreachBatch(write), f"{work_dir}/state")
    return predicted.read(spark, PREDICTIONS).select("image_id", "image_set", "record_no", "prediction", "confidence")
