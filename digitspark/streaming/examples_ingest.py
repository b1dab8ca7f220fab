"""Incremental build of the clean examples table from image and label streams.

Image and label records arrive as two file streams in any order. Both are
tagged and unioned, then grouped by image record (image_set, record_no). The
aggregation keeps, per record, the latest valid image and the
latest label delivery, and emits the record's example row whenever either
arrives (``deleted`` when it has no valid image or its current label is
out of range). The rows go to an upsert log, so the table after any number of
stops and restarts is the last version of every record. Rejected images and
out-of-range labels are appended to quarantine tables by a second query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import image_checks, is_valid_image
from digitspark.streaming.sinks import UpsertLog, read_parquet_stream, run_available

IMAGES_SCHEMA = (
    "image_id BIGINT, image_set STRING, record_no BIGINT, height INT, width INT, pixels BINARY, ingested_at TIMESTAMP"
)
LABELS_SCHEMA = "label_id BIGINT, image_set STRING, record_no BIGINT, label INT, ingested_at TIMESTAMP"


def current_examples(tagged: DataFrame) -> DataFrame:
    """Per image record, its latest valid image with its latest label; ``deleted`` where they make no example."""
    is_image = F.col("kind") == "image"
    latest = tagged.groupBy("image_set", "record_no").agg(
        F.max(F.when(is_image & F.col("valid"), F.struct("at", "id", "pixels"))).alias("_image"),
        F.max(F.when(~is_image, F.struct("at", "id", "label"))).alias("_label"),
    )
    present = F.col("_image").isNotNull() & F.coalesce(F.col("_label.label").between(0, 9), F.lit(False))
    return latest.select(
        "image_set", "record_no",
        F.when(present, F.col("_image.id")).alias("image_id"),
        F.when(present, F.col("_image.pixels")).alias("pixels"),
        F.when(present, F.col("_label.label")).alias("label"),
        (~present).alias("deleted"),
    )


def tagged_union(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Image and label rows in one stream layout, tagged by kind, with ingest times as microseconds."""
    img = images.select(
        F.lit("image").alias("kind"),
        "image_set",
        "record_no",
        F.col("image_id").alias("id"),
        F.unix_micros("ingested_at").alias("at"),
        is_valid_image(F.col("pixels"), F.col("height"), F.col("width")).alias("valid"),
        F.when(is_valid_image(F.col("pixels"), F.col("height"), F.col("width")), F.col("pixels")).alias("pixels"),
        F.lit(None).cast("int").alias("label"),
    )
    lab = labels.select(
        F.lit("label").alias("kind"),
        "image_set",
        "record_no",
        F.col("label_id").alias("id"),
        F.unix_micros("ingested_at").alias("at"),
        F.lit(True).alias("valid"),
        F.lit(None).cast("binary").alias("pixels"),
        "label",
    )
    return img.unionByName(lab)


def run_examples_ingest(
    spark: SparkSession, images_path: str, labels_path: str, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Process all image and label files available now into the examples table."""
    runtime.ship_package(spark)

    def stream(schema: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return read_parquet_stream(reader, path)

    images = stream(IMAGES_SCHEMA, images_path)
    labels = stream(LABELS_SCHEMA, labels_path)
    merged = current_examples(tagged_union(images, labels))
    sink = UpsertLog(f"{work_dir}/examples", ["image_set", "record_no"], deleted_col="deleted")
    run_available(spark, sink.attach(merged.writeStream.outputMode("update")), f"{work_dir}/state")

    _, reason = image_checks(F.col("pixels"), F.col("height"), F.col("width"))
    rejected_images = images.withColumn("reason", reason).where(F.col("reason").isNotNull())
    run_available(
        spark,
        rejected_images.writeStream.format("parquet").option("path", f"{work_dir}/quarantine_images").outputMode("append"),
        f"{work_dir}/state_quarantine_images",
    )
    rejected_labels = labels.where(~F.col("label").between(0, 9)).withColumn("reason", F.lit("out_of_range"))
    run_available(
        spark,
        rejected_labels.writeStream.format("parquet").option("path", f"{work_dir}/quarantine_labels").outputMode("append"),
        f"{work_dir}/state_quarantine_labels",
    )
    return sink.read(spark, "image_set STRING, record_no BIGINT, image_id BIGINT, pixels BINARY, label INT, deleted BOOLEAN").select(
        "image_set", "record_no", "image_id", "pixels", "label"
    )
