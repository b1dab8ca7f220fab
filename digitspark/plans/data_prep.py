"""Jobs over image and label records: validation, the clean examples table,
pairing, content checks and the shuffled mini-batch layout used by training.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; jobs that also write tables put them under a fresh folder of the
session's checkpoint root (or under ``out_dir`` when given).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import flatten_tensor, image_tensor as tensor_expr
from digitspark.operators import batching, content, history, records
from digitspark.operators.runs import run_options
from digitspark.sources.idx_writer import write_files
from digitspark.sources.tables import read_table

MAIN_SET = "s3://lab-digits-archive/sets/main/"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "digit_images"), read_table(spark, tables_dir, "digit_labels")


def examples_frame(spark: SparkSession, tables_dir: str, with_pixels: bool = True) -> DataFrame:
    """The clean labelled-image table as a lazy plan (no write)."""
    images, labels = _inputs(spark, tables_dir)
    return records.build_examples(images, labels, with_pixels)


def examples_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the examples table, write it partitioned by image set together with
    quarantine tables for rejected images and labels, and return it as written."""
    runtime.ship_package(spark)
    images, labels = _inputs(spark, tables_dir)
    out = out_dir or runtime.new_work_dir(spark, "examples")
    # The per-record choices feed both the examples and the label quarantine;
    # they are kept for the duration of the writes only.
    latest = records.latest_valid_images(images).persist(StorageLevel.MEMORY_AND_DISK)
    current = records.current_labels(labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        examples = records.build_examples(images, labels, latest=latest, current=current)
        by_set = examples.repartition("image_set", F.pmod(F.xxhash64("image_id"), F.lit(16)))
        by_set.write.mode("overwrite").partitionBy("image_set").parquet(f"{out}/examples")
        records.rejected_labels(images, labels, latest=latest, current=current).write.mode("overwrite").parquet(
            f"{out}/quarantine_labels"
        )
    finally:
        latest.unpersist()
        current.unpersist()
    rejected_images = records.validate_images(images).where(~F.col("valid"))
    rejected_images.write.mode("overwrite").parquet(f"{out}/quarantine_images")
    written = spark.read.schema(examples.schema).parquet(f"{out}/examples")
    return written.select("image_set", "record_no", "image_id", "pixels", "label")


def idx_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every set's clean examples as the pair of IDX files that the training command reads.

    Returns the manifest: one row per file with its records, bytes and checksum. A later export to the same
    folder replaces the files.
    """
    out = out_dir or runtime.new_work_dir(spark, "idx-export")
    examples = examples_frame(spark, tables_dir)
    written = [write_files(examples, out, kind) for kind in ("images", "labels")]
    return written[0].unionByName(written[1]).select("image_set", "file_name", "n_records", "n_bytes", "md5")


def image_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct image record classified valid or rejected; rejected rows are
    also written to a quarantine table."""
    images, _ = _inputs(spark, tables_dir)
    checked = records.validate_images(images)
    out = out_dir or runtime.new_work_dir(spark, "image-validation")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


def label_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label record: value range, whether it is its record's current label, what superseded it, and image presence."""
    images, labels = _inputs(spark, tables_dir)
    return records.validate_labels(labels, images)


def label_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the label deliveries into a persistent current-label table.

    The stored labels are merged as one delivery; merging is a keyed "latest
    wins" aggregation, so any split, grouping or order of deliveries gives the
    same table and re-merging a delivery changes nothing.
    """
    from digitspark.sources.label_table import LabelTable

    _, labels = _inputs(spark, tables_dir)
    table = LabelTable(spark, table_dir or runtime.new_work_dir(spark, "labels"))
    table.merge(labels)
    return table.read()


def dedupe_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop exactly repeated image rows and write the de-duplicated table."""
    images, _ = _inputs(spark, tables_dir)
    out = out_dir or runtime.new_work_dir(spark, "images-dedup")
    records.dedupe_images(images).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*images.columns)


def pair_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest image and current label per record, keeping records found on only one side."""
    images, labels = _inputs(spark, tables_dir)
    return records.pair_records(images, labels)


def set_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image set: image, label, valid-image, paired and example record counts, and whether the sides match."""
    images, labels = _inputs(spark, tables_dir)
    return records.set_counts(images, labels, records.build_examples(images, labels, with_pixels=False))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per image set and class, and per class over all sets, with shares and class names."""
    classes = read_table(spark, tables_dir, "digit_classes")
    return content.class_balance(examples_frame(spark, tables_dir, with_pixels=False), classes)


def duplicate_image_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of valid images with byte-identical pixels across records and sets."""
    images, _ = _inputs(spark, tables_dir)
    return content.duplicate_groups(images)


def cross_set_leakage(spark: SparkSession, tables_dir: str, train_set: str = MAIN_SET) -> DataFrame:
    """Examples of other sets that copy an example of the training set byte for byte, with both labels."""
    return content.cross_set_pairs(examples_frame(spark, tables_dir), train_set)


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical example images that carry more than one label, with the majority label and members."""
    return content.conflicting_label_groups(examples_frame(spark, tables_dir))


def leak_free_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image record's fold of five for validation; byte-equal images of any sets share one."""
    images, _ = _inputs(spark, tables_dir)
    chosen = records.latest_valid_images(images).select(*records.KEY, "image_id", "pixels")
    return content.content_folds(chosen).select(*records.KEY, "image_id", "group_key", "fold")


def outdated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with how the examples of its set have changed since it was submitted, to decide what to retrain."""
    images, labels = _inputs(spark, tables_dir)
    submitted = read_table(spark, tables_dir, "train_runs")
    runs = run_options(submitted).select("run_id", "image_set").join(submitted.select("run_id", F.col("submitted_at").alias("at")), "run_id")
    counts = ["n_then", "n_now", "n_added", "n_removed", "n_relabelled", "n_replaced"]
    compared = runs.join(history.changes_since(images, labels, runs), ["image_set", "at"], "left")
    filled = compared.select("run_id", "image_set", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return filled.withColumn("outdated", F.greatest(*counts[2:]) > 0)


def mean_image_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average scaled pixel value of each class at each of the 784 positions."""
    runtime.ship_package(spark)
    return content.mean_image_per_class(examples_frame(spark, tables_dir))


def pixel_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of each pixel byte value per image set over valid images."""
    runtime.ship_package(spark)
    images, _ = _inputs(spark, tables_dir)
    return content.pixel_histogram(images)


def image_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each example's pixels as a scaled 1 x 28 x 28 tensor of doubles."""
    ex = examples_frame(spark, tables_dir)
    return ex.select("image_set", "record_no", "label", tensor_expr(F.col("pixels")).alias("image"))


def flatten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each example's tensor flattened row-major into 784 features."""
    return image_tensor(spark, tables_dir).select(
        "image_set", "record_no", "label", flatten_tensor(F.col("image")).alias("features")
    )


def seeded_shuffle(spark: SparkSession, tables_dir: str, image_set: str = MAIN_SET, seed: int = 10) -> DataFrame:
    """Repeatable random position of every example of one image set (MD5 of '<seed>:<image_id>')."""
    ex = examples_frame(spark, tables_dir, with_pixels=False).where(F.col("image_set") == image_set)
    return batching.seeded_shuffle(ex.select("image_set", "record_no", "image_id"), seed=seed)


def minibatch(
    spark: SparkSession, tables_dir: str, image_set: str = MAIN_SET, seed: int = 10, batch_size: int = 128,
    drop_last: bool = True,
) -> DataFrame:
    """Consecutive full mini-batches of the shuffled examples of one image set."""
    shuffled = seeded_shuffle(spark, tables_dir, image_set, seed)
    return batching.minibatch(shuffled, batch_size, drop_last).select(
        "image_set", "record_no", "image_id", "pos", "batch"
    )


def shard_assignment(
    spark: SparkSession, tables_dir: str, image_set: str = MAIN_SET, seed: int = 10, batch_size: int = 128,
    shards: int = 4,
) -> DataFrame:
    """Mini-batches dealt to training shards: size, first and last position, and training order."""
    return batching.shard_plan(minibatch(spark, tables_dir, image_set, seed, batch_size, True), shards)
