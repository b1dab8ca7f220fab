"""Validation, de-duplication and pairing of image and label records.

Every "latest row per key" choice is an aggregation of ``max(struct(...))``
rather than a window: the aggregate is combined map-side, so one image record
delivered many times (a hot key) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digitspark.functions.columns import is_valid_image

KEY = ["image_set", "record_no"]


def dedupe_images(images: DataFrame) -> DataFrame:
    """One row per stored image row; equal ``image_id`` means an identical row."""
    return images.dropDuplicates(["image_id"])


def validate_images(images: DataFrame) -> DataFrame:
    """One row per distinct ``image_id`` with its copy count and first failing check.

    Only the byte length of the pixels crosses the shuffle, not the pixels.
    """
    per_id = images.withColumn("_n_bytes", F.length("pixels")).groupBy("image_id").agg(
        F.first("image_set").alias("image_set"),
        F.first("record_no").alias("record_no"),
        F.first("height").alias("height"),
        F.first("width").alias("width"),
        F.first("_n_bytes").alias("n_bytes"),
        F.count(F.lit(1)).alias("copies"),
    )
    n = F.col("n_bytes")
    reason = (
        F.when(n.isNull(), F.lit("null_pixels"))
        .when((F.col("height") != 28) | (F.col("width") != 28), F.lit("bad_shape"))
        .when(n != F.col("height") * F.col("width"), F.lit("bad_length"))
    )
    return per_id.select(
        "image_id",
        "image_set",
        "record_no",
        n.cast("int").alias("n_bytes"),
        "copies",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def latest_valid_images(images: DataFrame, with_pixels: bool = True) -> DataFrame:
    """Per (image_set, record_no): the valid image row with the latest ``ingested_at``,
    ties to the larger ``image_id``. Without ``with_pixels`` only ids cross the shuffle."""
    valid = images.where(is_valid_image(F.col("pixels"), F.col("height"), F.col("width")))
    fields = ["ingested_at", "image_id"] + (["pixels"] if with_pixels else [])
    out = valid.groupBy(*KEY).agg(F.max(F.struct(*fields)).alias("_img"))
    cols = [F.col("_img.image_id").alias("image_id")]
    if with_pixels:
        cols.append(F.col("_img.pixels").alias("pixels"))
    return out.select(*KEY, *cols, F.col("_img.ingested_at").alias("image_ingested_at"))


def latest_images(images: DataFrame) -> DataFrame:
    """Per (image_set, record_no): the latest image row, valid or not."""
    return (
        images.groupBy(*KEY)
        .agg(F.max(F.struct("ingested_at", "image_id")).alias("_img"))
        .select(*KEY, F.col("_img.image_id").alias("image_id"))
    )


def current_labels(labels: DataFrame) -> DataFrame:
    """Per (image_set, record_no): the label row with the latest ``ingested_at``,
    ties to the larger ``label_id`` (in range or not)."""
    return (
        labels.groupBy(*KEY)
        .agg(F.max(F.struct("ingested_at", "label_id", "label")).alias("_cur"))
        .select(
            *KEY,
            F.col("_cur.label_id").alias("label_id"),
            F.col("_cur.label").alias("label"),
            F.col("_cur.ingested_at").alias("ingested_at"),
        )
    )


def label_in_range(label: Column) -> Column:
    """A class byte between 0 and 9."""
    return label.between(0, 9)


def build_examples(
    images: DataFrame, labels: DataFrame, with_pixels: bool = True,
    latest: DataFrame | None = None, current: DataFrame | None = None,
) -> DataFrame:
    """Clean labelled images: one row per (image_set, record_no) having a valid
    image and a current label in 0..9. An older valid label never replaces an
    invalid current one. Without ``with_pixels`` the rows carry ids only.
    ``latest`` and ``current`` may pass already computed per-record choices."""
    imgs = latest if latest is not None else latest_valid_images(images, with_pixels)
    labs = (current if current is not None else current_labels(labels)).where(label_in_range(F.col("label")))
    cols = ["image_set", "record_no", "image_id"] + (["pixels"] if with_pixels else [])
    return imgs.join(labs.select(*KEY, "label"), KEY, "inner").select(*cols, F.col("label").cast("int").alias("label"))


def rejected_labels(
    images: DataFrame, labels: DataFrame, latest: DataFrame | None = None, current: DataFrame | None = None
) -> DataFrame:
    """Labels that are out of range, corrected since or not, and current ones without a valid image, with the reason."""
    imgs = (latest if latest is not None else latest_valid_images(images, with_pixels=False)).select(*KEY)
    cur = current if current is not None else current_labels(labels)
    columns = [*KEY, "label_id", "label", "ingested_at"]
    bad = labels.where(~label_in_range(F.col("label"))).dropDuplicates(["label_id"]).select(*columns, F.lit("out_of_range").alias("reason"))
    alone = cur.where(label_in_range(F.col("label"))).join(imgs, KEY, "left_anti").select(*columns, F.lit("no_valid_image").alias("reason"))
    return bad.unionByName(alone)


def validate_labels(labels: DataFrame, images: DataFrame) -> DataFrame:
    """One row per distinct label row: range, currency, supersession and image presence."""
    distinct = labels.dropDuplicates(["label_id"])
    cur = current_labels(labels).select(
        *KEY, F.col("label_id").alias("_cur_id"), F.col("label").alias("_cur_label")
    )
    img_keys = images.select(*KEY).distinct().withColumn("_has_image", F.lit(True))
    joined = distinct.join(cur, KEY, "left").join(img_keys, KEY, "left")
    current = F.col("label_id") == F.col("_cur_id")
    return joined.select(
        "label_id",
        "image_set",
        "record_no",
        "label",
        label_in_range(F.col("label")).alias("in_range"),
        current.alias("current"),
        F.when(current, F.lit(None).cast("bigint")).otherwise(F.col("_cur_id")).alias("superseded_by"),
        (~current & (F.col("label") != F.col("_cur_label"))).alias("changed"),
        F.coalesce(F.col("_has_image"), F.lit(False)).alias("has_image"),
    )


def merge_labels(labels: DataFrame) -> DataFrame:
    """Current-label table: deliveries applied as upserts by (image_set, record_no)."""
    distinct = labels.dropDuplicates(["label_id"])
    return distinct.groupBy(*KEY).agg(
        F.max(F.struct("ingested_at", "label_id", "label")).alias("_last"),
        F.count(F.lit(1)).alias("n_versions"),
        (F.countDistinct("label") > 1).alias("changed"),
    ).select(
        *KEY,
        F.col("_last.label_id").alias("label_id"),
        F.col("_last.label").alias("label"),
        F.col("_last.ingested_at").alias("ingested_at"),
        "n_versions",
        "changed",
    )


def pair_records(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer pairing of latest image and current label by (image_set, record_no)."""
    imgs = latest_images(images)
    labs = current_labels(labels).select(*KEY, "label")
    status = (
        F.when(F.col("image_id").isNotNull() & F.col("_has_label"), F.lit("paired"))
        .when(F.col("image_id").isNotNull(), F.lit("image_only"))
        .otherwise(F.lit("label_only"))
    )
    labs = labs.withColumn("_has_label", F.lit(True))
    joined = imgs.join(labs, KEY, "full_outer").withColumn("_has_label", F.coalesce("_has_label", F.lit(False)))
    return joined.select(*KEY, "image_id", F.col("label").cast("int").alias("label"), status.alias("status"))


def set_counts(images: DataFrame, labels: DataFrame, examples: DataFrame) -> DataFrame:
    """Per image set: image, label, valid-image, paired and example record counts."""
    img_keys = images.groupBy(*KEY).agg(
        F.max(is_valid_image(F.col("pixels"), F.col("height"), F.col("width")).cast("int")).alias("_valid")
    ).withColumn("_img", F.lit(1))
    lab_keys = labels.select(*KEY).distinct().withColumn("_lab", F.lit(1))
    keys = img_keys.join(lab_keys, KEY, "full_outer")
    per_set = keys.groupBy("image_set").agg(
        F.count("_img").alias("n_images"),
        F.count("_lab").alias("n_labels"),
        F.coalesce(F.sum("_valid"), F.lit(0)).cast("bigint").alias("n_valid_images"),
        F.count(F.when(F.col("_img").isNotNull() & F.col("_lab").isNotNull(), 1)).alias("n_paired"),
    )
    ex = examples.groupBy("image_set").agg(F.count(F.lit(1)).alias("n_examples"))
    return per_set.join(ex, "image_set", "left").select(
        "image_set",
        "n_images",
        "n_labels",
        "n_valid_images",
        "n_paired",
        F.coalesce("n_examples", F.lit(0)).cast("bigint").alias("n_examples"),
        (F.col("n_images") == F.col("n_labels")).alias("matched"),
    )
