"""A persistent current-label table maintained by keyed upserts.

Storage, under one root folder, both partitioned by ``bucket``, a hash of the
record key (image_set, record_no):

* ``history/``  every distinct label row ever delivered (append-only Parquet);
* ``current/``  one row per (image_set, record_no): the last applied delivery,
  how many distinct label rows the key has seen and whether they disagree.

Merging a delivery touches only the buckets its keys hash to: an anti-join
against those buckets of the history (partition pruning; only ``label_id`` is
read) finds the new rows, they are appended, and the touched buckets of
``current`` are recomputed from their history and replaced with a dynamic
partition overwrite. The keyed "latest wins" aggregation does not depend on
the order or grouping of deliveries, so re-merging a delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.operators.records import merge_labels

LABEL_COLUMNS = ["label_id", "image_set", "record_no", "label", "ingested_at"]
CURRENT_COLUMNS = ["image_set", "record_no", "label_id", "label", "ingested_at", "n_versions", "changed"]


class LabelTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def current_path(self) -> str:
        return f"{self.root}/current"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("image_set", "record_no"), F.lit(self.buckets)).cast("int")

    def _history(self) -> DataFrame | None:
        if not runtime.exists(f"{self.history_path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(self.history_path)

    def merge(self, delivery: DataFrame) -> int:
        """Apply one delivery; returns the number of new label rows stored."""
        rows = delivery.select(*LABEL_COLUMNS).dropDuplicates(["label_id"]).withColumn("bucket", self._bucket())
        # One value per touched bucket: bounded by the bucket count.
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return 0
        history = self._history()
        if history is not None:
            known = history.where(F.col("bucket").isin(touched)).select("bucket", "label_id")
            rows = rows.join(known, ["bucket", "label_id"], "left_anti")
        staging = runtime.new_work_dir(self.spark, "label-staging")
        rows.write.mode("overwrite").parquet(staging)
        added = self.spark.read.parquet(staging)
        n_new = added.count()
        if n_new or history is None:
            added.write.mode("append").partitionBy("bucket").parquet(self.history_path)
        if n_new or not runtime.exists(f"{self.current_path}/_SUCCESS"):
            hist = self.spark.read.parquet(self.history_path).where(F.col("bucket").isin(touched))
            current = merge_labels(hist.drop("bucket")).withColumn("bucket", self._bucket())
            (
                current.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket")
                .parquet(self.current_path)
            )
        return n_new

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path).select(*CURRENT_COLUMNS)
