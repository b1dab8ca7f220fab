"""How a set's examples have changed since given times, without rebuilding them for each time.

Every delivery of an image or label begins a new state of its record, which lasts
until the next one. Comparing each state with the record's latest one gives counts that hold for the
state's whole span, so a time's counts are those of the spans that cover it. Spans
are summed by the first asked time at or after their start and end: what remains is one row
per set and time, however many records or times there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digitspark.functions.columns import is_valid_image
from digitspark.operators.records import KEY, label_in_range

COUNTED = ["then", "both", "relabelled", "replaced"]


def record_states(images: DataFrame, labels: DataFrame) -> DataFrame:
    """(image_set, record_no, since, until, image, label, last_image, last_label): each record's states and its latest one.

    ``image`` is the SHA-256 of the pixels of the valid image that counts then, ``label`` the label if it is
    in range; ``until`` is null for the latest state. Later deliveries count, and larger ids among those of one time.
    """
    valid = images.where(is_valid_image(F.col("pixels"), F.col("height"), F.col("width")))
    events = valid.select(*KEY, "ingested_at", F.col("image_id").alias("id"), F.sha2("pixels", 256).alias("image"), F.lit(None).cast("int").alias("label")).unionByName(
        labels.select(*KEY, "ingested_at", F.col("label_id").alias("id"), F.lit(None).cast("string").alias("image"), "label")
    )
    so_far = Window.partitionBy(*KEY).orderBy("ingested_at", "id")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_range = lambda label: F.when(label_in_range(label), label)
    until_now = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select(
        *KEY, F.col("ingested_at").alias("since"), F.lead("ingested_at").over(so_far).alias("until"),
        F.last("image", ignorenulls=True).over(until_now).alias("image"), in_range(F.last("label", ignorenulls=True).over(until_now)).alias("label"),
        F.last("image", ignorenulls=True).over(whole).alias("last_image"), in_range(F.last("label", ignorenulls=True).over(whole)).alias("last_label"),
    )


def changes_since(images: DataFrame, labels: DataFrame, times: DataFrame) -> DataFrame:
    """For each distinct (image_set, at) of ``times``: examples then and now, and those added, removed, relabelled and replaced since."""
    asked = times.where("image_set is not null").groupBy("image_set").agg(F.array_sort(F.collect_set("at")).alias("times"))
    states = record_states(images, labels).join(asked, "image_set")
    then, now = F.expr("image is not null and label is not null"), F.expr("last_image is not null and last_label is not null")
    held = {"then": then, "both": then & now, "relabelled": then & now & F.expr("label != last_label"), "replaced": then & now & F.expr("image != last_image")}
    first = lambda edge: F.size(F.filter("times", lambda t: t < edge))
    spans = states.select("image_set", (now & F.col("until").isNull()).cast("long").alias("now"), *[c.cast("long").alias(k) for k, c in held.items()],
                          F.explode(F.array(F.struct(first(F.col("since")).alias("k"), F.lit(1).alias("sign")),
                                            F.struct(F.when(F.col("until").isNull(), F.size("times")).otherwise(first(F.col("until"))).alias("k"), F.lit(-1).alias("sign")))).alias("edge"))
    steps = spans.groupBy("image_set", F.col("edge.k").alias("k")).agg(
        *[F.sum(F.col(c) * F.col("edge.sign")).alias(c) for c in COUNTED], F.sum(F.when(F.col("edge.sign") > 0, F.col("now")).otherwise(0)).alias("now"))
    totals = steps.groupBy("image_set").agg(F.sum("now").alias("n_now"))
    before = Window.partitionBy("image_set").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.select("image_set", F.posexplode("times").alias("k", "at")).join(steps, ["image_set", "k"], "left").join(totals, "image_set")
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return found.select(
        "image_set", "at", total("then").alias("n_then"), "n_now", (F.col("n_now") - total("both")).alias("n_added"),
        (total("then") - total("both")).alias("n_removed"), total("relabelled").alias("n_relabelled"), total("replaced").alias("n_replaced"),
    )
