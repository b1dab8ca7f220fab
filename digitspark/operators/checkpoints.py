"""Health checks over saved model parameters and their file records.

A checkpoint (run, epoch) is usable when its rank-0 file record (the latest
written one) is committed, the parameter table holds exactly the record's
``n_params`` rank-0 values for it, and every value is finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digitspark.functions.columns import is_finite

CKPT = ["run_id", "epoch", "rank"]
PARAM_KEY = ["layer", "out_idx", "in_idx"]
# Parameters that one task compares, whatever the number of copies to compare.
PART_ROWS = 1_000_000


def checkpoint_name(prefix: Column, rank: Column, epoch: Column) -> Column:
    """The file name of a checkpoint: prefix, ``-<rank>`` for ranks above 0, the epoch in four digits or more, ``.params``."""
    own = F.when(rank > 0, F.concat(F.lit("-"), rank.cast("string"))).otherwise(F.lit(""))
    return F.concat(prefix, own, F.lit("-"), F.format_string("%04d", epoch), F.lit(".params"))


def latest_file_rows(files: DataFrame) -> DataFrame:
    """Per (run, epoch, rank): the file record with the latest ``written_at``."""
    return files.groupBy(*CKPT).agg(
        F.max(F.struct("written_at", "file_id", "committed", "n_params", "path")).alias("_f")
    ).select(
        *CKPT,
        F.col("_f.written_at").alias("written_at"),
        F.col("_f.committed").alias("committed"),
        F.col("_f.n_params").alias("n_params"),
        F.col("_f.path").alias("path"),
    )


def param_stats(params: DataFrame) -> DataFrame:
    """Per (run, epoch, rank): stored parameter rows and non-finite values."""
    return params.groupBy(*CKPT).agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(~is_finite(F.col("value")), 1)).alias("n_nonfinite"),
    )


def integrity(params: DataFrame, files: DataFrame) -> DataFrame:
    """Status of every (run, epoch, rank) found in either table."""
    f = latest_file_rows(files).withColumn("_file", F.lit(True))
    p = param_stats(params)
    j = f.join(p, CKPT, "full_outer")
    present = F.coalesce(F.col("present"), F.lit(0))
    status = (
        F.when(F.col("_file").isNull(), F.lit("no_file"))
        .when(~F.coalesce(F.col("committed"), F.lit(False)), F.lit("not_committed"))
        .when(present != F.col("n_params"), F.lit("incomplete"))
        .when(F.coalesce(F.col("n_nonfinite"), F.lit(0)) > 0, F.lit("non_finite"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        *CKPT,
        F.col("_file").isNotNull().alias("file_present"),
        "committed",
        F.col("n_params").alias("expected"),
        present.cast("bigint").alias("present"),
        F.coalesce(F.col("n_nonfinite"), F.lit(0)).cast("bigint").alias("n_nonfinite"),
        status.alias("status"),
        "written_at",
    )


def usable_checkpoints(params: DataFrame, files: DataFrame) -> DataFrame:
    """Rank-0 checkpoints with a usable flag: (run_id, epoch, usable, n_params, written_at)."""
    rank0 = integrity(params.where(F.col("rank") == 0), files.where(F.col("rank") == 0))
    return rank0.select(
        "run_id", "epoch", (F.col("status") == "ok").alias("usable"), F.col("expected").alias("n_params"), "written_at"
    )


def latest_usable(params: DataFrame, files: DataFrame) -> DataFrame:
    """Per run with a usable checkpoint: its latest usable epoch, that file row, and usable / unusable epoch counts."""
    u = usable_checkpoints(params, files)
    return (
        u.groupBy("run_id")
        .agg(
            F.max(F.when(F.col("usable"), F.struct("epoch", "n_params", "written_at"))).alias("_best"),
            F.count(F.when(F.col("usable"), 1)).alias("n_usable"),
            F.count(F.when(~F.col("usable"), 1)).alias("n_unusable"),
        )
        .where(F.col("_best").isNotNull())
        .select(
            "run_id",
            F.col("_best.epoch").alias("epoch"),
            F.col("_best.n_params").alias("n_params"),
            F.col("_best.written_at").alias("written_at"),
            "n_usable",
            "n_unusable",
        )
    )


def rank_copy_agreement(params: DataFrame) -> DataFrame:
    """Per (run, epoch, rank > 0): keys shared with rank 0, differing values, missing and extra keys."""
    main = params.where(F.col("rank") == 0).select("run_id", "epoch", *PARAM_KEY, F.col("value").alias("_v0"))
    copies = params.where(F.col("rank") > 0)
    copy_ranks = copies.select("run_id", "epoch", "rank").distinct()
    # Every rank-0 key paired with every copy rank of its checkpoint (one row per key and rank).
    expected = main.join(copy_ranks, ["run_id", "epoch"])
    j = expected.join(copies, ["run_id", "epoch", "rank", *PARAM_KEY], "full_outer")
    same = (F.col("_v0") == F.col("value")) | (F.isnan("_v0") & F.isnan("value"))
    return j.groupBy("run_id", "epoch", "rank").agg(
        F.count(F.when(F.col("_v0").isNotNull() & F.col("value").isNotNull(), 1)).alias("n_common"),
        F.count(F.when(F.col("_v0").isNotNull() & F.col("value").isNotNull() & ~same, 1)).alias("n_differ"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_v0").isNull(), 1)).alias("extra"),
    ).withColumn("identical", (F.col("n_differ") == 0) & (F.col("missing") == 0) & (F.col("extra") == 0))


def weight_norms(params: DataFrame) -> DataFrame:
    """Per rank-0 (run, epoch, layer): weight and bias counts, L2 norms of finite values, largest magnitude, non-finite count."""
    p = params.where(F.col("rank") == 0)
    fin = is_finite(F.col("value"))
    w = F.col("in_idx") >= 0
    b = F.col("in_idx") == -1
    sq = F.col("value") * F.col("value")
    return p.groupBy("run_id", "epoch", "layer").agg(
        F.count(F.when(w, 1)).alias("n_weights"),
        F.count(F.when(b, 1)).alias("n_biases"),
        F.sqrt(F.coalesce(F.sum(F.when(w & fin, sq)), F.lit(0.0))).alias("weight_l2"),
        F.sqrt(F.coalesce(F.sum(F.when(b & fin, sq)), F.lit(0.0))).alias("bias_l2"),
        F.max(F.when(fin, F.abs("value"))).alias("max_abs"),
        F.count(F.when(~fin, 1)).alias("n_nonfinite"),
    )


def weight_drift(params: DataFrame, files: DataFrame) -> DataFrame:
    """Per run, consecutive usable epochs and layer: L2 distance of the parameters, base norm and their ratio."""
    u = usable_checkpoints(params, files).where(F.col("usable")).select("run_id", "epoch")
    # Consecutive usable epochs of a run: one row per checkpoint, windowed per run.
    w = Window.partitionBy("run_id").orderBy("epoch")
    pairs = u.withColumn("from_epoch", F.lag("epoch").over(w)).where(F.col("from_epoch").isNotNull()).select(
        "run_id", "from_epoch", F.col("epoch").alias("to_epoch")
    )
    p0 = params.where(F.col("rank") == 0).select("run_id", "epoch", *PARAM_KEY, "value")
    a = p0.join(pairs, (p0["run_id"] == pairs["run_id"]) & (p0["epoch"] == pairs["from_epoch"])).select(
        pairs["run_id"], "from_epoch", "to_epoch", *PARAM_KEY, F.col("value").alias("_a")
    )
    b = p0.select("run_id", F.col("epoch").alias("to_epoch"), *PARAM_KEY, F.col("value").alias("_b"))
    j = a.join(b, ["run_id", "to_epoch", *PARAM_KEY])
    d = F.col("_b") - F.col("_a")
    return j.groupBy("run_id", "from_epoch", "to_epoch", "layer").agg(
        F.sqrt(F.sum(d * d)).alias("drift"), F.sqrt(F.sum(F.col("_a") * F.col("_a"))).alias("base")
    ).withColumn("relative", F.when(F.col("base") == 0, F.lit(None).cast("double")).otherwise(F.col("drift") / F.col("base")))


def model_average(params: DataFrame, files: DataFrame) -> DataFrame:
    """Equal-weight mean of the qualifying rank copies of every multi-rank checkpoint, per parameter."""
    st = integrity(params, files).where(F.col("status") == "ok").select("run_id", "epoch", "rank")
    multi = params.select("run_id", "epoch", "rank").distinct().groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("_ranks")
    ).where(F.col("_ranks") > 1).select("run_id", "epoch")
    good = st.join(multi, ["run_id", "epoch"])
    p = params.join(good, ["run_id", "epoch", "rank"])
    return p.groupBy("run_id", "epoch", *PARAM_KEY).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).cast("int").alias("n_ranks")
    )


def file_reconciliation(params: DataFrame, files: DataFrame, options: DataFrame) -> DataFrame:
    """Per (run, epoch, rank) in either table: which side has it, and the stored against the expected file path."""
    f = latest_file_rows(files).select(*CKPT, "path", F.lit(True).alias("_file"))
    p = params.select(*CKPT).distinct().withColumn("_params", F.lit(True))
    j = f.join(p, CKPT, "full_outer").join(options.select("run_id", "model_prefix"), "run_id", "left")
    side = (
        F.when(F.col("_file").isNotNull() & F.col("_params").isNotNull(), F.lit("both"))
        .when(F.col("_file").isNotNull(), F.lit("file_only"))
        .otherwise(F.lit("params_only"))
    )
    expected = checkpoint_name(F.col("model_prefix"), F.col("rank"), F.col("epoch"))
    return j.select(
        *CKPT,
        side.alias("side"),
        "path",
        expected.alias("expected_path"),
        (F.col("path") == expected).alias("path_ok"),
    )


def worker_copies(params: DataFrame, workers: DataFrame) -> DataFrame:
    """The values of both tables, each parameter of a copy once; where both hold it, ``workers`` counts.

    Rows are dealt by parameter, whatever the copy, so that comparing copies needs no further shuffle. The number of parts
    grows with the rows: saved parameters compress so well that parts of a fixed size in bytes would hold too many for a task.
    """
    both = params.withColumn("_own", F.lit(0)).unionByName(workers.withColumn("_own", F.lit(1)))
    dealt = both.repartition(-(-both.count() // PART_ROWS) or 1, "run_id", "epoch", *PARAM_KEY)
    return dealt.groupBy("run_id", "epoch", *PARAM_KEY, "rank").agg(F.max_by("value", "_own").alias("value"))


def copy_differences(copies: DataFrame) -> DataFrame:
    """Per (run, epoch, layer) with two copies or more: how many parameters are missing or differ between copies, and by how much.

    One aggregation compares all copies of a parameter. NaN equals NaN and +0 equals -0; only parameters whose
    values are all finite have a difference.
    """
    ranks = copies.select(*CKPT).distinct().groupBy("run_id", "epoch").agg(F.count(F.lit(1)).cast("int").alias("n_ranks")).where("n_ranks > 1")
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    each = copies.groupBy("run_id", "epoch", *PARAM_KEY).agg(
        F.count(F.lit(1)).alias("_present"), F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    changed = F.col("_low") != F.col("_high")
    apart = F.when(changed & is_finite(F.col("_low")) & is_finite(F.col("_high")), F.col("_high") - F.col("_low"))
    return each.join(ranks, ["run_id", "epoch"]).groupBy("run_id", "epoch", "layer", "n_ranks").agg(
        F.count(F.lit(1)).alias("n_params"),
        F.count_if(F.col("_present") < F.col("n_ranks")).alias("n_missing"),
        F.count_if(changed).alias("n_changed"),
        F.max(apart).alias("max_diff"),
        F.avg(apart).alias("mean_diff"),
    )


def whole_copies(copies: DataFrame, options: DataFrame, inputs: int) -> DataFrame:
    """Per (run, epoch): ``source_rank``, the lowest rank whose copy holds every parameter of the run's network, no other, and only finite values.

    Runs without options, or with a width or class number that is missing or not positive, have none.
    """
    widths = options.select("run_id", F.concat(F.array(F.lit(inputs)), "hidden", F.array("num_classes")).alias("_widths"))
    widths = widths.where(F.forall("_widths", lambda w: F.coalesce(w > 0, F.lit(False))))
    sizes = F.transform("_widths", lambda w, i: F.when(i > 0, w.cast("bigint") * (F.get("_widths", i - 1) + 1)).otherwise(0))
    expected = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, n: total + n)
    known = copies.join(widths.withColumn("_expected", expected), "run_id")
    layer = F.col("layer")
    fits = (
        (layer >= 1) & (layer < F.size("_widths")) & (F.col("out_idx") >= 0) & (F.col("out_idx") < F.get("_widths", layer))
        & (F.col("in_idx") >= -1) & (F.col("in_idx") < F.get("_widths", layer - 1)) & is_finite(F.col("value"))
    )
    per_copy = known.groupBy(*CKPT, "_expected").agg(F.count(F.lit(1)).alias("_n"), F.count_if(fits).alias("_fit"))
    return per_copy.where("_n = _expected and _fit = _expected").groupBy("run_id", "epoch").agg(F.min("rank").alias("source_rank"))
