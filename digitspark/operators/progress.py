"""Reports over the per-batch progress log shipped by training workers.

Re-sent copies share a ``log_id`` and are identical, so every report first
drops them with a shuffle on ``log_id`` (uniform, so the long shared run does
not skew it); the per-run aggregations that follow combine map-side, so a run
holding a large share of the log is pre-aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digitspark.functions.columns import safe_ratio, seconds_between, utc_day

LOG_COLUMNS = ["log_id", "run_id", "worker", "epoch", "step", "n", "n_correct", "elapsed_s", "event_time", "logged_at"]


JOIN_PARTS = 64  # parts in which a run's records meet the run's options


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per ``log_id`` with all columns unchanged."""
    return log.dropDuplicates(["log_id"]).select(*LOG_COLUMNS)


def _accuracy() -> Column:
    """sum(n_correct) / sum(n) over rows whose n_correct is known."""
    return safe_ratio(F.sum("n_correct"), F.sum(F.when(F.col("n_correct").isNotNull(), F.col("n"))))


def _speed() -> tuple[Column, Column]:
    """(seconds, samples per second) over rows whose elapsed time is known."""
    seconds = F.sum("elapsed_s")
    timed = F.sum(F.when(F.col("elapsed_s").isNotNull(), F.col("n")))
    return seconds, safe_ratio(timed, seconds)


def with_block(rows: DataFrame, disp_batches: DataFrame, default_every: int) -> DataFrame:
    """Add ``block``: which run of ``disp_batches`` steps a record belongs to, by its run's option or ``default_every``.

    The option row of each run is repeated ``JOIN_PARTS`` times and each record meets one of
    them, so a run that holds much of the log is spread over that many parts.
    """
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(JOIN_PARTS - 1).cast("long"))).alias("_part")
    every = disp_batches.select("run_id", F.col("disp_batches").alias("_every"), parts)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("log_id"), F.lit(JOIN_PARTS)))
    block = F.floor(F.col("step") / F.coalesce(F.col("_every"), F.lit(default_every))).cast("bigint")
    return rows.join(every, ["run_id", "_part"], "left").withColumn("block", block).drop("_part", "_every")


def block_report(log: DataFrame, disp_batches: DataFrame | None, default_every: int = 20) -> DataFrame:
    """Speed and accuracy per (run, epoch, worker, block of ``disp_batches`` steps)."""
    rows = dedupe_log(log)
    if disp_batches is not None:
        rows = with_block(rows, disp_batches, default_every)
    else:
        rows = rows.withColumn("block", F.floor(F.col("step") / default_every).cast("bigint"))
    seconds, speed = _speed()
    return rows.groupBy("run_id", "epoch", "worker", "block").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n").alias("samples"),
        seconds.alias("seconds"),
        speed.alias("speed"),
        _accuracy().alias("accuracy"),
    )


def epoch_summary(log: DataFrame) -> DataFrame:
    """Per (run, epoch): workers, batches, samples, accuracy, speed, first and last event and their span."""
    rows = dedupe_log(log)
    seconds, speed = _speed()
    return rows.groupBy("run_id", "epoch").agg(
        F.countDistinct("worker").alias("workers"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").alias("samples"),
        _accuracy().alias("accuracy"),
        speed.alias("speed"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    ).withColumn("wall_seconds", seconds_between(F.col("last_event"), F.col("first_event")))


def run_completion(log: DataFrame, options: DataFrame) -> DataFrame:
    """Per run in the options or the log: configured and logged epochs, workers, samples and completeness."""
    rows = dedupe_log(log)
    per_run = rows.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.countDistinct("epoch").alias("epochs_logged"),
        F.countDistinct("worker").alias("workers"),
        F.sum("n").alias("samples"),
    )
    runs = options.select("run_id", "num_epochs")
    joined = runs.join(per_run, "run_id", "full_outer")
    complete = (
        F.when(F.col("num_epochs").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("last_epoch").isNull(), F.lit(False))
        .otherwise(F.col("last_epoch") >= F.col("num_epochs"))
    )
    return joined.select(
        "run_id",
        "num_epochs",
        "last_epoch",
        F.coalesce("epochs_logged", F.lit(0)).alias("epochs_logged"),
        F.coalesce("workers", F.lit(0)).alias("workers"),
        "samples",
        complete.alias("complete"),
    )


def missing_steps(log: DataFrame) -> DataFrame:
    """Gaps in each worker's step sequence 0..max within an epoch."""
    steps = log.select("run_id", "epoch", "worker", "step").distinct()
    per = steps.groupBy("run_id", "epoch", "worker").agg(
        F.max("step").alias("max_step"), F.count(F.lit(1)).alias("_present")
    )
    gaps = per.withColumn("n_missing", F.col("max_step") + 1 - F.col("_present")).where(F.col("n_missing") > 0)
    expected = gaps.select(
        "run_id", "epoch", "worker", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("max_step"))).alias("step")
    )
    absent = expected.join(steps, ["run_id", "epoch", "worker", "step"], "left_anti")
    lists = absent.groupBy("run_id", "epoch", "worker").agg(F.array_sort(F.collect_list("step")).alias("missing"))
    return gaps.join(lists, ["run_id", "epoch", "worker"]).select(
        "run_id", "epoch", "worker", "max_step", "n_missing", "missing"
    )


def straggler_workers(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Workers whose speed is below ``threshold`` times the median of their (run, epoch)."""
    rows = dedupe_log(log).where(F.col("elapsed_s") > 0)
    speeds = rows.groupBy("run_id", "epoch", "worker").agg((F.sum("n") / F.sum("elapsed_s")).alias("speed"))
    medians = speeds.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("_rated"), F.percentile("speed", 0.5).alias("median")
    ).where(F.col("_rated") >= 2)
    return (
        speeds.join(medians, ["run_id", "epoch"])
        .where(F.col("speed") < F.lit(threshold) * F.col("median"))
        .select("run_id", "epoch", "worker", "speed", "median", (F.col("speed") / F.col("median")).alias("ratio"))
    )


def throughput_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: batches with a positive time and approximate 50th, 90th and 99th percentile speeds."""
    rows = dedupe_log(log).where(F.col("elapsed_s") > 0).withColumn("_speed", F.col("n") / F.col("elapsed_s"))
    q = F.percentile_approx("_speed", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_batches"), q.alias("_q")).select(
        "run_id", "n_batches", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def run_leaderboard(log: DataFrame, runs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` runs by training accuracy in their last logged epoch, ties to the smaller run id."""
    rows = dedupe_log(log)
    per_epoch = rows.groupBy("run_id", "epoch").agg(_accuracy().alias("accuracy"))
    last = per_epoch.groupBy("run_id").agg(F.max(F.struct("epoch", "accuracy")).alias("_last"))
    scored = last.select("run_id", F.col("_last.epoch").alias("last_epoch"), F.col("_last.accuracy").alias("accuracy"))
    scored = scored.where(F.col("accuracy").isNotNull())
    best = scored.orderBy(F.col("accuracy").desc(), F.col("run_id").asc()).limit(top)
    owners = runs.select("run_id", "owner")
    ranked = best.join(owners, "run_id", "left")
    # At most ``top`` rows: numbering them in one partition is bounded.
    w = Window.orderBy(F.col("accuracy").desc(), F.col("run_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "run_id", "owner", "last_epoch", "accuracy"
    )


def lateness_report(log: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per run: rows, rows later than ``late_after_s``, early rows, the largest lateness and the late share."""
    rows = dedupe_log(log).withColumn("_late", seconds_between(F.col("logged_at"), F.col("event_time")))
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late") > late_after_s, 1)).alias("late_rows"),
        F.count(F.when(F.col("_late") < 0, 1)).alias("early_rows"),
        F.max("_late").alias("max_lateness_s"),
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


def daily_owner_usage(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (owner, UTC day): runs, batches, samples and seconds."""
    rows = dedupe_log(log).withColumn("day", utc_day(F.col("event_time")))
    per_run_day = rows.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("_batches"),
        F.sum("n").alias("_samples"),
        F.coalesce(F.sum("elapsed_s"), F.lit(0.0)).alias("_seconds"),
    )
    owners = runs.select("run_id", "owner")
    return (
        per_run_day.join(owners, "run_id", "left")
        .groupBy("owner", "day")
        .agg(
            F.countDistinct("run_id").alias("runs"),
            F.sum("_batches").alias("batches"),
            F.sum("_samples").alias("samples"),
            F.sum("_seconds").alias("seconds"),
        )
    )


def active_workers_per_day(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct log rows (exact) and distinct (run, worker) pairs (HLL sketch) per UTC day."""
    rows = log.select("log_id", "run_id", "worker", utc_day(F.col("event_time")).alias("day"))
    exact_rows = rows.select("day", "log_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    pair_key = F.concat_ws(":", F.col("run_id").cast("string"), F.col("worker").cast("string"))
    sketches = rows.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair_key, lg_config_k)).alias("workers"))
    return exact_rows.join(sketches, "day").select("day", "rows", "workers")
