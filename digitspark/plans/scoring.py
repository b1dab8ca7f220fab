"""Jobs that score the clean examples with saved or freshly initialised models,
and the metrics reported from those scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import md5_key, relu_strict, safe_ratio, softmax, wilson_interval
from digitspark.operators import batching, checkpoints, metrics, model, network
from digitspark.operators.ordering import value_ranks
from digitspark.operators.runs import run_options
from digitspark.operators.training import SavedNetworks
from digitspark.plans.data_prep import MAIN_SET, examples_frame
from digitspark.sources import checkpoint_store
from digitspark.sources.tables import read_table


# Runs whose parameters are checked at once when looking for a usable checkpoint.
CANDIDATE_RUNS = 16

# ---------------------------------------------------------------- model choice


def _ckpt_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "param_checkpoints"), read_table(spark, tables_dir, "checkpoint_files")


def usable_epochs(spark: SparkSession, tables_dir: str, run_id: int) -> list[tuple[int, int]]:
    """(epoch, n_params) of the run's usable checkpoints, ascending (one row per checkpoint)."""
    own = [t.where(F.col("run_id") == run_id) for t in _ckpt_tables(spark, tables_dir)]
    rows = checkpoints.usable_checkpoints(*own).where("usable").select("epoch", "n_params").orderBy("epoch").collect()
    return [(r["epoch"], r["n_params"]) for r in rows]


def default_run(spark: SparkSession, tables_dir: str, most_checkpoints: bool = False, n: int = 1) -> list[int]:
    """Runs with a usable checkpoint: the ``n`` smallest run ids, or the run with most usable checkpoints.

    Candidates come from the small table of file records, ``CANDIDATE_RUNS`` at a time; only their parameters are read.
    """
    params, files = _ckpt_tables(spark, tables_dir)
    committed = checkpoints.latest_file_rows(files.where("rank = 0")).where("committed").groupBy("run_id").agg(F.count(F.lit(1)).alias("most"))
    rank = F.struct((-F.col("most") if most_checkpoints else F.lit(0).cast("bigint")).alias("a"), F.col("run_id").alias("b"))
    found: list = []
    after = None
    while True:
        left = committed if after is None else committed.where(rank > F.struct(F.lit(after[0]).cast("bigint").alias("a"), F.lit(after[1]).cast("bigint").alias("b")))
        page = left.orderBy(rank).limit(CANDIDATE_RUNS).collect()
        if page:
            own = F.col("run_id").isin([r["run_id"] for r in page])
            found += checkpoints.latest_usable(params.where(own), files.where(own)).select("run_id", "n_usable").collect()
        last = len(page) < CANDIDATE_RUNS
        if most_checkpoints:
            # A run has no more usable checkpoints than committed files, and candidates come by falling numbers of those.
            best = sorted(found, key=lambda r: (-r["n_usable"], r["run_id"]))[:n]
            last = last or (len(best) == n and page[-1]["most"] < best[-1]["n_usable"])
        else:
            best = sorted(found, key=lambda r: r["run_id"])[:n]
            last = last or len(best) == n
        if last:
            break
        after = (-page[-1]["most"] if most_checkpoints else 0, page[-1]["run_id"])
    if not best:
        raise ValueError("no run has a usable checkpoint")
    return [r["run_id"] for r in best]


def load_checkpoint(spark: SparkSession, tables_dir: str, run_id: int, epoch: int | None = None) -> network.Network:
    """Rank-0 parameters of a usable checkpoint (the latest usable one by default)."""
    epochs = usable_epochs(spark, tables_dir, run_id)
    if not epochs:
        raise ValueError(f"run {run_id} has no usable checkpoint")
    chosen = [e for e in epochs if epoch is None or e[0] == epoch]
    if not chosen:
        raise ValueError(f"epoch {epoch} of run {run_id} is not usable")
    ep, n_params = chosen[-1]
    params, _ = _ckpt_tables(spark, tables_dir)
    rows = params.where((F.col("run_id") == run_id) & (F.col("epoch") == ep) & (F.col("rank") == 0))
    return model.collect_model(rows, n_params)


def load_checkpoints(spark: SparkSession, tables_dir: str, run_id: int, epochs: list[tuple[int, int]]) -> dict[int, network.Network]:
    """Several rank-0 checkpoints of one run, collected with a single query.

    ``epochs`` lists (epoch, n_params); their total is checked against the
    model size limit before anything is collected.
    """
    if sum(n for _, n in epochs) > model.MAX_MODEL_PARAMS:
        raise ValueError("the checkpoints together exceed the model size limit")
    params, _ = _ckpt_tables(spark, tables_dir)
    wanted = [e for e, _ in epochs]
    pdf = (
        params.where((F.col("run_id") == run_id) & (F.col("rank") == 0) & F.col("epoch").isin(wanted))
        .select("epoch", "layer", "out_idx", "in_idx", "value")
        .toPandas()
    )
    return {int(e): network.from_frame(rows) for e, rows in pdf.groupby("epoch")}


def default_model(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> network.Network:
    """The latest usable checkpoint of ``run_id``, or of the smallest run id that has one."""
    run_id = run_id if run_id is not None else default_run(spark, tables_dir)[0]
    return load_checkpoint(spark, tables_dir, run_id)


# ---------------------------------------------------------------- scoring


def score_images(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Every clean example scored with a saved model: probabilities, prediction, correctness and loss."""
    return model.score_examples(examples_frame(spark, tables_dir), default_model(spark, tables_dir, run_id))


def accuracy(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Share of examples a saved model classifies correctly, per image set and overall."""
    return metrics.accuracy(score_images(spark, tables_dir, run_id), ["image_set"], with_total=True)


def accuracy_by_class(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """A saved model's accuracy and mean loss per true class, with class names."""
    scored = score_images(spark, tables_dir, run_id)
    names = read_table(spark, tables_dir, "digit_classes").select(F.col("class_id").alias("label"), "name")
    per = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("correct"), 1)).alias("n_correct"),
        F.avg("loss").alias("mean_loss"),
    )
    return per.join(F.broadcast(names), "label", "left").select(
        "label", "name", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"), "mean_loss"
    )


def confusion_matrix(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Examples per (true class, predicted class) with the share of the true class."""
    scored = score_images(spark, tables_dir, run_id)
    cells = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per_label = scored.groupBy("label").agg(F.count(F.lit(1)).alias("_tot"))
    return cells.join(per_label, "label").select("label", "prediction", "n", (F.col("n") / F.col("_tot")).alias("share"))


def precision_recall(spark: SparkSession, tables_dir: str, run_id: int | None = None, num_classes: int = 10) -> DataFrame:
    """Per-class precision, recall and F1 of a saved model over all examples."""
    scored = score_images(spark, tables_dir, run_id)
    cells = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    classes = spark.range(num_classes).select(F.col("id").cast("int").alias("class_id"))
    # One row per (class, confusion cell): at most classes x classes rows.
    tp = cells.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("class_id"), F.col("n").alias("tp"))
    fp = cells.where(F.col("label") != F.col("prediction")).groupBy(F.col("prediction").alias("class_id")).agg(F.sum("n").alias("fp"))
    fn = cells.where(F.col("label") != F.col("prediction")).groupBy(F.col("label").alias("class_id")).agg(F.sum("n").alias("fn"))
    j = classes.join(tp, "class_id", "left").join(fp, "class_id", "left").join(fn, "class_id", "left")
    j = j.select(
        "class_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn")],
    )
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    j = j.withColumn("precision", precision).withColumn("recall", recall)
    f1 = (
        F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double"))
        .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return j.withColumn("f1", f1)


def top_confident_errors(spark: SparkSession, tables_dir: str, run_id: int | None = None, top: int = 20) -> DataFrame:
    """The twenty wrongly classified examples on which a saved model was most confident."""
    scored = score_images(spark, tables_dir, run_id).where(~F.col("correct"))
    scored = scored.select(
        "image_set",
        "record_no",
        "label",
        "prediction",
        F.array_max("probability").alias("confidence"),
        F.element_at("probability", F.col("label") + 1).alias("label_probability"),
    )
    best = scored.orderBy(F.col("confidence").desc(), "image_set", "record_no").limit(top)
    # At most ``top`` rows: numbering them in one partition is bounded.
    w = Window.orderBy(F.col("confidence").desc(), "image_set", "record_no")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *best.columns)


def calibration_bins(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """A saved model's confidence against its accuracy in ten confidence bins."""
    scored = score_images(spark, tables_dir, run_id).withColumn("confidence", F.array_max("probability"))
    scored = scored.withColumn("bin", F.least(F.lit(9), F.floor(F.col("confidence") * 10)).cast("int"))
    per = scored.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
    )
    total = scored.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(0))
    per = per.withColumn("gap", F.col("accuracy") - F.col("mean_confidence")).withColumn("_k", F.lit(0))
    return per.join(F.broadcast(total), "_k").select(
        "bin", "n", "mean_confidence", "accuracy", "gap", (F.abs("gap") * F.col("n") / F.col("_all")).alias("weighted_gap")
    )


def sampled_accuracy_estimate(spark: SparkSession, tables_dir: str, run_id: int | None = None, seed: int = 10) -> DataFrame:
    """Accuracy on the examples whose MD5 of '<seed>:<image_id>' starts with '0' (about 1 in 16)."""
    ex = examples_frame(spark, tables_dir).where(F.substring(md5_key(seed, F.col("image_id")), 1, 1) == "0")
    scored = model.score_examples(ex, default_model(spark, tables_dir, run_id))
    agg = scored.agg(F.count(F.lit(1)).alias("sample_n"), F.count(F.when(F.col("correct"), 1)).alias("_ok"))
    low, high = wilson_interval(F.col("_ok"), F.col("sample_n"))
    return agg.select("sample_n", safe_ratio(F.col("_ok"), F.col("sample_n")).alias("estimate"), low.alias("low"), high.alias("high"))


def checkpoint_learning_curve(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, wave_params: int | None = None
) -> DataFrame:
    """Accuracy and loss of every usable checkpoint of a run on all examples.

    Checkpoints are scored in waves of at most ``wave_params`` parameters (by default what may be
    shipped to tasks at once), each in one pass over the examples; a wave leaves one row per epoch.
    """
    run_id = run_id if run_id is not None else default_run(spark, tables_dir, most_checkpoints=True)[0]
    sizes = dict(usable_epochs(spark, tables_dir, run_id))
    examples, rows, schema = examples_frame(spark, tables_dir), [], None
    for wave in model.model_waves(sizes, wave_params) or [[]]:
        totals = model.multi_model_totals(examples, load_checkpoints(spark, tables_dir, run_id, [(e, sizes[e]) for e in wave]))
        rows, schema = rows + totals.collect(), totals.schema
    totals = spark.createDataFrame(rows, schema)
    return totals.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("model").alias("epoch"),
        "n",
        "n_correct",
        (F.col("n_correct") / F.col("n")).alias("accuracy"),
        (F.col("loss_sum") / F.col("n")).alias("mean_loss"),
    )


def ensemble_scoring(spark: SparkSession, tables_dir: str, run_id: int | None = None, last: int = 3) -> DataFrame:
    """Examples scored with the mean probabilities of a run's last usable checkpoints."""
    run_id = run_id if run_id is not None else default_run(spark, tables_dir, most_checkpoints=True)[0]
    epochs = usable_epochs(spark, tables_dir, run_id)[-last:]
    models = load_checkpoints(spark, tables_dir, run_id, epochs)
    nets = [models[ep] for ep, _ in epochs]
    return model.ensemble_scores(examples_frame(spark, tables_dir), nets)


AGREEMENT_SCHEMA = (
    "image_set STRING, n BIGINT, n_agree BIGINT, both_correct BIGINT, only_a_correct BIGINT, "
    "only_b_correct BIGINT, both_wrong BIGINT"
)


def run_agreement(spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """How often two runs' latest usable models agree, and which is right where they differ, per set and overall."""
    if run_a is None or run_b is None:
        runs = default_run(spark, tables_dir, n=2)
        if len(runs) < 2:
            # Fewer than two runs have a usable model: there is nothing to compare.
            return spark.createDataFrame([], AGREEMENT_SCHEMA)
        run_a, run_b = runs
    preds = model.pair_predictions(
        examples_frame(spark, tables_dir), load_checkpoint(spark, tables_dir, run_a), load_checkpoint(spark, tables_dir, run_b)
    )
    a_ok = F.col("pred_a") == F.col("label")
    b_ok = F.col("pred_b") == F.col("label")
    return preds.rollup("image_set").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("pred_a") == F.col("pred_b"), 1)).alias("n_agree"),
        F.count(F.when(a_ok & b_ok, 1)).alias("both_correct"),
        F.count(F.when(a_ok & ~b_ok, 1)).alias("only_a_correct"),
        F.count(F.when(~a_ok & b_ok, 1)).alias("only_b_correct"),
        F.count(F.when(~a_ok & ~b_ok, 1)).alias("both_wrong"),
    )


def checkpoint_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's latest usable checkpoint scored on the examples of its own image set.

    Runs are ranked by that accuracy (ties share a rank). The chosen models are written as files that
    tasks read, so that the driver holds none; each example is read once and scored by the models of all runs on its set.
    """
    params, files = _ckpt_tables(spark, tables_dir)
    latest = {r["run_id"]: r["epoch"] for r in checkpoints.latest_usable(params, files).collect()}
    if not latest:
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)
    opts = run_options(read_table(spark, tables_dir, "train_runs")).select("run_id", "image_set")
    epochs = spark.createDataFrame(list(latest.items()), "run_id BIGINT, epoch INT")
    root = runtime.new_work_dir(spark, "latest-models")
    chosen = params.where(F.col("rank") == 0).join(F.broadcast(epochs), ["run_id", "epoch"])
    checkpoint_store.write_checkpoints(chosen, root, list(latest.items()))
    own = opts.join(F.broadcast(epochs), "run_id").groupBy("image_set").agg(F.collect_list("run_id").alias("_runs")).collect()
    streams = spark.createDataFrame([(r["image_set"], i) for i, r in enumerate(own)], "image_set STRING, stream INT")
    shared = {i: SavedNetworks(root, {k: latest[k] for k in r["_runs"]}) for i, r in enumerate(own)}
    scores = model.keyed_model_totals(examples_frame(spark, tables_dir).join(streams, "image_set"), shared)
    totals = spark.createDataFrame(scores.collect(), scores.schema)  # one row per run
    scored = (
        totals.join(epochs.withColumnRenamed("run_id", "model"), "model")
        .join(opts.withColumnRenamed("run_id", "model"), "model", "left")
        .select(
            F.col("model").alias("run_id"),
            "epoch",
            "image_set",
            "n",
            "n_correct",
            (F.col("n_correct") / F.col("n")).alias("accuracy"),
            (F.col("loss_sum") / F.col("n")).alias("mean_loss"),
        )
    )
    ranks = value_ranks(scored.select("accuracy"), "accuracy", descending=True, n_buckets=16)
    return scored.join(ranks.select("accuracy", "rank"), "accuracy").select(
        "rank", "run_id", "epoch", "image_set", "n", "n_correct", "accuracy", "mean_loss"
    )


LEADERBOARD_SCHEMA = (
    "rank BIGINT, run_id BIGINT, epoch INT, image_set STRING, n BIGINT, n_correct BIGINT, accuracy DOUBLE, mean_loss DOUBLE"
)


# ---------------------------------------------------------------- layers


def dense_layer(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """A saved model's first fully connected layer applied to every example's features."""
    return model.layer_outputs(examples_frame(spark, tables_dir), default_model(spark, tables_dir, run_id), 1, "z")


def relu_layer(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The rectifier applied to the first layer's outputs; a null or NaN fails the job."""
    dense = dense_layer(spark, tables_dir, run_id)
    return dense.select("image_set", "record_no", relu_strict(F.col("z")).alias("a"))


def softmax_layer(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Every example's last-layer outputs and their softmax probabilities."""
    net = default_model(spark, tables_dir, run_id)
    logits = model.layer_outputs(examples_frame(spark, tables_dir), net, len(net), "logits")
    return logits.select("image_set", "record_no", "logits", softmax(F.col("logits")).alias("probability"))


def mlp_forward(spark: SparkSession, tables_dir: str, seed: int = 10) -> DataFrame:
    """Every example scored by the untrained default network (Xavier weights, seed 10)."""
    net = model.initial_model(spark, seed=seed)
    scored = model.score_examples(examples_frame(spark, tables_dir), net)
    return scored.select("image_set", "record_no", "label", "probability", "prediction", "correct")


def initial_loss(spark: SparkSession, tables_dir: str, seed: int = 10) -> DataFrame:
    """Mean loss and correct count of the untrained default network per image set and overall."""
    net = model.initial_model(spark, seed=seed)
    scored = model.score_examples(examples_frame(spark, tables_dir), net)
    return scored.rollup("image_set").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("correct"), 1)).alias("n_correct"), F.avg("loss").alias("mean_loss")
    )


def dead_hidden_units(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Hidden units of a saved model that never activate on any example."""
    counts = model.active_unit_counts(examples_frame(spark, tables_dir), default_model(spark, tables_dir, run_id))
    return counts.select(
        "layer", "out_idx", "n_active", safe_ratio(F.col("n_active"), F.col("_n")).alias("share_active"),
        (F.col("n_active") == 0).alias("dead"),
    )


# ---------------------------------------------------------------- one gradient step


def _first_batch(spark: SparkSession, tables_dir: str, image_set: str, seed: int, batch_size: int) -> DataFrame:
    """The first mini-batch of a set's shuffled examples. It is chosen by ids; only its own images are read with their pixels."""
    ids = examples_frame(spark, tables_dir, with_pixels=False).where(F.col("image_set") == image_set)
    first = batching.minibatch(batching.seeded_shuffle(ids, seed=seed), batch_size, True).where(F.col("batch") == 0)
    images = read_table(spark, tables_dir, "digit_images").select("image_id", "pixels")
    return images.join(F.broadcast(first), "image_id").dropDuplicates(["image_id"])  # one batch of ids


def mlp_gradient(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, image_set: str = MAIN_SET, seed: int = 10,
    batch_size: int = 128,
) -> DataFrame:
    """Summed cross-entropy gradients of one mini-batch for every parameter of a saved model."""
    net = default_model(spark, tables_dir, run_id)
    batch = _first_batch(spark, tables_dir, image_set, seed, batch_size)
    partial = model.gradient_partials(batch, net)
    return partial.groupBy("layer", "out_idx", "in_idx").agg(F.sum("grad_sum").alias("grad_sum"), F.sum("n").alias("n"))


def gradient_merge(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, image_set: str = MAIN_SET, seed: int = 10,
    batch_size: int = 128, parts: int = 4,
) -> DataFrame:
    """Per-worker partial sums (the batch split by image_id mod ``parts``) merged per parameter."""
    net = default_model(spark, tables_dir, run_id)
    batch = _first_batch(spark, tables_dir, image_set, seed, batch_size).withColumn(
        "_part", (F.col("image_id") % parts).cast("int")
    )
    partial = model.gradient_partials(batch, net, "_part")
    per_worker = partial.groupBy("part", "layer", "out_idx", "in_idx").agg(
        F.sum("grad_sum").alias("grad_sum"), F.sum("n").alias("n")
    )
    return merge_gradients(per_worker)


def merge_gradients(per_worker: DataFrame) -> DataFrame:
    """Sum per-worker (grad_sum, n) rows into one total per parameter."""
    return per_worker.groupBy("layer", "out_idx", "in_idx").agg(F.sum("grad_sum").alias("grad_sum"), F.sum("n").alias("n"))


def apply_sgd(params: DataFrame, grads: DataFrame, lr: float = 0.05, wd: float = 1e-4) -> DataFrame:
    """One gradient-descent step as a join of parameters and gradient totals."""
    j = params.join(grads, ["layer", "out_idx", "in_idx"], "left")
    step = F.when(
        F.col("grad_sum").isNull(), F.col("value")
    ).when(
        F.col("in_idx") == -1, F.col("value") - F.lit(lr) * (F.col("grad_sum") / F.col("n"))
    ).otherwise(F.col("value") - F.lit(lr) * (F.col("grad_sum") / F.col("n") + F.lit(wd) * F.col("value")))
    return j.select("layer", "out_idx", "in_idx", step.alias("value"))


def sgd_update(spark: SparkSession, tables_dir: str, run_id: int | None = None, lr: float = 0.05, wd: float = 1e-4) -> DataFrame:
    """One gradient-descent step with weight decay applied to a saved model."""
    run_id = run_id if run_id is not None else default_run(spark, tables_dir)[0]
    epoch = usable_epochs(spark, tables_dir, run_id)[-1][0]
    params, _ = _ckpt_tables(spark, tables_dir)
    current = params.where((F.col("run_id") == run_id) & (F.col("epoch") == epoch) & (F.col("rank") == 0)).select(
        "layer", "out_idx", "in_idx", "value"
    )
    grads = mlp_gradient(spark, tables_dir, run_id)
    return apply_sgd(current, grads, lr, wd)

