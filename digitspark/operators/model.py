"""Models as parameter tables, and scoring of examples with them on executors.

Parameters live in Spark as rows (layer, out_idx, in_idx, value). A model is
bounded by the network's size, not by the data (the default network has
109,386 parameters, under 1 MB as doubles), so a model is collected once,
checked against ``MAX_MODEL_PARAMS``, and shipped to every task with the
function that scores a partition's Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import IMAGE_BYTES, PIXEL_SCALE, TWO_PI, hex8_uniform
from digitspark.operators import network
from digitspark.operators.arrow_batches import list_array, pixel_matrix

# Largest model (in parameters) that may be collected and shipped to tasks.
MAX_MODEL_PARAMS = 20_000_000
DEFAULT_WIDTHS = (IMAGE_BYTES, 128, 64, 10)

SCORE_SCHEMA = (
    "image_set STRING, record_no BIGINT, label INT, probability ARRAY<DOUBLE>, "
    "prediction INT, correct BOOLEAN, loss DOUBLE"
)


def xavier_init(spark: SparkSession, widths: Sequence[int] = DEFAULT_WIDTHS, magnitude: float = 2.0, seed: int = 10) -> DataFrame:
    """Initial parameters: Gaussian weights with variance ``magnitude / fan_in``, zero biases.

    Each weight's two uniforms come from the MD5 of
    ``'<seed>:<layer>:<out_idx>:<in_idx>:a'`` (and ``:b``) and are turned into a
    normal draw by the Box-Muller transform, so the table is the same on any
    cluster and partitioning.
    """
    parts = []
    for layer in range(1, len(widths)):
        fan_in, fan_out = int(widths[layer - 1]), int(widths[layer])
        rows = spark.range(fan_out * (fan_in + 1)).select(
            F.lit(layer).cast("int").alias("layer"),
            F.floor(F.col("id") / (fan_in + 1)).cast("int").alias("out_idx"),
            ((F.col("id") % (fan_in + 1)) - 1).cast("int").alias("in_idx"),
        )
        text = F.concat_ws(":", F.lit(str(seed)), F.col("layer").cast("string"), F.col("out_idx").cast("string"), F.col("in_idx").cast("string"))
        ua = hex8_uniform(F.concat(text, F.lit(":a")))
        ub = hex8_uniform(F.concat(text, F.lit(":b")))
        draw = F.lit(float(np.sqrt(magnitude / fan_in))) * F.sqrt(F.lit(-2.0) * F.log(ua)) * F.cos(F.lit(TWO_PI) * ub)
        parts.append(rows.withColumn("value", F.when(F.col("in_idx") == -1, F.lit(0.0)).otherwise(draw)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def widths_params(widths: Sequence[int]) -> int:
    """Parameters (weights and biases) of a network with these layer widths."""
    return int(sum(widths[i] * (widths[i - 1] + 1) for i in range(1, len(widths))))


def initial_model(spark: SparkSession, widths: Sequence[int] = DEFAULT_WIDTHS, magnitude: float = 2.0, seed: int = 10) -> network.Network:
    """``xavier_init`` collected as NumPy arrays (its size is known from the widths)."""
    return collect_model(xavier_init(spark, widths, magnitude, seed), widths_params(widths))


def collect_model(params: DataFrame, expected: int | None = None) -> network.Network:
    """Collect one model's (layer, out_idx, in_idx, value) rows into NumPy arrays.

    The row count is checked against ``MAX_MODEL_PARAMS`` before anything is
    collected.
    """
    n = expected if expected is not None else params.count()
    if n > MAX_MODEL_PARAMS:
        raise ValueError(f"model has {n} parameters, more than {MAX_MODEL_PARAMS} may be shipped to tasks")
    pdf = params.select("layer", "out_idx", "in_idx", "value").toPandas()
    if not np.all(np.isfinite(pdf["value"].to_numpy())):
        raise ValueError("model holds non-finite parameters")
    return network.from_frame(pdf)


def model_waves(sizes: dict[int, int], limit: int | None = None) -> list[list[int]]:
    """Split models into waves whose total parameter count fits what may be shipped to tasks."""
    limit = limit or MAX_MODEL_PARAMS
    waves: list[list[int]] = []
    total = 0
    for key in sorted(sizes):
        if not waves or total + sizes[key] > limit:
            waves.append([])
            total = 0
        waves[-1].append(key)
        total += sizes[key]
    return waves


def model_frame(spark: SparkSession, net: network.Network) -> DataFrame:
    """A small model as a parameter DataFrame (bounded by the network size)."""
    cols = network.to_columns(net)
    table = pa.table({k: pa.array(v) for k, v in cols.items()})
    return spark.createDataFrame(table)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return pixel_matrix(batch.column(batch.schema.get_field_index("pixels")), IMAGE_BYTES) * PIXEL_SCALE


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(batch.schema.get_field_index("label")).to_numpy(zero_copy_only=False).astype(np.int64)


def score_examples(examples: DataFrame, net: network.Network) -> DataFrame:
    """Probabilities, prediction, correctness and loss for every example."""
    runtime.ship_package(examples.sparkSession)

    def score_batches(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _features(batch)
            y = _labels(batch)
            p, pred, loss = network.score(net, x, y)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index("image_set")),
                    batch.column(batch.schema.get_field_index("record_no")),
                    pa.array(y.astype(np.int32)),
                    list_array(p),
                    pa.array(pred.astype(np.int32)),
                    pa.array(pred == y),
                    pa.array(loss),
                ],
                names=["image_set", "record_no", "label", "probability", "prediction", "correct", "loss"],
            )

    return examples.select("image_set", "record_no", "label", "pixels").mapInArrow(score_batches, SCORE_SCHEMA)


def layer_outputs(examples: DataFrame, net: network.Network, layer: int, column: str) -> DataFrame:
    """Pre-activation ``z`` of layer ``layer`` (1-based) for every example."""
    runtime.ship_package(examples.sparkSession)
    schema = f"image_set STRING, record_no BIGINT, {column} ARRAY<DOUBLE>"

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            zs, _ = network.forward(net[:layer], _features(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index("image_set")),
                    batch.column(batch.schema.get_field_index("record_no")),
                    list_array(zs[-1]),
                ],
                names=["image_set", "record_no", column],
            )

    return examples.select("image_set", "record_no", "pixels").mapInArrow(run, schema)


def active_unit_counts(examples: DataFrame, net: network.Network) -> DataFrame:
    """Per hidden unit: examples with z > 0, and the example count, as partial sums."""
    runtime.ship_package(examples.sparkSession)
    schema = "layer INT, out_idx INT, n_active BIGINT, n BIGINT"

    def run(batches):
        totals = [np.zeros(w.shape[0], dtype=np.int64) for w, _ in net[:-1]]
        rows = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            zs, _ = network.forward(net, _features(batch))
            rows += batch.num_rows
            for i, z in enumerate(zs[:-1]):
                totals[i] += (z > 0).sum(axis=0)
        for i, t in enumerate(totals):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(t), i + 1, dtype=np.int32)),
                    pa.array(np.arange(len(t), dtype=np.int32)),
                    pa.array(t),
                    pa.array(np.full(len(t), rows, dtype=np.int64)),
                ],
                names=["layer", "out_idx", "n_active", "n"],
            )

    return examples.select("pixels").mapInArrow(run, schema).groupBy("layer", "out_idx").agg(
        F.sum("n_active").alias("n_active"), F.sum("n").alias("_n")
    )


def multi_model_totals(examples: DataFrame, models: dict[int, network.Network]) -> DataFrame:
    """Per model key: examples, correct predictions and summed loss, in one pass."""
    runtime.ship_package(examples.sparkSession)
    schema = "model INT, n BIGINT, n_correct BIGINT, loss_sum DOUBLE"

    def run(batches):
        acc = {k: [0, 0, 0.0] for k in models}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = _features(batch), _labels(batch)
            for k, net in models.items():
                _, pred, loss = network.score(net, x, y)
                acc[k][0] += len(y)
                acc[k][1] += int((pred == y).sum())
                acc[k][2] += float(loss.sum())
        keys = list(acc)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, type=pa.int32()),
                pa.array([acc[k][0] for k in keys], type=pa.int64()),
                pa.array([acc[k][1] for k in keys], type=pa.int64()),
                pa.array([acc[k][2] for k in keys], type=pa.float64()),
            ],
            names=["model", "n", "n_correct", "loss_sum"],
        )

    return examples.select("label", "pixels").mapInArrow(run, schema).groupBy("model").agg(
        F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"), F.sum("loss_sum").alias("loss_sum")
    )


def keyed_model_totals(rows: DataFrame, models: dict[int, dict[int, network.Network]]) -> DataFrame:
    """Score every row with all models of its ``stream``; rows, correct predictions and summed loss per model.

    ``models`` holds each stream's models by key. Non-finite probabilities count as wrong. Each task keeps one partial
    result per model it met, so only those are shuffled.
    """
    runtime.ship_package(rows.sparkSession)
    schema = "model BIGINT, n BIGINT, n_correct BIGINT, loss_sum DOUBLE"

    def run(batches):
        acc: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            streams = batch.column(batch.schema.get_field_index("stream")).to_numpy(zero_copy_only=False)
            x, y = _features(batch), _labels(batch)
            for stream in np.unique(streams):
                sel = streams == stream
                for k, net in models[int(stream)].items():
                    with np.errstate(all="ignore"):
                        p, pred, loss = network.score(net, x[sel], y[sel])
                    a = acc.setdefault(k, [0, 0, 0.0])
                    a[0] += int(sel.sum())
                    a[1] += int(((pred == y[sel]) & np.isfinite(p).all(axis=1)).sum())
                    a[2] += float(loss.sum())
        if acc:
            ks = list(acc)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ks, type=pa.int64()),
                    pa.array([acc[k][0] for k in ks], type=pa.int64()),
                    pa.array([acc[k][1] for k in ks], type=pa.int64()),
                    pa.array([acc[k][2] for k in ks], type=pa.float64()),
                ],
                names=["model", "n", "n_correct", "loss_sum"],
            )

    return rows.select("stream", "label", "pixels").mapInArrow(run, schema).groupBy("model").agg(
        F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"), F.sum("loss_sum").alias("loss_sum")
    )


def predictions(rows: DataFrame, models: dict[int, network.Network], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns with the prediction of the model that ``model`` names, and its confidence.

    Labels play no part. Both results are null where a probability is not finite. ``rows`` may be a stream.
    """
    runtime.ship_package(rows.sparkSession)
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys, x = batch.column("model").to_numpy(zero_copy_only=False), _features(batch)
            p = np.zeros((len(keys), 0))
            for k in np.unique(keys):
                with np.errstate(all="ignore"):
                    scores, _, _ = network.score(models[int(k)], x[keys == k])
                p = p if p.shape[1] else np.zeros((len(keys), scores.shape[1]))
                p[keys == k] = scores
            unknown = ~np.isfinite(p).all(axis=1)
            found = [pa.array(p.argmax(axis=1).astype(np.int32), mask=unknown), pa.array(p.max(axis=1), mask=unknown), list_array(p)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found], names=[*keep, "prediction", "confidence", "probability"])

    return rows.select("model", "pixels", *keep).mapInArrow(run, f"{fields}, prediction INT, confidence DOUBLE, probability ARRAY<DOUBLE>")


def ensemble_scores(examples: DataFrame, nets: list[network.Network]) -> DataFrame:
    """Mean of the models' probabilities per example, with its prediction."""
    runtime.ship_package(examples.sparkSession)
    schema = "image_set STRING, record_no BIGINT, label INT, n_models INT, probability ARRAY<DOUBLE>, prediction INT, correct BOOLEAN"

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = _features(batch), _labels(batch)
            p = sum(network.score(net, x)[0] for net in nets) / len(nets)
            pred = p.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index("image_set")),
                    batch.column(batch.schema.get_field_index("record_no")),
                    pa.array(y.astype(np.int32)),
                    pa.array(np.full(len(y), len(nets), dtype=np.int32)),
                    list_array(p),
                    pa.array(pred.astype(np.int32)),
                    pa.array(pred == y),
                ],
                names=["image_set", "record_no", "label", "n_models", "probability", "prediction", "correct"],
            )

    return examples.select("image_set", "record_no", "label", "pixels").mapInArrow(run, schema)


def pair_predictions(examples: DataFrame, net_a: network.Network, net_b: network.Network) -> DataFrame:
    """Both models' predictions for every example."""
    runtime.ship_package(examples.sparkSession)
    schema = "image_set STRING, label INT, pred_a INT, pred_b INT"

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = _features(batch), _labels(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index("image_set")),
                    pa.array(y.astype(np.int32)),
                    pa.array(network.score(net_a, x)[1].astype(np.int32)),
                    pa.array(network.score(net_b, x)[1].astype(np.int32)),
                ],
                names=["image_set", "label", "pred_a", "pred_b"],
            )

    return examples.select("image_set", "label", "pixels").mapInArrow(run, schema)


def gradient_partials(examples: DataFrame, net: network.Network, part_col: str | None = None) -> DataFrame:
    """Per partition (and part, when given): summed gradients in long form with row counts."""
    runtime.ship_package(examples.sparkSession)
    schema = "part INT, layer INT, out_idx INT, in_idx INT, grad_sum DOUBLE, n BIGINT"
    cols = ["label", "pixels"] + ([part_col] if part_col else [])

    def run(batches):
        acc: dict[int, tuple[list, int]] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = _features(batch), _labels(batch)
            parts = (
                batch.column(batch.schema.get_field_index(part_col)).to_numpy(zero_copy_only=False)
                if part_col
                else np.zeros(len(y), dtype=np.int64)
            )
            for part in np.unique(parts):
                sel = parts == part
                grads, _ = network.gradient_sums(net, x[sel], y[sel])
                if int(part) in acc:
                    old, n = acc[int(part)]
                    grads = [(a + c, b + d) for (a, b), (c, d) in zip(old, grads)]
                    acc[int(part)] = (grads, n + int(sel.sum()))
                else:
                    acc[int(part)] = (grads, int(sel.sum()))
        for part, (grads, n) in acc.items():
            cols_ = network.to_columns(grads)
            size = len(cols_["value"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, part, dtype=np.int32)),
                    pa.array(cols_["layer"]),
                    pa.array(cols_["out_idx"]),
                    pa.array(cols_["in_idx"]),
                    pa.array(cols_["value"]),
                    pa.array(np.full(size, n, dtype=np.int64)),
                ],
                names=["part", "layer", "out_idx", "in_idx", "grad_sum", "n"],
            )

    return examples.select(*cols).mapInArrow(run, schema)
