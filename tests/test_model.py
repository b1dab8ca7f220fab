"""Initial weights, scoring and layer jobs against NumPy computations of the same network."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from digitspark.functions.columns import relu_strict, softmax
from digitspark.operators import model, network


def made_up_examples(spark, n=300):
    # Invented images: pixel j of image i is (31 i + 7 j) mod 256, label i mod 10.
    rows = [("s3://sets/x/", i, i, bytes(((31 * i + 7 * np.arange(784)) % 256).astype(np.uint8)), i % 10) for i in range(n)]
    return spark.createDataFrame(rows, "image_set STRING, record_no BIGINT, image_id BIGINT, pixels BINARY, label INT")


def test_xavier_rule_and_known_values(spark):
    params = model.xavier_init(spark, (64, 128, 64, 10), magnitude=2.0, seed=10)
    first = params.where("layer = 1 AND out_idx = 0 AND in_idx BETWEEN 0 AND 2").orderBy("in_idx").collect()
    assert [round(r.value, 6) for r in first] == [-0.032388, -0.079109, -0.256026]

    def draw(layer, o, i, fan_in):
        def u(t):
            h = hashlib.md5(f"10:{layer}:{o}:{i}:{t}".encode()).hexdigest()[:8]
            return (int(h, 16) + 0.5) / 2**32
        return math.sqrt(2.0 / fan_in) * math.sqrt(-2 * math.log(u("a"))) * math.cos(2 * math.pi * u("b"))

    sample = params.where("layer = 2 AND out_idx < 3").collect()
    for r in sample:
        expect = 0.0 if r.in_idx == -1 else draw(2, r.out_idx, r.in_idx, 128)
        assert r.value == pytest.approx(expect, abs=1e-12)
    assert params.count() == 64 * 128 + 128 + 128 * 64 + 64 + 64 * 10 + 10


def test_score_examples_matches_numpy(spark):
    net = model.collect_model(model.xavier_init(spark, (784, 8, 10)))
    ex = made_up_examples(spark).repartition(3)
    got = {r.record_no: r for r in model.score_examples(ex, net).collect()}
    x = np.stack([((31 * i + 7 * np.arange(784)) % 256) / 256.0 for i in range(300)])
    y = np.arange(300) % 10
    p, pred, loss = network.score(net, x, y)
    for i in (0, 1, 150, 299):
        np.testing.assert_allclose(got[i].probability, p[i], rtol=1e-12)
        assert got[i].prediction == pred[i] and got[i].correct == (pred[i] == y[i])
        assert got[i].loss == pytest.approx(loss[i], rel=1e-12)


def test_softmax_expression_laws(spark):
    df = spark.createDataFrame([([1000.0, 1000.0],), ([1.0, 2.0, 3.0],), ([-50.0, 0.0, 50.0],)], "z ARRAY<DOUBLE>")
    rows = df.select(softmax(F.col("z")).alias("p"), softmax(F.transform("z", lambda v: v + 7.5)).alias("q")).collect()
    assert rows[0].p == [0.5, 0.5]
    for r in rows:
        assert sum(r.p) == pytest.approx(1.0, abs=1e-12)
        np.testing.assert_allclose(r.p, r.q, atol=1e-12)


def test_relu_fails_on_nan(spark):
    ok = spark.createDataFrame([([-1.0, 2.0],)], "z ARRAY<DOUBLE>").select(relu_strict(F.col("z")).alias("a"))
    assert ok.first().a == [0.0, 2.0]
    bad = spark.createDataFrame([([float("nan"), 2.0],)], "z ARRAY<DOUBLE>").select(relu_strict(F.col("z")).alias("a"))
    with pytest.raises(Exception):
        bad.collect()


def test_gradient_partials_sum_to_whole_batch(spark):
    net = model.collect_model(model.xavier_init(spark, (784, 6, 10)))
    ex = made_up_examples(spark, 128).withColumn("_part", (F.col("image_id") % 4).cast("int"))
    parts = model.gradient_partials(ex.repartition(5), net, "_part")
    merged = parts.groupBy("layer", "out_idx", "in_idx").agg(F.sum("grad_sum").alias("g"), F.sum("n").alias("n"))
    got = {(r.layer, r.out_idx, r.in_idx): (r.g, r.n) for r in merged.collect()}
    x = np.stack([((31 * i + 7 * np.arange(784)) % 256) / 256.0 for i in range(128)])
    grads, _ = network.gradient_sums(net, x, np.arange(128) % 10)
    (w1, b1), _ = grads
    assert got[(1, 2, 5)][0] == pytest.approx(w1[2, 5], rel=1e-9, abs=1e-12)
    assert got[(1, 3, -1)][0] == pytest.approx(b1[3], rel=1e-9, abs=1e-12)
    assert got[(1, 3, -1)][1] == 128


def test_layer_chain_equals_whole_network(spark):
    from digitspark.operators import layers

    params = model.xavier_init(spark, (784, 16, 8, 10))
    net = model.collect_model(params)
    ex = made_up_examples(spark, 200)
    feats = ex.select("record_no", F.transform(
        F.transform(F.regexp_extract_all(F.hex("pixels"), F.lit("(..)"), 1), lambda h: F.conv(h, 16, 10).cast("int")),
        lambda v: v / 256.0).alias("x"))
    h = layers.relu(layers.dense(feats, "x", params, 1, "z1"), "z1", "a1")
    h = layers.relu(layers.dense(h, "a1", params, 2, "z2"), "z2", "a2")
    out = layers.softmax(layers.dense(h, "a2", params, 3, "z3"), "z3")
    got = {r.record_no: r.probability for r in out.select("record_no", "probability").collect()}
    whole = {r.record_no: r.probability for r in model.score_examples(ex, net).collect()}
    for k in whole:
        np.testing.assert_allclose(got[k], whole[k], rtol=1e-9, atol=1e-15)


def test_dense_rejects_ragged_vectors(spark):
    from digitspark.operators import layers

    params = spark.createDataFrame([(1, 0, -1, 0.5), (1, 0, 0, 1.0), (1, 0, 1, 2.0)],
                                   "layer INT, out_idx INT, in_idx INT, value DOUBLE")
    ok = spark.createDataFrame([([1.0, 1.0],)], "x ARRAY<DOUBLE>")
    assert layers.dense(ok, "x", params, 1).first().z == [3.5]
    bad = spark.createDataFrame([([1.0],)], "x ARRAY<DOUBLE>")
    with pytest.raises(Exception, match="ragged"):
        layers.dense(bad, "x", params, 1).collect()
