"""Distributed training against a sequential NumPy trainer over the same order."""

import hashlib

import numpy as np
import pytest

from digitspark.operators import model, network

N = 700
WIDTHS = (784, 8, 10)


def features(i):
    # Invented learnable images: a bright row whose position gives the class away.
    px = (31 * i + 7 * np.arange(784)) % 64
    px[(np.arange(784) // 28) == 2 * (i % 10) + 4] += 191
    return px.astype(np.uint8)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, bytes(features(i)), i % 10) for i in range(N)]
    return spark.createDataFrame(rows, "image_id BIGINT, pixels BINARY, label INT").repartition(4)


def order():
    return sorted(range(N), key=lambda i: (hashlib.md5(f"10:{i}".encode()).hexdigest(), i))


def numpy_train(start, epochs, shards=1, sync_every=None, lr=0.05, wd=1e-4, batch=128):
    ids = order()
    n_batches = len(ids) // batch
    batches = [ids[b * batch:(b + 1) * batch] for b in range(n_batches)]
    x = {i: features(i) / 256.0 for i in ids}
    net = [(w.copy(), b.copy()) for w, b in start]
    for _ in range(epochs):
        per_shard = [[batches[b] for b in range(n_batches) if b % shards == s] for s in range(shards)]
        rounds = 1 if sync_every is None else -(-max(len(p) for p in per_shard) // sync_every)
        for r in range(rounds):
            models, weights = [], []
            for s in range(shards):
                mine = per_shard[s] if sync_every is None else per_shard[s][r * sync_every:(r + 1) * sync_every]
                if not mine:
                    continue
                m = [(w.copy(), b.copy()) for w, b in net]
                for bt in mine:
                    xb = np.stack([x[i] for i in bt])
                    yb = np.array([i % 10 for i in bt])
                    g, _ = network.gradient_sums(m, xb, yb)
                    m = network.sgd_step(m, g, len(bt), lr, wd)
                models.append(m)
                weights.append(sum(len(bt) for bt in mine))
            total = sum(weights)
            net = [
                (sum(m[k][0] * (wt / total) for m, wt in zip(models, weights)) if len(models) > 1 else models[0][k][0],
                 sum(m[k][1] * (wt / total) for m, wt in zip(models, weights)) if len(models) > 1 else models[0][k][1])
                for k in range(len(net))
            ]
    return net


def close(a, b, rtol=1e-9):
    for (w1, b1), (w2, b2) in zip(a, b):
        np.testing.assert_allclose(w1, w2, rtol=rtol, atol=1e-12)
        np.testing.assert_allclose(b1, b2, rtol=rtol, atol=1e-12)


@pytest.fixture(scope="module")
def start(spark):
    return model.collect_model(model.xavier_init(spark, WIDTHS))


def test_model_waves_respect_the_size_limit():
    from digitspark.operators.model import model_waves

    waves = model_waves({1: 60, 2: 50, 3: 10, 4: 100, 5: 1}, limit=100)
    assert waves == [[1], [2, 3], [4], [5]]
    assert sorted(k for w in waves for k in w) == [1, 2, 3, 4, 5]
