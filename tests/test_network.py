"""The NumPy network kernel on a network small enough to check by hand."""

import tracemalloc

import numpy as np
import pytest

from digitspark.operators import network


def hand_net():
    # Layer 1: W = [[1, 0], [0, -1]], b = [0, 0]; layer 2: W = identity, b = [0, 1].
    return [
        (np.array([[1.0, 0.0], [0.0, -1.0]]), np.zeros(2)),
        (np.eye(2), np.array([0.0, 1.0])),
    ]


def test_forward_by_hand():
    x = np.array([[1.0, 2.0]])
    zs, acts = network.forward(hand_net(), x)
    assert zs[0].tolist() == [[1.0, -2.0]]
    assert acts[1].tolist() == [[1.0, 0.0]]
    assert zs[1].tolist() == [[1.0, 1.0]]
    p, pred, loss = network.score(hand_net(), x, np.array([1]))
    assert p.tolist() == [[0.5, 0.5]]
    assert pred.tolist() == [0]  # a tie goes to the lowest class
    assert loss[0] == pytest.approx(np.log(2))


def test_gradient_by_hand():
    grads, _ = network.gradient_sums(hand_net(), np.array([[1.0, 2.0]]), np.array([1]))
    (w1, b1), (w2, b2) = grads
    assert w1.tolist() == [[0.5, 1.0], [0.0, 0.0]]
    assert b1.tolist() == [0.5, 0.0]
    assert w2.tolist() == [[0.5, 0.0], [-0.5, 0.0]]
    assert b2.tolist() == [0.5, -0.5]


def test_one_default_step_by_hand():
    net = hand_net()
    grads, _ = network.gradient_sums(net, np.array([[1.0, 2.0]]), np.array([1]))
    (w1, b1), _ = network.sgd_step(net, grads, 1, 0.05, 1e-4)
    np.testing.assert_allclose(w1, [[0.974995, -0.05], [0.0, -0.999995]], atol=1e-12)
    np.testing.assert_allclose(b1, [-0.025, 0.0], atol=1e-12)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    net = [(rng.normal(size=(5, 4)), rng.normal(size=5)), (rng.normal(size=(3, 5)), rng.normal(size=3))]
    x = rng.normal(size=(7, 4))
    y = rng.integers(0, 3, size=7)

    def loss(n):
        return network.score(n, x, y)[2].sum()

    grads, _ = network.gradient_sums(net, x, y)
    eps = 1e-6
    for layer in range(2):
        for idx in [(0, 0), (1, 2), (2, 1)]:
            w, b = net[layer]
            plus = [(ww.copy(), bb.copy()) for ww, bb in net]
            minus = [(ww.copy(), bb.copy()) for ww, bb in net]
            plus[layer][0][idx] += eps
            minus[layer][0][idx] -= eps
            numeric = (loss(plus) - loss(minus)) / (2 * eps)
            assert grads[layer][0][idx] == pytest.approx(numeric, rel=1e-5, abs=1e-7)


def test_softmax_laws():
    z = np.array([[1000.0, 1000.0], [1.0, 2.0], [-5.0, 3.0]])
    p = network.softmax(z)
    assert p[0].tolist() == [0.5, 0.5]
    np.testing.assert_allclose(p.sum(axis=1), 1.0, atol=1e-12)
    np.testing.assert_allclose(network.softmax(z + 17.0), p, atol=1e-12)


def test_long_form_round_trip():
    import pandas as pd

    net = [(np.arange(6.0).reshape(2, 3), np.array([-1.0, -2.0])), (np.ones((4, 2)), np.zeros(4))]
    cols = network.to_columns(net)
    back = network.from_frame(pd.DataFrame(cols))
    for (w, b), (w2, b2) in zip(net, back):
        assert np.array_equal(w, w2) and np.array_equal(b, b2)
    assert len(cols["value"]) == network.n_params(net) == 2 * 4 + 4 * 3


def test_steps_in_place_equal_plain_ones_and_reuse_their_memory():
    rng = np.random.default_rng(5)
    plain = [(rng.normal(size=(40, 784)) / 28, np.zeros(40)), (rng.normal(size=(10, 40)) / 6, np.zeros(10))]
    learner, given = network.Descent(plain), plain[0][0].copy()
    x, y = rng.random((6, 32, 784)), rng.integers(0, 10, (6, 32))
    for k in range(6):
        _, pred, loss = network.score(plain, x[k], y[k])
        grads, _ = network.gradient_sums(plain, x[k], y[k])
        plain = network.sgd_step(plain, grads, 32, 0.1, 1e-4)
        if k == 5:
            tracemalloc.start()
        n_correct, total = learner.step(x[k], y[k], 0.1, 1e-4)
        assert n_correct == (pred == y[k]).sum() and total == pytest.approx(loss.sum())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < given.nbytes / 4
    for (w, b), (w2, b2) in zip(plain, learner.net):
        np.testing.assert_allclose(w, w2, rtol=1e-12, atol=1e-15)
        np.testing.assert_allclose(b, b2, rtol=1e-12, atol=1e-15)
    learner.restart([(given, plain[0][1]), plain[1]])
    assert np.array_equal(learner.net[0][0], given)
