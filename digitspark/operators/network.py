"""The multilayer perceptron as NumPy arithmetic, run inside Spark tasks.

A network is a list of ``(W, b)`` pairs with ``W`` shaped ``[out, in]``.
Hidden layers use the rectifier, the last layer a softmax, and the loss is
the cross-entropy ``-ln p[label]``. Back-propagation:

    d_L = p - onehot(label)
    d_l = (W_{l+1}^T d_{l+1}) * [z_l > 0]
    dW_l = sum over rows of d_l a_{l-1}^T        db_l = sum over rows of d_l

Catalyst has no matrix product, so the dense layers run here on Arrow
batches; Spark distributes the rows, shuffles partial sums and averages
models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

Network = list  # list[tuple[np.ndarray, np.ndarray]]
# Weights that a training step updates at a time.
UPDATED_TOGETHER = 16_384


def forward(net: Network, x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Pre-activations ``z`` of every layer and the activations feeding each layer."""
    acts = [x]
    zs = []
    a = x
    for i, (w, b) in enumerate(net):
        z = a @ w.T + b
        zs.append(z)
        if i < len(net) - 1:
            a = np.maximum(z, 0.0)
            acts.append(a)
    return zs, acts


def softmax(z: np.ndarray) -> np.ndarray:
    """Row-wise softmax, shifted by each row's maximum."""
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def log_softmax(z: np.ndarray) -> np.ndarray:
    """Row-wise log of the softmax, without forming small probabilities."""
    s = z - z.max(axis=1, keepdims=True)
    return s - np.log(np.exp(s).sum(axis=1, keepdims=True))


def score(net: Network, x: np.ndarray, y: np.ndarray | None = None):
    """Probabilities, predictions (lowest index on ties) and, with labels, losses."""
    zs, _ = forward(net, x)
    logits = zs[-1]
    p = softmax(logits)
    pred = p.argmax(axis=1)
    loss = None
    if y is not None:
        loss = -log_softmax(logits)[np.arange(len(y)), y]
    return p, pred, loss


def n_right(net: Network, x: np.ndarray, y: np.ndarray) -> int:
    """Rows whose prediction is their label; those with non-finite probabilities have none."""
    p, pred, _ = score(net, x)
    return int(((pred == y) & np.isfinite(p).all(axis=1)).sum())


def gradient_sums(net: Network, x: np.ndarray, y: np.ndarray):
    """Summed gradients of the cross-entropy over the rows of ``x``.

    Returns ``(grads, p)`` where grads is a list of ``(dW, db)`` and ``p`` the
    probabilities computed before any update.
    """
    zs, acts = forward(net, x)
    p = softmax(zs[-1])
    d = p.copy()
    d[np.arange(len(y)), y] -= 1.0
    grads: list = [None] * len(net)
    for layer in range(len(net) - 1, -1, -1):
        grads[layer] = (d.T @ acts[layer], d.sum(axis=0))
        if layer > 0:
            d = (d @ net[layer][0]) * (zs[layer - 1] > 0)
    return grads, p


def sgd_step(net: Network, grads, n: int, lr: float, wd: float) -> Network:
    """``w - lr (g / n + wd w)`` for weights and ``b - lr g / n`` for biases."""
    return [(w - lr * (gw / n + wd * w), b - lr * (gb / n)) for (w, b), (gw, gb) in zip(net, grads)]


class Descent:
    """A network in training: ``step`` equals ``sgd_step``, but changes this object's own copy of the network in place.

    All arrays are kept from batch to batch. Those as large as a weight matrix would otherwise be requested from the
    system and cleared again for every batch, which takes longer than the arithmetic.
    """

    def __init__(self, net: Network):
        self.net = [(w.copy(), b.copy()) for w, b in net]
        self.grads = [np.empty_like(w) for w, _ in net]
        self.decay = np.empty(max(min(w.size, max(UPDATED_TOGETHER, w.shape[1])) for w, _ in net))
        self.outputs: list[np.ndarray] = []
        self.deltas: list[np.ndarray] = []

    def restart(self, net: Network) -> None:
        """Go on from the parameters of ``net``."""
        for own, given in zip(self.net, net):
            for a, b in zip(own, given):
                a[...] = b

    def step(self, x: np.ndarray, y: np.ndarray, lr: float, wd: float) -> tuple[int, float]:
        """Learn from one batch; its correct predictions and summed loss before the update."""
        n, last = len(y), len(self.net) - 1
        if not self.outputs or len(self.outputs[0]) != n:
            self.outputs, self.deltas = ([np.empty((n, len(b))) for _, b in self.net] for _ in range(2))
        acts = [x, *self.outputs]
        for layer, (w, b) in enumerate(self.net):
            z = np.matmul(acts[layer], w.T, out=self.outputs[layer])
            z += b
            if layer < last:
                np.maximum(z, 0.0, out=z)
        p, rows = softmax(acts[-1]), np.arange(n)
        n_correct, loss = int((p.argmax(axis=1) == y).sum()), float(-log_softmax(acts[-1])[rows, y].sum())
        p[rows, y] -= 1.0
        self.deltas[last][...] = p
        for layer in range(last, -1, -1):
            (w, b), d = self.net[layer], self.deltas[layer]
            np.matmul(d.T, acts[layer], out=self.grads[layer])
            if layer > 0:
                np.matmul(d, w, out=self.deltas[layer - 1])
                self.deltas[layer - 1] *= acts[layer] > 0
            self._update(w, self.grads[layer], n, lr, wd)
            b -= lr * (d.sum(axis=0) / n)
        return n_correct, loss

    def _update(self, w: np.ndarray, g: np.ndarray, n: int, lr: float, wd: float) -> None:
        """``w - lr (g / n + wd w)``, for so many units at a time that they stay in the processor's cache."""
        units = max(1, UPDATED_TOGETHER // w.shape[1])
        for at in range(0, len(w), units):
            some, change = w[at : at + units], g[at : at + units]
            decay = np.multiply(some, wd, out=self.decay[: some.size].reshape(some.shape))
            change /= n
            change += decay
            change *= lr
            some -= change


def n_params(net: Network) -> int:
    """Number of weights and biases of a network."""
    return int(sum(w.size + b.size for w, b in net))


def from_frame(pdf: pd.DataFrame) -> Network:
    """Build a network from rows (layer, out_idx, in_idx, value); in_idx -1 is the bias."""
    net = []
    for layer in sorted(pdf["layer"].unique()):
        rows = pdf[pdf["layer"] == layer]
        n_out = int(rows["out_idx"].max()) + 1
        n_in = int(rows["in_idx"].max()) + 1
        w = np.zeros((n_out, n_in))
        b = np.zeros(n_out)
        wr = rows[rows["in_idx"] >= 0]
        br = rows[rows["in_idx"] < 0]
        expected = n_out * (n_in + 1)
        if len(rows) != expected:
            raise ValueError(f"layer {layer} has {len(rows)} parameters, expected {expected}")
        w[wr["out_idx"].to_numpy(), wr["in_idx"].to_numpy()] = wr["value"].to_numpy()
        b[br["out_idx"].to_numpy()] = br["value"].to_numpy()
        net.append((w, b))
    for (w, _), (w_next, _) in zip(net, net[1:]):
        if w_next.shape[1] != w.shape[0]:
            raise ValueError("layer widths do not chain")
    return net


def to_columns(net: Network) -> dict[str, np.ndarray]:
    """Long form (layer, out_idx, in_idx, value) arrays, biases with in_idx -1."""
    layers, outs, ins, vals = [], [], [], []
    for i, (w, b) in enumerate(net):
        n_out, n_in = w.shape
        full = np.concatenate([b[:, None], w], axis=1)
        o, k = np.meshgrid(np.arange(n_out), np.arange(-1, n_in), indexing="ij")
        layers.append(np.full(full.size, i + 1, dtype=np.int32))
        outs.append(o.reshape(-1).astype(np.int32))
        ins.append(k.reshape(-1).astype(np.int32))
        vals.append(full.reshape(-1))
    return {
        "layer": np.concatenate(layers),
        "out_idx": np.concatenate(outs),
        "in_idx": np.concatenate(ins),
        "value": np.concatenate(vals).astype(np.float64),
    }
