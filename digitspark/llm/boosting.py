"""Gradient-boosted trees over counted feature cells, written out as Spark expressions.

Spark counts how often each combination of small integer features occurs with either
label; the trees are grown on those counts, so the number of rows does not matter.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Cell(NamedTuple):
    """A combination of feature values with its numbers of positive and negative rows."""

    values: tuple[int, ...]
    yes: float
    no: float


class Tree(NamedTuple):
    """``feature < limit`` leads to ``below``, anything else to ``above``; a leaf is a number."""

    feature: int
    limit: int
    below: Tree | float
    above: Tree | float

    def value(self, values: tuple[int, ...]) -> float:
        side = self.below if values[self.feature] < self.limit else self.above
        return side.value(values) if isinstance(side, Tree) else side

    def expression(self, features: list[Column]) -> Column:
        sides = [s.expression(features) if isinstance(s, Tree) else F.lit(s) for s in (self.below, self.above)]
        return F.when(features[self.feature] < self.limit, sides[0]).otherwise(sides[1])


def _grow(rows: list[tuple[tuple[int, ...], float, float]], depth: int, rate: float) -> Tree | float:
    """``rows`` are (values, gradient, curvature); splits take the largest gain of the squared mean gradient."""
    worth = lambda g, h: g * g / (h + 1)
    total = [sum(r[k] for r in rows) for k in (1, 2)]
    best, split = 1e-6, None
    for f in range(len(rows[0][0]) if depth else 0):
        g = h = 0.0
        ordered = sorted(rows, key=lambda r: r[0][f])
        for row, after in zip(ordered, ordered[1:], strict=False):
            g, h = g + row[1], h + row[2]
            if row[0][f] != after[0][f]:
                gain = worth(g, h) + worth(total[0] - g, total[1] - h) - worth(*total)
                if gain > best:
                    best, split = gain, (f, after[0][f])
    if split is None:
        return rate * total[0] / (total[1] + 1)
    f, limit = split
    return Tree(f, limit, *(_grow([r for r in rows if (r[0][f] < limit) == low], depth - 1, rate) for low in (True, False)))


def boost(cells: list[Cell], trees: int = 20, depth: int = 3, rate: float = 0.5) -> list[Tree]:
    """Trees whose summed values are the log-odds of the positive label."""
    scores, grown = [0.0] * len(cells), []
    for _ in range(trees if cells else 0):
        chances = [1 / (1 + math.exp(-s)) for s in scores]
        rows = [(c.values, c.yes * (1 - p) - c.no * p, (c.yes + c.no) * p * (1 - p)) for c, p in zip(cells, chances, strict=True)]
        tree = _grow(rows, depth, rate)
        if not isinstance(tree, Tree):
            break
        grown.append(tree)
        scores = [max(-30.0, min(30.0, s + tree.value(c.values))) for s, c in zip(scores, cells, strict=True)]
    return grown


def threshold(trees: list[Tree], cells: list[Cell], precision: float) -> float:
    """The least score from which held-out ``cells`` are positive with at least ``precision``; infinite if none is."""
    scored = sorted(((sum(t.value(c.values) for t in trees), c.yes, c.no) for c in cells), reverse=True)
    yes = no = 0.0
    least = math.inf
    for k, (score, y, n) in enumerate(scored):
        yes, no = yes + y, no + n
        if yes < precision * (yes + no):
            break
        if score > 0 and (k + 1 == len(scored) or scored[k + 1][0] < score):
            least = score
    return least
