"""Gradient-boosted trees with logistic loss, fitted to a small table and applied as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.llm.adam import sigmoid

_SHRINKAGE = 0.4
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1.0


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``bound`` go ``below``. A branch that is a number is a leaf."""

    feature: int
    bound: float
    below: Split | float
    above: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Each tree takes a Newton step on what the trees before it leave unexplained."""
    levels = [np.unique(column, return_inverse=True) for column in features.T]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        predicted = sigmoid(margins)
        trees.append(
            _grow_tree(
                levels,
                labels - predicted,
                predicted * (1 - predicted),
                np.arange(len(labels)),
                depth,
            )
        )
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    def value(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, Split):
            return np.where(
                features[:, tree.feature] <= tree.bound,
                value(tree.below),
                value(tree.above),
            )
        return tree

    return sum(map(value, trees), np.zeros(len(features)))


def margin_column(trees: Sequence[Tree], features: Column) -> Column:
    """:func:`margins_of` for an array column of features."""

    def value(tree: Tree) -> Column | float:
        if isinstance(tree, Split):
            return F.when(
                features[tree.feature] <= tree.bound, value(tree.below)
            ).otherwise(value(tree.above))
        return tree

    return sum(map(value, trees), F.lit(0.0))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and intercept that turn the margins of unseen rows into calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(inputs @ line)
        curvature = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        line += np.linalg.solve(curvature, inputs.T @ (targets - predicted))
    return float(line[0]), float(line[1])


def _grow_tree(
    levels: list,
    residuals: np.ndarray,
    curvatures: np.ndarray,
    rows: np.ndarray,
    depth: int,
) -> Tree:
    residual = residuals[rows].sum()
    curvature = curvatures[rows].sum() + _L2_REGULARIZATION
    best_gain = _MIN_SPLIT_GAIN + residual**2 / curvature
    best = None
    for feature, (_, ranks) in enumerate(levels if depth else ()):
        below, weight = (
            np.bincount(ranks[rows], amounts[rows]).cumsum()
            for amounts in (residuals, curvatures)
        )
        gains = below**2 / (weight + _L2_REGULARIZATION) + (residual - below) ** 2 / (
            curvature - weight
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best = (feature, gains.argmax())
    if best is None:
        return float(_SHRINKAGE * residual / curvature)
    feature, rank = best
    values, ranks = levels[feature]
    sides = (rows[ranks[rows] <= rank], rows[ranks[rows] > rank])
    branches = (
        _grow_tree(levels, residuals, curvatures, side, depth - 1) for side in sides
    )
    return Split(feature, float(values[rank]), *branches)
