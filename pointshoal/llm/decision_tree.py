"""A small binary decision tree classifier, fitted with NumPy and applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class SplitNode(NamedTuple):
    """An internal tree node. Leaves are represented by their predicted boolean class."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


Tree = SplitNode | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    kinds: Sequence[str] = (),
) -> Tree:
    """Fit a tree by minimizing Gini impurity. Ties go to the first feature and the lowest threshold.

    The features listed in ``kinds`` are split first, so that each category of examples gets its own thresholds.
    """
    forced_features = {
        name: features[name] for name in kinds if len(np.unique(features[name])) > 1
    }
    best = None
    min_impurity = (
        np.inf
        if forced_features
        else _gini_impurity(labels.sum(), max(1, len(labels))) - 1e-9
    )
    for name, column in (forced_features or features).items() if max_depth else ():
        order = np.argsort(column)
        sorted_values = column[order]
        cum_positives = np.cumsum(labels[order])
        splits = np.flatnonzero(np.diff(sorted_values)) + 1
        splits = splits[(splits >= min_leaf) & (splits <= len(labels) - min_leaf)]
        left_pos = cum_positives[splits - 1]
        impurities = _gini_impurity(left_pos, splits) + _gini_impurity(
            labels.sum() - left_pos, len(labels) - splits
        )
        if len(splits) and impurities.min() < min_impurity:
            split = splits[impurities.argmin()]
            min_impurity = impurities.min() - 1e-9
            best = name, float(sorted_values[split - 1] + sorted_values[split]) / 2
    if best is None:
        return bool(2 * labels.sum() > len(labels))
    is_left = features[best[0]] <= best[1]
    left, right = (
        fit_tree(
            {name: col[mask] for name, col in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
            kinds,
        )
        for mask in (is_left, ~is_left)
    )
    return left if left == right else SplitNode(*best, left, right)


def predict_with_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a nested ``when``/``otherwise`` expression."""
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, predict_with_tree(tree.at_most, features)).otherwise(
        predict_with_tree(tree.above, features)
    )


def _gini_impurity(positives, count):
    return positives * (count - positives) / count
