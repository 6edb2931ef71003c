"""A small classification tree (CART with Gini impurity) that compiles to a Spark expression."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal node that splits on a feature threshold. Each child is a subtree or a leaf label."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    first: Collection[str] = (),
) -> Tree:
    """Fit a binary classifier of at most `max_depth` levels, with at least `min_samples_leaf` rows per leaf.

    Features listed in `first` take priority; the rest are considered only when none of those reduces
    impurity. On small datasets this keeps a spurious feature from displacing a reliable one.
    """
    priority_features = {name: features[name] for name in first}
    best_split = max_depth and (
        _find_best_split(priority_features, labels, min_samples_leaf)
        or _find_best_split(features, labels, min_samples_leaf)
    )
    if not best_split:
        return bool(2 * labels.sum() > len(labels))

    def fit_subtree(mask: np.ndarray) -> Tree:
        subset = {name: values[mask] for name, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, min_samples_leaf, first)

    is_above = features[best_split[0]] > best_split[1]
    left = fit_subtree(~is_above)
    right = fit_subtree(is_above)
    return left if left == right else Split(*best_split, left, right)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the prediction as nested CASE expressions that evaluate only the features they test."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_above = features[tree.feature] > tree.threshold
    return F.when(is_above, predict_tree(tree.above, features)).otherwise(
        predict_tree(tree.at_most, features)
    )


def _find_best_split(
    features: Mapping[str, np.ndarray], labels: np.ndarray, min_samples_leaf: int
) -> tuple[str, float] | None:
    """Return the feature and threshold that reduce impurity most, if any. Ties go to the first feature."""
    best_split = None
    best_impurity = _gini_impurity(labels.sum(), len(labels))
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        n_left = 1 + np.flatnonzero(np.diff(values[order]))
        n_left = n_left[
            (n_left >= min_samples_leaf) & (n_left <= len(labels) - min_samples_leaf)
        ]
        n_pos_left = np.cumsum(labels[order])[n_left - 1]
        impurity = _gini_impurity(n_pos_left, n_left) + _gini_impurity(
            labels.sum() - n_pos_left, len(labels) - n_left
        )
        if impurity.min(initial=best_impurity) < best_impurity - 1e-9:
            cut = n_left[impurity.argmin()]
            best_split = (name, float(values[order[cut - 1 : cut + 1]].mean()))
            best_impurity = impurity.min()
    return best_split


def _gini_impurity(n_positive: np.ndarray, n_samples: np.ndarray | int) -> np.ndarray:
    return n_positive * (n_samples - n_positive) / np.maximum(n_samples, 1)
