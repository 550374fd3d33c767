"""Brute-force reference implementations of the statistics and models, written from their definitions."""

import math
from itertools import combinations

import numpy as np

from holdfast.columns import MODEL_FEATURES


def feature_values(pdf):
    """Return the feature matrix of a pandas DataFrame, with non-finite values replaced by NaN."""
    values = pdf[list(MODEL_FEATURES)].to_numpy(float)
    return np.where(np.isfinite(values), values, np.nan)


def is_train(pdf):
    cutoffs = sorted(set(pdf.cutoff_date))
    return pdf.cutoff_date.isin(cutoffs[: len(cutoffs) * 4 // 5]).to_numpy()


def roc_auc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels, bool)
    negatives = scores[~labels]
    return (
        np.mean([np.sign(score - negatives).mean() for score in scores[labels]]) + 1
    ) / 2


def average_precision(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels, bool)
    return np.mean([labels[scores >= score].mean() for score in scores[labels]])


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def fit_logistic_newton(features, targets, penalty):
    """Minimise the summed log loss plus penalty / 2 * |weights|^2. Return the weights with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ weights)
        gradient = design.T @ (p - targets) + ridge @ weights
        weights -= np.linalg.solve((design.T * p * (1 - p)) @ design + ridge, gradient)
    return weights


def fit_reference_logistic(pdf, train_mask, labels):
    """Fit on the ``train_mask`` rows and return each usable feature's weight and every row's probability."""
    features = feature_values(pdf)
    usable_mask = ~np.isnan(features[train_mask]).all(axis=0)
    features = features[:, usable_mask]
    imputed = np.where(
        np.isnan(features), np.nanmedian(features[train_mask], axis=0), features
    )
    std = np.where(
        np.ptp(imputed[train_mask], axis=0) > 0, imputed[train_mask].std(axis=0), 1
    )
    scaled = (imputed - imputed[train_mask].mean(axis=0)) / std
    *weights, intercept = fit_logistic_newton(
        scaled[train_mask], np.asarray(labels, float)[train_mask], penalty=1.0
    )
    return dict(zip(np.array(MODEL_FEATURES)[usable_mask], weights)), sigmoid(
        scaled @ weights + intercept
    )


def mean_leaf_value(tree, node):
    """Return the cover-weighted mean of the leaf values under a node."""
    if node.leaf_value is not None:
        return node.leaf_value
    children = tree[node.left_child], tree[node.right_child]
    return np.average(
        [mean_leaf_value(tree, child) for child in children],
        weights=[child.cover for child in children],
    )


def expected_margin(model, row, known_features):
    """Return the expected margin given ``known_features``, averaging splits on other features by cover."""

    def evaluate(tree, node):
        if node.leaf_value is not None:
            return node.leaf_value
        left = tree[node.left_child]
        right = tree[node.right_child]
        if node.feature not in known_features:
            return (
                left.cover * evaluate(tree, left) + right.cover * evaluate(tree, right)
            ) / node.cover
        x = row[node.feature]
        goes_left = (
            node.missing_left
            if x is None or not math.isfinite(x)
            else x < node.threshold
        )
        return evaluate(tree, left if goes_left else right)

    return model.intercept + sum(evaluate(tree, tree[0]) for tree in model.trees)


def shapley_values(model, row):
    """Compute each feature's exact Shapley value by enumerating all subsets of the other features."""
    features, n = model.features, len(model.features)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(features, size)
    ]
    margins = {subset: expected_margin(model, row, subset) for subset in subsets}
    return {
        feature: sum(
            (margins[coalition | {feature}] - margins[coalition])
            / (n * math.comb(n - 1, len(coalition)))
            for coalition in subsets
            if feature not in coalition
        )
        for feature in features
    }
