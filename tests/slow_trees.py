"""Naive, unvectorized reference implementation of gradient boosting, used to verify the production learner."""

import math

from pickcast.models.settings import BoostingSettings


def grow_tree(rows: list[tuple], settings: BoostingSettings, depth: int):
    """Fit a tree to (features, residual, weight) rows and return a function mapping features to a leaf value."""

    def sum_stats(node_rows):
        return math.fsum(row[1] for row in node_rows), math.fsum(
            row[2] for row in node_rows
        )

    def score(node_rows):
        residual, weight = sum_stats(node_rows)
        return residual * residual / (weight + settings.leaf_penalty)

    best_split = None
    best_score = score(rows) + settings.min_gain
    for feature in range(len(rows[0][0]) if depth else 0):
        for threshold in sorted({row[0][feature] for row in rows})[:-1]:
            left = [row for row in rows if row[0][feature] <= threshold]
            right = [row for row in rows if row[0][feature] > threshold]
            meets_min_weight = (
                min(sum_stats(left)[1], sum_stats(right)[1])
                >= settings.min_child_weight
            )
            if meets_min_weight and score(left) + score(right) > best_score:
                best_split = (feature, threshold, left, right)
                best_score = score(left) + score(right)
    if best_split is None:
        residual, weight = sum_stats(rows)
        leaf_value = (
            settings.learning_rate * residual / (weight + settings.leaf_penalty)
        )
        return lambda features: (
            leaf_value if weight >= settings.min_child_weight else 0.0
        )
    feature, threshold, left, right = best_split
    left_tree = grow_tree(left, settings, depth - 1)
    right_tree = grow_tree(right, settings, depth - 1)
    return lambda features: (
        left_tree(features) if features[feature] <= threshold else right_tree(features)
    )


def predictions_by_round(
    features: list[tuple], labels: list[float], settings: BoostingSettings
):
    """Yield predictions for all rows after each round. Labeled rows must come first and form the training set."""

    def predict(margin):
        return 1 / (1 + math.exp(-margin)) if settings.is_logistic else margin

    base_score = sum(labels) / len(labels) if settings.start is None else settings.start
    margins = [
        math.log(base_score / (1 - base_score)) if settings.is_logistic else base_score
    ] * len(features)
    for _ in range(settings.max_rounds):
        labeled_rows = zip(features, labels, map(predict, margins), strict=False)
        rows = [
            (x, label - p, p * (1 - p) if settings.is_logistic else 1)
            for x, label, p in labeled_rows
        ]
        tree = grow_tree(rows, settings, settings.max_depth)
        margins = [
            margin + tree(x) for margin, x in zip(margins, features, strict=True)
        ]
        yield [predict(margin) for margin in margins]


def rmse(predictions: list[float], labels: list[float]) -> float:
    return math.sqrt(
        sum((p - label) ** 2 for p, label in zip(predictions, labels, strict=True))
        / len(labels)
    )
