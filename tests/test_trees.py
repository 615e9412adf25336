"""Tests for the gradient-boosted tree learner used by the fit tasks."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickcast.models import trees
from pickcast.models.settings import BoostingSettings
from pickcast.models.trees import HOLDOUT, HORIZON, NO_SPLIT, TRAIN, ModelRows, boost
from tests import slow_trees

ROLES = np.repeat([TRAIN, HOLDOUT, HORIZON], [60, 20, 10])
FEATURES_AND_LABEL = st.tuples(
    st.integers(-2, 2), st.integers(0, 3), st.integers(-(10**6), 10**6)
)


def series(seed: int, logistic: bool = False) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    points = rng.integers(0, [12, 5, 1, 3, 30], (len(ROLES), 5))
    labels = (
        100.0 * points[:, 1] + 40 * (points[:, 0] < 3) + rng.normal(0, 60, len(points))
    )
    return points, (labels > 200).astype(float) if logistic else labels


def fit_batch(
    all_series: list[tuple], boosting: BoostingSettings, roles: np.ndarray = ROLES
):
    points, labels = (
        np.concatenate(arrays) for arrays in zip(*all_series, strict=True)
    )
    model_ids = np.arange(len(all_series)).repeat(len(roles))
    rows = ModelRows(
        model_ids, np.arange(len(points)), labels, np.tile(roles, len(all_series))
    )
    return boost(points, rows, boosting, keep=("curve", "trees"))


@pytest.mark.parametrize(
    ("boosting", "tolerance"),
    [
        (BoostingSettings(0.1, 5, 12, None, start=0.5), 1e-8),
        (BoostingSettings(0.3, 8, 8, None), 1e-8),
        (BoostingSettings(0.5, 1, 20, None, leaf_penalty=2.5), 1e-8),
        (BoostingSettings(0.3, 4, 8, None, min_child_weight=7, min_gain=4000), 1e-8),
        (BoostingSettings(0.3, 3, 8, None, loss="logistic"), 1e-4),
    ],
)
def test_matches_reference_implementation(boosting, tolerance):
    points, labels = series(1, boosting.is_logistic)
    expected = list(
        slow_trees.predictions_by_round(points.tolist(), labels[:60].tolist(), boosting)
    )
    fit = fit_batch([(points, labels)], boosting)
    assert fit.forecast == pytest.approx(expected[-1], rel=tolerance)
    for (_, train_rmse, holdout_rmse), predicted in zip(
        fit.curve[0], expected, strict=True
    ):
        assert train_rmse == pytest.approx(
            slow_trees.rmse(predicted[:60], labels[:60]), rel=tolerance
        )
        assert holdout_rmse == pytest.approx(
            slow_trees.rmse(predicted[60:80], labels[60:80]), rel=tolerance
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(FEATURES_AND_LABEL, min_size=1, max_size=12))
def test_first_tree_tie_breaking_matches_reference_implementation(rows):
    points = np.array(rows)[:, :2]
    labels = np.array(rows, float)[:, 2]
    boosting = BoostingSettings(0.1, 3, 1, None, start=0.5)
    [expected] = slow_trees.predictions_by_round(
        points.tolist(), labels.tolist(), boosting
    )
    assert fit_batch(
        [(points, labels)], boosting, np.full(len(rows), TRAIN)
    ).forecast == pytest.approx(expected)


@pytest.mark.parametrize(
    "variant", [{}, {"column_fraction": 0.5}, {"loss": "logistic"}]
)
def test_batched_fit_exactly_matches_single_fit(variant):
    boosting = BoostingSettings(patience=10, **variant)
    target_series = series(1, boosting.is_logistic)
    others = [
        (points * 2 - 3, labels)
        for points, labels in (series(seed, boosting.is_logistic) for seed in (2, 3))
    ]
    single_fit = fit_batch([target_series], boosting)
    batched_fit = fit_batch([others[0], target_series, others[1]], boosting)
    assert np.array_equal(single_fit.forecast, batched_fit.forecast.reshape(3, -1)[1])
    assert single_fit.curve[0] == batched_fit.curve[1]


def test_early_stopping_respects_patience_and_restores_best_round():
    fit = fit_batch([series(1)], BoostingSettings(patience=15))
    errors, [best_round] = [
        holdout_rmse for _, _, holdout_rmse in fit.curve[0]
    ], fit.best_round
    assert best_round == np.argmin(errors) + 1 == len(fit.trees[0]) > 1
    assert fit.rounds_run[0] == len(errors) == best_round + 15
    assert np.array_equal(
        fit.forecast,
        fit_batch(
            [series(1)], BoostingSettings(max_rounds=best_round, patience=None)
        ).forecast,
    )


@pytest.mark.parametrize("side", [1, -1])
def test_child_histograms_scan_only_smaller_child(monkeypatch, side):
    points = side * (np.arange(1000)[:, None] // 10)
    scan_sizes = []
    bincount = np.bincount
    labels = 50.0 * (points[:, 0] == 0)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, *args, **kwargs: scan_sizes.append(len(x))
        or bincount(x, *args, **kwargs),
    )

    def count_scanned_rows(depth: int) -> int:
        scan_sizes.clear()
        fit_batch(
            [(points, labels)],
            BoostingSettings(0.1, depth, 1, None),
            np.full(len(points), TRAIN),
        )
        return sum(scan_sizes)

    assert count_scanned_rows(2) - count_scanned_rows(1) == 10


def test_root_histogram_scans_rows_once_for_multiple_features(monkeypatch):
    points = np.indices((10, 10, 10)).reshape(3, -1).T[:, :2]
    scan_sizes = []
    bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, *args, **kwargs: scan_sizes.append(len(x))
        or bincount(x, *args, **kwargs),
    )

    def count_scanned_rows(n_features: int) -> int:
        scan_sizes.clear()
        fit_batch(
            [(points[:, :n_features], 1.0 * points[:, 0])],
            BoostingSettings(0.1, 1, 1, None),
            np.full(1000, TRAIN),
        )
        return sum(scan_sizes)

    assert count_scanned_rows(2) == count_scanned_rows(1)


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_short_series_fit_is_identical_when_batched_with_longer_series(loss):
    boosting, (points, labels) = BoostingSettings(patience=10, loss=loss), series(
        1, loss == "logistic"
    )
    point_indices = np.concatenate((np.arange(0, len(ROLES), 2), np.arange(len(ROLES))))
    rows = ModelRows(
        np.repeat([0, 1], [45, 90]),
        point_indices,
        labels[point_indices],
        ROLES[point_indices],
    )
    single_fit, batched_fit = (
        boost(points, batch, boosting, ["curve"])
        for batch in (ModelRows(*(col[:45] for col in rows)), rows)
    )
    assert np.array_equal(single_fit.forecast, batched_fit.forecast[:45])
    assert single_fit.curve[0] == batched_fit.curve[0]


def test_row_layout_is_not_rebuilt_on_every_early_stop(monkeypatch):
    all_series = [series(seed, True) for seed in range(150)]
    boosting = BoostingSettings(0.01, 2, patience=5, loss="logistic")
    layout_builds, original_live = [], trees._Live
    monkeypatch.setattr(
        trees, "_Live", lambda *args: layout_builds.append(1) or original_live(*args)
    )
    batched_fit = fit_batch(all_series, boosting)
    assert len(layout_builds) < len(set(batched_fit.rounds_run)) / 2
    first_stopped = batched_fit.rounds_run.argmin()
    single_fit = fit_batch([all_series[first_stopped]], boosting)
    assert np.array_equal(
        single_fit.forecast,
        batched_fit.forecast.reshape(len(all_series), -1)[first_stopped],
    )
    assert (single_fit.curve[0], single_fit.rounds_run[0]) == (
        batched_fit.curve[first_stopped],
        batched_fit.rounds_run[first_stopped],
    )


@pytest.mark.parametrize("max_rounds", [12, 1000])
def test_queued_models_replace_finished_models(monkeypatch, max_rounds):
    all_series = [series(seed, True) for seed in range(20)]
    boosting = BoostingSettings(0.3, 2, max_rounds, 5, loss="logistic")
    baseline_fit = fit_batch(all_series, boosting)
    models_by_round = []
    original_grow = trees._grow
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 4 * len(ROLES), raising=False)
    monkeypatch.setattr(
        trees,
        "_grow",
        lambda active, *args: models_by_round.append(active.models)
        or original_grow(active, *args),
    )
    queued_fit = fit_batch(all_series, boosting)
    last_model_start = [19 in models for models in models_by_round].index(True)
    assert (
        set(map(len, models_by_round[: last_model_start + 1]))
        == {4}
        == {max(map(len, models_by_round))}
    )
    assert np.array_equal(queued_fit.forecast, baseline_fit.forecast)
    assert (queued_fit.curve, queued_fit.best_round.tolist()) == (
        baseline_fit.curve,
        baseline_fit.best_round.tolist(),
    )


def test_max_rounds_takes_precedence_over_patience():
    assert fit_batch([series(1)], BoostingSettings(max_rounds=4)).rounds_run[0] == 4


def test_runs_and_keeps_all_patience_rounds_without_holdout():
    fit = fit_batch(
        [series(1)], BoostingSettings(patience=9), np.full(len(ROLES), TRAIN)
    )
    assert (fit.best_round[0], fit.rounds_run[0]) == (9, 9)
    assert np.isnan(fit.holdout_rmse[0])


@pytest.mark.parametrize("label", [0.0, -7.0, 9e18])
def test_constant_series_is_predicted_exactly(label):
    fit = fit_batch(
        [(series(1)[0], np.full(len(ROLES), label))], BoostingSettings(patience=3)
    )
    assert fit.forecast == pytest.approx(label, rel=1e-12)


def test_all_positive_labels_yield_probability_below_one():
    fit = fit_batch(
        [(series(1)[0], np.ones(len(ROLES)))], BoostingSettings(0.001, loss="logistic")
    )
    assert np.all((fit.forecast > 0.98) & (fit.forecast < 1))
    assert fit.rounds_run[0] == 101


def test_each_tree_uses_only_its_sampled_features():
    boosting = BoostingSettings(max_rounds=30, patience=None, column_fraction=0.4)
    fit = fit_batch([series(1)], boosting)
    features_by_tree = [
        set(features[thresholds != NO_SPLIT])
        for features, thresholds, _ in fit.trees[0]
    ]
    assert max(map(len, features_by_tree)) == 2
    assert set().union(*features_by_tree) == {0, 1, 3, 4}
    assert not np.array_equal(
        fit.forecast, fit_batch([series(1)], replace(boosting, seed=1)).forecast
    )


def test_rejects_series_without_training_rows():
    with pytest.raises(ValueError, match="no training row"):
        fit_batch([series(1)], BoostingSettings(), np.full(len(ROLES), HOLDOUT))


@pytest.mark.parametrize(
    "wrong",
    [
        {"loss": "huber"},
        {"max_depth": 0},
        {"learning_rate": 0},
        {"column_fraction": 1.5},
        {"patience": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        BoostingSettings(**wrong)
