"""Executor-side fitting and scoring of Arrow batches, where each row is one series."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product

import numpy as np
import pyarrow as pa

from pickcast.models.settings import BoostingSettings
from pickcast.models.trees import HOLDOUT, HORIZON, TRAIN, Forest, ModelRows, boost

# The settings in every parameter grid, and the full set of job settings that a row's columns may override.
TUNABLE_SETTINGS = ("learning_rate", "max_depth", "column_fraction")
OVERRIDABLE_SETTINGS = (
    *TUNABLE_SETTINGS,
    "max_rounds",
    "min_gain",
    "min_child_weight",
    "seed",
)
# Models are trained together only if these settings match. The seed matters only with column subsampling.
SHARED_SETTINGS = OVERRIDABLE_SETTINGS[1:]
MODEL_COLUMNS = ("features", "is_logistic", "start", "trees")
# Models are trained in chunks of up to this many history rows, to amortize the fixed cost of a round.
# The count includes padding each series to the longest in its chunk.
_MAX_CHUNK_ROWS = 250_000
# The limit is higher with early stopping, since most models are queued until another stops and frees its slot.
MAX_SEQUENTIAL_ROWS = 600_000
# Beyond this many padding rows, it is cheaper to train the shorter series separately.
_MAX_PADDING = 20_000

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_CURVE_TYPE = pa.list_(
    pa.struct(
        {
            "round_no": pa.int32(),
            "train_rmse": pa.float64(),
            "holdout_rmse": pa.float64(),
        }
    )
)
_TREES_TYPE = pa.list_(
    pa.struct(
        {
            "feature": pa.list_(pa.int32()),
            "threshold": pa.list_(pa.int32()),
            "leaf": _FLOAT_LIST_TYPE,
        }
    )
)
RESULT_SCHEMA = pa.schema(
    {
        "best_round": pa.int32(),
        "rounds_run": pa.int32(),
        "holdout_rmse": pa.float64(),
        "start": pa.float64(),
        "history_forecast": _FLOAT_LIST_TYPE,
        "horizon_forecast": _FLOAT_LIST_TYPE,
        "curve": _CURVE_TYPE,
        "trees": _TREES_TYPE,
    }
)


@dataclass(frozen=True)
class FeatureLayout:
    """Locates a task's label and features, either in the history rows or by date in the sorted ``calendar``."""

    features: tuple[str, ...]
    label: str
    calendar: pa.Table | None

    def points(self, history: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature rows and each history row's index into them."""
        row_features = [name for name in self.features if name in history.type.names]
        dates = history.field("work_date").cast(pa.int32()).to_numpy()
        point_ids = np.zeros(len(dates), np.int64)
        for values in (
            dates,
            *(history.field(name).fill_null(0).to_numpy() for name in row_features),
        ):
            composite_keys = (
                point_ids * (int(values.max()) - int(values.min()) + 1) + values
            )
            _, first_indices, point_ids = np.unique(
                composite_keys, return_index=True, return_inverse=True
            )
        columns = {
            name: history.field(name).take(first_indices) for name in row_features
        }
        if calendar_features := set(self.features) - set(row_features):
            calendar_indices = (
                self.calendar["work_date"]
                .cast(pa.int32())
                .to_numpy()
                .searchsorted(dates[first_indices])
            )
            columns |= {
                name: self.calendar[name].take(calendar_indices)
                for name in calendar_features
            }
        return (
            np.column_stack(
                [columns[name].fill_null(0).to_numpy() for name in self.features]
            ),
            point_ids,
        )

    def labels(self, history: pa.StructArray) -> np.ndarray:
        """Return the label of each history row."""
        labels = history.field(self.label).to_numpy(zero_copy_only=False).astype(float)
        if not np.isfinite(labels).all():
            raise ValueError(f"every {self.label} must be a finite number")
        return labels


@dataclass(frozen=True)
class FitTask:
    """Fits one model per row and appends the ``RESULT_SCHEMA`` columns.

    ``keep`` selects which of "history", "curve" and "trees" are populated. With "holdout" instead of "history", only
    the holdout rows of the history are retained.
    """

    settings: BoostingSettings
    layout: FeatureLayout
    keep: frozenset[str]

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for models, settings in _iter_training_chunks(
                batch, batch["history"].value_lengths().to_numpy(), self.settings
            ):
                yield self._with_results(models, settings)

    def _with_results(
        self, models: pa.RecordBatch, settings: BoostingSettings
    ) -> pa.RecordBatch:
        history, (points, rows) = models["history"].flatten(), self._points_and_rows(
            models
        )
        learning_rates = (
            models["learning_rate"].to_numpy()
            if "learning_rate" in models.schema.names
            else None
        )
        fit = boost(points, rows, settings, self.keep, learning_rates)
        output_roles = (
            (TRAIN, HOLDOUT)
            if "history" in self.keep
            else (HOLDOUT,) if "holdout" in self.keep else ()
        )
        output_indices = np.flatnonzero(np.isin(rows.role, output_roles))
        offsets = rows.model[output_indices].searchsorted(np.arange(len(models) + 1))
        field_index = models.schema.get_field_index("history")
        output_history = pa.ListArray.from_arrays(
            offsets, history.take(output_indices), models["history"].type
        )
        models = models.set_column(
            field_index, models.field(field_index), output_history
        )
        results = fit._asdict() | {
            "history_forecast": np.split(fit.forecast[output_indices], offsets[1:-1]),
            "horizon_forecast": np.split(fit.forecast[len(history) :], len(models)),
        }
        for field in RESULT_SCHEMA:
            models = models.append_column(
                field, pa.array(results[field.name], field.type, from_pandas=True)
            )
        return models

    def _points_and_rows(self, models: pa.RecordBatch) -> tuple[np.ndarray, ModelRows]:
        """Return the distinct feature rows, and all models' history rows followed by their horizon rows."""
        history = models["history"].flatten()
        horizon = models["horizon"][0].values
        points, point_ids = self.layout.points(history)
        roles = np.where(
            history.field("is_train").to_numpy(zero_copy_only=False), TRAIN, HOLDOUT
        )
        history_model_ids = np.arange(len(models)).repeat(
            models["history"].value_lengths()
        )
        history_rows = ModelRows(
            history_model_ids, point_ids, self.layout.labels(history), roles
        )
        horizon_model_ids, steps = np.indices((len(models), len(horizon))).reshape(
            2, -1
        )
        horizon_rows = ModelRows(
            horizon_model_ids,
            len(points) + steps,
            np.zeros(len(steps)),
            np.full(len(steps), HORIZON),
        )
        points = np.vstack(
            [points, _build_feature_matrix(horizon, self.layout.features)]
        )
        return points, ModelRows(
            *map(np.concatenate, zip(history_rows, horizon_rows, strict=True))
        )


@dataclass(frozen=True)
class CrossValidationTask:
    """Cross-validates each series by ``fold_no``, replacing its history with a ``cv_rmse`` for each of its ``rates``.

    The history is replicated per fold and learning rate only here, in memory. Series with an empty fold get no scores.
    """

    settings: BoostingSettings
    layout: FeatureLayout
    folds: int

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts, rate_counts = (
                batch[name].value_lengths().to_numpy() for name in ("history", "rates")
            )
            for series, settings in _iter_training_chunks(
                batch, row_counts * rate_counts * self.folds, self.settings
            ):
                scores = pa.array(self._scores(series, settings), _FLOAT_LIST_TYPE)
                yield series.drop_columns(["history"]).append_column("cv_rmse", scores)

    def _scores(
        self, series: pa.RecordBatch, settings: BoostingSettings
    ) -> list[list[float]]:
        history = series["history"].flatten()
        scores = [[] for _ in range(len(series))]
        fold_no = history.field("fold_no").to_numpy()
        end_offsets = np.cumsum(series["history"].value_lengths())
        trials = [
            (series_index, row_indices, rate, fold)
            for series_index, row_indices in enumerate(
                np.split(np.arange(len(history)), end_offsets[:-1])
            )
            if len(np.unique(fold_no[row_indices])) == self.folds
            for rate, fold in product(
                series["rates"][series_index].as_py(), range(1, self.folds + 1)
            )
        ]
        if not trials:
            return scores
        series_indices, rows_by_trial, rates, holdout_folds = zip(*trials, strict=True)
        model_ids = np.arange(len(trials)).repeat(list(map(len, rows_by_trial)))
        row_indices = np.concatenate(rows_by_trial)
        points, point_ids = self.layout.points(history)
        roles = np.where(
            fold_no[row_indices] == np.array(holdout_folds)[model_ids], HOLDOUT, TRAIN
        )
        model_rows = ModelRows(
            model_ids,
            point_ids[row_indices],
            self.layout.labels(history)[row_indices],
            roles,
        )
        fold_rmse = boost(
            points, model_rows, settings, rates=np.array(rates)
        ).holdout_rmse.reshape(-1, self.folds)
        for series_index, rmse_sum in zip(
            series_indices[:: self.folds],
            np.sort(fold_rmse).cumsum(axis=1)[:, -1],
            strict=True,
        ):
            scores[series_index].append(rmse_sum / self.folds)
        return scores


def _iter_training_chunks(
    batch: pa.RecordBatch, sizes: np.ndarray, settings: BoostingSettings
) -> Iterator[tuple[pa.RecordBatch, BoostingSettings]]:
    """Yield chunks of similarly sized series to train together, with their settings. ``sizes`` counts model rows."""
    # Once glibc has freed a block this large, it reuses memory instead of returning it to the OS after every
    # NumPy call. This reduces fitting time by a quarter.
    np.empty(30_000_000, np.uint8)
    row_overrides = batch.select(
        [name for name in SHARED_SETTINGS if name in batch.schema.names]
    ).to_pylist()
    row_settings = [replace(settings, **overrides) for overrides in row_overrides]
    row_settings = [
        params if params.draws_columns else replace(params, seed=settings.seed)
        for params in row_settings
    ]
    row_limit = MAX_SEQUENTIAL_ROWS if settings.patience else _MAX_CHUNK_ROWS
    for group_settings, group in groupby(
        range(len(batch)), key=row_settings.__getitem__
    ):
        indices = np.array(sorted(group, key=sizes.__getitem__, reverse=True))
        while len(indices):
            max_size = int(sizes[indices[0]])
            bucket_size = np.count_nonzero(
                np.cumsum(max_size - sizes[indices]) <= _MAX_PADDING
            )
            for chunk in np.array_split(
                indices[:bucket_size],
                min(bucket_size, 1 + bucket_size * max_size // row_limit),
            ):
                yield batch.take(chunk), group_settings
            indices = indices[bucket_size:]


def score_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``MODEL_COLUMNS`` with its ``horizon_forecast``."""
    for batch in batches:
        forecasts = []
        models = batch.select(["horizon", *MODEL_COLUMNS])
        for horizon, features, is_logistic, base_score, trees in zip(
            *models.columns, strict=True
        ):
            points, node_arrays = (
                _build_feature_matrix(horizon.values, features.as_py()),
                trees.values.flatten(),
            )
            forest = Forest(
                node_arrays[0].value_lengths().to_numpy(),
                *(array.flatten().to_numpy() for array in node_arrays),
            )
            forecasts.append(
                forest.predict(points, base_score.as_py(), is_logistic.as_py())
            )
        yield batch.drop_columns(MODEL_COLUMNS).append_column(
            "horizon_forecast", pa.array(forecasts, _FLOAT_LIST_TYPE)
        )


def _build_feature_matrix(rows: pa.StructArray, features: Iterable[str]) -> np.ndarray:
    return np.column_stack(
        [rows.field(name).fill_null(0).to_numpy() for name in features]
    )
