"""Vectorized training for a fit task: boost many small models in a batch, so that each NumPy call updates all of them.

The method is second-order gradient boosting (Friedman 2001; Chen and Guestrin 2016). For split finding, a row's weight
(hessian) and residual are quantized and packed into one fixed-point *cell*, with the weight in the integer part and the
residual in the fractional part. Leaf values use the unquantized residuals (following Shi et al. 2022). Cell sums are
exact, so a model is bitwise identical regardless of which other models share its task, and retries are deterministic.
"""

from collections.abc import Collection, Iterator
from functools import cache, partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np

from pickcast.models.settings import BoostingSettings

TRAIN, HOLDOUT, HORIZON = range(3)
NO_SPLIT = int(np.iinfo(np.int32).max)
_CELL_BITS = 52
_MIN_RESIDUAL_BITS = 8
_LOGISTIC_WEIGHT_BITS = 16
_PASS_COST_BINS = 24
# A root histogram covers all of a model's rows, so saving a pass justifies more bins.
_ROOT_PASS_COST_BINS = 100
# Candidate splits are scored in batches of this size, which fit in the CPU cache.
_SCORING_BATCH_SIZE = 16_000
_EPSILON = 1e-30
_WORD_BITS = 64
# Stopped models and nodes stay in the batch up to this fraction, because compacting the arrays is expensive.
_STOPPED_FRACTION_THRESHOLD = 0.1
# Row limit per batch when models can be queued. Beyond it, a boosting round no longer fits in the CPU caches.
_ROWS_AT_ONCE = 160_000


class ModelRows(NamedTuple):
    """The rows of all models. ``point`` indexes a table of distinct feature vectors; horizon labels are unused."""

    model: np.ndarray
    point: np.ndarray
    label: np.ndarray
    role: np.ndarray


class Fit(NamedTuple):
    """Per-row forecasts and per-model training results. ``curve`` and ``trees`` have one entry per round."""

    forecast: np.ndarray
    best_round: np.ndarray
    rounds_run: np.ndarray
    holdout_rmse: np.ndarray
    start: np.ndarray
    curve: list[list[tuple]]
    trees: list[list[tuple]]

    @classmethod
    def begin(cls, model_count: int, row_count: int) -> "Fit":
        best_round, rounds_run = np.zeros((2, model_count), np.int32)
        holdout_rmse, base_margin = np.full((2, model_count), np.inf)
        curve = [[] for _ in base_margin]
        trees = [[] for _ in base_margin]
        return cls(
            np.empty(row_count),
            best_round,
            rounds_run,
            holdout_rmse,
            base_margin,
            curve,
            trees,
        )


class Forest(NamedTuple):
    """A model's perfect binary trees, concatenated in flat arrays. In each, node i has children 2i + 1 and 2i + 2."""

    inner_nodes: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(
        self, points: np.ndarray, start: float, is_logistic: bool
    ) -> np.ndarray:
        tree, point = np.indices((len(self.inner_nodes), len(points)))
        n_inner = self.inner_nodes[tree]
        offset = (self.inner_nodes.cumsum() - self.inner_nodes)[tree]
        node = 0 * tree
        while (is_inner := node < n_inner).any():
            split = offset + node * is_inner
            node = np.where(
                is_inner,
                2 * node
                + 1
                + (points[point, self.feature[split]] > self.threshold[split]),
                node,
            )
        return _margin_to_prediction(
            sum(self.leaf[offset + tree + node - n_inner], start), is_logistic
        )


class _FeatureBundle(NamedTuple):
    """Adjacent features that share one histogram to save passes over the rows. ``bins`` holds each point's bin.

    ``passing`` is the matrix that maps the histogram to the left-child sums of the candidate splits in slice ``run``.
    """

    features: tuple[int, ...]
    bins: np.ndarray
    width: int
    run: slice
    passing: np.ndarray


class _Tests(NamedTuple):
    """Candidate splits ``feature <= value`` in tie-breaking order. The first sends every point left, meaning no split.

    ``number`` is a split's index among the candidates for all features.
    """

    feature: np.ndarray
    value: np.ndarray
    number: np.ndarray
    fails: np.ndarray
    bundles: list[_FeatureBundle]
    root_bundles: list[_FeatureBundle]

    @classmethod
    def of(cls, points: np.ndarray) -> "_Tests":
        candidates = [
            (index, value)
            for index, column in enumerate(points.T)
            for value in np.unique(column)[:-1]
        ]
        feature, threshold = np.array([(0, NO_SPLIT), *candidates], np.int32).T
        goes_right = np.greater(points.T[feature], threshold[:, None], order="C")
        return cls(feature, threshold, np.arange(len(threshold)), goes_right, [], [])

    def on(self, points: np.ndarray, features: tuple[int, ...]) -> "_Tests":
        """Return the candidate splits for a subset of features, with their histogram bundles."""
        split_ids = np.flatnonzero(np.isin(self.feature, features) | (self.number == 0))
        feature = self.feature[split_ids]
        goes_right = self.fails[split_ids]
        feature[0] = min(features, default=0)

        def iter_bundles(max_added_bins: int) -> Iterator[_FeatureBundle]:
            for bundle, bins in _bundle_features(
                points, np.unique(feature), max_added_bins
            ).items():
                span = slice(*feature.searchsorted((bundle[0], bundle[-1] + 1)))
                left_mask = (
                    ~goes_right[span].T[np.unique(bins, return_index=True)[1]]
                ).astype(float, order="C")
                yield _FeatureBundle(bundle, bins, len(left_mask), span, left_mask)

        bundles = list(iter_bundles(_PASS_COST_BINS)), list(
            iter_bundles(_ROOT_PASS_COST_BINS)
        )
        return _Tests(feature, self.value[split_ids], split_ids, goes_right, *bundles)


class _Live:
    """The rows of the active models, stored as concatenated matrices: one per role, with one matrix row per model.

    Shorter models are padded, and ``spot`` holds the padded positions of the input rows in ``index``. Row sets are
    bitmasks, one per model across all roles, so one operation routes a whole word of rows through a split. Side 2i is
    the right side of split i (condition false) and side 2i + 1 is the left side (condition true).
    """

    def __init__(
        self,
        rows: ModelRows,
        index: np.ndarray,
        settings: BoostingSettings,
        tests: _Tests,
    ):
        self.index, role = index, rows.role[index]
        self.models, self.owner = np.unique(rows.model[index], return_inverse=True)
        self.line = np.arange(len(self.models))
        counts = np.bincount(
            role * len(self.line) + self.owner, minlength=3 * len(self.line)
        )
        self.train_rows, self.holdout_rows, _ = counts.reshape(3, -1)
        self.row_bits = np.frexp(self.train_rows)[1]
        # Bits left in a cell after reserving headroom to sum both parts. A logistic weight is at most 1/4.
        residual_bits = (
            _CELL_BITS
            - 2 * self.row_bits
            - (_LOGISTIC_WEIGHT_BITS - 2) * settings.is_logistic
        )
        if not self.train_rows.all() or residual_bits.min() < _MIN_RESIDUAL_BITS:
            raise ValueError(
                "a series has no training row, or too many for a per-series model"
            )
        # Adding this constant rounds a residual to that precision.
        self.rounder = np.ldexp(0.75, _CELL_BITS - residual_bits - self.row_bits)[
            :, None
        ]

        widths = counts.reshape(3, -1).max(axis=1)
        self.columns = [
            slice(end - width, end)
            for width, end in zip(widths, widths.cumsum(), strict=True)
        ]
        self.parts = [
            slice(part.start * len(self.line), part.stop * len(self.line))
            for part in self.columns
        ]
        self.labelled, self.size = (
            slice(self.parts[HOLDOUT].stop),
            self.parts[HORIZON].stop,
        )
        pad_sizes = widths.repeat(len(self.line)) - counts
        self.spot = np.arange(len(index)) + (pad_sizes.cumsum() - pad_sizes).repeat(
            counts
        )
        inputs = rows.label[index], rows.point[index], np.ones(len(index), bool)
        self.labels, point, valid_masks = (
            self.tables(self.laid_out(values)) for values in inputs
        )
        self.padding = [np.flatnonzero(~mask) for mask in valid_masks]
        self.point = point[TRAIN].astype(np.min_scalar_type(tests.fails.shape[1]))
        self._root_places = {}

        word_padding = np.zeros((len(self.line), -widths.sum() % _WORD_BITS), bool)
        self.all, point = _pack_bits(
            np.hstack([*valid_masks, word_padding])
        ), np.hstack([*point, word_padding])
        right_masks = np.array(
            [_pack_bits(_gather(goes_right, point)) for goes_right in tests.fails]
        )
        self.sides = np.hstack((right_masks, ~right_masks)).reshape(
            -1, self.all.shape[1]
        )
        root = self.line.astype(
            np.min_scalar_type(len(self.line) << settings.max_depth)
        )
        self.root = root.repeat(point.shape[1]).reshape(point.shape)

    def laid_out(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.size, values.dtype)
        padded[self.spot] = values
        return padded

    def table(self, padded: np.ndarray, role: int) -> np.ndarray:
        return padded[self.parts[role]].reshape(len(self.line), -1)

    def tables(self, padded: np.ndarray) -> list[np.ndarray]:
        return [self.table(padded, role) for role in (TRAIN, HOLDOUT, HORIZON)]

    def on_side(self, node_masks: np.ndarray, side: np.ndarray) -> np.ndarray:
        """Return, for each model and node in a tree level, the bitmask of the node's rows on the given split side."""
        side_masks = self.sides.take(
            side.T * len(self.line) + self.line, axis=0, mode="clip"
        )
        side_masks &= node_masks
        return side_masks

    def root_places(self, bundle: _FeatureBundle) -> np.ndarray:
        """Return each training row's bin index in the root histograms, cached because it is the same every round."""
        if bundle.features not in self._root_places:
            self._root_places[bundle.features] = (
                bundle.bins[self.point] + self.line[:, None] * bundle.width
            ).ravel()
        return self._root_places[bundle.features]

    def errors(self, predicted: np.ndarray, role: int) -> np.ndarray:
        residuals = self.labels[role] - self.table(predicted, role)
        residuals.put(self.padding[role], 0)
        return residuals

    def mean(self, table: np.ndarray, role: int) -> np.ndarray:
        """Return the mean per model, summing sequentially so that padding cannot affect floating-point rounding."""
        count = (
            self.train_rows
            if role == TRAIN
            else np.where(self.holdout_rows, self.holdout_rows, np.nan)
        )
        return table.cumsum(axis=1, dtype=float)[:, -1:].sum(axis=1) / count

    def rmse(self, predicted: np.ndarray, role: int) -> np.ndarray:
        return np.sqrt(self.mean(self.errors(predicted, role) ** 2, role))


def boost(
    points: np.ndarray,
    rows: ModelRows,
    settings: BoostingSettings,
    keep: Collection[str] = (),
    rates: np.ndarray | None = None,
) -> Fit:
    """Fit the models, numbered from 0, and predict all their rows. ``keep`` may include "curve" and "trees".

    ``rates`` sets a learning rate per model. With early stopping, queued models replace those that stop, so that rounds
    are not spent on just a few stragglers. With column subsampling, models share each round's feature sample and
    therefore all start together.
    """
    all_splits = _Tests.of(points)
    order = np.lexsort((rows.label, rows.point, rows.model, rows.role))
    sizes = np.bincount(rows.model)
    splits_by_round = _iter_candidate_splits(points, all_splits, settings)
    capacity = (
        max(1, _ROWS_AT_ONCE // sizes.max())
        if settings.patience and not settings.draws_columns
        else len(sizes)
    )
    fit = Fit.begin(len(sizes), len(order))
    unfinished = np.ones(len(sizes), bool)
    rates = np.full(len(sizes), settings.learning_rate) if rates is None else rates
    model = rows.model[order]
    margins = np.zeros((2, len(order)))
    while unfinished.any():
        live = _Live(
            rows,
            order[(unfinished & (unfinished.cumsum() <= capacity))[model]],
            settings,
            all_splits,
        )
        fit.start[live.models] = _compute_base_margin(live, settings)
        row_model = live.models[live.owner]
        initial_margins = np.where(
            fit.rounds_run[row_model], margins[:, live.index], fit.start[row_model]
        )
        margin, best_margin = map(live.laid_out, initial_margins)
        unfinished[live.models] = _run_boosting_rounds(
            fit, live, margin, best_margin, splits_by_round, settings, keep, rates
        )
        margins[:, live.index] = margin[live.spot], best_margin[live.spot]
    trees = [
        model_trees[:best_round]
        for model_trees, best_round in zip(fit.trees, fit.best_round, strict=True)
    ]
    return fit._replace(
        forecast=_margin_to_prediction(margins[1], settings.is_logistic), trees=trees
    )


def _run_boosting_rounds(
    fit: Fit,
    live: _Live,
    margin: np.ndarray,
    best_margin: np.ndarray,
    splits_by_round: Iterator[_Tests],
    settings: BoostingSettings,
    keep: Collection[str],
    rates: np.ndarray,
) -> np.ndarray:
    """Boost until enough models stop, updating the margins and ``fit`` in place; return the mask of active models."""
    active = np.ones(len(live.models), bool)
    predicted = _margin_to_prediction(margin[live.labelled], settings.is_logistic)
    while active.mean() > 1 - _STOPPED_FRACTION_THRESHOLD:
        tests = next(splits_by_round)
        leaf, leaf_values, sides = _grow(
            live, tests, predicted, settings, rates[live.models]
        )
        margin += _gather(leaf_values, leaf)
        predicted = _margin_to_prediction(margin[live.labelled], settings.is_logistic)
        fit.rounds_run[live.models] = round_no = fit.rounds_run[live.models] + active
        if "trees" in keep:
            split_ids, leaf_values = _to_forest_order(sides, leaf_values)
            new_trees = zip(
                live.models,
                tests.number.searchsorted(split_ids),
                leaf_values,
                strict=True,
            )
            for model, node_splits, leaves in compress(new_trees, active):
                fit.trees[model].append(
                    (tests.feature[node_splits], tests.value[node_splits], leaves)
                )
        if "curve" in keep:
            metrics = zip(
                round_no.tolist(),
                live.rmse(predicted, TRAIN),
                live.rmse(predicted, HOLDOUT),
                strict=True,
            )
            for model, entry in compress(
                zip(live.models, metrics, strict=True), active
            ):
                fit.curve[model].append(entry)
        if settings.patience or round_no[0] == settings.max_rounds:
            improved, active = _evaluate_round(fit, live, active, predicted, settings)
            for best, latest in zip(
                live.tables(best_margin), live.tables(margin), strict=True
            ):
                best[improved] = latest[improved]
    return active


def _iter_candidate_splits(
    points: np.ndarray, all_splits: _Tests, settings: BoostingSettings
) -> Iterator[_Tests]:
    """Yield the candidate splits for each round's sampled features."""
    get_splits = cache(partial(all_splits.on, points))
    non_constant = (points != points[0]).any(axis=0)
    rng = np.random.default_rng(settings.seed)
    n_sampled = max(1, int(settings.column_fraction * len(non_constant)))
    while True:
        selected = (
            non_constant
            if n_sampled == len(non_constant)
            else non_constant & (rng.permutation(len(non_constant)) < n_sampled)
        )
        yield get_splits(tuple(selected.nonzero()[0].tolist()))


def _evaluate_round(
    fit: Fit,
    live: _Live,
    active: np.ndarray,
    predicted: np.ndarray,
    settings: BoostingSettings,
) -> tuple:
    """Update the best round of the ``active`` models in ``fit``; return masks of improved and still-active models."""
    rmse = live.rmse(predicted, HOLDOUT)
    has_holdout = live.holdout_rows > 0
    round_no = fit.rounds_run[live.models]
    improved = active & (~has_holdout | (rmse < fit.holdout_rmse[live.models]))
    improved_models = live.models[improved]
    fit.best_round[improved_models], fit.holdout_rmse[improved_models] = (
        round_no[improved],
        rmse[improved],
    )
    stalled_rounds = round_no - fit.best_round[live.models] * has_holdout
    return improved, active & (round_no < settings.max_rounds) & (
        stalled_rounds < (settings.patience or 0)
    )


def _grow(
    live: _Live,
    tests: _Tests,
    predicted: np.ndarray,
    settings: BoostingSettings,
    rates: np.ndarray,
) -> tuple:
    """Grow one tree per model; return each row's leaf, each model's leaf values and the smaller-child sides per level.

    Nodes in a level are numbered across all models. On the next level, node i has the larger child 2i and the smaller
    child 2i + 1, by weight. Only the smaller child's rows are summed; its sibling's sums come from subtracting those
    from the parent's (histogram subtraction).
    """
    nodes = live.line
    row_node = live.root.copy()
    node_masks = live.all[None]
    sides = []
    residual = live.errors(predicted, TRAIN)
    cells, scale = _encode_gradient_cells(
        live, residual, live.table(predicted, TRAIN), settings
    )
    sums = np.empty((len(nodes), len(tests.value)))
    for bundle in tests.root_bundles:
        _fill_split_sums(bundle, live.root_places(bundle), cells, bundle.width, sums)
    totals = sums[:, 0]
    for level in range(settings.max_depth):
        best, gain = _find_best_splits(sums, settings)
        parent_idx = (gain * scale[nodes >> level] ** 2 > settings.min_gain).nonzero()[
            0
        ]
        if level and not len(parent_idx):
            break
        nodes, best = nodes[parent_idx], best[parent_idx]
        left_sum = sums[parent_idx, best]
        right_sum = totals[nodes] - left_sum
        side = np.zeros(len(totals), np.intp)
        smaller_sum = np.zeros(len(totals))
        side[nodes], smaller_sum[nodes] = 2 * tests.number[best] + (
            left_sum < right_sum
        ), np.minimum(left_sum, right_sum)
        totals = np.array((totals - smaller_sum, smaller_sum)).ravel("F")
        sides.append(side.reshape(len(scale), -1))
        smaller_masks = live.on_side(node_masks, sides[-1])
        in_smaller = _unpack_bits(np.bitwise_or.reduce(smaller_masks)).reshape(
            row_node.shape
        )
        row_node += row_node
        row_node += in_smaller
        if level + 1 == settings.max_depth or not len(parent_idx):
            break

        slot = np.empty(len(totals), np.intp)
        nodes = np.concatenate((2 * nodes + 1, 2 * nodes))
        slot[nodes] = np.arange(len(nodes))
        row = in_smaller[:, live.columns[TRAIN]].ravel().view(bool).nonzero()[0]
        slot = _gather(slot, _gather(row_node[:, live.columns[TRAIN]], row))
        sums = _compute_child_sums(
            tests,
            sums,
            parent_idx,
            _gather(live.point, row).astype(np.intp),
            slot,
            _gather(cells, row),
        )
        splittable = (
            totals[nodes] + 0.5 > 2 * settings.min_child_weight * _full_weight(settings)
        ).nonzero()[0]
        if len(splittable) < len(nodes) * (1 - _STOPPED_FRACTION_THRESHOLD):
            sums = sums.take(splittable, axis=0)
            nodes = nodes[splittable]
        node_masks = np.concatenate(
            (node_masks ^ smaller_masks, smaller_masks), axis=1
        ).reshape(-1, *live.all.shape)

    leaf = np.empty(live.size, np.intp)
    for table, columns in zip(live.tables(leaf), live.columns, strict=True):
        table[:] = row_node[:, columns]
    weight = np.rint(totals) / _full_weight(settings)
    values = rates.repeat(len(totals) // len(rates)) * np.bincount(
        leaf[: len(cells)], residual.ravel(), len(totals)
    )
    values *= weight >= settings.min_child_weight
    return (
        leaf,
        (values / (weight + settings.leaf_penalty)).reshape(len(scale), -1),
        sides,
    )


def _to_forest_order(
    sides: list[np.ndarray], leaf_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's split IDs and leaf values in ``Forest`` order, where the left child comes first."""
    order = np.zeros((len(leaf_values), 1), np.intp)
    split_ids = []
    for level_sides in sides:
        split_id, is_left_smaller = np.divmod(
            np.take_along_axis(level_sides, order, axis=1), 2
        )
        split_ids.append(split_id)
        left_child = 2 * order + is_left_smaller
        order = np.dstack((left_child, left_child ^ 1)).reshape(len(leaf_values), -1)
    return np.hstack(split_ids), np.take_along_axis(leaf_values, order, axis=1)


def _compute_child_sums(
    tests: _Tests,
    sums: np.ndarray,
    parent_idx: np.ndarray,
    point: np.ndarray,
    slot: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return the sums for one child of each parent, aggregated by ``slot``, followed by the sums for their siblings."""
    children = np.empty((2, len(parent_idx), sums.shape[1]))
    width = max(bundle.width for bundle in tests.bundles)
    bin_offset = slot * width
    for bundle in tests.bundles:
        bin_idx = _gather(bundle.bins, point)
        bin_idx += bin_offset
        _fill_split_sums(bundle, bin_idx, cells, width, children[0])
    parents = (
        sums
        if len(parent_idx) == len(sums)
        else sums.take(parent_idx, axis=0, out=children[1], mode="clip")
    )
    np.subtract(parents, children[0], out=children[1])
    return children.reshape(-1, sums.shape[1])


def _fill_split_sums(
    bundle: _FeatureBundle,
    bin_idx: np.ndarray,
    cells: np.ndarray,
    width: int,
    sums: np.ndarray,
) -> None:
    """Fill ``sums`` with the left-child cell sum for each node and candidate split on the bundle's features."""
    histograms = np.bincount(bin_idx, cells, width * len(sums)).reshape(-1, width)[
        :, : bundle.width
    ]
    np.matmul(histograms, bundle.passing, out=sums[:, bundle.run])


def _find_best_splits(
    sums: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and gain. A child with residual sum G and weight H scores G * G / (H + penalty)."""
    weight_scale, (n_nodes, n_splits) = _full_weight(settings), sums.shape
    best = np.empty(n_nodes, np.intp)
    gain = np.empty(n_nodes)
    batch_size = max(1, _SCORING_BATCH_SIZE // n_splits)
    buffer = np.empty((4, min(batch_size, n_nodes), n_splits))
    offsets = np.arange(0, batch_size * n_splits, n_splits)
    for batch_start in range(0, n_nodes, batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        left_sums = sums[batch]
        left, scores, left_weight, right_weight = scratch = buffer[:, : len(left_sums)]
        residual, weight = scratch[:2], scratch[2:]
        np.subtract(left_sums, np.rint(left_sums, out=left_weight), out=left)
        scores[:] = left_sums[:, :1]
        scores -= left_sums
        scores -= np.rint(scores, out=right_weight)
        np.square(residual, out=residual)
        weight += settings.leaf_penalty * weight_scale
        residual /= weight
        scores += left
        if settings.is_logistic or settings.min_child_weight > 1:
            min_weight = np.minimum(left_weight, right_weight, out=left_weight)
            scores *= (
                min_weight
                >= (settings.min_child_weight + settings.leaf_penalty) * weight_scale
            )
        gain[batch] = (
            _gather(
                scores,
                offsets[: len(left_sums)] + scores.argmax(axis=1, out=best[batch]),
            )
            - left[:, 0]
        )
    return best, gain * weight_scale


def _encode_gradient_cells(
    live: _Live, residual: np.ndarray, predicted: np.ndarray, settings: BoostingSettings
) -> tuple:
    """Return the training rows' packed cells and the per-model scale that keeps absolute residual sums below 1/2."""
    cells = np.abs(residual)
    scale = np.ldexp(2.0, np.frexp(cells.max(axis=1) + _EPSILON)[1] + live.row_bits)
    np.multiply(residual, 1 / scale[:, None], out=cells)
    cells += live.rounder
    cells -= live.rounder - (not settings.is_logistic)
    if settings.is_logistic:
        weight = 1 - predicted
        weight *= predicted
        weight *= _full_weight(settings)
        cells += np.rint(weight, out=weight)
    cells.put(live.padding[TRAIN], 0)
    return cells.ravel(), scale


def _full_weight(settings: BoostingSettings) -> int:
    return 1 << _LOGISTIC_WEIGHT_BITS if settings.is_logistic else 1


def _compute_base_margin(live: _Live, settings: BoostingSettings) -> np.ndarray:
    mean = live.mean(live.labels[TRAIN], TRAIN)
    base_score = mean if settings.start is None else np.full_like(mean, settings.start)
    if not settings.is_logistic:
        return base_score
    min_prob = 0.5 / (live.train_rows + 1)
    prob = base_score.clip(min_prob, 1 - min_prob)
    return np.log(prob / (1 - prob))


def _margin_to_prediction(margin: np.ndarray, is_logistic: bool) -> np.ndarray:
    return 1 / (1 + np.exp(-margin)) if is_logistic else margin


def _bundle_features(
    points: np.ndarray, features: np.ndarray, max_added_bins: int
) -> dict[tuple, np.ndarray]:
    """Greedily merge adjacent features while a merge adds few enough bins; return each point's bin per bundle."""
    bundles = {(feature,): _dense_rank(points[:, feature]) for feature in features}
    while merged := {
        (a, b): _dense_rank(bundles[a] * len(points) + bundles[b])
        for a, b in pairwise(sorted(bundles))
    }:
        added_bins, a, b = min(
            (merged[a, b].max() - bundles[a].max() - bundles[b].max(), a, b)
            for a, b in merged
        )
        if added_bins > max_added_bins:
            break
        bundles[a + b] = merged[a, b]
        del bundles[a], bundles[b]
    return bundles


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8))


def _gather(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return ``table.flat[index]`` for indices known to be in range; clipping is twice as fast as bounds checking."""
    return table.take(index, mode="clip")
