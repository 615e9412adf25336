"""Hyperparameters for boosted-tree models."""

from dataclasses import dataclass

LOSSES = ("squared", "logistic")
MAX_TREE_DEPTH = 12


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of a boosted-tree model.

    Training stops ``patience`` rounds after the lowest holdout RMSE, and the model is truncated to that best round.
    Without holdout rows it runs ``patience`` rounds; with ``patience=None`` it runs all ``max_rounds``. The initial
    prediction is ``start``, by default the mean training label. Each tree samples ``column_fraction`` of the features
    using ``seed``. A split must gain more than ``min_gain`` and leave at least ``min_child_weight`` in each child; a
    row's weight is 1 for squared loss and p(1 - p) for logistic. ``leaf_penalty`` is the L2 penalty on leaf values.
    """

    learning_rate: float = 0.1
    max_depth: int = 5
    max_rounds: int = 100_000
    patience: int | None = 100
    column_fraction: float = 1.0
    loss: str = "squared"
    start: float | None = None
    leaf_penalty: float = 1.0
    min_child_weight: float = 1.0
    min_gain: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        checks = {
            f"loss must be one of {LOSSES}": self.loss in LOSSES,
            f"max_depth must be 1 to {MAX_TREE_DEPTH}": 1
            <= self.max_depth
            <= MAX_TREE_DEPTH,
            "column_fraction must lie in (0, 1]": 0 < self.column_fraction <= 1,
            "learning_rate and leaf_penalty must be positive": min(
                self.learning_rate, self.leaf_penalty
            )
            > 0,
            "min_child_weight and min_gain must not be negative": min(
                self.min_child_weight, self.min_gain
            )
            >= 0,
            "max_rounds must be positive": self.max_rounds > 0,
            "patience must be positive or None": self.patience is None
            or self.patience > 0,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    @property
    def is_logistic(self) -> bool:
        return self.loss == "logistic"

    @property
    def draws_columns(self) -> bool:
        return self.column_fraction < 1
