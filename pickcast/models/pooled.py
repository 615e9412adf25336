"""Fit one boosted-tree model across all series, using distributed MLlib training.

Rows with identical features are first aggregated into one weighted *cell*. This preserves the gain of every split, and
each boosting pass scans the cells, whose count is bounded by the feature cardinality, instead of the full history.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.workspace import checkpointed

log = logging.getLogger(__name__)
_CELLS_PER_TASK = 20_000


@dataclass(frozen=True)
class PooledBoostingSettings:
    """Pooled model hyperparameters. Training stops when a round's relative holdout improvement is below ``tolerance``.

    This normally happens well before ``max_rounds``; a warning is logged if it does not. The holdout is empty only if
    no series has more than one row.
    """

    learning_rate: float
    max_depth: int
    max_rounds: int = 100_000
    rounds_without_holdout: int = 100
    tolerance: float = 0.002
    min_leaf_cells: int = 5
    seed: int = 0


@dataclass(frozen=True)
class PooledModel:
    """A fitted MLlib model, its input columns and the aggregated cells it was fitted on."""

    trees: GBTRegressionModel | GBTClassificationModel
    features: tuple[str, ...]
    scale: str | None
    cells: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``forecast``: the predicted label or, for a classifier, the probability of label 1."""
        forecast = F.col("predicted") * _scale_column(self.scale)
        return self._predict(df).select(*df.columns, forecast.alias("forecast"))

    def errors(self) -> DataFrame:
        """Compute row-level training and holdout RMSE from the sums stored in each cell."""
        predicted = F.col("predicted")
        row_count = F.sum("weight")
        squared_errors = (
            predicted**2 * F.col("scale_squares")
            - 2 * predicted * F.col("products")
            + F.col("squares")
        )
        role = F.when(F.col("is_train"), "train").otherwise("holdout").alias("role")
        grouped_by_role = self._predict(self.cells).groupBy(role)
        return grouped_by_role.agg(
            F.lit(self.trees.getNumTrees).alias("tree_count"),
            row_count.alias("row_count"),
            F.sqrt(F.abs(F.sum(squared_errors)) / row_count).alias("rmse"),
        )

    def _predict(self, df: DataFrame) -> DataFrame:
        is_classifier = isinstance(self.trees, GBTClassificationModel)
        predicted = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return self.trees.transform(assemble_features(df, self.features)).withColumn(
            "predicted", predicted
        )


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column, filling nulls with 0."""
    filled_cols = {
        f"filled_{name}": F.zeroifnull(name).cast("double") for name in features
    }
    assembler = VectorAssembler(inputCols=list(filled_cols), outputCol="features")
    return assembler.transform(df.withColumns(filled_cols)).drop(*filled_cols)


def fit_regressor(
    split_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: PooledBoostingSettings,
    scale: str | None = None,
) -> PooledModel:
    """Fit a squared-loss GBT regressor on the ``is_train`` rows, using the remaining rows for early stopping.

    If ``scale`` names a column of positive values, the model is trained on the label divided by that column.
    """
    return _fit(
        GBTRegressor(lossType="squared"), split_df, features, label, params, scale
    )


def fit_classifier(
    split_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: PooledBoostingSettings,
) -> PooledModel:
    """Fit a logistic-loss GBT classifier on a 0/1 label. Like ``fit_regressor``, but also groups cells by label."""
    return _fit(
        GBTClassifier(lossType="logistic"), split_df, features, label, params, None
    )


def _fit(
    estimator: GBTRegressor | GBTClassifier,
    split_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: PooledBoostingSettings,
    scale: str | None,
) -> PooledModel:
    keys = [
        *features,
        "is_train",
        *([label] if isinstance(estimator, GBTClassifier) else []),
    ]
    cells_df = checkpointed(
        _aggregate_cells(
            split_df, keys, F.col(label).cast("double"), _scale_column(scale)
        )
    )
    ranges = (
        F.zeroifnull(F.max(F.zeroifnull(name)) - F.min(F.zeroifnull(name)))
        for name in features
    )
    cell_count, holdout_count, *ranges = cells_df.agg(
        F.count("*"), F.count_if(~F.col("is_train")), *ranges
    ).first()
    # Fix the summation order so that the same cells always produce the same model.
    sorted_df = cells_df.repartition(
        1 + cell_count // _CELLS_PER_TASK, *features
    ).sortWithinPartitions(keys)
    assembled_df = assemble_features(sorted_df, features).withColumn(
        "is_holdout", ~F.col("is_train")
    )
    estimator.setParams(
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        maxIter=(
            params.max_rounds
            if holdout_count
            else min(params.max_rounds, params.rounds_without_holdout)
        ),
        # With fewer bins, MLlib would merge rare feature values or compute split thresholds from a sample of the cells.
        maxBins=2 + math.ceil(max(math.sqrt(cell_count), *ranges)),
        validationTol=params.tolerance,
        minInstancesPerNode=params.min_leaf_cells,
        seed=params.seed,
        weightCol="weight",
    )
    if holdout_count:
        estimator.setValidationIndicatorCol("is_holdout")
    model = estimator.fit(assembled_df)
    if not holdout_count or model.getNumTrees == params.max_rounds:
        log.warning(
            "training ended at its limit of %d rounds, which no holdout chose",
            model.getNumTrees,
        )
    return PooledModel(model, tuple(features), scale, cells_df)


def _aggregate_cells(
    split_df: DataFrame, keys: Sequence[str], label: Column, scale: Column
) -> DataFrame:
    return split_df.groupBy(*keys).agg(
        F.avg(label / scale)
        .cast("float")
        .alias("label"),  # Single precision masks summation-order differences.
        F.count("*").alias("weight"),
        F.sum(scale * scale).alias("scale_squares"),
        F.sum(scale * label).alias("products"),
        F.sum(label * label).alias("squares"),
    )


def _scale_column(col_name: str | None) -> Column:
    return F.col(col_name) if col_name else F.lit(1.0)
