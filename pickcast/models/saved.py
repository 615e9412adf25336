"""Fitted models stored as plain table rows, which can be scored and inspected without their training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from pickcast.columns import CALENDAR_FEATURES
from pickcast.models.per_series import (
    horizon_as_array,
    fit_per_series,
    explode_forecasts,
)
from pickcast.models.settings import BoostingSettings
from pickcast.models.tasks import MODEL_COLUMNS, score_task
from pickcast.models.trees import NO_SPLIT
from pickcast.sources.schemas import DOUBLE


def fit_models(
    split_df: DataFrame,
    keys: Sequence[str],
    params: BoostingSettings,
    features: Sequence[str] = CALENDAR_FEATURES,
    label: str = "line_count",
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Fit each series and return a persistable row with its trees, feature order, history size and last date."""
    keep = ("history", "trees")
    fits = fit_per_series(
        split_df,
        keys,
        params,
        calendar=calendar,
        features=features,
        label=label,
        keep=keep,
    )
    return fits.models.select(
        *keys,
        "history_rows",
        F.array_max("history.work_date").alias("trained_through"),
        F.lit(list(features)).alias("features"),
        F.lit(params.is_logistic).alias("is_logistic"),
        "start",
        "trees",
    )


def score(models_df: DataFrame, horizon_df: DataFrame) -> DataFrame:
    """Return each stored model's ``forecast`` for every horizon row, identical to its prediction at fit time.

    The horizon is bounded by the calendar and attached to each model row, so the models need no shuffle or join.
    """
    input_df = models_df.withColumn("horizon", horizon_as_array(horizon_df))
    schema = StructType(
        [
            *input_df.drop(*MODEL_COLUMNS).schema,
            StructField("horizon_forecast", ArrayType(DOUBLE)),
        ]
    )
    return explode_forecasts(
        input_df.mapInArrow(score_task, schema),
        "horizon",
        models_df.drop(*MODEL_COLUMNS).columns,
    )


def split_counts(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return feature importance per model: each feature's split count and its share of the model's splits."""
    nodes = F.arrays_zip(
        F.flatten("trees.feature").alias("feature"),
        F.flatten("trees.threshold").alias("threshold"),
    )
    split_features = F.filter(nodes, lambda node: node["threshold"] != NO_SPLIT)[
        "feature"
    ]
    features_df = models_df.withColumn("tested", split_features).select(
        "*", F.posexplode("features").alias("position", "feature")
    )
    split_count = F.size(
        F.filter("tested", lambda feature_index: feature_index == F.col("position"))
    )
    counts_df = features_df.withColumn("split_count", split_count)
    return counts_df.select(
        *keys,
        "feature",
        "split_count",
        F.try_divide("split_count", F.size("tested")).alias("share"),
    )
