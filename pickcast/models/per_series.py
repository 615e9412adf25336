"""Fit one boosted-tree model per series, all in a single Spark stage.

MLlib runs several Spark jobs per tree, which suits one large model but not a million small ones. This module aggregates
each series into one row, repartitions those rows evenly across tasks and explodes the results. A series has at most one
row per calendar day or operating hour, so its size is bounded regardless of the number of raw lines.
"""

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from pickcast.columns import CALENDAR_FEATURES
from pickcast.functions.errors import forecast_errors
from pickcast.models import settings, tasks, trees
from pickcast.models.settings import BoostingSettings
from pickcast.models.tasks import (
    RESULT_SCHEMA,
    MAX_SEQUENTIAL_ROWS,
    SHARED_SETTINGS,
    FitTask,
    FeatureLayout,
)
from pickcast.operators.workdays import get_calendar_features, join_calendar
from pickcast.sources.schemas import DATE, INT, schema_of
from pickcast.workspace import checkpointed, release_checkpoints

# Pickle the task modules by value, so executors need NumPy and PyArrow but not this package.
for _module in (settings, tasks, trees):
    cloudpickle.register_pickle_by_value(_module)

log = logging.getLogger(__name__)
_MODELS_PER_TASK = 512
_MAX_SEQUENTIAL_MODELS = 2_048
_MAX_TASKS = 32_768


@dataclass(frozen=True)
class PackedSeries:
    """One row per series, with its keys, ``history_rows`` and ``history``. ``stored`` is the underlying checkpoint."""

    rows: DataFrame
    stored: DataFrame
    keys: tuple[str, ...]
    count: int
    most_rows: int
    layout: FeatureLayout
    calendar: DataFrame | None


@dataclass(frozen=True)
class Fits:
    """One row per fitted model: its keys, ``best_round``, ``rounds_run``, ``holdout_rmse`` and requested outputs."""

    models: DataFrame
    series: PackedSeries

    @property
    def keys(self) -> tuple[str, ...]:
        return self.series.keys

    def checkpointed(self) -> "Fits":
        """Materialize the models for reuse across outputs, and release the packed series' checkpoint."""
        materialized = replace(self, models=checkpointed(self.models))
        release_checkpoints(self.series.stored)
        return materialized

    def history(self) -> DataFrame:
        """Return the retained history rows with their features. Holdout rows also have a ``forecast`` and errors."""
        layout = self.series.layout
        is_holdout = ~F.col("is_train")
        history_df = explode_forecasts(self.models, "history", self.keys)
        if self.series.calendar is not None:
            history_df = join_calendar(history_df, self.series.calendar)
        holdout_cols = F.when(is_holdout, F.col("forecast")).alias(
            "forecast"
        ), is_holdout.alias("is_holdout")
        history_df = history_df.select(
            *self.keys, "work_date", *layout.features, layout.label, *holdout_cols
        )
        return history_df.withColumns(forecast_errors(actual=layout.label))

    def holdout_report(self) -> DataFrame:
        """Return the holdout rows with their features, actuals, forecasts and errors."""
        return self.history().where("is_holdout").drop("is_holdout")

    def forecasts(self, floor: float | None = None) -> DataFrame:
        """Return each model's history size and ``forecast`` per horizon row, clipped below at ``floor`` if given."""
        df = explode_forecasts(self.models, "horizon", [*self.keys, "history_rows"])
        return (
            df
            if floor is None
            else df.withColumn("forecast", F.greatest("forecast", F.lit(float(floor))))
        )

    def curves(self) -> DataFrame:
        """Return each model's learning curve: training and holdout RMSE per round."""
        return self.models.select(*self.keys, F.inline("curve"))


def fit_per_series(
    split_df: DataFrame,
    keys: Sequence[str],
    params: BoostingSettings,
    *,
    calendar: DataFrame | None = None,
    horizon: DataFrame | None = None,
    features: Sequence[str] = CALENDAR_FEATURES,
    label: str = "line_count",
    keep: Collection[str] = ("history",),
) -> Fits:
    """Fit an independent model to each group of ``keys`` and score its holdout and the horizon.

    ``split_df`` has one row per series and time step, with ``work_date``, the label, ``is_train`` and the features,
    which are low-cardinality integers; nulls are treated as 0. If given, ``calendar`` must cover all those dates and
    supplies the calendar features, which are then sent once per task instead of with every row. ``horizon`` holds the
    dates and features of the steps to predict, shared by all series. ``keep`` selects the outputs to retain: "history"
    (or only its "holdout"), "curve" and "trees". Key columns named after a tunable setting override ``params``.
    """
    return fit_packed(
        pack_series(split_df, keys, calendar, features, label), params, horizon, keep
    )


def pack_series(
    split_df: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame | None = None,
    features: Sequence[str] = CALENDAR_FEATURES,
    label: str = "line_count",
    split_cols: Sequence[str] = ("is_train",),
) -> PackedSeries:
    """Aggregate each series into one row holding its time steps in order, with their label and ``split_cols``."""
    date_lookup = (
        None
        if calendar is None
        else get_calendar_features(calendar).toArrow().sort_by("work_date")
    )
    row_features = [
        name
        for name in features
        if date_lookup is None or name not in date_lookup.schema.names
    ]
    history = F.sort_array(
        F.collect_list(F.struct("work_date", *row_features, label, *split_cols))
    )
    packed_df = checkpointed(
        split_df.groupBy(*keys).agg(
            F.count("*").alias("history_rows"), history.alias("history")
        )
    )
    series_count, max_rows = packed_df.agg(
        F.count("*"), F.coalesce(F.max("history_rows"), F.lit(1))
    ).first()
    return PackedSeries(
        packed_df,
        packed_df,
        tuple(keys),
        series_count,
        max_rows,
        FeatureLayout(tuple(features), label, date_lookup),
        calendar,
    )


def fit_packed(
    series: PackedSeries,
    params: BoostingSettings,
    horizon: DataFrame | None,
    keep: Collection[str],
) -> Fits:
    """Fit one model to each already packed series. See ``fit_per_series``."""
    feature_types = dict.fromkeys(series.layout.features, INT)
    empty_horizon = F.array().cast(
        ArrayType(schema_of(work_date=DATE, **feature_types))
    )
    horizon_col = (
        empty_horizon
        if horizon is None
        else horizon_as_array(horizon.select("work_date", *feature_types))
    )
    # With early stopping each task waits on a few straggler models, so use fewer, larger tasks for short series.
    sequential_models = (
        min(_MAX_SEQUENTIAL_MODELS, MAX_SEQUENTIAL_ROWS // series.most_rows)
        if params.patience
        else 0
    )
    per_task = max(_MODELS_PER_TASK, sequential_models)
    input_df = repartition_for_fitting(
        series.rows, series.keys, series.count, per_task=per_task
    ).withColumn("horizon", horizon_col)
    task = FitTask(params, series.layout, frozenset(keep))
    return Fits(
        input_df.mapInArrow(
            task.run, StructType([*input_df.schema, *from_arrow_schema(RESULT_SCHEMA)])
        ),
        series,
    )


def horizon_as_array(horizon: DataFrame) -> Column:
    """Collect the horizon into one sorted array. The calendar bounds its size, so it fits in every model row."""
    return horizon.agg(F.sort_array(F.collect_list(F.struct(horizon.columns)))).scalar()


def explode_forecasts(
    models_df: DataFrame, array_col: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its forecast and the ``passthrough_cols``."""
    zipped = F.arrays_zip(
        F.col(array_col).alias("row"), F.col(f"{array_col}_forecast").alias("forecast")
    )
    return models_df.select(*passthrough_cols, F.inline(zipped)).select(
        *passthrough_cols, "row.*", "forecast"
    )


def repartition_for_fitting(
    series_df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    models_per_row: int = 1,
    per_task: int = _MODELS_PER_TASK,
) -> DataFrame:
    """Repartition ``row_count`` rows evenly into full waves of short tasks, colocating rows with the same settings.

    Spark's default partition sizing by bytes would put hours of fitting into one small partition.
    """
    cores = series_df.sparkSession.sparkContext.defaultParallelism
    model_count = row_count * models_per_row
    task_count = max(
        1,
        min(row_count, _MAX_TASKS, cores * math.ceil(model_count / (cores * per_task))),
    )
    log.info(
        "fitting %d models by %s in %d tasks", model_count, ", ".join(keys), task_count
    )
    cost_order = [F.desc(name) for name in SHARED_SETTINGS if name in series_df.columns]
    if cost_order:
        partitioned_df = series_df.repartitionByRange(
            task_count, *cost_order, F.xxhash64(*keys)
        )
        return partitioned_df.sortWithinPartitions(cost_order)
    return series_df.repartition(task_count)
