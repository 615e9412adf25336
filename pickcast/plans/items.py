"""Predict the probability of demand for each item and workday, using one model per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import ITEM_KEYS, ITEM_DAY_KEYS
from pickcast.dates import DateRange
from pickcast.models.per_series import Fits, fit_per_series
from pickcast.models.settings import BoostingSettings
from pickcast.operators.sampling import split_within_strata
from pickcast.operators.workdays import get_horizon_days
from pickcast.plans.history import Inputs
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import ITEM_HISTORY, ITEM_HORIZON, ITEM_MODEL
from pickcast.sources.csv_files import write_forecast_csv, write_holdout_csv
from pickcast.sources.inputs import Source, Subset


def item_demand(
    spark: SparkSession,
    source: Source,
    *,
    history: DateRange = ITEM_HISTORY,
    horizon: DateRange = ITEM_HORIZON,
    boosting: BoostingSettings = ITEM_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of any demand per item and workday, and write the forecast and holdout files.

    Output is partitioned by run date, which is the first day of the horizon. Partitioning by item would overload
    the file system with millions of small files.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    fits = _fit_items(
        inputs, history, boosting, "holdout", get_horizon_days(inputs.calendar, horizon)
    ).checkpointed()
    holdout = fits.holdout_report().withColumnRenamed("forecast", "probability")
    forecasts = fits.forecasts().select(
        *ITEM_DAY_KEYS, F.col("forecast").alias("probability")
    )
    write_holdout_csv(
        holdout, get_report_folder(outputs, source, "item_holdout"), (), horizon.start
    )
    write_forecast_csv(
        forecasts,
        get_report_folder(outputs, source, "item_forecasts"),
        (),
        horizon.start,
    )
    return forecasts


def item_holdout_scores(
    spark: SparkSession,
    source: Source,
    *,
    history: DateRange = ITEM_HISTORY,
    boosting: BoostingSettings = ITEM_MODEL,
) -> DataFrame:
    """Compare each item's holdout RMSE with a constant demand-rate baseline, to check whether calendar features help."""
    models = _fit_items(Inputs(spark, source), history, boosting, "history").models
    item_days = models.select(*ITEM_KEYS, "holdout_rmse", F.inline("history"))
    item_stats = item_days.groupBy(*ITEM_KEYS, "holdout_rmse").agg(
        F.sum("demanded").alias("demand_days"),
        F.count_if(~F.col("is_train")).alias("holdout_rows"),
        F.avg(F.when(F.col("is_train"), F.col("demanded"))).alias("train_rate"),
        F.avg(F.when(~F.col("is_train"), F.col("demanded"))).alias("holdout_rate"),
    )
    train_rate = F.col("train_rate")
    holdout_rate = F.col("holdout_rate")
    baseline_rmse = F.sqrt(
        holdout_rate * (1 - train_rate) ** 2 + (1 - holdout_rate) * train_rate**2
    ).alias("baseline_rmse")
    return item_stats.select(
        *ITEM_KEYS, "demand_days", "holdout_rows", baseline_rmse, "holdout_rmse"
    )


def get_report_folder(outputs: Outputs, source: Source, name: str) -> str:
    """Return the report directory. Subset runs use a separate one so they do not overwrite a full run's files."""
    return outputs.path(f"chosen_{name}" if isinstance(source, Subset) else name)


def _fit_items(
    inputs: Inputs,
    history: DateRange,
    boosting: BoostingSettings,
    keep: str,
    horizon: DataFrame | None = None,
) -> Fits:
    split = split_within_strata(
        inputs.item_history(history),
        [*ITEM_KEYS, "demanded"],
        ITEM_DAY_KEYS,
        boosting.seed,
    )
    return fit_per_series(
        split,
        ITEM_KEYS,
        boosting,
        calendar=inputs.calendar,
        horizon=horizon,
        label="demanded",
        keep=[keep],
    )
