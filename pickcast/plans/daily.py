"""Daily forecasts per warehouse and training diagnostics for their models."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import ERROR_COLUMNS, WAREHOUSE_KEYS, WAREHOUSE_DAY_KEYS
from pickcast.dates import WEEK, DateRange, as_date, horizon_bounds
from pickcast.functions.errors import mae, mape, mean_error, rmse
from pickcast.models.baseline import weekday_forecast, weekday_means
from pickcast.models.per_series import Fits, fit_per_series
from pickcast.models.saved import fit_models, score, split_counts
from pickcast.models.settings import BoostingSettings
from pickcast.operators.filters import filter_date_range, with_constant_columns
from pickcast.operators.sampling import stratified_split
from pickcast.operators.workdays import build_forecast_horizon, get_horizon_days
from pickcast.plans.history import DEFAULT_CLEANING, CleaningOptions, Inputs
from pickcast.plans.outputs import DAILY_REPORTS, Outputs
from pickcast.plans.presets import (
    BACKTEST_RUNS,
    DAILY_MODEL,
    MISSED_RUNS,
    REST_OF_YEAR,
    RUN_DATE,
    TRACED_MODEL,
)
from pickcast.sources.csv_files import write_holdout_csv, write_reports
from pickcast.sources.inputs import Source, read_table, unwrap_subset
from pickcast.sources.schemas import DATE, DOUBLE, LONG

_RUN_KEYS = (*WAREHOUSE_KEYS, "run_date")
_MODELS_TABLE = "daily_models"


def daily_forecast(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = DAILY_MODEL,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    floor: float | None = None,
    output_dir: str | None = None,
    start_from_stored: bool = True,
) -> DataFrame:
    """Forecast each warehouse's lines for the workdays of the coming week, report holdout errors and publish.

    Days adjacent to a closure are forecast even though they are excluded from training by default; ``holiday_effect``
    measures the impact. With ``start_from_stored``, a new forecast table is initialized from ``stored_forecasts``.
    """
    inputs = Inputs(spark, source, cleaning)
    outputs = Outputs(spark, output_dir)
    horizon_days = get_horizon_days(inputs.calendar, horizon_bounds(run_date))
    stored_forecasts = (
        read_table(spark, unwrap_subset(source), "stored_forecasts")
        if start_from_stored
        else None
    )
    fits = _fit_warehouses(
        inputs, run_date, boosting, horizon_days, keep=("holdout",)
    ).checkpointed()
    write_holdout_csv(
        fits.holdout_report(), outputs.path(DAILY_REPORTS), WAREHOUSE_KEYS, run_date
    )
    forecasts = fits.forecasts(floor).select(*WAREHOUSE_DAY_KEYS, "forecast")
    if start_from_stored:
        outputs.daily_forecasts.start_from(stored_forecasts)
    outputs.daily_forecasts.put(forecasts)
    return forecasts


def daily_forecast_reruns(
    spark: SparkSession,
    source: Source,
    *,
    run_dates: Sequence[date | str] = MISSED_RUNS,
    boosting: BoostingSettings = DAILY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill missed runs, training each on data before its run date. Where horizons overlap, keep the latest run."""
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    fits = _fit_runs(inputs, run_dates, boosting).checkpointed()
    write_reports(fits.holdout_report(), outputs.path(DAILY_REPORTS), WAREHOUSE_KEYS)
    table = outputs.keyed(
        "daily_forecast_runs",
        WAREHOUSE_DAY_KEYS,
        run_date=DATE,
        history_rows=LONG,
        forecast=DOUBLE,
    )
    table.upsert(_get_week_ahead_forecasts(fits), order_by="run_date")
    return table.read()


def rolling_backtest(
    spark: SparkSession,
    source: Source,
    *,
    run_dates: Sequence[date | str] = BACKTEST_RUNS,
    boosting: BoostingSettings = DAILY_MODEL,
) -> DataFrame:
    """Backtest past run dates, returning each forecast with its weekday-mean baseline and actual line count.

    This gives the true week-ahead error. Holdout error is optimistic: the split is random and also drives early stopping.
    """
    inputs = Inputs(spark, source)
    forecasts = _get_week_ahead_forecasts(
        _fit_runs(inputs, run_dates, boosting, keep=())
    )
    means = weekday_means(_build_history_per_run(inputs, run_dates), _RUN_KEYS)
    actuals = filter_date_range(inputs.ordinary_days(), *map(horizon_bounds, run_dates))
    scored = forecasts.join(actuals, list(WAREHOUSE_DAY_KEYS)).join(
        means, list(_RUN_KEYS)
    )
    baseline = F.col("by_weekday")[F.dayofweek("work_date")]["forecast"].alias(
        "baseline"
    )
    return scored.select(
        *_RUN_KEYS, "work_date", "line_count", "history_rows", baseline, "forecast"
    )


def weekday_baseline(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Forecast the coming week from each warehouse's weekday means, as a baseline for trained models."""
    inputs = Inputs(spark, source)
    means = weekday_means(inputs.daily_history(run_date), WAREHOUSE_KEYS)
    horizon_days = build_forecast_horizon(
        means, inputs.calendar, horizon_bounds(run_date)
    )
    return horizon_days.withColumns(weekday_forecast()).select(
        *WAREHOUSE_DAY_KEYS, "forecast", "basis", "history_rows"
    )


def daily_holdout_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = DAILY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the daily history with forecasts and errors for holdout rows, and write the holdout rows to CSV."""
    fits = _fit_warehouses(Inputs(spark, source), run_date, boosting).checkpointed()
    write_holdout_csv(
        fits.holdout_report(),
        Outputs(spark, output_dir).path(DAILY_REPORTS),
        WAREHOUSE_KEYS,
        run_date,
    )
    return fits.history().select(
        *WAREHOUSE_DAY_KEYS, "line_count", "is_holdout", "forecast", *ERROR_COLUMNS
    )


def daily_holdout_accuracy(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = DAILY_MODEL,
) -> DataFrame:
    """Compute each warehouse model's holdout metrics, for comparison with past runs from ``archive_accuracy``."""
    holdout = _fit_warehouses(
        Inputs(spark, source), run_date, boosting
    ).holdout_report()
    metrics = {
        "row_count": F.count("*"),
        "rmse": rmse(),
        "mae": mae(),
        "mean_error": mean_error(),
        "mape": mape(),
    }
    return holdout.groupBy(*WAREHOUSE_KEYS).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def feature_usage(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = DAILY_MODEL,
) -> DataFrame:
    """Count each warehouse model's splits per feature, to show which calendar errors would affect its forecast."""
    return split_counts(
        _fit_daily_models(Inputs(spark, source), run_date, boosting), WAREHOUSE_KEYS
    )


def early_stopping(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = DAILY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each warehouse's early stopping metrics (null without a holdout) and publish the learning curves."""
    fits = _fit_warehouses(
        Inputs(spark, source), run_date, boosting, keep=("curve",)
    ).checkpointed()
    Outputs(spark, output_dir).table("daily_error_curves").replace(fits.curves())
    metrics = {
        "best_round": F.col("best_round"),
        "rounds_run": F.col("rounds_run"),
        "train_rmse": F.element_at("curve", F.col("best_round"))["train_rmse"],
        "holdout_rmse": F.col("holdout_rmse"),
        "first_holdout_rmse": F.element_at("curve", 1)["holdout_rmse"],
    }
    has_holdout = F.col("holdout_rmse").isNotNull()
    return fits.models.select(
        *WAREHOUSE_KEYS,
        "history_rows",
        *(F.when(has_holdout, metric).alias(name) for name, metric in metrics.items()),
    )


def boosting_rounds(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = TRACED_MODEL,
) -> DataFrame:
    """Train on each warehouse's full history and return the training error per boosting round, to check convergence."""
    inputs = Inputs(spark, source)
    history = with_constant_columns(inputs.daily_history(run_date), is_train=True)
    fits = fit_per_series(
        history, WAREHOUSE_KEYS, boosting, calendar=inputs.calendar, keep=("curve",)
    )
    return fits.curves().drop("holdout_rmse")


def save_daily_models(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    *,
    run_date: date | str = RUN_DATE,
    boosting: BoostingSettings = DAILY_MODEL,
) -> DataFrame:
    """Fit the warehouse models and save them to a table with one row per model."""
    models = _fit_daily_models(Inputs(spark, source), run_date, boosting)
    return Outputs(spark, output_dir).table(_MODELS_TABLE).replace(models)


def score_daily_models(
    spark: SparkSession, source: Source, output_dir: str, horizon: DateRange
) -> DataFrame:
    """Forecast every workday in the horizon using only the saved models and the calendar."""
    models = Outputs(spark, output_dir).table(_MODELS_TABLE).read()
    horizon_days = get_horizon_days(read_table(spark, source, "work_calendar"), horizon)
    return score(models, horizon_days).select(
        *WAREHOUSE_DAY_KEYS, "history_rows", "trained_through", "forecast"
    )


def score_saved_models(
    spark: SparkSession,
    source: Source,
    *,
    horizon: DateRange = REST_OF_YEAR,
    boosting: BoostingSettings = DAILY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save models on the history before the horizon, then reload them to score the horizon."""
    output_root = Outputs(spark, output_dir).folder
    save_daily_models(
        spark, source, output_root, run_date=horizon.start, boosting=boosting
    )
    return score_daily_models(spark, source, output_root, horizon)


def _split_daily_history(inputs: Inputs, run_date: date | str, seed: int) -> DataFrame:
    return stratified_split(
        inputs.daily_history(run_date), WAREHOUSE_KEYS, WAREHOUSE_DAY_KEYS, seed
    )


def _fit_daily_models(
    inputs: Inputs, run_date: date | str, boosting: BoostingSettings
) -> DataFrame:
    return fit_models(
        _split_daily_history(inputs, run_date, boosting.seed),
        WAREHOUSE_KEYS,
        boosting,
        calendar=inputs.calendar,
    )


def _fit_warehouses(
    inputs: Inputs,
    run_date: date | str,
    boosting: BoostingSettings,
    horizon: DataFrame | None = None,
    keep: Collection[str] = ("history",),
) -> Fits:
    split = _split_daily_history(inputs, run_date, boosting.seed)
    return fit_per_series(
        split,
        WAREHOUSE_KEYS,
        boosting,
        calendar=inputs.calendar,
        horizon=horizon,
        keep=keep,
    )


def _build_history_per_run(
    inputs: Inputs, run_dates: Sequence[date | str]
) -> DataFrame:
    dates = sorted(set(map(as_date, run_dates)))
    run_history = inputs.daily_history(dates[-1]).withColumn(
        "run_date", F.explode(F.lit(dates))
    )
    return run_history.where(F.col("work_date") < F.col("run_date"))


def _fit_runs(
    inputs: Inputs,
    run_dates: Sequence[date | str],
    boosting: BoostingSettings,
    keep: Collection[str] = ("holdout",),
) -> Fits:
    """Fit all runs in one stage. The sampling key excludes the run date, so each result matches a standalone run."""
    split = stratified_split(
        _build_history_per_run(inputs, run_dates),
        _RUN_KEYS,
        WAREHOUSE_DAY_KEYS,
        boosting.seed,
    )
    horizon_days = get_horizon_days(inputs.calendar, *map(horizon_bounds, run_dates))
    return fit_per_series(
        split,
        _RUN_KEYS,
        boosting,
        calendar=inputs.calendar,
        horizon=horizon_days,
        keep=keep,
    )


def _get_week_ahead_forecasts(fits: Fits) -> DataFrame:
    return fits.forecasts().where(F.datediff("work_date", "run_date").between(0, WEEK))
