"""Forecast next month's order lines per item and warehouse with a single model pooled across all series.

Individual series are too short and sparse for per-series models. Each month's features are derived from prior months,
and the model predicts the residual between the volume and the series' recent level. Residuals are scaled by the
standard deviation of a count so that neither the largest series nor the many small ones dominate the fit.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickcast.columns import ITEM_KEYS, WAREHOUSE_KEYS
from pickcast.dates import DateRange
from pickcast.models.pooled import PooledBoostingSettings, fit_regressor
from pickcast.models.profiles import quantize
from pickcast.operators.filters import select_complete_rows, filter_date_range
from pickcast.operators.sampling import pooled_split
from pickcast.plans.items import get_report_folder
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import ITEM_HISTORY, ITEM_VOLUME_MODEL
from pickcast.sources.csv_files import write_forecast_csv
from pickcast.sources.inputs import Source, read_table
from pickcast.workspace import checkpointed, repartition_by_size, release_checkpoints

_SERIES_KEYS = (*ITEM_KEYS, *WAREHOUSE_KEYS)
# Exponential decay for the level: each month's weight relative to the following month.
_DECAY_FACTOR = 0.7
# Added to a ratio's numerator and denominator so that small count changes do not make a sparse series look volatile.
_SMOOTHING_LINES = 2
# Row expansion factor for partition sizing: most series are sparse, so filling missing months multiplies the rows.
_MONTHS_PER_COUNT = 4


def item_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    history: DateRange = ITEM_HISTORY,
    boosting: PooledBoostingSettings = ITEM_VOLUME_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each series' lines for the month after ``history``, write them to CSV and publish the model's errors.

    ``history`` must span whole months, and the day after it is used as the file's run date. If no series has a
    second month to train on, forecasts fall back to each series' level. Forecasts are clipped at zero.
    """
    run_date = history.end + timedelta(days=1)
    if history.start.day != 1 or run_date.day != 1:
        raise ValueError(
            f"the history from {history.start} through {history.end} is not made of whole months"
        )
    lines = select_complete_rows(
        filter_date_range(read_table(spark, source, "item_lines"), history),
        (*_SERIES_KEYS, "work_date"),
    )
    monthly_df = checkpointed(
        _build_monthly_history(
            lines, F.lit(history.start), F.lit(run_date), boosting.seed
        )
    )
    features_df, feature_cols = _with_features(monthly_df)
    history_df = features_df.where(F.col("month") < run_date)
    horizon_df = features_df.where(F.col("month") == run_date)

    outputs = Outputs(spark, output_dir)
    if monthly_df.where(F.col("month") < run_date).isEmpty():
        scored = horizon_df.withColumn("forecast", F.col("level"))
    else:
        model = fit_regressor(
            history_df, feature_cols, "departure", boosting, scale="deviation"
        )
        outputs.table("item_volume_errors").replace(model.errors())
        release_checkpoints(model.cells)
        scored = model.score(horizon_df).withColumn(
            "forecast", F.col("level") + F.col("forecast")
        )
    forecast = F.greatest("forecast", F.lit(0.0)).alias("forecast")
    forecasts = checkpointed(
        scored.select(*_SERIES_KEYS, "history_lines", "last_month_lines", forecast)
    )
    release_checkpoints(monthly_df)
    write_forecast_csv(
        forecasts,
        get_report_folder(outputs, source, "item_volume_forecasts"),
        (),
        run_date,
    )
    return forecasts


def _build_monthly_history(
    lines: DataFrame, first_month: Column, forecast_month: Column, seed: int
) -> DataFrame:
    """Build monthly rows with lag features for each series, from its second month through the forecast month.

    Monthly counts use map-side aggregation, so each series reduces to a few rows regardless of its line count.
    """
    month = F.col("month")
    volume = F.col("volume")
    weekday_count = _count_weekdays(F.col("month"))
    counts = lines.groupBy(
        *_SERIES_KEYS, F.trunc("work_date", "month").alias("counted_month")
    ).count()
    counts = repartition_by_size(counts, _SERIES_KEYS, _MONTHS_PER_COUNT)
    next_observed_month = F.lead("counted_month").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("counted_month")
    )
    spans = counts.withColumn(
        "last_month", F.coalesce(F.add_months(next_observed_month, -1), forecast_month)
    )
    dense = spans.withColumn(
        "month",
        F.explode(
            F.sequence("counted_month", "last_month", F.expr("INTERVAL 1 MONTH"))
        ),
    )
    dense = dense.withColumn(
        "volume", F.when(month == F.col("counted_month"), F.col("count")).otherwise(0)
    )

    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(month)
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    decay_weight = F.pow(_DECAY_FACTOR, F.months_between(forecast_month, month))
    lag_features = {
        "history_lines": F.sum(volume).over(prior_window),
        "last_month_lines": F.lag(volume).over(series_window),
        "age": F.count("*").over(prior_window),
        # Three estimates of the month's volume, each based on lines per weekday.
        "level": weekday_count
        * F.try_divide(
            *(
                F.sum(decay_weight * col).over(prior_window)
                for col in (volume, weekday_count)
            )
        ),
        "latest": weekday_count * F.lag(volume / weekday_count).over(series_window),
        "usual": weekday_count
        * F.try_divide(
            F.sum(volume / weekday_count).over(prior_window),
            F.months_between(month, first_month),
        ),
    }
    monthly_df = (
        dense.select(*_SERIES_KEYS, month, volume)
        .withColumns(lag_features)
        .where("age > 0")
    )
    monthly_df = monthly_df.withColumn("is_coming", month == forecast_month)
    return pooled_split(
        monthly_df, [*_SERIES_KEYS, "is_coming"], [*_SERIES_KEYS, "month"], seed
    ).drop("is_coming")


def _with_features(monthly_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add quantized features. An item's cross-warehouse trend reveals a launch or phase-out before a single series does."""

    def smoothed_log_ratio(estimate: Column, level: Column) -> Column:
        return F.log((estimate + _SMOOTHING_LINES) / (level + _SMOOTHING_LINES))

    level = F.col("level")
    item_trend = quantize(
        smoothed_log_ratio(F.sum("latest"), F.sum(level)).cast("float"), step=0.15
    ).alias("item_trend_grade")
    features = {
        "age_grade": quantize(F.col("age"), step=0.7),
        "size_grade": quantize(level, step=0.7),
        "latest_grade": quantize(smoothed_log_ratio(F.col("latest"), level), step=0.3),
        "usual_grade": quantize(smoothed_log_ratio(F.col("usual"), level), step=0.15),
    }
    trends = monthly_df.groupBy(*ITEM_KEYS, "month").agg(item_trend).hint("rebalance")
    # A shuffle hash join holds only the trends in memory, whereas a sort-merge join would sort every series' months.
    joined = monthly_df.join(trends.hint("shuffle_hash"), [*ITEM_KEYS, "month"])
    target = {"departure": F.col("volume") - level, "deviation": F.sqrt(level + 1)}
    return joined.withColumns(features | target), [*features, "item_trend_grade"]


def _count_weekdays(month: Column) -> Column:
    """Count a month's weekdays (Monday to Friday): 20 in the first four weeks, plus any in the remaining days."""
    remaining_days = (F.date_add(month, offset) for offset in range(28, 31))
    return sum(
        (
            ((day <= F.last_day(month)) & (F.weekday(day) < 5)).cast("int")
            for day in remaining_days
        ),
        F.lit(20),
    )
