"""Incrementally update published forecasts, forecast bands and accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import TIER_DAY_KEYS, WAREHOUSE_KEYS, WAREHOUSE_DAY_KEYS
from pickcast.functions.errors import absolute_error, forecast_errors
from pickcast.operators.ensemble import (
    select_band_members,
    ensemble_stats,
    merge_ensemble_stats,
    with_band,
)
from pickcast.operators.filters import (
    filter_to_batch_date_ranges,
    with_constant_columns,
)
from pickcast.operators.writes import check_writes, rejected_writes, valid_writes
from pickcast.plans.accuracy import join_actuals_with_forecasts
from pickcast.plans.history import Inputs
from pickcast.plans.outputs import BAND_COLUMNS, Outputs
from pickcast.sources.inputs import read_table
from pickcast.sources.schemas import DATE, DOUBLE, LONG
from pickcast.sources.tables import Batch
from pickcast.streaming.runner import AVAILABLE_NOW, Pace
from pickcast.workspace import cached


def stream_forecast_upsert(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert incoming writes into a copy of the stored forecasts.

    For each key, the write with the highest ``write_id`` is kept, regardless of arrival order.
    """
    stored_df = read_table(spark, folder, "stored_forecasts")
    outputs = Outputs(spark, output_dir)
    writes_df = pace.read(spark, folder, "forecast_updates")
    quarantine = outputs.rejected_writes
    table = outputs.keyed(
        "live_forecasts",
        WAREHOUSE_DAY_KEYS,
        forecast=DOUBLE,
        write_id=LONG,
        write_count=LONG,
    )
    table.start_from(
        stored_df.withColumns(
            {"write_id": F.lit(None).cast(LONG), "write_count": F.lit(0)}
        )
    )

    def upsert_batch(checked_df: DataFrame, batch: Batch) -> None:
        with cached(checked_df):
            quarantine.put(rejected_writes(checked_df), batch)
            valid_df = with_constant_columns(
                valid_writes(checked_df), write_count=1
            ).select(table.schema.names)
            table.put(
                _merge_latest_writes(table.read_keys_of(valid_df), valid_df), batch
            )

    return pace.feed(
        check_writes(writes_df, stored_df.schema), table, upsert_batch, quarantine
    )


def stream_forecast_band(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update each tier's band as ensemble members arrive, using only its stored count, mean and standard deviation."""
    table = Outputs(spark, output_dir).keyed(
        "live_forecast_bands", TIER_DAY_KEYS, **BAND_COLUMNS, sd_forecast=DOUBLE
    )

    def update_bands(members_df: DataFrame, batch: Batch) -> None:
        table.merge(
            ensemble_stats(members_df),
            lambda stored, new: with_band(merge_ensemble_stats(stored, new)),
            batch,
        )

    members_df = select_band_members(
        pace.read(spark, folder, "tier_members"), Inputs(spark, folder).usable_days()
    )
    return pace.feed(
        members_df.select(*TIER_DAY_KEYS, "forecast"), table, update_bands
    ).drop("sd_forecast")


def stream_forecast_accuracy(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update each warehouse's forecast error metrics, storing their running totals alongside them.

    Each micro-batch reads only the stored forecasts for its own dates.
    """
    forecasts_df = read_table(spark, folder, "stored_forecasts")
    abs_error = absolute_error()
    error_rate = F.col("error_rate_abs")
    sum_columns = {
        "day_count": LONG,
        "rated_days": LONG,
        "squared_errors": DOUBLE,
        "errors": DOUBLE,
        "error_rates": DOUBLE,
    }
    sum_terms = (
        F.lit(1),
        error_rate.isNotNull().cast(LONG),
        abs_error * abs_error,
        abs_error,
        error_rate,
    )
    metrics = {
        "rmse": F.sqrt(F.col("squared_errors") / F.col("day_count")),
        "mae": F.col("errors") / F.col("day_count"),
        "mape": F.try_divide("error_rates", "rated_days"),
    }
    table = Outputs(spark, output_dir).keyed(
        "live_forecast_accuracy",
        WAREHOUSE_KEYS,
        last_date=DATE,
        **sum_columns,
        **dict.fromkeys(metrics, DOUBLE)
    )

    def recompute_metrics(stored_df: DataFrame, daily_df: DataFrame) -> DataFrame:
        grouped = stored_df.drop(*metrics).union(daily_df).groupBy(*WAREHOUSE_KEYS)
        totals_df = grouped.agg(
            F.max("last_date").alias("last_date"),
            *(F.sum(col).alias(col) for col in sum_columns)
        )
        return totals_df.withColumns(metrics)

    def update_accuracy(actuals_df: DataFrame, batch: Batch) -> None:
        errors_df = join_actuals_with_forecasts(
            actuals_df, filter_to_batch_date_ranges(forecasts_df, actuals_df)
        ).withColumns(forecast_errors())
        table.merge(
            errors_df.select(*WAREHOUSE_KEYS, "work_date", *sum_terms),
            recompute_metrics,
            batch,
        )

    accuracy_df = pace.feed(
        pace.read(spark, folder, "daily_lines"), table, update_accuracy
    )
    return accuracy_df.select(*WAREHOUSE_KEYS, "day_count", "last_date", *metrics)


def _merge_latest_writes(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    forecast = F.when(
        F.count("write_id") > 0, F.max_by("forecast", "write_id")
    ).otherwise(F.first("forecast"))
    grouped = writes_df.unionByName(stored_df).groupBy(*WAREHOUSE_DAY_KEYS)
    return grouped.agg(
        forecast.alias("forecast"),
        F.max("write_id").alias("write_id"),
        F.sum("write_count").alias("write_count"),
    )
