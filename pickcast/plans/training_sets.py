"""Build standalone training and scoring datasets for inspection or for use with other models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    CALENDAR_COLUMNS,
    EQUIPMENT_KEYS,
    ITEM_DAY_KEYS,
    SLOT,
    TIER_KEYS,
    TIER_DAY_KEYS,
    WAREHOUSE_KEYS,
    WAREHOUSE_DAY_KEYS,
)
from pickcast.dates import DateRange, horizon_bounds
from pickcast.operators.filters import filter_history, with_time_index
from pickcast.operators.totals import slot_lines, tier_series_lines
from pickcast.operators.workdays import build_day_hour_grid, build_forecast_horizon
from pickcast.plans.history import Inputs
from pickcast.plans.presets import BAND_HORIZON, ITEM_HISTORY, RUN_DATE, TIER_HISTORY
from pickcast.sources.inputs import Source


def daily_training_set(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return each warehouse's daily history with calendar features and a time index."""
    inputs = Inputs(spark, source)
    history = with_time_index(inputs.daily_history(run_date), WAREHOUSE_KEYS, "day_no")
    return inputs.with_features(history).select(
        *WAREHOUSE_DAY_KEYS, "day_no", *CALENDAR_COLUMNS, "line_count"
    )


def equipment_training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily totals per warehouse and equipment type with calendar features."""
    inputs = Inputs(spark, source)
    history = inputs.with_features(inputs.equipment_history())
    return history.select(*EQUIPMENT_KEYS, "work_date", *CALENDAR_COLUMNS, "line_count")


def hourly_training_set(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return operating-hour totals with calendar features and a time index per warehouse and equipment type."""
    inputs = Inputs(spark, source)
    history = with_time_index(
        inputs.hourly_history(run_date), EQUIPMENT_KEYS, "slot_no"
    )
    return inputs.with_features(history).select(
        *SLOT, "slot_no", *CALENDAR_COLUMNS, "line_count"
    )


def tier_training_set(
    spark: SparkSession, source: Source, *, history: DateRange = TIER_HISTORY
) -> DataFrame:
    """Return daily totals per storage tier and across all tiers with calendar features."""
    inputs = Inputs(spark, source)
    return inputs.with_features(inputs.tier_history(history)).select(
        *TIER_DAY_KEYS, *CALENDAR_COLUMNS, "line_count"
    )


def item_training_set(
    spark: SparkSession, source: Source, *, history: DateRange = ITEM_HISTORY
) -> DataFrame:
    """Return one row per item and workday with a binary demand label and calendar features."""
    inputs = Inputs(spark, source)
    labelled = inputs.with_features(inputs.item_history(history))
    return labelled.select(*ITEM_DAY_KEYS, *CALENDAR_COLUMNS, "line_count", "demanded")


def daily_horizon(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return a feature row for every known warehouse and workday of the coming week, including flagged days."""
    inputs = Inputs(spark, source)
    horizon = horizon_bounds(run_date)
    warehouses = (
        filter_history(inputs.table("daily_lines"), run_date)
        .select(*WAREHOUSE_KEYS)
        .distinct()
    )
    days_ahead = F.datediff("work_date", F.lit(horizon.start)).alias("days_ahead")
    return build_forecast_horizon(warehouses, inputs.calendar, horizon).select(
        *WAREHOUSE_DAY_KEYS, days_ahead, *CALENDAR_COLUMNS
    )


def hourly_horizon(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return a feature row for every known hourly series, workday of the coming week and operating hour."""
    inputs = Inputs(spark, source)
    series = (
        filter_history(slot_lines(inputs.table("hourly_lines")), run_date)
        .select(*EQUIPMENT_KEYS)
        .distinct()
    )
    slots = build_day_hour_grid(
        build_forecast_horizon(series, inputs.calendar, horizon_bounds(run_date))
    )
    return with_time_index(slots, EQUIPMENT_KEYS, "slot_no").select(
        *SLOT, "slot_no", *CALENDAR_COLUMNS
    )


def normal_day_horizon(
    spark: SparkSession, source: Source, *, horizon: DateRange = BAND_HORIZON
) -> DataFrame:
    """Return a feature row for every known tier series and horizon day that is neither flagged nor excluded."""
    inputs = Inputs(spark, source)
    series = (
        tier_series_lines(filter_history(inputs.table("tier_lines"), horizon.start))
        .select(*TIER_KEYS)
        .distinct()
    )
    return build_forecast_horizon(series, inputs.usable_days(), horizon).select(
        *TIER_DAY_KEYS, *CALENDAR_COLUMNS
    )
