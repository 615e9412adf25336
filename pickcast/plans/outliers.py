"""Detect daily and hourly outliers to exclude from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    EQUIPMENT_HOUR_KEYS,
    SLOT,
    WAREHOUSE_KEYS,
    WAREHOUSE_DAY_KEYS,
)
from pickcast.operators.boxplot import (
    FENCE_COLUMNS,
    approx_box_stats,
    box_outliers,
    box_stats,
)
from pickcast.operators.exclusions import (
    as_slot_exclusions,
    normalize_day_exclusions,
    normalize_slot_exclusions,
)
from pickcast.operators.filters import filter_history, with_constant_columns
from pickcast.operators.workdays import filter_to_workdays
from pickcast.plans.history import Inputs
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import RUN_DATE
from pickcast.sources.inputs import Source, read_table


def hourly_outliers(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return slots before the run date whose volume is a box-plot outlier for their warehouse, equipment and hour."""
    outliers = box_outliers(
        Inputs(spark, source).operating_slots(run_date), EQUIPMENT_HOUR_KEYS
    )
    return outliers.select(*SLOT, "line_count", *FENCE_COLUMNS)


def hourly_box_stats(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Compute box-plot statistics of daily volume per warehouse, equipment type and operating hour."""
    return box_stats(
        Inputs(spark, source).operating_slots(run_date), EQUIPMENT_HOUR_KEYS
    )


def network_box_stats(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Compute approximate quartiles and fences per equipment type and hour, across all warehouses and days."""
    return approx_box_stats(
        Inputs(spark, source).operating_slots(run_date), ["equipment", "work_hour"]
    )


def daily_outliers(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return outliers among each warehouse's normal days as exclusion candidates, flagging those already excluded."""
    inputs = Inputs(spark, source)
    days = filter_to_workdays(
        filter_history(inputs.table("daily_lines"), run_date), inputs.normal_days()
    )
    exclusions = with_constant_columns(
        normalize_day_exclusions(inputs.table("excluded_series_days")), is_listed=True
    )
    outliers = box_outliers(days, WAREHOUSE_KEYS).join(
        exclusions, list(WAREHOUSE_DAY_KEYS), "left"
    )
    already_excluded = F.col("is_listed").isNotNull().alias("already_excluded")
    return outliers.select(
        *WAREHOUSE_DAY_KEYS, "line_count", *FENCE_COLUMNS, already_excluded
    )


def refresh_excluded_slots(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated union of manual slot exclusions and detected outliers."""
    manual = with_constant_columns(
        normalize_slot_exclusions(read_table(spark, source, "excluded_slots")),
        is_listed=True,
    )
    detected = with_constant_columns(
        hourly_outliers(spark, source, run_date=run_date).select(*SLOT), is_listed=False
    )
    origin = (
        F.when(F.every("is_listed"), "listed")
        .when(F.some("is_listed"), "both")
        .otherwise("detected")
    )
    merged = manual.unionByName(detected).groupBy(*SLOT).agg(origin.alias("origin"))
    return (
        Outputs(spark, output_dir)
        .table("excluded_slots")
        .replace(as_slot_exclusions(merged))
    )
