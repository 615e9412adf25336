"""Exploratory queries on the volume history: individual series, alternative aggregations and seasonality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickcast.columns import (
    EQUIPMENT_KEYS,
    HOLIDAY_FLAGS,
    FORECAST_TIERS,
    ITEM_DAY_KEYS,
    SLOT,
    TIER_KEYS,
    TIER_DAY_KEYS,
    WAREHOUSE_KEYS,
    WAREHOUSE_DAY_KEYS,
)
from pickcast.dates import DateRange
from pickcast.functions.scalars import clamp_hour
from pickcast.functions.workdays import is_normal_day
from pickcast.operators.exclusions import exclude_series_days, exclude_slots
from pickcast.operators.filters import (
    select_complete_rows,
    filter_date_range,
    filter_history,
    filter_series,
    filter_tier_like,
)
from pickcast.operators.totals import (
    rollup_by_month,
    daily_totals,
    hourly_totals,
    item_day_counts,
    slot_lines,
)
from pickcast.plans.history import Inputs
from pickcast.plans.presets import INSPECTED_DAYS, RUN_DATE
from pickcast.sources.inputs import Source, read_table

_INSPECTED_SERIES = {"equipment": "TOTE", "work_hour": 10}
_TIER_PATTERNS = ("%", *FORECAST_TIERS, "B%", "____")
_SKETCH_BITS = 13


def inspect_series(
    spark: SparkSession, source: Source, *, days: DateRange = INSPECTED_DAYS, **keys
) -> DataFrame:
    """Return the raw hourly rows that match ``keys`` in a date range. Defaults to totes at 10:00."""
    lines = read_table(spark, source, "hourly_lines").select(*SLOT, "line_count")
    return filter_series(filter_date_range(lines, days), **(keys or _INSPECTED_SERIES))


def clamped_hourly_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum lines per operating hour, assigning off-hours volume to the first or last hour instead of dropping it."""
    hour = F.col("work_hour")
    off_hours_lines = F.when(clamp_hour(hour) != hour, F.col("line_count")).otherwise(0)
    lines = slot_lines(read_table(spark, source, "hourly_lines"))
    clamped = lines.withColumns(
        {"work_hour": clamp_hour(hour), "moved": off_hours_lines}
    )
    totals = hourly_totals(clamped, F.sum("moved").alias("folded_lines"))
    return exclude_slots(totals, read_table(spark, source, "excluded_slots"))


def tier_pattern_totals(
    spark: SparkSession, source: Source, *, patterns: Sequence[str] = _TIER_PATTERNS
) -> DataFrame:
    """Compute daily totals for groups of tiers matched by LIKE patterns, which may overlap."""
    lines = select_complete_rows(
        read_table(spark, source, "tier_lines"), (*TIER_DAY_KEYS, "line_count")
    )
    # Pre-aggregate by raw tier value so the patterns are evaluated once per tier and day instead of once per line.
    tier_totals = daily_totals(lines, TIER_KEYS, F.count("*").alias("row_count"))
    matched = filter_tier_like(tier_totals, *patterns)
    return daily_totals(
        matched,
        (*WAREHOUSE_KEYS, "tier_pattern"),
        F.sum("row_count").alias("row_count"),
    )


def daily_item_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines, distinct orders and distinct warehouses per item and day.

    The first shuffle key includes the order or warehouse ID, which reduces skew from hot items. Each line expands to
    two rows, whereas two distinct counts alongside a plain count would expand it to three.
    """
    ids = F.posexplode(F.array("order_id", "warehouse_id")).alias("id_kind", "id")
    lines = read_table(spark, source, "item_lines").select(*ITEM_DAY_KEYS, ids)
    is_order = F.col("id_kind") == 0
    counts_per_id = item_day_counts(lines, "id_kind", "id").groupBy(*ITEM_DAY_KEYS)
    return counts_per_id.agg(
        F.sum(F.when(is_order, F.col("line_count"))).alias("line_count"),
        F.count(F.when(is_order, F.col("id"))).alias("order_count"),
        F.count(F.when(~is_order, F.col("id"))).alias("warehouse_count"),
    )


def approx_items_in_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct items that each warehouse picks, per month and overall.

    A theta sketch is exact and compact for small groups, and depends only on the set of items. ``approx_count_distinct``
    at the same error of about 1% would shuffle 6 kB for every group in every task.
    """
    lines = select_complete_rows(
        read_table(spark, source, "item_lines"), (*WAREHOUSE_DAY_KEYS, "item_id")
    )
    monthly_sketches = lines.groupBy(
        *WAREHOUSE_KEYS, F.trunc("work_date", "month").alias("work_date")
    ).agg(
        F.count("*").alias("lines"),
        F.theta_sketch_agg("item_id", _SKETCH_BITS).alias("items"),
    )
    item_estimate = F.theta_sketch_estimate(F.theta_union_agg("items", _SKETCH_BITS))
    return rollup_by_month(
        monthly_sketches,
        WAREHOUSE_KEYS,
        line_count=F.sum("lines"),
        item_estimate=item_estimate,
    )


def hourly_profile(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Compute each operating hour's share of volume per series and weekday, and flag the peak hour."""
    slots = (
        Inputs(spark, source)
        .hourly_history(run_date)
        .withColumn("day_of_week", F.dayofweek("work_date"))
    )
    hourly_stats = slots.groupBy(*EQUIPMENT_KEYS, "day_of_week", "work_hour").agg(
        F.count("*").alias("day_count"),
        F.avg("line_count").alias("mean_lines"),
        F.sum("line_count").alias("lines"),
    )
    weekday_window = Window.partitionBy(*EQUIPMENT_KEYS, "day_of_week")
    profile_columns = {
        "hour_share": F.try_divide("lines", F.sum("lines").over(weekday_window)),
        "is_peak": F.row_number().over(
            weekday_window.orderBy(F.desc("lines"), "work_hour")
        )
        == 1,
    }
    return hourly_stats.withColumns(profile_columns).drop("lines")


def holiday_effect(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Compare volume on days adjacent to a closure with normal days of the same warehouse, year and weekday."""
    inputs = Inputs(spark, source)
    lines = select_complete_rows(
        filter_history(inputs.table("daily_lines"), run_date),
        (*WAREHOUSE_DAY_KEYS, "line_count"),
    )
    days = inputs.with_features(
        exclude_series_days(lines, inputs.table("excluded_series_days"))
    )
    baseline_window = Window.partitionBy(
        *WAREHOUSE_KEYS, "calendar_year", F.dayofweek("work_date")
    )
    active_flags = F.array(*(F.when(F.col(flag) == 1, flag) for flag in HOLIDAY_FLAGS))
    return (
        days.withColumn(
            "baseline",
            F.avg(F.when(is_normal_day(), F.col("line_count"))).over(baseline_window),
        )
        .withColumn("flag_name", F.explode(active_flags))
        .where(F.col("flag_name").isNotNull() & F.col("baseline").isNotNull())
        .groupBy(*WAREHOUSE_KEYS, "flag_name")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("baseline").alias("baseline_lines"),
        )
        .withColumn("volume_ratio", F.try_divide("line_count", "baseline_lines"))
    )
