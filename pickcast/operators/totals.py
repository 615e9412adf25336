"""Aggregate raw lines to one row per series and time step.

These aggregations run first in every job. With map-side partial aggregation, even a warehouse or item that accounts for
a third of the input shuffles only one row per time step and task. After aggregation and the calendar join, series
length is bounded by the calendar, which makes per-series windows and models safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.columns import ITEM_DAY_KEYS, SLOT, TIER_KEYS, TIER_DAY_KEYS, TIER_SERIES
from pickcast.functions.scalars import tier_labels
from pickcast.functions.workdays import period_label
from pickcast.operators.filters import select_complete_rows
from pickcast.workspace import repartition_by_size


def daily_totals(
    lines_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum ``line_count`` per series and day, and compute any extra aggregates."""
    return lines_df.groupBy(*keys, "work_date").agg(
        F.sum("line_count").alias("line_count"), *extra_aggs
    )


def slot_lines(hourly_lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the hourly rows with non-null slot keys, count and extra columns, and uppercase ``equipment``."""
    return select_complete_rows(
        hourly_lines_df, (*SLOT, "line_count", *extra_cols)
    ).withColumn("equipment", F.upper("equipment"))


def hourly_totals(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``line_count`` per slot, and compute any extra aggregates.

    There are nearly as many slots as rows, so map-side aggregation saves little. A large table is repartitioned by slot
    first instead, which bounds how much each task sorts and hashes, both here and in a join on the slot keys.
    """
    return (
        repartition_by_size(lines_df, SLOT)
        .groupBy(*SLOT)
        .agg(F.sum("line_count").alias("line_count"), *extra_aggs)
    )


def tier_series_lines(
    tier_lines_df: DataFrame, series: Sequence[str] = TIER_SERIES
) -> DataFrame:
    """Drop tier rows with a null key or count, and explode the rest into one row per series they belong to."""
    lines_df = select_complete_rows(tier_lines_df, (*TIER_DAY_KEYS, "line_count"))
    return lines_df.withColumn("tier", F.explode(tier_labels(F.col("tier"), series)))


def tier_totals(
    tier_lines_df: DataFrame, series: Sequence[str] = TIER_SERIES
) -> DataFrame:
    """Sum daily lines per tier, tier pattern or ALL. ALL includes the tiers that have no series of their own."""
    return daily_totals(tier_series_lines(tier_lines_df, series), TIER_KEYS)


def item_day_counts(item_lines_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count order lines per item, day and any extra keys."""
    valid_df = item_lines_df.where(
        F.col("item_id").isNotNull() & F.col("work_date").isNotNull()
    )
    return valid_df.groupBy(*ITEM_DAY_KEYS, *extra_keys).agg(
        F.count("*").alias("line_count")
    )


def rollup_by_month(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Aggregate each series per month and overall in one pass, identifying the period in ``period_label``."""
    monthly_keys = [*keys, "month"]
    return (
        df.withColumn("month", F.trunc("work_date", "month"))
        .groupingSets([monthly_keys, list(keys)], *monthly_keys)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .select(*keys, period_label(F.col("month")).alias("period_label"), *aggs)
    )
