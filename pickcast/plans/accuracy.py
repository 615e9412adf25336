"""Evaluate published forecasts and stored ensemble members against actual volumes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickcast.columns import (
    ERROR_COLUMNS,
    MEMBER_KEYS,
    TIER_KEYS,
    TIER_DAY_KEYS,
    WAREHOUSE_KEYS,
    WAREHOUSE_DAY_KEYS,
)
from pickcast.functions.errors import (
    absolute_error,
    forecast_errors,
    mae,
    mape,
    mean_error,
    rmse,
)
from pickcast.functions.scalars import is_finite
from pickcast.operators.ensemble import (
    select_band_members,
    ensemble_stats,
    filter_finite_members,
    with_band,
)
from pickcast.operators.filters import select_complete_rows
from pickcast.operators.totals import rollup_by_month, tier_totals
from pickcast.plans.history import Inputs
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import MEMBER_REPORT_DATE
from pickcast.sources.csv_files import read_reports, write_holdout_csv
from pickcast.sources.inputs import Source, read_table


def join_actuals_with_forecasts(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner-join non-null actuals with finite forecasts on warehouse and date."""
    valid_actuals = select_complete_rows(actuals, (*WAREHOUSE_DAY_KEYS, "line_count"))
    return valid_actuals.join(
        forecasts.where(is_finite(F.col("forecast"))), list(WAREHOUSE_DAY_KEYS)
    )


def published_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the error of each published daily forecast against the actual lines shipped."""
    joined = join_actuals_with_forecasts(
        read_table(spark, source, "daily_lines"),
        read_table(spark, source, "stored_forecasts"),
    )
    errors = joined.withColumns(
        forecast_errors() | {"absolute_error": absolute_error()}
    )
    return errors.select(
        *joined.columns, "delta", "absolute_error", "error_rate", "error_rate_abs"
    )


def forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly and overall error metrics per warehouse for published forecasts on ordinary days."""
    inputs = Inputs(spark, source)
    joined = join_actuals_with_forecasts(
        inputs.ordinary_days(), inputs.table("stored_forecasts")
    )
    return rollup_by_month(
        joined,
        WAREHOUSE_KEYS,
        day_count=F.count("*"),
        rmse=rmse(),
        mae=mae(),
        mean_error=mean_error(),
        mape=mape(),
    )


def band_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often each tier's actual volume fell below, within and above its stored ensemble's forecast band."""
    inputs = Inputs(spark, source)
    stats = ensemble_stats(
        select_band_members(inputs.table("tier_members"), inputs.usable_days())
    )
    bands = with_band(stats.where(F.col("member_count") > 1))
    joined = bands.join(tier_totals(inputs.table("tier_lines")), list(TIER_DAY_KEYS))
    actual = F.col("line_count")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    return joined.groupBy(*TIER_KEYS).agg(
        F.count("*").alias("day_count"),
        F.count_if(actual < lower).alias("below_days"),
        F.count_if(actual > upper).alias("above_days"),
        F.avg(actual.between(lower, upper).cast("int")).alias("coverage"),
    )


def member_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the stored ensemble members of each tier series by RMSE against actual volume."""
    joined = _join_members_with_actuals(spark, source)
    scores = joined.groupBy(*MEMBER_KEYS).agg(
        F.count("*").alias("pair_count"), rmse().alias("rmse")
    )
    # Round to 12 significant digits so that equal members tie regardless of floating-point summation order.
    rounded_rmse = F.format_string("%.11e", "rmse").cast("double")
    rank_window = Window.partitionBy(*TIER_KEYS).orderBy(rounded_rmse, "member_no")
    return scores.withColumn("member_rank", F.row_number().over(rank_window))


def member_error_reports(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = MEMBER_REPORT_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Write each stored member's errors to CSV, partitioned by warehouse, tier and run date, and read them back."""
    report_cols = ("member_no", "work_date", "line_count", "forecast", *ERROR_COLUMNS)
    scored = (
        _join_members_with_actuals(spark, source)
        .withColumns(forecast_errors())
        .select("row_id", *TIER_KEYS, *report_cols)
    )
    path = Outputs(spark, output_dir).path("member_errors")
    write_holdout_csv(scored.hint("rebalance", *TIER_KEYS), path, TIER_KEYS, run_date)
    return read_reports(spark, path, scored.schema, run_date).select(
        "row_id", *TIER_KEYS, "run_date", *report_cols
    )


def _join_members_with_actuals(spark: SparkSession, source: Source) -> DataFrame:
    members = filter_finite_members(read_table(spark, source, "tier_members"))
    # Reruns can add any number of members to one day, skewing the join. AQE only splits skewed partitions when each
    # side reads directly from its own shuffle, so the totals must not reuse the partitioning of their aggregation.
    actuals = tier_totals(read_table(spark, source, "tier_lines")).hint("rebalance")
    return members.join(actuals, list(TIER_DAY_KEYS))
