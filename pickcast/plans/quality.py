"""Data quality checks for input rows that the forecasts would silently drop, double-count or misinterpret."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    DATE_PARTS,
    FIRST_HOUR,
    HOLIDAY_FLAGS,
    LAST_HOUR,
    SLOT,
    WAREHOUSE_KEYS,
)
from pickcast.dates import as_date
from pickcast.functions.scalars import any_null, is_invalid_hour, is_late
from pickcast.functions.workdays import date_parts, is_normal_day
from pickcast.operators.exclusions import normalize_slot_exclusions
from pickcast.operators.filters import with_constant_columns
from pickcast.operators.totals import hourly_totals
from pickcast.operators.workdays import HOLIDAYS, build_calendar, find_workday_gaps
from pickcast.plans.history import Inputs
from pickcast.plans.presets import RUN_DATE
from pickcast.sources.inputs import Source, read_table
from pickcast.workspace import broadcast_if_small

LINE_TABLES = ("daily_lines", "hourly_lines", "tier_lines", "item_lines")


def validate_inputs(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = LINE_TABLES
) -> DataFrame:
    """Validate the history tables' schemas, then count the rows that violate each rule. Each table is scanned once."""
    inputs = Inputs(spark, source)
    return reduce(
        DataFrame.unionByName,
        (
            _count_rule_violations(name, inputs.table(name), inputs.calendar)
            for name in tables
        ),
    )


def history_attrition(
    spark: SparkSession, source: Source, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Count the hourly rows and lines kept for training or dropped by each cleaning rule, per warehouse."""
    inputs = Inputs(spark, source)
    lines = inputs.table("hourly_lines").where(F.col("warehouse_id").isNotNull())
    slots = hourly_totals(
        lines.withColumn("equipment", F.upper("equipment")),
        F.count("line_count").alias("counted"),
        F.count_if(F.col("line_count").isNull()).alias("uncounted"),
    )
    days = inputs.calendar.select(
        "work_date", is_normal_day().eqNullSafe(True).alias("is_normal")
    )
    exclusions = with_constant_columns(
        normalize_slot_exclusions(inputs.table("excluded_slots")), is_listed=True
    )
    reason = (
        F.when(any_null(SLOT), "missing_value")
        .when(F.col("work_date") >= as_date(run_date), "not_yet_history")
        .when(F.col("is_normal").isNull(), "off_calendar")
        .when(~F.col("is_normal"), "flagged_day")
        .when(~F.col("work_hour").between(FIRST_HOUR, LAST_HOUR), "off_hours")
        .when(F.col("is_listed"), "excluded_slot")
        .otherwise("kept")
    )
    stacked_counts = F.stack(
        F.lit(2),
        reason,
        "counted",
        "line_count",
        F.lit("missing_value"),
        "uncounted",
        F.lit(None).cast("bigint"),
    )
    return (
        slots.join(exclusions, list(SLOT), "left")
        .join(broadcast_if_small(days), "work_date", "left")
        .select(
            *WAREHOUSE_KEYS, stacked_counts.alias("reason", "row_count", "line_count")
        )
        .where(F.col("row_count") > 0)
        .groupBy(*WAREHOUSE_KEYS, "reason")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("line_count").alias("line_count"),
        )
    )


def missing_workdays(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each warehouse's reported workdays, which the volume models silently skip."""
    inputs = Inputs(spark, source)
    return find_workday_gaps(
        inputs.table("daily_lines").where(F.col("line_count").isNotNull()),
        inputs.calendar,
        WAREHOUSE_KEYS,
    )


def calendar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find invalid values in the manually maintained calendar and count the daily rows affected by each."""
    inputs = Inputs(spark, source)
    derived_parts = {
        f"expected_{name}": value
        for name, value in date_parts(F.col("work_date")).items()
    }
    expected = {name: F.col(f"expected_{name}") for name in DATE_PARTS} | dict.fromkeys(
        HOLIDAY_FLAGS, F.lit(None).cast("int")
    )
    stacked_values = F.stack(
        F.lit(len(expected)),
        *(part for name in expected for part in (F.lit(name), name, expected[name])),
    )
    stored = F.col("stored_value")
    is_valid = F.when(
        F.col("column_name").isin(*HOLIDAY_FLAGS), stored.isin(0, 1)
    ).otherwise(stored == F.col("expected_value"))
    violations = (
        inputs.calendar.withColumns(derived_parts)
        .select(
            "work_date",
            stacked_values.alias("column_name", "stored_value", "expected_value"),
        )
        .where(stored.isNull() | ~is_valid)
    )
    with_row_counts = violations.join(
        inputs.table("daily_lines").groupBy("work_date").count(), "work_date", "left"
    )
    return with_row_counts.select(
        *violations.columns, F.zeroifnull("count").alias("affected_rows")
    )


def extend_calendar(
    spark: SparkSession,
    source: Source,
    *,
    years: int = 5,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Generate workdays for the full years after the calendar's last year, so that forecasts don't run out of dates."""
    last_year = read_table(spark, source, "work_calendar").agg(
        F.year(F.max("work_date")).alias("last_year")
    )
    next_years = F.sequence(
        F.col("last_year") + 1, F.col("last_year") + years, F.lit(1)
    )
    return build_calendar(
        last_year.select(F.explode(next_years).alias("calendar_year")), holidays
    )


def _count_rule_violations(
    table_name: str, lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    occurrences = F.col("count")
    violations = {"missing_value": any_null(lines.columns), "late": is_late()}
    violations["off_calendar"] = (
        F.col("work_date").isNotNull() & F.col("is_workday").isNull()
    )
    if "line_count" in lines.columns:
        violations["negative_lines"] = F.col("line_count") < 0
    if "work_hour" in lines.columns:
        violations["bad_hour"] = is_invalid_hour()
    violation_counts = {
        rule: F.when(condition, occurrences) for rule, condition in violations.items()
    } | {"repeated_row": occurrences - 1}

    workdays = with_constant_columns(calendar.select("work_date"), is_workday=True)
    distinct_rows = (
        lines.groupBy(lines.columns)
        .count()
        .join(broadcast_if_small(workdays), "work_date", "left")
    )
    totals = distinct_rows.agg(
        *(
            F.zeroifnull(F.sum(count)).alias(rule)
            for rule, count in ({"total_rows": occurrences} | violation_counts).items()
        )
    )
    counts = totals.unpivot(
        "total_rows", list(violation_counts), "rule_name", "failing_rows"
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), "rule_name", "total_rows", "failing_rows"
    )
