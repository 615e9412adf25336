"""Column expressions for the business calendar."""

from functools import reduce
from operator import add

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from pickcast.columns import ALL, HOLIDAY_FLAGS

_THURSDAY = 3


def is_normal_day() -> Column:
    """Check that no holiday flag is set. A null flag yields null, which filters treat as false."""
    return reduce(add, (F.col(flag).cast("bigint") for flag in HOLIDAY_FLAGS)) == 0


def week_of_month(date_col: Column) -> Column:
    """Return the Monday-based week of the month. A first week starting Thursday to Sunday is merged into the next."""
    first_weekday = F.weekday(F.trunc(date_col, "month"))
    week_index = F.floor((F.dayofmonth(date_col) + first_weekday - 1) / 7)
    return F.greatest(
        F.lit(1), week_index + (first_weekday < _THURSDAY).cast("int")
    ).cast("int")


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the expression for each date-part column, assuming one row per workday."""
    return {
        "workday_of_month": F.row_number().over(
            Window.partitionBy(F.trunc(date_col, "month")).orderBy(date_col)
        ),
        "week_of_month": week_of_month(date_col),
        "day_of_week": F.dayofweek(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "month_of_year": F.month(date_col),
    }


def period_label(month: Column) -> Column:
    """Format a date as yyyy-MM, or return ALL for the null produced by a rollup over months."""
    return F.when(month.isNull(), ALL).otherwise(
        F.format_string("%04d-%02d", F.year(month), F.month(month))
    )
