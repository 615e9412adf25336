"""Build the workday calendar and align time series to it.

Series are densified by exploding each row into its dates and then equi-joining to the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickcast.columns import CALENDAR_COLUMNS, FIRST_HOUR, LAST_HOUR
from pickcast.dates import DateRange, as_date
from pickcast.functions.workdays import date_parts
from pickcast.operators.exclusions import exclude_days
from pickcast.operators.filters import filter_date_range, filter_normal_days
from pickcast.workspace import broadcast_if_small, repartition_by_keys

# Annual holidays in MM-dd format. Christmas has separate feature flags.
CHRISTMAS = "12-25"
HOLIDAYS = ("01-01", "07-04", CHRISTMAS)
_FRIDAY = 4


def get_calendar_features(calendar: DataFrame) -> DataFrame:
    """Return each workday with its ten features: the nine stored features plus the year."""
    return calendar.withColumn("calendar_year", F.year("work_date")).select(
        "work_date", *CALENDAR_COLUMNS
    )


def usable_days(calendar: DataFrame, excluded_days: DataFrame) -> DataFrame:
    """Return the workdays that are neither adjacent to a closure nor excluded network-wide."""
    return exclude_days(filter_normal_days(calendar), excluded_days)


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add calendar features, dropping rows whose date is not in the calendar."""
    return df.join(broadcast_if_small(get_calendar_features(calendar)), "work_date")


def filter_to_workdays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep rows whose date is in the calendar, without adding columns."""
    return df.join(
        broadcast_if_small(calendar.select("work_date")), "work_date", "left_semi"
    )


def get_horizon_days(calendar: DataFrame, *date_ranges: DateRange) -> DataFrame:
    """Return the calendar features for every workday in any of the date ranges."""
    return get_calendar_features(filter_date_range(calendar, *date_ranges))


def build_forecast_horizon(
    series: DataFrame, calendar: DataFrame, date_range: DateRange
) -> DataFrame:
    """Build one feature row per series and workday in the date range."""
    return join_calendar(
        series.withColumn("work_date", F.explode(date_range.days())),
        filter_date_range(calendar, date_range),
    )


def build_day_hour_grid(
    days: DataFrame, first_hour: int = FIRST_HOUR, last_hour: int = LAST_HOUR
) -> DataFrame:
    """Explode each row into one row per operating hour."""
    return days.withColumn(
        "work_hour", F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour)))
    )


def fill_missing_workdays(
    counts: DataFrame, calendar: DataFrame, keys: Sequence[str], date_range: DateRange
) -> DataFrame:
    """Zero-fill the missing workdays in the date range for every series with at least one workday count in it.

    Each row is exploded into the dates up to the next observation. Only the sparse counts are shuffled, and the dense
    result stays partitioned by series for downstream windows and models.
    """
    workdays = filter_date_range(calendar, date_range)
    series_window = Window.partitionBy(*keys).orderBy("work_date")
    spans = repartition_by_keys(
        filter_to_workdays(filter_date_range(counts, date_range), workdays), keys
    ).select(
        *keys,
        "line_count",
        F.col("work_date").alias("counted_date"),
        F.when(F.row_number().over(series_window) == 1, date_range.start)
        .otherwise(F.col("work_date"))
        .alias("span_start"),
        F.coalesce(
            F.date_sub(F.lead("work_date").over(series_window), 1),
            F.lit(date_range.end),
        ).alias("span_end"),
    )
    dense = spans.withColumn(
        "work_date", F.explode(F.sequence("span_start", "span_end"))
    )
    line_count = F.when(
        F.col("work_date") == F.col("counted_date"), F.col("line_count")
    ).otherwise(0)
    return filter_to_workdays(
        dense.select(*keys, "work_date", line_count.alias("line_count")), workdays
    )


def find_workday_gaps(
    df: DataFrame, calendar: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find ranges of missing workdays between each series' first and last workday. Expects one row per series and day."""
    previous_date = F.lag("work_date").over(
        Window.partitionBy(*keys).orderBy("work_date")
    )
    candidate_gaps = (
        filter_to_workdays(df, calendar)
        .select(
            *keys,
            F.date_add(previous_date, 1).alias("pause_start"),
            F.date_sub("work_date", 1).alias("pause_end"),
        )
        .where(F.col("pause_start") <= F.col("pause_end"))
    )
    missing_days = filter_to_workdays(
        candidate_gaps.withColumn(
            "work_date", F.explode(F.sequence("pause_start", "pause_end"))
        ),
        calendar,
    )
    gaps = missing_days.groupBy(*keys, "pause_start").agg(
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        F.count("*").alias("missing_days"),
    )
    return gaps.drop("pause_start")


def count_workdays(spans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``workdays``, the inclusive workday count from ``first_date`` to ``last_date``. Both must be workdays."""
    # The calendar has one row per date, so its dates fit in a single array regardless of the size of other tables.
    dates = calendar.agg(F.sort_array(F.collect_list("work_date")).alias("dates"))
    for bound in ("first", "last"):
        indexed_dates = dates.select(
            F.posexplode("dates").alias(f"{bound}_no", f"{bound}_date")
        )
        spans = spans.join(broadcast_if_small(indexed_dates), f"{bound}_date", "left")
    return spans.withColumn("workdays", F.col("last_no") - F.col("first_no") + 1).drop(
        "first_no", "last_no"
    )


def build_calendar(years: DataFrame, holidays: Sequence[str] = HOLIDAYS) -> DataFrame:
    """Build the workdays and their features for each ``calendar_year`` in ``years``.

    Use MM-dd for recurring holidays and yyyy-MM-dd for one-off holidays. A holiday that falls on Monday to Friday
    flags the nearest workday before and after it, including across year boundaries.
    """
    day = F.col("work_date")
    year = F.col("calendar_year")
    padded_dates = F.sequence(
        F.make_date(year - 1, F.lit(12), F.lit(1)),
        F.make_date(year + 1, F.lit(1), F.lit(31)),
    )
    weekdays = years.select(year, F.explode(padded_dates).alias("work_date")).where(
        F.weekday(day) <= _FRIDAY
    )

    is_closed = _is_holiday(day, holidays)
    is_christmas = _is_holiday(day, [CHRISTMAS])
    closures = {
        "holiday": is_closed & ~is_christmas,
        "christmas": is_closed & is_christmas,
    }
    year_window = Window.partitionBy(year).orderBy(day)
    running_counts = {
        kind: F.count_if(is_closure).over(year_window)
        for kind, is_closure in closures.items()
    }
    flags = {}
    for kind in closures:
        flags[f"before_{kind}"] = F.when(
            F.lead(kind).over(year_window) > F.col(kind), 1
        ).otherwise(0)
        flags[f"after_{kind}"] = F.when(
            F.lag(kind).over(year_window) < F.col(kind), 1
        ).otherwise(0)
    workdays = (
        weekdays.withColumns(running_counts)
        .where(~is_closed)
        .withColumns(flags)
        .where(F.year(day) == year)
    )
    return workdays.withColumns(date_parts(day)).select("work_date", *CALENDAR_COLUMNS)


def _is_holiday(day: Column, holidays: Sequence[str]) -> Column:
    for holiday in holidays:
        as_date(f"2000-{holiday}" if len(holiday) == len("MM-dd") else holiday)
    date_str = day.cast("string")
    return date_str.isin(list(holidays)) | F.right(date_str, F.lit(len("MM-dd"))).isin(
        list(holidays)
    )
