"""Row filters and projections. The date and hour filters are plain comparisons, so they support predicate pushdown."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from pickcast.columns import FIRST_HOUR, LAST_HOUR
from pickcast.dates import DateRange, as_date
from pickcast.functions.scalars import is_like
from pickcast.functions.workdays import is_normal_day


def filter_series(df: DataFrame, **keys) -> DataFrame:
    """Keep the rows whose columns match the given value or list of values. String matching is case-insensitive."""
    if unknown := sorted(set(keys) - set(df.columns)):
        raise ValueError(f"unknown key columns {unknown}; choose from {df.columns}")
    for name, allowed in keys.items():
        values = list(allowed) if isinstance(allowed, list | tuple | set) else [allowed]
        column = F.col(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            column, values = F.upper(column), [
                F.upper(F.lit(value)) for value in values
            ]
        elif isinstance(data_type, DateType):
            values = [as_date(value) for value in values]
        df = df.where(column.isin(values))
    return df


def filter_date_range(df: DataFrame, *ranges: DateRange) -> DataFrame:
    """Keep the rows whose ``work_date`` falls within any of the ranges."""
    return df.where(
        reduce(
            or_,
            (F.col("work_date").between(period.start, period.end) for period in ranges),
        )
    )


def filter_to_batch_date_ranges(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Keep the rows that could overlap a batch: those between its min and max date for each year, inclusive."""
    by_year = batch_df.where(F.isnotnull("work_date")).groupBy(F.year("work_date"))
    ranges = by_year.agg(
        F.min(F.unix_date("work_date")), F.max(F.unix_date("work_date"))
    ).collect()
    predicates = (
        F.col("work_date").between(
            *(F.date_from_unix_date(F.lit(day)) for day in bounds)
        )
        for _, *bounds in ranges
    )
    return df.where(reduce(or_, predicates, F.lit(False)))


def filter_history(
    df: DataFrame, as_of: date | str, inclusive: bool = False
) -> DataFrame:
    """Keep the rows before ``as_of`` (or on it, if ``inclusive``), so future data cannot leak into a backdated run."""
    work_date = F.col("work_date")
    cutoff = as_date(as_of)
    return df.where(work_date <= cutoff if inclusive else work_date < cutoff)


def filter_operating_hours(
    df: DataFrame, first_hour: int = FIRST_HOUR, last_hour: int = LAST_HOUR
) -> DataFrame:
    """Keep the rows within operating hours."""
    return df.where(F.col("work_hour").between(first_hour, last_hour))


def filter_normal_days(df: DataFrame) -> DataFrame:
    """Drop the days adjacent to a closure and those with a null flag."""
    return df.where(is_normal_day())


def filter_tier_like(df: DataFrame, *patterns: str) -> DataFrame:
    """Emit each row once per case-insensitive LIKE pattern its tier matches, with the pattern in ``tier_pattern``."""
    matches = F.array(
        *(
            F.when(is_like(F.col("tier"), pattern), pattern)
            for pattern in dict.fromkeys(patterns)
        )
    )
    return df.withColumn("tier_pattern", F.explode(matches)).where(
        F.col("tier_pattern").isNotNull()
    )


def select_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and drop rows with a null in any of them. Unlike ``dropna``, this filter is pushed down."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df.select(*columns)


def with_constant_columns(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns, such as the run date."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns without letting Spark inline their expressions into downstream filters."""
    replaced_cols = {name.lower() for name in columns}
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name.lower() not in replaced_cols),
        F.inline(F.array(struct_col)),
    )


def with_time_index(df: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Add a 1-based row number per series, ordered by date and then hour if present. No global sort is needed."""
    time_cols = [name for name in ("work_date", "work_hour") if name in df.columns]
    return df.withColumn(
        index_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*time_cols))
    )
