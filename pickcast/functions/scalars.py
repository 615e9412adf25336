"""Row-level expressions for hours, demand, tiers and data quality checks."""

import re
import sys
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickcast.columns import ALL, FIRST_HOUR, LAST_HOUR, TIER_SERIES

GRACE_DAYS = 2
_WILDCARDS = {"%": ".*", "_": "."}


def clamp_hour(
    hour: Column, min_hour: int = FIRST_HOUR, max_hour: int = LAST_HOUR
) -> Column:
    """Clamp an hour to operating hours, preserving nulls."""
    return (
        F.when(hour < min_hour, min_hour)
        .when(hour > max_hour, max_hour)
        .otherwise(hour)
    )


def demand_flag(line_count: Column) -> Column:
    """Return 1 if the line count is positive, otherwise 0 (including for null)."""
    return F.when(line_count > 0, 1).otherwise(0)


def is_like(text: Column, pattern: str) -> Column:
    """Apply a case-insensitive LIKE. Avoids ``ilike``, whose lowercasing expands some characters into two."""
    tokens = re.findall(r"\\?.", pattern, re.DOTALL)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token[-1]) for token in tokens)
    return text.rlike(rf"(?isu)\A{regex}\z")


def tier_series_names(series: Iterable[str]) -> list[str]:
    """Normalize tiers or LIKE patterns to distinct uppercase output labels, mapping % to ALL."""
    return list(dict.fromkeys(ALL if name == "%" else name.upper() for name in series))


def tier_labels(tier: Column, series: Iterable[str] = TIER_SERIES) -> Column:
    """Return the series matching a row's tier. Each is a case-insensitive tier, a LIKE pattern, or ALL (same as %)."""
    names = tier_series_names(series)
    patterns = [name for name in names if set(name) & set(_WILDCARDS)]
    tier_code = F.upper(tier)
    total_labels = [F.lit(ALL)] * (ALL in names)
    is_exact_match = tier_code.isin(
        [name for name in names if name not in (ALL, *patterns)]
    )
    pattern_labels = (
        F.when(is_like(tier, pattern), F.lit([pattern])).otherwise(F.array())
        for pattern in patterns
    )
    labels = F.when(is_exact_match, F.array(*total_labels, tier_code)).otherwise(
        F.array(*total_labels)
    )
    return F.concat(labels, *pattern_labels) if patterns else labels


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity). A range check allows filter pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in column_names))


def is_invalid_hour() -> Column:
    """Check whether ``work_hour`` is outside the range 0-23."""
    return ~F.col("work_hour").between(0, 23)


def is_late() -> Column:
    """Check whether a row was loaded more than ``GRACE_DAYS`` days after its work date."""
    return F.datediff(F.col("loaded_at").cast("date"), "work_date") > GRACE_DAYS
