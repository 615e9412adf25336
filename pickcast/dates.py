"""Validated dates and date ranges for job parameters."""

import warnings
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK = 7


class DefaultRunDate(date):
    """Fallback run date for when the caller provides none. Passing it to ``as_date`` emits a warning."""


def as_date(value: date | str) -> date:
    """Convert a date or yyyy-MM-dd string to a date, rejecting invalid dates such as 31 June."""
    if isinstance(value, DefaultRunDate):
        warnings.warn(
            f"no run date was given, so the job runs for the preset {value}",
            stacklevel=2,
        )
        return date.fromordinal(value.toordinal())
    if type(value) is date:
        return value
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        parsed = None
    if parsed is None or parsed.isoformat() != value:
        raise ValueError(f"{value!r} is not a real date written yyyy-MM-dd")
    return parsed


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range from ``start`` to ``end``. Either bound may be passed as a yyyy-MM-dd string."""

    start: date
    end: date

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        if self.end < self.start:
            raise ValueError(
                f"the range from {self.start} through {self.end} is reversed"
            )

    def days(self) -> Column:
        """Return an array column of all dates in the range."""
        return F.sequence(F.lit(self.start), F.lit(self.end))


def horizon_bounds(as_of: date | str, days: int = WEEK, offset: int = 0) -> DateRange:
    """Return the inclusive range from ``as_of + offset`` through ``days`` days later (eight dates by default)."""
    start = as_date(as_of) + timedelta(days=offset)
    return DateRange(start, start + timedelta(days=days))
