"""Load and clean the historical data for each type of series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    EQUIPMENT_KEYS,
    ITEM_KEYS,
    TIER_DAY_KEYS,
    TIER_SERIES,
    WAREHOUSE_KEYS,
    WAREHOUSE_DAY_KEYS,
)
from pickcast.dates import DateRange, horizon_bounds
from pickcast.functions.scalars import clamp_hour, demand_flag
from pickcast.operators.exclusions import exclude_series_days, exclude_slots
from pickcast.operators.filters import (
    select_complete_rows,
    filter_date_range,
    filter_history,
    filter_normal_days,
    filter_operating_hours,
)
from pickcast.operators.totals import (
    daily_totals,
    hourly_totals,
    item_day_counts,
    slot_lines,
    tier_totals,
)
from pickcast.operators.workdays import (
    build_day_hour_grid,
    fill_missing_workdays,
    get_horizon_days,
    join_calendar,
    filter_to_workdays,
    usable_days,
)
from pickcast.sources.inputs import Source, read_table


@dataclass(frozen=True)
class CleaningOptions:
    """Cleaning overrides: train on days adjacent to a closure, and clamp early and late hours to operating hours."""

    keep_flagged_days: bool = False
    fold_hours: bool = False


DEFAULT_CLEANING = CleaningOptions()


class Inputs:
    """Load and clean a source's input tables for use by the jobs.

    Histories omit calendar features to keep rows narrow in downstream shuffles. Use ``with_features`` to add them
    afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        cleaning: CleaningOptions = DEFAULT_CLEANING,
    ):
        self.spark = spark
        self.source = source
        self.cleaning = cleaning
        self._tables: dict[str, DataFrame] = {}
        self.calendar = self.table("work_calendar")

    def table(self, name: str) -> DataFrame:
        """Return a raw input table, memoized so that file listing and validation run only once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source, name)
        return self._tables[name]

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ten calendar features, keeping only rows on workdays."""
        return join_calendar(df, self.calendar)

    def normal_days(self) -> DataFrame:
        """Return the workdays used to train volume models: by default, those not adjacent to a closure."""
        return (
            self.calendar
            if self.cleaning.keep_flagged_days
            else filter_normal_days(self.calendar)
        )

    def usable_days(self) -> DataFrame:
        """Return the workdays that tier models use for training and forecasting."""
        return usable_days(self.calendar, self.table("excluded_days"))

    def coming_hours(self, run_date: date | str) -> DataFrame:
        """Return one feature row per operating hour in the coming week."""
        return build_day_hour_grid(
            get_horizon_days(self.calendar, horizon_bounds(run_date))
        )

    def ordinary_days(self, daily_lines: DataFrame | None = None) -> DataFrame:
        """Return each warehouse's non-null daily counts on normal days, applying per-warehouse exclusions."""
        lines = self.table("daily_lines") if daily_lines is None else daily_lines
        valid_counts = filter_to_workdays(
            select_complete_rows(lines, (*WAREHOUSE_DAY_KEYS, "line_count")),
            self.normal_days(),
        )
        return exclude_series_days(valid_counts, self.table("excluded_series_days"))

    def daily_history(self, run_date: date | str) -> DataFrame:
        """Return the rows of ``ordinary_days`` before the run date."""
        return filter_history(self.ordinary_days(), run_date)

    def equipment_history(self) -> DataFrame:
        """Return daily totals per equipment type on normal days, summed over all hours, including unknown ones."""
        lines = select_complete_rows(
            self.table("hourly_lines"), (*EQUIPMENT_KEYS, "work_date", "line_count")
        )
        lines = filter_to_workdays(lines, self.normal_days()).withColumn(
            "equipment", F.upper("equipment")
        )
        return daily_totals(lines, EQUIPMENT_KEYS)

    def operating_slots(
        self, run_date: date | str, days: DataFrame | None = None
    ) -> DataFrame:
        """Return totals per operating hour before the run date, limited to ``days`` (all workdays by default)."""
        lines = filter_history(slot_lines(self.table("hourly_lines")), run_date)
        if self.cleaning.fold_hours:
            lines = lines.withColumn("work_hour", clamp_hour(F.col("work_hour")))
        return hourly_totals(
            filter_to_workdays(
                filter_operating_hours(lines), self.calendar if days is None else days
            )
        )

    def hourly_history(self, run_date: date | str) -> DataFrame:
        """Return the non-excluded operating slots on normal days. Missing slots are not zero-filled."""
        return exclude_slots(
            self.operating_slots(run_date, self.normal_days()),
            self.table("excluded_slots"),
        )

    def tier_history(
        self, date_range: DateRange, tiers: Sequence[str] = TIER_SERIES
    ) -> DataFrame:
        """Return daily totals for each tier, tier pattern or ALL on the usable days in the date range."""
        return tier_totals(self._usable_tier_lines(date_range), tiers)

    def total_history(self, date_range: DateRange) -> DataFrame:
        """Return only the ALL series of ``tier_history``, keyed by warehouse."""
        lines = select_complete_rows(
            self._usable_tier_lines(date_range), (*TIER_DAY_KEYS, "line_count")
        )
        return daily_totals(lines, WAREHOUSE_KEYS)

    def item_history(self, date_range: DateRange) -> DataFrame:
        """Return each item's workdays in the date range with the ``demanded`` label. Missing days are zero-filled."""
        filled = fill_missing_workdays(
            item_day_counts(self.table("item_lines")),
            self.calendar,
            ITEM_KEYS,
            date_range,
        )
        return filled.withColumn("demanded", demand_flag(F.col("line_count")))

    def _usable_tier_lines(self, date_range: DateRange) -> DataFrame:
        return filter_to_workdays(
            filter_date_range(self.table("tier_lines"), date_range), self.usable_days()
        )
