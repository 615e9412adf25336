"""Run the forecast jobs for a date from one entry point."""

import calendar
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    EQUIPMENT_KEYS,
    ITEM_KEYS,
    TIER_KEYS,
    TIER_SERIES,
    WAREHOUSE_KEYS,
)
from pickcast.dates import DateRange, as_date
from pickcast.functions.scalars import is_finite
from pickcast.models.tuning import Grid
from pickcast.operators.workdays import filter_to_workdays
from pickcast.plans.daily import daily_forecast
from pickcast.plans.hourly import equipment_holdout, hourly_forecast
from pickcast.plans.item_volumes import item_volume_forecast
from pickcast.plans.items import item_demand
from pickcast.plans.outliers import hourly_outliers
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import RUN_DATE, TUNING_GRID
from pickcast.plans.refits import refit_changed_warehouses
from pickcast.plans.tiers import (
    refresh_bands,
    tier_forecast,
    tuned_forecast,
    tuned_tier_forecast,
)
from pickcast.sources.database import Database
from pickcast.sources.inputs import (
    Source,
    check_table_schemas,
    is_in_subset,
    read_table,
    unwrap_subset,
)

_ITEM_HORIZON = timedelta(weeks=16)
_DAY = timedelta(days=1)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of a run. Omitted date ranges are derived from the run date without truncating the history."""

    spark: SparkSession
    source: Source
    run_date: date
    history: DateRange | None
    horizon: DateRange | None
    tiers: Sequence[str]
    grid: Grid

    def on_the_day(self) -> dict:
        return {"run_date": self.run_date}

    def for_bands(self) -> dict:
        month_end = self.run_date.replace(
            day=calendar.monthrange(self.run_date.year, self.run_date.month)[1]
        )
        return {"horizon": self.horizon or DateRange(self.run_date, month_end)}

    def for_tiers(self) -> dict:
        return self._with_history(self.for_bands()["horizon"], "work_calendar") | {
            "tiers": self.tiers
        }

    def for_tuning(self) -> dict:
        return self._with_history(self.for_bands()["horizon"], "work_calendar") | {
            "grid": self.grid
        }

    def for_tier_tuning(self) -> dict:
        return self.for_tiers() | {"grid": self.grid}

    def for_items(self) -> dict:
        """Return the item job's arguments. Workdays before the first recorded order line are not zero-demand days."""
        return self._with_history(
            self.horizon or DateRange(self.run_date, self.run_date + _ITEM_HORIZON),
            "item_lines",
        )

    def for_item_volumes(self) -> dict:
        """Return the item volume job's arguments. History defaults to the full months before the run date's month."""
        if self.history:
            return {"history": self.history}
        date_range = self._all_before(self.run_date.replace(day=1), "item_lines")
        return {"history": DateRange(date_range.start.replace(day=1), date_range.end)}

    def _with_history(self, horizon: DateRange, table: str) -> dict:
        history = self.history or self._all_before(
            min(self.run_date, horizon.start), table
        )
        return {"history": history, "horizon": horizon}

    def _all_before(self, end: date, table: str) -> DateRange:
        """Return the range from the table's earliest workday across all series to the day before ``end``."""
        df, workdays = (
            read_table(self.spark, unwrap_subset(self.source), name)
            for name in (table, "work_calendar")
        )
        first_date = filter_to_workdays(df, workdays).agg(F.min("work_date")).first()[0]
        return DateRange(min(first_date or end, end - _DAY), end - _DAY)


@dataclass(frozen=True)
class Job:
    """A schedulable job: its function, argument builder, input tables and output."""

    run: Callable[..., DataFrame]
    arguments: Callable[[RunConfig], Mapping]
    reads: tuple[str, ...]
    series: tuple[str, ...]
    table: str | None = None
    value: str = "forecast"


def _run_daily(spark: SparkSession, source: Source, **arguments) -> DataFrame:
    return daily_forecast(spark, source, start_from_stored=False, **arguments)


def _run_equipment(spark: SparkSession, source: Source, **arguments) -> DataFrame:
    return equipment_holdout(spark, source, **arguments).where("is_holdout")


def _run_outliers(
    spark: SparkSession, source: Source, run_date: date, output_dir: str
) -> DataFrame:
    outliers = hourly_outliers(spark, source, run_date=run_date)
    return (
        Outputs(spark, output_dir)
        .table("hourly_outliers")
        .replace(outliers, within=is_in_subset(source, outliers))
    )


def _run_item_volumes(
    spark: SparkSession, source: Source, history: DateRange, output_dir: str
) -> DataFrame:
    forecasts = item_volume_forecast(
        spark, source, history=history, output_dir=output_dir
    )
    return forecasts.withColumn("work_date", F.lit(history.end + _DAY))


_DAILY_INPUTS = ("daily_lines", "excluded_series_days")
_TIER_INPUTS = ("tier_lines", "excluded_days")
JOBS = {
    "daily": Job(
        _run_daily,
        RunConfig.on_the_day,
        _DAILY_INPUTS,
        WAREHOUSE_KEYS,
        "daily_forecasts",
    ),
    "refit": Job(
        refit_changed_warehouses, RunConfig.on_the_day, _DAILY_INPUTS, WAREHOUSE_KEYS
    ),
    "hourly": Job(
        hourly_forecast,
        RunConfig.on_the_day,
        ("hourly_lines", "excluded_slots"),
        EQUIPMENT_KEYS,
        "hourly_forecasts",
    ),
    "equipment": Job(
        _run_equipment, RunConfig.on_the_day, ("hourly_lines",), EQUIPMENT_KEYS
    ),
    "outliers": Job(
        _run_outliers,
        RunConfig.on_the_day,
        ("hourly_lines",),
        EQUIPMENT_KEYS,
        value="line_count",
    ),
    "tiers": Job(
        tier_forecast, RunConfig.for_tiers, _TIER_INPUTS, TIER_KEYS, "tier_members"
    ),
    "tuned": Job(
        tuned_forecast, RunConfig.for_tuning, _TIER_INPUTS, TIER_KEYS, "tier_members"
    ),
    "tuned_tiers": Job(
        tuned_tier_forecast,
        RunConfig.for_tier_tuning,
        _TIER_INPUTS,
        TIER_KEYS,
        "tier_members",
    ),
    "bands": Job(
        refresh_bands,
        RunConfig.for_bands,
        ("excluded_days",),
        TIER_KEYS,
        "forecast_bands",
        "mean_forecast",
    ),
    "items": Job(
        item_demand,
        RunConfig.for_items,
        ("item_lines",),
        ITEM_KEYS,
        value="probability",
    ),
    "item_volumes": Job(
        _run_item_volumes,
        RunConfig.for_item_volumes,
        ("item_lines",),
        (*ITEM_KEYS, *WAREHOUSE_KEYS),
    ),
}
DEFAULT_JOBS = ("daily", "hourly")


def scheduled_run(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    jobs: Sequence[str] = DEFAULT_JOBS,
    history: DateRange | None = None,
    horizon: DateRange | None = None,
    tiers: Sequence[str] = TIER_SERIES,
    grid: Grid = TUNING_GRID,
    output_dir: str | None = None,
    mirror: Database | None = None,
) -> DataFrame:
    """Run the named jobs and summarize each one's output. All input schemas are validated before any write.

    The tier and item jobs train on ``history`` (by default, all data before the run date) and forecast ``horizon``.
    If ``mirror`` is set, rows upserted into a job's table are also upserted into that database's table of the same name.
    """
    run_date, jobs = as_date(run_date), list(dict.fromkeys(jobs))
    if not jobs or not set(jobs) <= set(JOBS):
        raise ValueError(f"cannot run the jobs {jobs}; choose from {list(JOBS)}")
    check_table_schemas(
        spark,
        source,
        sorted(
            {"work_calendar", *(table for name in jobs for table in JOBS[name].reads)}
        ),
    )

    config = RunConfig(spark, source, run_date, history, horizon, tiers, grid)
    outputs = Outputs(spark, output_dir)
    summaries = []
    for name in jobs:
        job = JOBS[name]
        result = job.run(
            spark, source, output_dir=outputs.folder, **job.arguments(config)
        )
        if job.table and mirror:
            mirror.upsert(result, job.table)
        summaries.append(
            _summarize_job(
                name, job, outputs.table(job.table).read() if job.table else result
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_job(name: str, job: Job, published: DataFrame) -> DataFrame:
    return published.agg(
        F.lit(name).alias("job_name"),
        F.count_distinct(*job.series).alias("series_count"),
        F.count("*").alias("row_count"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        (F.count("*") - F.count_if(is_finite(F.col(job.value)))).alias("bad_forecasts"),
    )
