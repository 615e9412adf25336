"""Command-line interface for running forecast jobs for a given date."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pickcast.columns import TIER_SERIES
from pickcast.dates import DateRange, as_date
from pickcast.models.tuning import Grid, parameter_grid
from pickcast.plans.presets import TUNING_GRID
from pickcast.plans.schedule import DEFAULT_JOBS, JOBS, scheduled_run
from pickcast.sources.database import Database
from pickcast.sources.inputs import Subset
from pickcast.workspace import start_session

log = logging.getLogger("pickcast")


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting on an unknown job or invalid date before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="pickcast",
        description="Forecast warehouse workload for a run date.",
        epilog="A database is named by a JSON file of JDBC options, so that no login shows in the process list.",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input",
        dest="source",
        metavar="FOLDER",
        help="holds each input table as <table>.parquet",
    )
    source_group.add_argument(
        "--input-database",
        dest="source",
        metavar="FILE",
        type=_load_database_config,
        help="holds them by name",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        metavar="FOLDER",
        required=True,
        help="for tables and reports",
    )
    parser.add_argument(
        "--mirror",
        metavar="FILE",
        type=_load_database_config,
        help="a database that gets the forecasts too",
    )
    parser.add_argument(
        "--run-date",
        type=as_date,
        default=date.today(),
        help="yyyy-MM-dd (default: today)",
    )
    parser.add_argument(
        "--jobs",
        nargs="+",
        choices=list(JOBS),
        default=DEFAULT_JOBS,
        help="default: daily hourly",
    )
    series_group = parser.add_argument_group(
        "series", "By default, a job runs for all of them."
    )
    series_group.add_argument("--warehouses", nargs="+", type=int, metavar="ID")
    series_group.add_argument("--items", nargs="+", type=int, metavar="ID")
    series_group.add_argument(
        "--tiers",
        nargs="+",
        metavar="PATTERN",
        default=TIER_SERIES,
        help="LIKE patterns or ALL",
    )
    model_group = parser.add_argument_group(
        "tier and item jobs", "A range is two dates, both included: FIRST..LAST"
    )
    model_group.add_argument(
        "--history",
        type=_parse_date_range,
        metavar="RANGE",
        help="default: all before the run date",
    )
    model_group.add_argument(
        "--horizon",
        type=_parse_date_range,
        metavar="RANGE",
        help="default: the month's rest, or 16 weeks",
    )
    model_group.add_argument(
        "--grid",
        type=_parse_grid,
        metavar="JSON",
        default=TUNING_GRID,
        help="lists of values by setting",
    )
    args = parser.parse_args(argv)
    subset_filters = {name: vars(args).pop(name) for name in ("warehouses", "items")}
    if any(subset_filters.values()):
        args.source = Subset(args.source, **subset_filters)
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run the jobs and print a JSON summary line for each. Return 1 if any job fails or publishes a bad forecast."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        summaries = scheduled_run(start_session(), **vars(args)).collect()
    except Exception:
        log.exception("the run for %s failed", args.run_date)
        return 1
    for summary in summaries:
        print(json.dumps(summary.asDict(), default=str))
    return int(any(summary.bad_forecasts for summary in summaries))


def _parse_date_range(text: str) -> DateRange:
    start, _, end = text.partition("..")
    try:
        return DateRange(start, end)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_grid(text: str) -> Grid:
    try:
        return parameter_grid(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_database_config(path: str) -> Database:
    try:
        return Database(json.loads(Path(path).read_text()))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
