"""Load and evaluate holdout reports from past runs, whether archived or written by the daily jobs."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickcast.columns import CALENDAR_FEATURES, ERROR_COLUMNS, WAREHOUSE_KEYS
from pickcast.functions.errors import mae, mape, rmse
from pickcast.models.settings import BoostingSettings
from pickcast.plans.daily import daily_forecast_reruns
from pickcast.plans.outputs import DAILY_REPORTS, Outputs
from pickcast.plans.presets import DAILY_MODEL, MISSED_RUNS
from pickcast.sources.archive import (
    is_report_name,
    parse_reports,
    read_report_folder,
    select_valid_rows,
    unpack_reports,
)
from pickcast.sources.csv_files import read_all_reports
from pickcast.sources.inputs import Source, read_table
from pickcast.sources.schemas import DATE, DOUBLE, INT, LONG, schema_of

DAILY_REPORT_COLUMNS = schema_of(
    work_date=DATE,
    **dict.fromkeys(CALENDAR_FEATURES, INT),
    line_count=LONG,
    **dict.fromkeys(("forecast", *ERROR_COLUMNS), DOUBLE),
    warehouse_id=LONG,
)


def load_report_folder(
    spark: SparkSession, report_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of report files into one typed table, quarantining invalid lines as raw text."""
    # Reports are tiny, so rebalance to avoid writing many small files.
    parsed_lines = parse_reports(
        read_report_folder(spark, report_dir).hint("rebalance")
    )
    is_valid = F.col("status") == "ok"
    table = Outputs(spark, output_dir).loaded("archived_holdout")
    table.load(
        parsed_lines.withColumn("line", F.when(~is_valid, F.col("line"))), is_valid
    )
    return select_valid_rows(table.read())


def read_report_archive(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived reports into a directory and load it. Files with invalid names are quarantined unparsed."""
    files = read_table(spark, source, "report_files")
    outputs = Outputs(spark, output_dir)
    outputs.table("rejected_report_files").replace(files.where(~is_report_name()))
    staging_dir = outputs.path(f"unpacked_reports/{uuid.uuid4().hex}")
    unpack_reports(files, staging_dir)
    return load_report_folder(spark, staging_dir, output_dir=outputs.folder)


def archive_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute holdout metrics for each archived run, along with the MAPE of the warehouse's previous run."""
    valid_rows = select_valid_rows(
        parse_reports(read_table(spark, source, "report_files"))
    )
    run_metrics = valid_rows.groupBy(*WAREHOUSE_KEYS, "run_date").agg(
        F.count("*").alias("row_count"),
        rmse().alias("rmse"),
        mae().alias("mae"),
        mape().alias("mape"),
    )
    return _with_previous_mape(run_metrics)


def report_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute each daily run's holdout metrics and the previous run's MAPE from the CSV reports in ``output_dir``."""
    reports = read_all_reports(
        spark, f"{output_dir}/{DAILY_REPORTS}", DAILY_REPORT_COLUMNS
    )
    delta = F.col("delta")
    run_metrics = reports.groupBy(*WAREHOUSE_KEYS, "run_date").agg(
        F.count("*").alias("holdout_rows"),
        F.sqrt(F.avg(delta * delta)).alias("rmse"),
        F.avg(F.abs(delta)).alias("mae"),
        F.avg(delta).alias("mean_error"),
        F.avg("error_rate_abs").alias("mape"),
    )
    return _with_previous_mape(run_metrics)


def rerun_report_accuracy(
    spark: SparkSession,
    source: Source,
    *,
    run_dates: Sequence[date | str] = MISSED_RUNS,
    boosting: BoostingSettings = DAILY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill missed daily runs, then track each warehouse's accuracy across all reports in the output directory."""
    output_root = Outputs(spark, output_dir).folder
    daily_forecast_reruns(
        spark, source, run_dates=run_dates, boosting=boosting, output_dir=output_root
    )
    return report_accuracy(spark, output_root)


def _with_previous_mape(run_metrics: DataFrame) -> DataFrame:
    return run_metrics.withColumn(
        "previous_mape",
        F.lag("mape").over(Window.partitionBy(*WAREHOUSE_KEYS).orderBy("run_date")),
    )
