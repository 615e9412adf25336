"""Lossless CSV exports and reports: nulls stay distinct from empty strings; whitespace and newlines are preserved."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pickcast.dates import as_date
from pickcast.operators.filters import with_constant_columns
from pickcast.sources.folders import NO_CHECKSUM_FILES, Folder, driver_side_listing
from pickcast.sources.schemas import DATE, INT, TEXT, create_empty_df
from pickcast.workspace import repartition_by_keys

CORRUPT_RECORD_COLUMN = "unreadable_line"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory as CSV files with headers."""
    _writer(rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema. Malformed records are kept as raw text in ``CORRUPT_RECORD_COLUMN``."""
    reader = _reader(
        spark, StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, TEXT)])
    )
    return reader.options(
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    ).csv(path)


def write_reports(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write CSV reports partitioned by ``run_date`` and ``keys``, using dynamic partition overwrite.

    Rows are not repartitioned, since the output of a model fit already has each series in a single Spark partition.
    """
    _writer(rows).partitionBy("run_date", *keys).option(
        "partitionOverwriteMode", "dynamic"
    ).csv(path, mode="overwrite")


def write_holdout_csv(
    rows: DataFrame, path: str, keys: Sequence[str], run_date: date | str
) -> None:
    """Write one run's scored holdout rows as reports partitioned by ``run_date`` and ``keys``."""
    write_reports(with_constant_columns(rows, run_date=as_date(run_date)), path, keys)


def write_forecast_csv(
    rows: DataFrame, path: str, keys: Sequence[str], run_date: date | str
) -> None:
    """Overwrite the entire ``run_date`` partition with one run's forecasts. Other run dates are unaffected.

    Each key gets exactly one file, sorted by date. Without keys, each task writes one file.
    """
    output_df = (
        repartition_by_keys(rows, keys).sortWithinPartitions(*keys, "work_date")
        if keys
        else rows
    )
    writer = (
        _writer(output_df)
        .partitionBy(*keys)
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
    )
    writer.csv(f"{path}/{_run_partition_dir(run_date)}", mode="overwrite")


def read_all_reports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the reports of all runs, adding ``run_date``. Mismatched headers and malformed records fail the job."""
    report_schema = StructType([*schema, StructField("run_date", DATE)])
    if not Folder(spark, path).names():
        return create_empty_df(spark, report_schema)
    with driver_side_listing(spark):
        return (
            _reader(spark, report_schema)
            .options(enforceSchema=False, mode="FAILFAST")
            .csv(path)
        )


def read_reports(
    spark: SparkSession, path: str, schema: StructType, run_date: date | str
) -> DataFrame:
    """Read one run's reports, adding ``run_date`` and ``line_no``, the row number within each file."""
    report_schema = StructType([*schema, StructField("run_date", DATE)])
    if not Folder(spark, path).has(_run_partition_dir(run_date)):
        return create_empty_df(
            spark, StructType([*report_schema, StructField("line_no", INT)])
        )
    with driver_side_listing(spark):
        report_df = (
            _reader(spark, report_schema)
            .option("basePath", path)
            .csv(f"{path}/{_run_partition_dir(run_date)}")
        )
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    indexed_df = report_df.select(
        *report_schema.names,
        F.col("_metadata.file_path").alias("file"),
        position.alias("place"),
    )
    line_no = F.row_number().over(Window.partitionBy("file").orderBy("place"))
    return indexed_df.select(*report_schema.names, line_no.alias("line_no"))


def _run_partition_dir(run_date: date | str) -> str:
    return f"run_date={as_date(run_date)}"


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(
        **_CSV_OPTIONS,
        **NO_CHECKSUM_FILES,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )


def _reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    # An unquoted empty field is always null. A random nullValue stops quoted empty strings from being read as null too.
    return spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
