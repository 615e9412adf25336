"""Read and unpack archived holdout reports: one CSV file per warehouse and run, identified only by file name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import CALENDAR_COLUMNS
from pickcast.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    matches,
)
from pickcast.functions.scalars import any_null, is_finite
from pickcast.operators.filters import compute_once
from pickcast.sources.folders import NO_CHECKSUM_FILES, driver_side_listing
from pickcast.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema_of
from pickcast.workspace import repartition_by_keys

# Report format: the file name, the data line fields, and the header, whose first column name is empty.
REPORT_NAME_PATTERN = rf"\Aholdout_0([0-9]{{1,18}})_({ISO_DATE_PATTERN})\.csv\z"
REPORT_FIELDS = schema_of(
    row_no=INT, **dict.fromkeys(CALENDAR_COLUMNS, INT), line_count=INT, forecast=DOUBLE
)
DATA_LINE_PATTERN = (
    rf'"{INTEGER_PATTERN}"(?:,{INTEGER_PATTERN}){{11}},{DECIMAL_PATTERN}'
)
HEADER_LINE_PATTERN = r'""(?:,"[^",]+"){12}'
_UNPACKED_PATH_PATTERN = "/file_name=([^/]+)/[^/]+$"


def is_report_name() -> Column:
    """Return whether ``file_name`` encodes a warehouse ID and a valid run date. Renamed copies do not match."""
    return _parse_file_name()["run_date"].isNotNull()


def unpack_reports(files: DataFrame, path: str) -> None:
    """Write ``file_text`` to a file under a new folder for each row whose ``file_name`` is a valid report name.

    Spark's writer cannot set file names, so each report goes in a ``file_name=<name>`` partition directory.
    The writer also appends a newline to each file.
    """
    reports = repartition_by_keys(
        files.where(is_report_name()).select("file_name", "file_text"), ["file_name"]
    )
    reports.write.options(**NO_CHECKSUM_FILES).partitionBy("file_name").text(path)


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``file_text`` for every file in a folder, whether plain or from ``unpack_reports``."""
    with driver_side_listing(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    name = F.regexp_extract(
        F.regexp_replace("path", _UNPACKED_PATH_PATTERN, "/$1"), "[^/]+$", 0
    )
    text = F.col("content").cast(TEXT)
    text = F.when(
        F.col("path").rlike(_UNPACKED_PATH_PATTERN), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return files.select(name.alias("file_name"), text.alias("file_text"))


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse each ``line`` into fields and a ``status`` (ok, bad_name or bad_line), skipping headers and empty lines."""
    line = F.col("line")
    lines = (
        files.withColumns(_parse_file_name())
        .withColumn(
            "line",
            F.explode(
                F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")
            ),
        )
        .where((line != "") & ~matches(line, HEADER_LINE_PATTERN))
        .withColumn(
            "texts",
            F.when(
                matches(line, DATA_LINE_PATTERN),
                F.split(F.replace(line, F.lit('"')), ","),
            ),
        )
    )
    fields = {
        field.name: F.get("texts", index).try_cast(field.dataType)
        for index, field in enumerate(REPORT_FIELDS)
    }
    status = (
        F.when(F.col("run_date").isNull(), "bad_name")
        .when(~any_null(fields) & is_finite(F.col("forecast")), "ok")
        .otherwise("bad_line")
    )
    return (
        compute_once(lines, fields)
        .withColumn("status", status)
        .drop("file_text", "texts")
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed rows."""
    valid_rows = parsed.where(F.col("status") == "ok").select(
        "warehouse_id", "run_date", *REPORT_FIELDS.names
    )
    return valid_rows.withColumn("line_count", F.col("line_count").cast(LONG))


def _parse_file_name() -> dict[str, Column]:
    return {
        "warehouse_id": F.regexp_extract("file_name", REPORT_NAME_PATTERN, 1).try_cast(
            LONG
        ),
        "run_date": F.regexp_extract("file_name", REPORT_NAME_PATTERN, 2).try_cast(
            DATE
        ),
    }
