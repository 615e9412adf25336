"""Tests for Parquet inputs, CSV exports and reports, and the report archive."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pickcast.columns import WAREHOUSE_KEYS
from pickcast.plans.archive import load_report_folder, read_report_archive
from pickcast.plans.daily import daily_forecast
from pickcast.plans.outputs import Outputs
from pickcast.plans.quality import validate_inputs
from pickcast.sources.csv_files import (
    read_reports,
    write_forecast_csv,
    write_holdout_csv,
)
from pickcast.sources.inputs import read_table
from pickcast.sources.schemas import SchemaError
from pickcast.streaming.forecasts import stream_forecast_upsert
from tests.odd_tables import HEADER, make_edge_case_tables
from tests.support import (
    create_arrow_table,
    day,
    create_df,
    collect_sorted,
    weekdays,
    write_inputs,
)

MONDAY = day("2019-01-07")


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    input_dir = write_inputs(tmp_path)
    invalid_table = create_arrow_table("tier_lines", []).drop_columns(
        ["tier", "line_count"]
    )
    pq.write_table(
        invalid_table.append_column("line_count", pa.array([], pa.string())),
        tmp_path / "tier_lines.parquet",
    )
    expected_message = (
        "tier_lines: column tier is missing; column line_count is string, not bigint"
    )
    with pytest.raises(SchemaError, match=expected_message):
        validate_inputs(spark, input_dir)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (stream_forecast_upsert, "forecast_updates", "forecast_text"),
        (daily_forecast, "daily_lines", "line_count"),
        (daily_forecast, "stored_forecasts", "forecast"),
    ],
)
def test_renamed_column_fails_job_before_writing(spark, tmp_path, job, table, column):
    input_dir = write_inputs(tmp_path / "input", **make_edge_case_tables())
    renamed = create_arrow_table(table, make_edge_case_tables()[table]).rename_columns(
        {column: "other"}
    )
    pq.write_table(renamed, f"{input_dir}/{table}.parquet")
    with pytest.raises(SchemaError, match=f"{table}: column {column} is missing"):
        job(spark, input_dir, output_dir=tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_export_writes_one_date_sorted_file_per_series(spark, tmp_path):
    days = weekdays("2018-01-01", "2018-12-31")
    descending_rows = [
        (warehouse, work_date, 0.1 * warehouse)
        for warehouse in (1, 2, 3)
        for work_date in days[::-1]
    ]
    df = create_df(spark, "stored_forecasts", descending_rows)
    write_forecast_csv(df.repartition(5), str(tmp_path), WAREHOUSE_KEYS, MONDAY)
    [file] = tmp_path.glob("run_date=2019-01-07/warehouse_id=3/*.csv")
    csv_rows = list(csv.reader(file.read_text().splitlines()))
    assert csv_rows == [
        ["work_date", "forecast"],
        *([work_date.isoformat(), repr(0.1 * 3)] for work_date in days),
    ]


@pytest.mark.parametrize(
    ("write", "left_over"), [(write_holdout_csv, [(2, None)]), (write_forecast_csv, [])]
)
def test_rerun_overwrites_reports_per_series_and_exports_per_run_date(
    spark, tmp_path, write, left_over
):
    initial_df = create_df(
        spark, "stored_forecasts", [(1, MONDAY, 1.0), (2, MONDAY, None)]
    )
    for run_date in ("2019-01-17", "2019-01-18"):
        write(initial_df, str(tmp_path), WAREHOUSE_KEYS, run_date)
    write(
        create_df(spark, "stored_forecasts", [(1, MONDAY, -1e-300)]),
        str(tmp_path),
        WAREHOUSE_KEYS,
        "2019-01-18",
    )

    def read_forecasts(run_date):
        return collect_sorted(
            read_reports(spark, str(tmp_path), initial_df.schema, run_date).select(
                "warehouse_id", "forecast"
            )
        )

    assert read_forecasts("2019-01-17") == [(1, 1.0), (2, None)]
    assert read_forecasts("2019-01-18") == [(1, -1e-300), *left_over]
    assert read_forecasts("2019-01-19") == []


def test_archive_unpacks_files_verbatim_and_quarantines_invalid_input(
    spark, odd, tmp_path
):
    read_report_archive(spark, odd, output_dir=tmp_path)
    outputs = Outputs(spark, tmp_path)
    files = tmp_path.glob("unpacked_reports/*/file_name=*/*")
    unpacked = [
        (file.parent.name.removeprefix("file_name="), file.read_bytes().decode()[:-1])
        for file in files
    ]
    rejected = collect_sorted(outputs.table("rejected_report_files").read())
    assert (len(unpacked), sorted(unpacked + rejected)) == (
        6,
        sorted(make_edge_case_tables()["report_files"]),
    )
    bad_lines = collect_sorted(
        outputs.loaded("archived_holdout")
        .quarantine()
        .select("file_name", "status", "line")
    )
    assert len(bad_lines) == 8
    assert (
        "holdout_01_2018-11-05.csv",
        "bad_line",
        '"5",1,1,2,1,7,2015,0,',
    ) in bad_lines


def test_only_exact_header_lines_are_skipped(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        '"",1,1,2,3,4,2018,0,0,0,0,100,99.5',
        HEADER[:30],
        '"1",1,1,2,1,7,2015,0,0,0,0,100,90.5\r',
    ]
    report = "holdout_01_2018-11-05.csv", "\n".join([HEADER, *malformed_lines])
    input_dir = write_inputs(tmp_path / "input", report_files=[report])
    assert read_report_archive(spark, input_dir, output_dir=tmp_path).count() == 0
    quarantine_df = Outputs(spark, tmp_path).loaded("archived_holdout").quarantine()
    assert collect_sorted(quarantine_df.select("line")) == [
        (line,) for line in sorted(malformed_lines)
    ]


def test_report_copy_with_invalid_file_name_is_quarantined(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    for name in ("holdout_07_2018-08-10.csv", "holdout_07_2018-08-10 - Copy.csv"):
        (tmp_path / "reports" / name).write_text(
            f'{HEADER}\n"1",1,1,2,1,7,2015,0,0,0,0,100,90.5\n'
        )
    loaded_df = load_report_folder(spark, f"{tmp_path}/reports", output_dir=tmp_path)
    assert collect_sorted(loaded_df) == [
        (7, day("2018-08-10"), 1, 1, 1, 2, 1, 7, 2015, 0, 0, 0, 0, 100, 90.5)
    ]
    assert collect_sorted(
        Outputs(spark, tmp_path)
        .loaded("archived_holdout")
        .quarantine()
        .select("status")
    ) == [("bad_name",)]
