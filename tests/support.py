"""Helpers for building small inputs and comparing results."""

import io
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pickcast.definitions import load_job_sql, with_shared_views
from pickcast.sources.schemas import SCHEMAS

LOADED_AT = datetime(2019, 1, 1, 12)


def get_sample_data_path(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def weekdays(start: str, end: str) -> list[date]:
    days = (
        day(start) + timedelta(offset)
        for offset in range((day(end) - day(start)).days + 1)
    )
    return [d for d in days if d.weekday() < 5]


def make_calendar_rows(
    days: Sequence[date], flags: dict[date, tuple] | None = None
) -> list[tuple]:
    """Build ``work_calendar`` rows for ``days``. ``flags`` overrides the four flag columns (default 0) by date."""
    rows, workday_of_month = [], 0
    for index, work_date in enumerate(days):
        workday_of_month = (
            workday_of_month + 1
            if index and days[index - 1].month == work_date.month
            else 1
        )
        date_parts = (
            workday_of_month,
            (work_date.day + 6) // 7,
            work_date.isoweekday() % 7 + 1,
            work_date.day,
            work_date.month,
        )
        rows.append(
            (work_date, *date_parts, *(flags or {}).get(work_date, (0, 0, 0, 0)))
        )
    return rows


def create_arrow_table(table_or_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table whose schema is given by an input table name or a DDL string."""
    schema = to_arrow_schema(
        SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_or_ddl, rows), SCHEMAS.get(table_or_ddl, table_or_ddl)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_checkpoints(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def write_inputs(input_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def run_sql(input_dir: str, query: str, **result_tables: pa.Table) -> pa.Table:
    """Run a self-contained query in DuckDB against the input tables and any ``result_tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in result_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def query_rows(input_dir: str, query: str, **result_tables: pa.Table) -> list[tuple]:
    """Run a query with the shared views available and return its sorted rows."""
    return collect_sorted(run_sql(input_dir, with_shared_views(query), **result_tables))


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and floating-point columns last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def assert_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(expected_value, float) and actual_value != expected_value:
                assert actual_value == pytest.approx(
                    expected_value, rel=1e-9, abs=1e-7, nan_ok=True
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def assert_matches_definition(
    result: DataFrame | pa.Table, job: str, input_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition run on ``input_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(input_dir, load_job_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_close(collect_sorted(actual), collect_sorted(expected))
