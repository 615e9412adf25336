"""Tests for JDBC reads and upserts. Derby runs embedded in the Spark JVM, so no server is needed."""

import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from pickcast.columns import SLOT, WAREHOUSE_DAY_KEYS
from pickcast.plans.accuracy import forecast_accuracy
from pickcast.plans.schedule import scheduled_run
from pickcast.sources.database import Database, upsert_statements
from pickcast.sources.inputs import read_table
from pickcast.sources.schemas import SCHEMAS, SchemaError
from tests.support import LOADED_AT, day, create_df, collect_sorted, weekdays

MONDAY = day("2019-01-07")
# Dummy credentials for testing only.
PASSWORD = "not-a-real-password"


@pytest.fixture
def database():
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    return Database(
        {"url": url, "user": "planner", "password": PASSWORD}, connections=4
    )


def list_tables(spark, database) -> list[tuple]:
    return collect_sorted(
        database.query(
            spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
    )


def test_read_partitions_are_balanced_despite_outlier_dates(spark, database):
    days = [
        *weekdays("2019-01-01", "2019-05-31"),
        day("1970-01-01"),
        day("2099-12-31"),
        None,
    ]
    source_df = create_df(
        spark, "item_lines", [(1, work_date, 1, 1, LOADED_AT) for work_date in days]
    )
    database.create(source_df, "item_lines")
    result_df = read_table(spark, database, "item_lines")
    assert collect_sorted(result_df) == collect_sorted(source_df)
    partition_sizes = [
        size
        for _, size in collect_sorted(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 4 and max(partition_sizes) - min(partition_sizes) <= 3
    )


def test_validates_schema_table_name_and_primary_key(spark, database):
    database.create(
        create_df(spark, "warehouse_id int, work_date date", [(1, MONDAY)]),
        "stored_forecasts",
    )
    with pytest.raises(
        SchemaError, match="warehouse_id is int, not bigint; column forecast is missing"
    ):
        read_table(spark, database, "stored_forecasts")
    with pytest.raises(ValueError, match="not a plain table name"):
        database.columns(spark, "forecasts; DROP TABLE forecasts")
    with pytest.raises(ValueError, match="no primary key"):
        database.upsert(create_df(spark, "stored_forecasts", []), "stored_forecasts")


@pytest.mark.parametrize(
    "product", ["Apache Derby", "one without an upsert of its own"]
)
def test_upsert_uses_table_metadata_and_deduplicates_staged_rows(
    spark, database, monkeypatch, product
):
    monkeypatch.setattr(Database, "_product", lambda *_: product)
    columns = "forecast DOUBLE, work_hour SMALLINT, work_date DATE, equipment VARCHAR(20), warehouse_id INT"
    database.execute(
        spark,
        f"CREATE TABLE slots ({columns}, PRIMARY KEY ({', '.join(SLOT)}))",
        "INSERT INTO slots VALUES (1, 9, '2019-01-07', 'TOTE', 1), (2, 10, '2019-01-07', 'TOTE', 1)",
    )
    original_append = Database.append
    monkeypatch.setattr(
        Database,
        "append",
        lambda self, df, table: original_append(self, df.union(df), table),
    )
    schema = "warehouse_id bigint, equipment string, work_date date, work_hour int, forecast double"
    database.upsert(
        create_df(
            spark, schema, [(1, "TOTE", MONDAY, 9, None), (1, "O'HARE", MONDAY, 9, 3.0)]
        ),
        "slots",
    )
    result_df = database.query(
        spark, "SELECT equipment, work_hour, forecast FROM slots"
    )
    assert collect_sorted(result_df) == [
        ("O'HARE", 9, 3.0),
        ("TOTE", 9, None),
        ("TOTE", 10, 2.0),
    ]


def test_on_conflict_statement_upserts_rows():
    with duckdb.connect() as connection:
        connection.execute("CREATE TABLE target (id INT PRIMARY KEY, lines INT)")
        connection.execute("INSERT INTO target VALUES (1, 1), (2, 2)")
        connection.execute(
            "CREATE TABLE staged AS FROM (VALUES (2, NULL), (3, 3)) AS sent (id, lines)"
        )
        connection.execute(
            *upsert_statements(
                "PostgreSQL", "target", "staged", ["id", "lines"], ["id"]
            )
        )
        assert connection.sql("FROM target ORDER BY id").fetchall() == [
            (1, 1),
            (2, None),
            (3, 3),
        ]


def test_failed_upsert_rolls_back_and_drops_staging_table(spark, database):
    database.create(
        create_df(spark, "stored_forecasts", [(1, MONDAY, 1.0)]),
        "forecasts",
        WAREHOUSE_DAY_KEYS,
    )
    database.execute(
        spark, 'ALTER TABLE forecasts ADD CONSTRAINT is_positive CHECK ("forecast" > 0)'
    )
    with pytest.raises(Exception, match="IS_POSITIVE"):
        database.upsert(
            create_df(spark, "stored_forecasts", [(1, MONDAY, 5.0), (2, MONDAY, -1.0)]),
            "forecasts",
        )
    assert collect_sorted(
        database.read(spark, "forecasts", SCHEMAS["stored_forecasts"])
    ) == [(1, MONDAY, 1.0)]
    assert list_tables(spark, database) == [("FORECASTS",)]
