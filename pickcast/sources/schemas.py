"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pickcast.columns import DATE_PARTS, HOLIDAY_FLAGS

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIME = DateType(), TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an expected column is missing from a table or has the wrong type."""


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "work_calendar": schema_of(
        work_date=DATE, **dict.fromkeys((*DATE_PARTS, *HOLIDAY_FLAGS), INT)
    ),
    "daily_lines": schema_of(
        warehouse_id=LONG, work_date=DATE, line_count=LONG, loaded_at=TIME
    ),
    "hourly_lines": schema_of(
        warehouse_id=LONG,
        equipment=TEXT,
        work_date=DATE,
        work_hour=INT,
        line_count=LONG,
        loaded_at=TIME,
    ),
    "tier_lines": schema_of(
        warehouse_id=LONG, tier=TEXT, work_date=DATE, line_count=LONG, loaded_at=TIME
    ),
    "item_lines": schema_of(
        item_id=LONG, work_date=DATE, warehouse_id=LONG, order_id=LONG, loaded_at=TIME
    ),
    "excluded_days": schema_of(excluded_date=DATE, reason=TEXT),
    "excluded_series_days": schema_of(
        warehouse_id=LONG, excluded_date=DATE, reason=TEXT
    ),
    "excluded_slots": schema_of(
        warehouse_id=LONG, equipment=TEXT, excluded_date=DATE, excluded_hour=INT
    ),
    "tier_members": schema_of(
        row_id=LONG,
        warehouse_id=LONG,
        work_date=DATE,
        member_no=INT,
        tier=TEXT,
        forecast=DOUBLE,
        loaded_at=TIME,
    ),
    "stored_forecasts": schema_of(warehouse_id=LONG, work_date=DATE, forecast=DOUBLE),
    "forecast_updates": schema_of(
        write_id=LONG,
        warehouse_id=LONG,
        date_text=TEXT,
        forecast_text=TEXT,
        loaded_at=TIME,
    ),
    "report_files": schema_of(file_name=TEXT, file_text=TEXT),
}


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name.lower())
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected:
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
