"""Output table definitions and their paths within an output folder."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from pickcast.columns import MEMBER_DAY_KEYS, SLOT, TIER_DAY_KEYS, WAREHOUSE_DAY_KEYS
from pickcast.sources.schemas import DOUBLE, INT, LONG, SCHEMAS, TEXT, schema_of
from pickcast.sources.tables import KeyedTable, LoadedTable, Table
from pickcast.workspace import resolve_output_folder

DAILY_REPORTS = "daily_holdout"
BAND_COLUMNS = {
    "member_count": LONG,
    "mean_forecast": DOUBLE,
    "lower_bound": DOUBLE,
    "upper_bound": DOUBLE,
}
_INPUT_TYPES = {
    field.name: field.dataType for schema in SCHEMAS.values() for field in schema
}


class Outputs:
    """The tables and report folders under one output folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of a table or report folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return a table that is overwritten in full. Can also be used to read a keyed table."""
        return Table(self.spark, self.path(name))

    def loaded(self, name: str) -> LoadedTable:
        """Return a table with a quarantine for rejected rows."""
        return LoadedTable(self.spark, self.path(name))

    def keyed(
        self, name: str, keys: Sequence[str], **value_types: DataType
    ) -> KeyedTable:
        """Return a keyed table whose key column types come from the input schemas."""
        schema = schema_of(**{key: _INPUT_TYPES[key] for key in keys}, **value_types)
        return KeyedTable(self.spark, self.path(name), schema, keys)

    @property
    def daily_forecasts(self) -> KeyedTable:
        return self.keyed("daily_forecasts", WAREHOUSE_DAY_KEYS, forecast=DOUBLE)

    @property
    def hourly_forecasts(self) -> KeyedTable:
        return self.keyed("hourly_forecasts", SLOT, forecast=DOUBLE)

    @property
    def hourly_totals(self) -> KeyedTable:
        return self.keyed(
            "hourly_totals",
            SLOT,
            line_count=LONG,
            row_count=LONG,
            earlier_count=LONG,
            later_rows=LONG,
        )

    @property
    def tier_members(self) -> KeyedTable:
        return self.keyed("tier_members", MEMBER_DAY_KEYS, attempt=INT, forecast=DOUBLE)

    @property
    def forecast_bands(self) -> KeyedTable:
        return self.keyed("forecast_bands", TIER_DAY_KEYS, **BAND_COLUMNS)

    @property
    def rejected_writes(self) -> KeyedTable:
        payload_types = {
            field.name: field.dataType
            for field in SCHEMAS["forecast_updates"]
            if field.name != "write_id"
        }
        return self.keyed("rejected_writes", ["write_id"], **payload_types, status=TEXT)
