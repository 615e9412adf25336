"""Read the input tables from a directory of Parquet tables or from a database."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pickcast.sources.database import Database
from pickcast.sources.folders import Folder
from pickcast.sources.schemas import SCHEMAS, check_schema


@dataclass(frozen=True)
class Subset:
    """A source filtered to the warehouses or items that a job should process. ``None`` means no filter."""

    source: str | Database
    warehouses: Sequence[int] | None = None
    items: Sequence[int] | None = None


# A directory with a <table>.parquet file or subdirectory per table, a database with tables of the same names, or a
# subset of either.
Source = str | Database | Subset


def unwrap_subset(source: Source) -> str | Database:
    """Return the underlying, unfiltered source."""
    return source.source if isinstance(source, Subset) else source


def is_in_subset(source: Source, df: DataFrame) -> Column:
    """Build a predicate for rows in the source's subset, skipping filters on columns that ``df`` lacks."""
    predicate = F.lit(True)
    if isinstance(source, Subset):
        for column, ids in (
            ("warehouse_id", source.warehouses),
            ("item_id", source.items),
        ):
            if ids is not None and column in df.columns:
                predicate &= F.col(column).isin(list(ids))
    return predicate


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with its declared schema. Raises ``SchemaError`` on a missing column or type mismatch."""
    if isinstance(source, Subset):
        df = read_table(spark, source.source, table)
        return df.where(is_in_subset(source, df))
    if isinstance(source, Database):
        return source.read(spark, table, SCHEMAS[table])
    check_table_schemas(spark, source, [table])
    return spark.read.schema(SCHEMAS[table]).parquet(_path(source, table))


def get_table_schema(spark: SparkSession, source: Source, table: str) -> StructType:
    """Return a table's actual schema, or its declared schema if the directory has no files yet."""
    source = unwrap_subset(source)
    if isinstance(source, Database):
        return source.columns(spark, table)
    try:
        return spark.read.parquet(_path(source, table)).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return SCHEMAS[table]


def check_table_schemas(
    spark: SparkSession, source: Source, tables: Iterable[str]
) -> None:
    """Validate tables against their declared schemas. The Parquet reader would fill missing columns with nulls."""
    for table in tables:
        check_schema(table, get_table_schema(spark, source, table), SCHEMAS[table])


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, validating its schema if the table already exists."""
    if Folder(spark, str(folder)).has(f"{table}.parquet"):
        check_table_schemas(spark, folder, [table])
    # By default, Spark would skip files that arrive with a modification time more than a week old.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can match either a single file or a directory.
    return reader.parquet(_path(folder, "{" + table + "}"))


def _path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"
