"""Read from and write to a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pickcast.operators.upsert import deduplicate_updates
from pickcast.sources.schemas import DATE, LONG, check_schema

_TABLE_NAME = re.compile(r"(?:([A-Za-z_]\w*)\.)?([A-Za-z_]\w*)", re.ASCII)
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC options, such as ``url``, ``user`` and ``password``.

    The caller supplies the options, which are excluded from ``repr``. At most ``connections`` tasks access the
    database concurrently.
    """

    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    def columns(self, spark: SparkSession, table: str) -> StructType:
        """Return the table's schema as reported by the database."""
        return (
            self._reader(spark)
            .option("dbtable", _validate_table_name(table))
            .load()
            .schema
        )

    def primary_key(self, spark: SparkSession, table: str) -> list[str]:
        """Return the table's primary key columns, in key order."""
        with self._connect(spark) as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                *_resolve_table_identifier(connection, table)
            )
            return [
                name
                for _, name in sorted(_fetch_rows(result_set, "KEY_SEQ", "COLUMN_NAME"))
            ]

    def read(
        self, spark: SparkSession, table: str, expected_schema: StructType
    ) -> DataFrame:
        """Read the columns in ``expected_schema`` in parallel. Filters are pushed down to the database."""
        actual_schema = self.columns(spark, table)
        check_schema(table, actual_schema, expected_schema)
        properties = {**self.options, "preferTimestampNTZ": "true"}
        predicates = self._even_slices(spark, table, actual_schema)
        df = spark.read.jdbc(
            properties.pop("url"), table, predicates=predicates, properties=properties
        )
        return df.select(*(F.col(name).alias(name) for name in expected_schema.names))

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Run a SELECT statement in the database. A single task reads the result, so keep it small."""
        return self._reader(spark).option("query", statement).load()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect(spark) as connection:
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.execute(statement)
            connection.commit()

    def create(self, df: DataFrame, table: str, keys: Sequence[str] = ()) -> None:
        """Create a table from ``df``. The primary key is added after the load, which is faster."""
        spark = df.sparkSession
        schema = StructType(
            [
                StructField(col.name, col.dataType, col.name not in keys)
                for col in df.schema
            ]
        )
        self._writer(spark.createDataFrame([], schema).limit(0), table).save(
            mode="errorifexists"
        )
        self.append(df, table)
        if keys:
            self.execute(
                spark,
                f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(self._quoted(spark, keys))})",
            )

    def append(self, df: DataFrame, table: str) -> None:
        """Bulk-insert rows."""
        self._writer(df, table).save(mode="append")

    def upsert(
        self, updates_df: DataFrame, table: str, order_by: str | None = None
    ) -> None:
        """Upsert rows by primary key, keeping the update with the highest ``order_by`` value for each key.

        Executors load a staging table in parallel, and a single transaction merges it into the target, so readers see
        the change atomically. Rows staged twice by a retried task are deduplicated.
        """
        spark = updates_df.sparkSession
        target_schema = self.columns(spark, table)
        keys = self.primary_key(spark, table)
        if not keys:
            raise ValueError(
                f"an upsert needs key columns, but {table} has no primary key"
            )
        deduplicated_df = deduplicate_updates(updates_df, target_schema, keys, order_by)
        columns = self._quoted(spark, target_schema.names)
        keys = self._quoted(spark, keys)
        with self._staging(spark, table) as raw_staging, self._staging(
            spark, table
        ) as staging:
            self.append(deduplicated_df, raw_staging)
            self.execute(
                spark,
                f"INSERT INTO {staging} SELECT DISTINCT * FROM {raw_staging}",
                f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({', '.join(keys)})",
            )
            self.execute(
                spark,
                *upsert_statements(self._product(spark), table, staging, columns, keys),
            )

    @contextmanager
    def _staging(self, spark: SparkSession, table: str) -> Iterator[str]:
        """Create an empty staging table with the columns of ``table``, yield its name, and drop it on exit."""
        staging = f"staged_{uuid.uuid4().hex[:16]}"
        self.execute(
            spark, f"CREATE TABLE {staging} ({self._column_definitions(spark, table)})"
        )
        try:
            yield staging
        finally:
            self.execute(spark, f"DROP TABLE {staging}")

    def _product(self, spark: SparkSession) -> str:
        with self._connect(spark) as connection:
            return connection.getMetaData().getDatabaseProductName()

    def _even_slices(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> list[str] | None:
        """Build predicates that split a JDBC read into balanced partitions.

        IDs are split by a fixed stride. Dates are split by quantile, since outliers such as 2099 are common.
        """
        partition_field = next(
            (
                col
                for data_type in (DATE, LONG)
                for col in schema
                if col.dataType == data_type
            ),
            None,
        )
        if partition_field is None or self.connections < 2:
            return None
        [name] = self._quoted(spark, [partition_field.name])
        if partition_field.dataType == DATE:
            value = F.unix_date("v")
            stats_sql = (
                f"SELECT {name} AS v, COUNT(*) AS n FROM {table} GROUP BY {name}"
            )
        else:
            min_max_queries = (
                f"SELECT {agg_func}({name}) AS v, 1 AS n FROM {table}"
                for agg_func in ("MIN", "MAX")
            )
            value = F.col("v")
            stats_sql = " UNION ALL ".join(min_max_queries)
        fractions = [index / self.connections for index in range(1, self.connections)]
        quantiles = (
            self.query(spark, stats_sql)
            .agg(F.percentile(value, fractions, F.col("n").cast(LONG)))
            .first()[0]
        )
        if not quantiles:
            return None
        bounds = [
            _to_sql_literal(bound, partition_field)
            for bound in sorted({int(q) for q in quantiles})
        ]
        inner_predicates = [
            f"{name} > {lower} AND {name} <= {upper}"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"{name} <= {bounds[0]} OR {name} IS NULL",
            *inner_predicates,
            f"{name} > {bounds[-1]}",
        ]

    def _column_definitions(self, spark: SparkSession, table: str) -> str:
        """Return the table's column DDL in native database types. Spark would stage strings in a non-indexable type."""
        with self._connect(spark) as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            quote = connection.getMetaData().getIdentifierQuoteString()
            definitions = []
            for index in range(1, metadata.getColumnCount() + 1):
                sql_type = metadata.getColumnTypeName(index).upper()
                if "CHAR" in sql_type:
                    sql_type += f"({metadata.getPrecision(index)})"
                elif sql_type in ("DECIMAL", "NUMERIC"):
                    sql_type += (
                        f"({metadata.getPrecision(index)}, {metadata.getScale(index)})"
                    )
                definitions.append(
                    f"{_quote_identifier(metadata.getColumnName(index), quote)} {sql_type}"
                )
            return ", ".join(definitions)

    def _quoted(self, spark: SparkSession, names: Sequence[str]) -> list[str]:
        with self._connect(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [_quote_identifier(name, quote) for name in names]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(**self.options)
            .option("preferTimestampNTZ", True)
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self.options)
        return writer.options(
            dbtable=_validate_table_name(table), numPartitions=self.connections
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a JDBC connection for metadata and statements. Uncommitted changes are rolled back on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def upsert_statements(
    dialect: str, table: str, staging: str, columns: list[str], keys: list[str]
) -> list[str]:
    """Build the dialect's native upsert from a staging table, falling back to a standard UPDATE and INSERT."""
    join_condition = " AND ".join(f"s.{key} = t.{key}" for key in keys)
    column_list = ", ".join(columns)
    value_columns = [col for col in columns if col not in keys]
    select_list = ", ".join(f"s.{col}" for col in columns)
    insert = (
        f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging} s"
    )
    insert_new = (
        f"{insert} WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {join_condition})"
    )
    if not value_columns:
        return [insert_new]
    assignments = ", ".join(f"{col} = s.{col}" for col in value_columns)
    if dialect in ("MySQL", "MariaDB"):
        return [f"{insert} ON DUPLICATE KEY UPDATE {assignments}"]
    if dialect == "PostgreSQL":
        assignments = ", ".join(f"{col} = EXCLUDED.{col}" for col in value_columns)
        return [f"{insert} ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {assignments}"]
    if dialect in ("Apache Derby", "H2", "Oracle"):
        matched = f"WHEN MATCHED THEN UPDATE SET {assignments}"
        not_matched = f"WHEN NOT MATCHED THEN INSERT ({column_list})"
        return [
            f"MERGE INTO {table} t USING {staging} s ON ({join_condition}) {matched} {not_matched} VALUES ({select_list})"
        ]
    from_clause = f"FROM {staging} s WHERE {join_condition}"
    assignments = ", ".join(
        f"{col} = (SELECT s.{col} {from_clause})" for col in value_columns
    )
    return [
        f"UPDATE {table} t SET {assignments} WHERE EXISTS (SELECT 1 {from_clause})",
        insert_new,
    ]


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


def _resolve_table_identifier(
    connection: JavaObject, table: str
) -> tuple[str | None, str | None, str]:
    """Return a table's catalog, schema and name, in the case the database uses for unquoted identifiers."""
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    qualifier, name = _TABLE_NAME.fullmatch(_validate_table_name(table)).groups()
    if metadata.supportsSchemasInTableDefinitions():
        return connection.getCatalog(), qualifier or connection.getSchema(), name
    return qualifier or connection.getCatalog(), None, name


def _fetch_rows(result_set: JavaObject, *columns: str) -> Iterator[tuple]:
    while result_set.next():
        yield tuple(result_set.getObject(col) for col in columns)


def _quote_identifier(name: str, quote: str) -> str:
    return quote + name.replace(quote, quote * 2) + quote


def _to_sql_literal(value: int, column: StructField) -> str:
    return (
        f"{{d '{_EPOCH + timedelta(days=value)}'}}"
        if column.dataType == DATE
        else str(value)
    )
