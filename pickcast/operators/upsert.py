"""Conform DataFrames to a target schema and upsert them by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from pickcast.functions.parsing import parse_text
from pickcast.functions.scalars import any_null
from pickcast.operators.filters import compute_once

# Change types: overwrite, increment or delete the row for a key.
PUT, ADD, DROP = "put", "add", "drop"


def conform_to_target(
    df: DataFrame,
    target_schema: StructType,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add or cast columns in ``df`` to match the target schema, preserving any extra columns.

    Columns are matched case-insensitively by name, or through ``column_mapping``, which maps target columns to
    source columns. Strings are parsed strictly, and invalid values become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    conversions = {}
    for field in target_schema:
        source = source_fields.get(
            (column_mapping or {}).get(field.name, field.name).lower()
        )
        if source is None:
            raise ValueError(
                f"nothing feeds the target column {field.name}; the rows have {df.columns}"
            )
        if (source.name, source.dataType) != (field.name, field.dataType):
            value = F.col(source.name)
            is_string = isinstance(source.dataType, StringType)
            conversions[field.name] = (
                parse_text(value, field.dataType)
                if is_string
                else value.cast(field.dataType)
            )
    return compute_once(df, conversions) if conversions else df


def deduplicate_updates(
    updates: DataFrame,
    target_schema: StructType,
    keys: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Conform updates to the target schema and keep the row with the highest ``order_by`` per key.

    DataFrames are unordered, so duplicate keys without an ordering value fail the job, as do null keys. Uses an
    aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    if not keys:
        raise ValueError("an upsert needs key columns")
    value_cols = [name for name in target_schema.names if name not in keys]
    latest_values = (
        (F.max_by(name, order_by) if order_by else F.first(name)).alias(name)
        for name in value_cols
    )
    is_ordered = F.count("*") == (F.count(order_by) if order_by else 1)
    error_message = F.concat(
        F.lit("null key, or repeated key without an order: "),
        F.struct(*keys).cast("string"),
    )
    return (
        conform_to_target(updates, target_schema)
        .groupBy(*keys)
        .agg(is_ordered.alias("is_ordered"), *latest_values)
        .where(
            F.assert_true(F.col("is_ordered") & ~any_null(keys), error_message).isNull()
        )
        .select(target_schema.names)
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Insert rows for new keys and overwrite the non-key columns of existing rows, including with nulls.

    If a key has multiple updates, the one with the highest ``order_by`` is applied. If the target also has that
    column, existing rows are compared too, so a late or replayed update cannot overwrite a newer row.
    """
    value_cols = [name for name in target.columns if name not in keys]
    latest_updates = deduplicate_updates(updates, target.schema, keys, order_by).select(
        *keys, F.struct(value_cols).alias("update")
    )
    joined = target.select(*keys, F.struct(value_cols).alias("stored")).join(
        latest_updates, list(keys), "full"
    )
    merged_row = F.coalesce("update", "stored")
    if order_by in value_cols:
        merged_row = F.when(
            F.col("stored")[order_by] > F.col("update")[order_by], F.col("stored")
        ).otherwise(merged_row)
    return joined.select(
        *(
            merged_row[name].alias(name) if name in value_cols else name
            for name in target.columns
        )
    )


def compact_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact each key's changes into a single ``change`` equivalent to applying them in ``version`` order.

    A PUT or DROP supersedes all earlier changes, and numeric values from later ADDs are summed on top of it. Assumes
    at most one change per key and version.
    """
    change = F.col("change")
    version = F.col("version")
    last_reset = F.max(F.when(change != ADD, version)).over(Window.partitionBy(*keys))
    active_changes = changes.withColumn("last_reset", last_reset).where(
        version >= F.zeroifnull("last_reset")
    )
    agg_exprs = (
        (F.sum if isinstance(field.dataType, NumericType) else F.max)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in changes.drop(*keys, "change", "version").schema
    )
    net_change = (
        F.when(F.every(change == ADD), ADD)
        .when(F.every(change == DROP), DROP)
        .otherwise(PUT)
    )
    return active_changes.groupBy(*keys).agg(
        *agg_exprs, net_change.alias("change"), F.max(version).alias("version")
    )
