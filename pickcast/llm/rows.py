"""Pure DataFrame utilities to hash, replicate, salt and number rows whose IDs may be null or duplicated."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickcast.workspace import broadcast_if_few_rows, checkpointed

_REPEAT_CHUNK_SIZE = 1 << 14


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, appending underscores until none collides with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while existing_names.intersection(names):
        names = tuple(f"{name}_" for name in names)
    return list(names)


def all_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` in order, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_key(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns as a struct of two longs. Null is distinct from every other value."""
    hash_inputs = [
        part for column in columns for part in (column.isNull(), column.cast("string"))
    ]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def row_key(df: DataFrame) -> Column:
    """Return the content key over all columns. Rows with the same key are interchangeable."""
    return content_key(*all_columns(df))


def repeat_rows(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Emit each distinct row N times, where N is the sum of ``copies`` for its ``row_key`` in ``counts_df``."""
    key_col, copies_col = make_temp_column_names(df, "row_key", "copies")
    copies_df = (
        counts_df.where(F.col("copies") > 0)
        .groupBy(F.col("row_key").alias(key_col))
        .agg(F.sum("copies").alias(copies_col))
    )
    matched_df = (
        df.withColumn(key_col, row_key(df))
        .dropDuplicates([key_col])
        .join(copies_df, key_col)
    )
    return matched_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def aggregate_for_skew_join(
    df: DataFrame, key_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame with potentially skewed keys.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly from a shuffle.
    Also grouping by a hash of the key prevents the join from reusing this aggregate's partitioning.
    """
    return (
        df.groupBy(key_col, F.xxhash64(key_col).alias("key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
    )


def find_hot_keys(df: DataFrame, key_col: str, threshold: int) -> DataFrame | None:
    """Return the row keys that occur more than ``threshold`` times, with their counts, or None if there are none."""
    hot_keys_df = df.groupBy(key_col).count().where(F.col("count") > threshold)
    return (
        broadcast_if_few_rows(checkpointed(hot_keys_df))
        if hot_keys_df.count()
        else None
    )


def with_salted_hash(
    df: DataFrame,
    key_col: str,
    output_col: str,
    seed: int,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Add a seeded hash of the row key that depends on row content, not on partitioning.

    Identical rows would share a hash and skew a single task. Rows whose key is in ``hot_keys_df`` are therefore
    deduplicated, then exploded back to their original count with a distinct salt per copy.
    """
    salted_df = df.withColumn(output_col, F.lit(0).cast("long"))
    if hot_keys_df is not None:
        hot_keys_df = hot_keys_df.toDF(key_col, output_col)
        hot_rows_df = _explode_repeats(
            df.join(hot_keys_df, key_col).dropDuplicates([key_col]), key_col, output_col
        )
        salted_df = salted_df.join(hot_keys_df, key_col, "left_anti").unionByName(
            hot_rows_df
        )
    return salted_df.withColumn(
        output_col, F.xxhash64(F.lit(seed), key_col, output_col)
    )


def _explode_repeats(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Explode each row into ``count_col`` copies, numbered from 1 in that column. Large counts span multiple tasks."""
    (chunk_start_col,) = make_temp_column_names(df, "first")
    chunk_starts = F.sequence(F.lit(1), count_col, F.lit(_REPEAT_CHUNK_SIZE))
    # Without an explicit partition count, Spark would coalesce these small partitions before the final explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = df.withColumn(chunk_start_col, F.explode(chunk_starts)).repartition(
        num_partitions, key_col, chunk_start_col
    )
    copy_numbers = F.sequence(
        chunk_start_col,
        F.least(count_col, F.col(chunk_start_col) + _REPEAT_CHUNK_SIZE - 1),
    )
    return chunks_df.withColumn(count_col, F.explode(copy_numbers)).drop(
        chunk_start_col
    )


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value`` over all preceding rows, without a single-partition window.

    Rows are range-partitioned, and only one total per partition is collected to the driver.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range_no").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.sum(value).over(window) - value
    ).drop("range_no")
