"""Shuffle records into shards with a two-pass external shuffle, using only DataFrame functions.

Seeded hashes distribute the records uniformly into buckets that fit in memory, and each bucket gets a Fisher-Yates
shuffle. Concatenating the buckets gives a uniform permutation of the records, which is split into equal-sized shards.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickcast.llm.rows import (
    all_columns,
    find_hot_keys,
    row_key,
    make_temp_column_names,
    with_running_total,
    with_salted_hash,
)
from pickcast.workspace import checkpointed, release_checkpoints

_RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return a record's size in bytes: the UTF-8 length of its text (zero if null) plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _RECORD_OVERHEAD


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 4 << 20,
    bucket_rows: int = 1 << 14,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based position within the shard. Shard sizes differ by at most one record.

    Every row gets a unique position, regardless of nulls or duplicates. With fewer rows than shards, some shards are
    empty. The order depends only on the rows and the arguments. A bucket's expected size is at most ``bucket_bytes``
    and ``bucket_rows``. One scan sizes the buckets; the full records are shuffled only once.

    Empty input gives empty output. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, hash_col, bucket_col, layout_col, position_col = make_temp_column_names(
        df, "key", "scatter", "bucket", "layout", "place"
    )
    keyed_df = df.withColumn(key_col, row_key(df))
    sizes_df = checkpointed(keyed_df.select(key_col, record_size().alias("size")))
    total_rows, total_bytes = sizes_df.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(
        1,
        math.ceil(total_rows / bucket_rows),
        math.ceil((total_bytes or 0) / bucket_bytes),
    )
    hot_keys_df = find_hot_keys(sizes_df, key_col, max(1, total_rows // num_buckets))

    def assign_buckets(input_df: DataFrame) -> DataFrame:
        return with_salted_hash(
            input_df, key_col, hash_col, seed, hot_keys_df
        ).withColumn(bucket_col, F.pmod(hash_col, F.lit(num_buckets)))

    offsets_df = with_running_total(
        assign_buckets(sizes_df).groupBy(bucket_col).count(),
        [bucket_col],
        F.col("count"),
        "start",
    )
    release_checkpoints(sizes_df)
    permutation = fisher_yates_positions(
        F.col("count"), lambda step: F.xxhash64(F.lit(seed), bucket_col, step)
    )
    # Repartition first so that each bucket's permutation is generated by the task that holds its records.
    layouts_df = offsets_df.repartition(bucket_col).select(
        bucket_col, F.struct("start", permutation.alias("order")).alias(layout_col)
    )

    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(hash_col, key_col))
        - 1
    )
    # Force a sort-merge join: the layouts grow with the record count, so they must never be broadcast.
    positioned_df = (
        assign_buckets(keyed_df)
        .withColumn(position_col, index_in_bucket)
        .join(layouts_df.hint("merge"), bucket_col)
    )
    positioned_df = positioned_df.withColumn(
        position_col,
        F.col(layout_col)["start"] + F.col(layout_col)["order"][F.col(position_col)],
    )
    shard = F.call_function(
        "div", F.col(position_col) * num_shards, F.lit(max(total_rows, 1))
    )
    shard_start = F.call_function(
        "div", shard * total_rows + num_shards - 1, F.lit(num_shards)
    )
    positioned_df = positioned_df.select(*all_columns(df), position_col)
    return positioned_df.withColumns(
        {"shard": shard.cast("int"), "slot": F.col(position_col) - shard_start}
    ).drop(position_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write records to a new Parquet directory, partitioned by shard with files sorted by slot, without another shuffle.

    Each file holds whole buckets, so reading a shard's files sequentially also gives a shuffled stream.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def fisher_yates_positions(
    length: Column, random_bits: Callable[[Column], Column]
) -> Column:
    """Return the final position of each of ``length`` elements after a Fisher-Yates shuffle.

    Step ``i`` swaps position ``i`` with ``random_bits(i) mod (i + 1)``. Spark arrays are immutable, so the swaps are
    traced rather than applied, avoiding a copy per swap. Step ``i`` creates two moves: move ``length + i`` puts element
    ``i`` at the random position, and move ``i`` puts the displaced element at position ``i``. When a later step writes
    to the same position, the earlier move points to that step's displacement move. Pointer jumping then resolves each
    element's final position.
    """
    length = length.cast("int")
    steps = F.sequence(F.lit(0), length - 1)

    def build_move(position: Column, step: Column, move_id: Column) -> Column:
        return F.struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            move_id.alias("number"),
        )

    def build_pointer(move: Column, next_move: Column) -> Column:
        """Point to the element's next move, or to its final position encoded as a negative number."""
        target = F.when(
            next_move["place"] == move["place"], next_move["step"]
        ).otherwise(-1 - move["place"])
        return F.struct(move["number"].alias("number"), target.alias("target"))

    displacements = F.transform(steps, lambda step: build_move(step, step, step))
    insertions = F.transform(
        steps,
        lambda step: build_move(
            F.pmod(random_bits(step), step + 1), step, length + step
        ),
    )
    moves = F.sort_array(F.concat(displacements, insertions))
    pointers = F.sort_array(
        F.zip_with(moves, F.slice(moves, 2, 2 * length), build_pointer)
    )["target"]
    resolved_pointers = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(length))),
        pointers,
        lambda acc, _: F.transform(
            acc, lambda pointer: F.when(pointer < 0, pointer).otherwise(acc[pointer])
        ),
    )
    return F.transform(
        F.slice(resolved_pointers, length + 1, length), lambda pointer: -1 - pointer
    )
