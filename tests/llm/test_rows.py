"""Tests for the row key, salting, skew join, running total and batching helpers."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from pickcast.llm.batches import map_groups, iter_chunk_slices
from pickcast.llm.rows import (
    find_hot_keys,
    row_key,
    aggregate_for_skew_join,
    with_running_total,
    with_salted_hash,
)
from tests.support import create_df, get_query_plan, collect_sorted


def test_row_key_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = create_df(
        spark,
        "a string, b string",
        [(None, "x"), ("x", None), ("", "x"), ("x", ""), ("x", ""), (None, None)],
    )
    assert df.select(row_key(df)).distinct().count() == 5


def test_salts_only_hot_keys_and_preserves_all_rows(spark):
    df = create_df(spark, "word string", [("crowd",)] * 300 + [("pair",)] * 2)
    keyed_df = df.withColumn("key", row_key(df))
    salted_df = with_salted_hash(
        keyed_df, "key", "scatter", 0, find_hot_keys(keyed_df, "key", 10)
    )
    counts_df = salted_df.groupBy("word").agg(F.count("*"), F.count_distinct("scatter"))
    assert collect_sorted(counts_df) == [("crowd", 300, 300), ("pair", 2, 1)]


def test_salting_distributes_large_hot_key_across_partitions(spark):
    keyed_df = spark.range(200_000).select(F.lit("crowd").alias("key"))
    salted_df = with_salted_hash(
        keyed_df, "key", "scatter", 0, find_hot_keys(keyed_df, "key", 10)
    )
    table = salted_df.select("scatter", F.spark_partition_id().alias("task")).toArrow()
    assert len(table) == len(table["scatter"].unique()) == 200_000
    assert max(Counter(table["task"].to_pylist()).values()) < 100_000


def test_running_total_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals_df = with_running_total(
        session.range(500), ["id"], F.col("id") % 7, "before"
    )
    assert collect_sorted(totals_df) == list(
        zip(range(500), accumulate((i % 7 for i in range(500)), initial=0))
    )
    assert "SinglePartition" not in get_query_plan(totals_df)


def test_join_to_aggregate_uses_skew_join_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    df = session.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 9 = 0, id, 1) AS key"
    )
    joined_df = df.join(
        aggregate_for_skew_join(df, "key", F.min("id").alias("least")), "key"
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def count_rows(groups):
        return groups.group_by("key").aggregate([([], "count_all")])

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    group_sizes_df = map_groups(df, "key", [], count_rows, "key long, rows long")
    assert collect_sorted(group_sizes_df) == sorted(
        Counter(int(i**0.5) for i in range(400)).items()
    )


def test_chunk_slices_cover_batch_in_order():
    texts = pa.array([b"x" * size for size in (0, 600_000, 600_000, 3_000_000, 1, 0)])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts)] == [
        (0, 2),
        (2, 3),
        (3, 6),
    ]
    assert list(iter_chunk_slices(texts[:0])) == []
