"""Tests that sharding produces a balanced, deterministic and well-shuffled permutation of the records."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickcast.llm.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    fail_first_attempt,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan, collect_sorted


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_fisher_yates_positions_match_in_place_shuffle(spark):
    def random_bits(step):
        return F.xxhash64("length", step)

    lengths_df = create_df(
        spark, "length int", [(length,) for length in [*range(1, 70), 1000, 4097]]
    )
    random_values_col = F.transform(
        F.sequence(F.lit(0), F.col("length") - 1), random_bits
    )
    rotated_col = fisher_yates_positions(F.col("length"), lambda step: step - 1)
    shuffled_col = fisher_yates_positions(F.col("length"), random_bits)
    for random_values, shuffled_positions, rotated_positions in lengths_df.select(
        random_values_col, shuffled_col, rotated_col
    ).collect():
        permutation = list(range(len(random_values)))
        for step, value in enumerate(random_values):
            swap_index = value % (step + 1)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
        assert shuffled_positions == np.argsort(permutation).tolist()
        assert rotated_positions == [len(permutation) - 1, *range(len(permutation) - 1)]


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_col = fisher_yates_positions(
        F.lit(4), lambda step: F.xxhash64(F.lit(0), "id", step)
    )
    counts = [
        count
        for _, count in spark.range(24_000).groupBy(permutation_col).count().collect()
    ]
    assert counts == pytest.approx([1000] * 24, abs=130)


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, tmp_path):
    docs = [Doc(doc_id, f"text {doc_id}") for doc_id in range(2003)]
    sharded_df = shuffle_into_shards(create_docs_df(spark, docs), 7, bucket_rows=100)
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|SinglePartition", get_query_plan(sharded_df)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    rows = written_df.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 7)
    assert sorted(row[:4] for row in rows) == docs
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.08

    repartitioned_df = fail_first_attempt(
        create_docs_df(spark, docs[::-1]).repartition(3)
    )
    assert collect_sorted(
        shuffle_into_shards(repartitioned_df, 7, bucket_rows=100)
    ) == collect_sorted(written_df)
    assert collect_sorted(
        shuffle_into_shards(create_docs_df(spark, docs), 7, seed=1, bucket_rows=100)
    ) != collect_sorted(written_df)


@pytest.mark.parametrize("crowd", [0, 500])
def test_edge_case_and_duplicate_rows_get_unique_slots(spark, crowd):
    docs = make_edge_case_docs() + [Doc(1, "again")] * crowd
    input_df = with_conflicting_columns(create_docs_df(spark, docs)).withColumn(
        "SLOT", F.lit("replaced")
    )
    rows = shuffle_into_shards(input_df, 40, bucket_rows=20).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert Counter(row[:4] for row in rows) == Counter(docs)
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(create_docs_df(spark, []), 3).collect() == []
