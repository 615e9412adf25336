"""Tests that suffix and record ranks computed across blocks match an in-memory sort."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickcast.llm.sample_sort import packed, rank_records, tuple_order, unpack_array
from pickcast.llm.suffix_array import compute_suffix_ranks


def dense_rank(values: list) -> list[int]:
    rank_by_value = {value: rank for rank, value in enumerate(sorted(set(values)))}
    return [rank_by_value[value] for value in values]


def assert_ranks(ranked_df, records: list[tuple]) -> None:
    ranks = [
        rank
        for block in ranked_df.toArrow().sort_by("block")["ranks"]
        for rank in unpack_array(block).tolist()
    ]
    counts = Counter(records)
    assert dense_rank(ranks) == dense_rank(records)
    assert [rank % 2 for rank in ranks] == [counts[record] > 1 for record in records]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**31, 2**62, 2**63 - 1])] * 4),
        max_size=40,
    )
)
def test_tuple_order_matches_dense_rank_for_int64_values(records):
    assert tuple_order(
        np.array(records, np.int64).reshape(-1, 4).T
    ).tolist() == dense_rank(records)


def test_hot_key_does_not_skew_range_partitions(spark):
    def order_with_size_check(records):
        assert records.shape[1] < 1500
        return tuple_order(records)

    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((30, 600)) < 0.5, 77, rng.integers(0, 20_000, (30, 600))
    )
    blocks_df = spark.createDataFrame(
        list(enumerate(map(packed, values))), "block long, numbers binary"
    )
    ranked_df = rank_records(
        blocks_df,
        lambda numbers: numbers.astype(np.int64)[None],
        order_with_size_check,
        range_rows=400,
    )
    assert_ranks(ranked_df, [(value,) for value in values.ravel().tolist()])


@pytest.mark.parametrize("length", [7, 8, 9, 10, 31, 200])
def test_suffixes_are_ranked_by_prefix_across_blocks(spark, length):
    rng = np.random.default_rng(length)
    rows = []
    prefixes = []
    for block_id, size in enumerate(
        [1, length - 1, length, length + 1, length + 2, *range(500, 506)]
    ):
        # Use nearly periodic texts so that suffixes share long prefixes and first mismatches occur at every depth.
        symbols = np.where(
            rng.random(size) < 1 / length,
            rng.choice([0, 1, 255, 2**40], size),
            np.arange(size) % 2,
        )
        suffix_mask = (np.arange(size) + length <= size) & (rng.random(size) < 0.8)
        rows.append((block_id, packed(symbols), packed(suffix_mask)))
        prefixes += [
            tuple(symbols[start : start + length].tolist())
            for start in np.flatnonzero(suffix_mask)
        ]
    blocks_df = spark.createDataFrame(rows, "block long, symbols binary, wanted binary")
    assert_ranks(compute_suffix_ranks(blocks_df, length, range_rows=200), prefixes)
