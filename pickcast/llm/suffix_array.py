"""Distributed suffix sorting with the DC3 algorithm (difference cover {1, 2} modulo 3).

Follows Kärkkäinen, Sanders and Burkhardt (2006), with each sort implemented as a sample sort across all blocks, as in
Kulla and Sanders (2007):

1. Sort the triples at positions 1 or 2 modulo 3, and use their ranks as lexicographic names.
2. The names form a reduced text of two thirds the size. Sort its suffixes recursively to rank the sampled suffixes.
3. Merge in the remaining suffixes: for any two positions, a shift of at most two symbols puts both in the sample.

Suffixes are compared by a fixed-length prefix, so recursion depth depends on that length, not on the size of the text.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.llm.sample_sort import packed, rank_records, tuple_order, unpack_array
from pickcast.workspace import checkpointed, release_checkpoints

# A merge record holds two head symbols, the sample ranks at three positions, and the tail those ranks do not cover.
_HEAD = 2
# Prefixes up to this length are no wider than a merge record, so they are sorted directly.
_DIRECT_LENGTH = 7


def compute_suffix_ranks(
    blocks_df: DataFrame, length: int, range_rows: int, of_bytes: bool = False
) -> DataFrame:
    """Rank suffixes by their first ``length`` symbols and return a checkpointed DataFrame of ``block`` and ``ranks``.

    ``blocks_df`` has ``block``, its packed ``symbols``, and a packed ``wanted`` mask of the suffixes to rank, each at
    least ``length`` symbols long. Ranks preserve prefix order across blocks. A rank is odd if its suffix shares its
    prefix with another ranked suffix. Each task sorts one block or about ``range_rows`` suffixes at a time.
    If ``of_bytes`` is set, each byte triple is encoded directly as an integer, which skips the first sort.
    """
    text_df = checkpointed(blocks_df)
    if length <= _DIRECT_LENGTH:
        sort_input_df = text_df
        records_fn = partial(_build_prefix_records, length=length)
        order_fn = tuple_order
    else:
        num_triples = (length - _HEAD) // 3
        sample_ranks_df = compute_suffix_ranks(
            _build_reduced_text(text_df, range_rows, of_bytes), num_triples, range_rows
        )
        sort_input_df = checkpointed(
            text_df.join(sample_ranks_df.hint("merge"), "block")
        )
        release_checkpoints(text_df, sample_ranks_df)
        records_fn = partial(_build_merge_records, tail=range(3 * num_triples, length))
        order_fn = _rank_merge_records
    ranks_df = checkpointed(
        rank_records(sort_input_df, records_fn, order_fn, range_rows)
    )
    release_checkpoints(sort_input_df)
    return ranks_df


def _build_reduced_text(
    text_df: DataFrame, range_rows: int, of_bytes: bool
) -> DataFrame:
    """Build the blocks of the reduced text, whose symbols are the lexicographic names of the sampled triples."""
    sample_mask = _map_packed_column("wanted", _needed_sample_mask)
    if of_bytes:
        return text_df.select(
            "block", _map_packed_column("symbols", _encode_triples), sample_mask
        )
    triple_ranks_df = rank_records(
        text_df.drop("wanted"), _get_sampled_triples, tuple_order, range_rows
    ).toDF("block", "symbols")
    return triple_ranks_df.join(
        text_df.select("block", sample_mask).hint("merge"), "block"
    )


def _map_packed_column(column: str, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf("binary")
    def map_arrays(values: pa.Array) -> pa.Array:
        return pa.array(
            [packed(func(unpack_array(value))) for value in values], pa.binary()
        )

    return map_arrays(column).alias(column)


def _build_prefix_records(
    symbols: np.ndarray, wanted: np.ndarray, length: int
) -> np.ndarray:
    return _fields(np.flatnonzero(wanted), (symbols, range(length)))


def _fields(positions: np.ndarray, *sources: tuple[np.ndarray, range]) -> np.ndarray:
    """Build one record per position from the values at the given offsets, clipping indices to the last element."""
    fields = [
        values.take(positions + offset, mode="clip")
        for values, offsets in sources
        for offset in offsets
    ]
    return np.array(fields, np.int64)


def _get_sample_positions(size: int) -> np.ndarray:
    """Return the sample positions in the order they appear in the reduced text."""
    return np.concatenate((np.arange(1, size, 3), np.arange(2, size, 3)))


def _get_sampled_triples(symbols: np.ndarray) -> np.ndarray:
    return _fields(_get_sample_positions(len(symbols)), (symbols, range(3)))


def _encode_triples(symbols: np.ndarray) -> np.ndarray:
    first, second, third = _get_sampled_triples(symbols)
    return first << 16 | second << 8 | third


def _needed_sample_mask(wanted: np.ndarray) -> np.ndarray:
    """Return a mask of the sample positions at most two symbols after the start of a ``wanted`` suffix."""
    is_needed = wanted.copy()
    for shift in (1, 2):
        is_needed[shift:] |= wanted[:-shift]
    return is_needed[_get_sample_positions(len(wanted))]


def _build_merge_records(
    symbols: np.ndarray, wanted: np.ndarray, ranks: np.ndarray, tail: range
) -> np.ndarray:
    """Build a merge record for each ``wanted`` suffix. Of its three ranks, the one at the unsampled position is zero."""
    rank_by_position = np.zeros(len(symbols), np.int64)
    rank_by_position[
        _get_sample_positions(len(symbols))[_needed_sample_mask(wanted)]
    ] = ranks
    return _fields(
        np.flatnonzero(wanted),
        (symbols, range(_HEAD)),
        (rank_by_position, range(3)),
        (symbols, tail),
    )


def _rank_merge_records(records: np.ndarray) -> np.ndarray:
    """Rank each suffix by counting the suffixes smaller than it.

    Each shift moves two of the three residue classes modulo 3 into the sample and sorts their suffixes together. A
    suffix takes part in two such sorts, so its own class is subtracted from one of them to avoid double counting.
    """
    head, ranks, tail = np.split(records, [_HEAD, _HEAD + 3])
    num_smaller = np.zeros(records.shape[1], np.int64)
    for shift in range(3):
        rows = np.flatnonzero(ranks[shift])
        sort_keys = np.array(
            [field.take(rows) for field in (*head[:shift], ranks[shift])]
        )
        counts = _break_ties(tuple_order(sort_keys), tail[shift:].take(rows, axis=1))
        double_counted = np.flatnonzero(ranks[(shift + 1) % 3].take(rows))
        counts[double_counted] -= _count_smaller(counts[double_counted])
        num_smaller[rows] += counts
    return num_smaller


def _break_ties(order: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Count the records smaller than each record, comparing by ``order`` and then ``tail``.

    Tied records rarely differ in ``tail``, so only the groups that do are sorted.
    """
    index_by_rank = np.empty_like(order)
    index_by_rank[order] = np.arange(len(order))
    tail_differs = (tail != tail.take(index_by_rank.take(order), axis=1)).any(axis=0)
    rows = np.flatnonzero(
        np.bincount(order[tail_differs], minlength=len(order)).take(order)
    )
    num_smaller = _count_smaller(order)
    num_smaller[rows] += _count_smaller(
        tuple_order(np.vstack((order[rows], tail[:, rows])))
    ) - _count_smaller(order[rows])
    return num_smaller


def _count_smaller(order: np.ndarray) -> np.ndarray:
    counts = np.bincount(order)
    return (np.cumsum(counts) - counts)[order]
