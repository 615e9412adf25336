"""Remove every long substring that occurs more than once in a corpus, using a distributed suffix array.

A window is the first ``length`` bytes of a suffix, and identical windows share an anchor (see ``anchors``). Sorting
generates many records per byte, so cases that can be resolved by counting alone are filtered out first:

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Split the remaining text into slices of one anchor each, and deduplicate them, keeping the count as a weight.
   If every slice of an anchor has duplicates, that anchor needs no sorting.
3. Sort the suffixes of all other slices by difference cover (see ``suffix_array``) and compare adjacent suffixes.
4. Map the duplicate windows back to every occurrence of their slices and remove them from the texts.

Anchors are only an optimization: they do not affect which bytes are removed.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.llm.anchors import AnchorFinder
from pickcast.llm.batches import get_binary_buffers, iter_texts, iter_chunk_slices, runs
from pickcast.llm.rows import (
    all_columns,
    content_key,
    aggregate_for_skew_join,
    make_temp_column_names,
    utf8,
)
from pickcast.llm.sample_sort import packed, unpack_array
from pickcast.llm.suffix_array import compute_suffix_ranks
from pickcast.workspace import broadcast_if_few_rows, checkpointed, release_checkpoints

_KEY_DDL = "key struct<high: long, low: long>"
_KEY_TYPE = pa.struct([("high", pa.int64()), ("low", pa.int64())])
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    block_bytes: int = 1 << 20,
    blocks_at_once: int = 1 << 13,
) -> DataFrame:
    """Remove duplicate substrings, adding the results to every row as ``removed_spans`` and ``kept``.

    A byte of UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs elsewhere in ``docs``,
    including in the same text. All occurrences are removed, and matches never cross document boundaries.
    ``removed_spans`` holds the maximal ranges of removed bytes as ``start`` and ``end``. ``kept`` holds the remaining
    bytes as binary, since a span boundary may fall inside a multi-byte character.

    Null texts are treated as empty. Texts shorter than ``length`` are unchanged; all other duplicate texts are removed
    entirely, whether or not the rest of the row is duplicated. Empty input produces empty output, and existing columns
    with either output name are overwritten. Each task sorts about ``block_bytes`` of text at a time. A single sort covers
    at most ``blocks_at_once`` blocks, which bounds its splitters and shuffle files; larger inputs are partitioned by
    anchor and sorted in sequential passes.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    key_col, spans_col = make_temp_column_names(docs, "key", "found")
    text_key = content_key(utf8("text"))
    texts = docs.select(text_key.alias("key"), utf8("text").alias("bytes")).where(
        F.length("bytes") >= length
    )
    gram = math.ceil(length / 4)
    passages = _find_candidate_passages(texts, length, gram)
    windows = _find_duplicate_windows(
        passages, length, gram, block_bytes, blocks_at_once
    )
    release_checkpoints(passages)

    byte_span = F.struct("start", (F.col("end") + length - 1).alias("end"))
    spans = checkpointed(windows.groupBy("key").agg(F.collect_list(byte_span))).toDF(
        key_col, spans_col
    )
    release_checkpoints(windows)
    joined = (
        docs.withColumn(key_col, text_key)
        .join(spans, key_col, "left")
        .select(*all_columns(docs), spans_col)
    )
    result = _remove_spans(utf8("text"), F.col(spans_col))
    return joined.withColumns(
        {name: result[name] for name in ("removed_spans", "kept")}
    ).drop(spans_col)


def _find_candidate_passages(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return a checkpointed DataFrame of the passages of distinct texts whose anchors occur more than once.

    Each passage has its text's ``key``, its ``offset`` in that text, its ``bytes``, and the text's count as ``weight``.
    """
    anchors = texts.mapInArrow(
        partial(_extract_anchors, length=length, gram=gram),
        f"{_KEY_DDL}, anchor long, start long, end long, times long",
    )
    # Only unique anchors need a location, so partial aggregation can reduce a frequent anchor to one row per task.
    location_aggs = (
        F.first(name).alias(name.removeprefix("key."))
        for name in ("key.high", "key.low", "start", "end")
    )
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("times").alias("times"), *location_aggs)
        .where("times = 1")
    )
    bounds = F.sort_array(F.concat(F.collect_list("start"), F.collect_list("end")))
    unique_ranges = unique_anchors.groupBy("high", "low").agg(bounds.alias("bounds"))
    unique_ranges = checkpointed(
        unique_ranges.select(
            F.struct("high", "low").alias("key"),
            _drop_shared_bounds("bounds").alias("cleared"),
        )
    )

    distinct_texts = texts.groupBy("key").agg(
        F.first("bytes").alias("bytes"), F.count("*").alias("weight")
    )
    full_range = F.array(F.lit(0), F.length("bytes") - length + 1).cast("array<long>")
    candidates = distinct_texts.join(unique_ranges, "key", "left").where(
        ~F.col("cleared").eqNullSafe(full_range)
    )
    schema = f"{_KEY_DDL}, offset long, bytes binary, weight long"
    passages = checkpointed(
        candidates.mapInArrow(
            partial(_extract_candidate_passages, length=length), schema
        )
    )
    release_checkpoints(unique_ranges)
    return passages


def _drop_shared_bounds(bounds_col: str) -> Column:
    """Merge adjacent ranges by dropping their shared endpoints from a sorted array of bounds."""
    return F.filter(
        bounds_col,
        lambda bound, i: ~bound.eqNullSafe(F.get(bounds_col, i - 1))
        & ~bound.eqNullSafe(F.get(bounds_col, i + 1)),
    )


def _find_duplicate_windows(
    passages: DataFrame, length: int, gram: int, block_bytes: int, blocks_at_once: int
) -> DataFrame:
    """Return the ranges of offsets where duplicate windows begin, as checkpointed ``key``, ``start``, ``end`` rows."""
    schema = f"{_KEY_DDL}, offset long, bytes binary, weight long, anchor long"
    slices = passages.mapInArrow(
        partial(_slice_by_anchor, length=length, gram=gram), schema
    )
    distinct_slices = checkpointed(
        slices.groupBy("anchor", "bytes").agg(F.sum("weight").alias("weight"))
    )
    unresolved_anchors = aggregate_for_skew_join(
        distinct_slices.where("weight = 1"), "anchor", F.count("*")
    )
    slices_to_sort = checkpointed(
        distinct_slices.join(unresolved_anchors, "anchor", "left_semi")
    )
    slice_key = content_key(F.col("bytes")).alias("slice")
    full_range = F.lit(0).alias("start"), (F.length("bytes") - length + 1).alias("end")
    duplicate_dfs = [
        checkpointed(distinct_slices.where("weight > 1").select(slice_key, *full_range))
    ]
    release_checkpoints(distinct_slices)

    num_passes = math.ceil(
        _total_bytes(slices_to_sort) / (block_bytes * blocks_at_once)
    )
    pass_id = F.pmod(F.xxhash64("anchor"), F.lit(num_passes))
    duplicate_dfs += [
        _find_tied_windows(slices_to_sort.where(pass_id == i), length, block_bytes)
        for i in range(num_passes)
    ]
    release_checkpoints(slices_to_sort)

    occurrences = slices.select("key", "offset", slice_key).join(
        reduce(DataFrame.unionByName, duplicate_dfs), "slice"
    )
    absolute_bounds = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    windows = checkpointed(occurrences.select("key", *absolute_bounds))
    release_checkpoints(*duplicate_dfs)
    return windows


def _total_bytes(slices: DataFrame) -> int:
    return slices.agg(F.sum(F.length("bytes"))).first()[0] or 0


def _find_tied_windows(slices: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return windows equal to an adjacent one in suffix order, as checkpointed ``slice``, ``start``, ``end`` rows.

    Slices with the same anchor are usually co-located in one block, so their shared content is shuffled only once.
    The slices of a hot anchor are instead spread across all blocks to avoid skew.
    """
    anchor_stats = slices.groupBy("anchor").agg(
        (F.sum(F.length("bytes")) > block_bytes / 4).alias("is_hot")
    )
    flagged_slices = slices.join(
        broadcast_if_few_rows(anchor_stats.where("is_hot")), "anchor", "left"
    )
    salted_hash = F.xxhash64(
        F.lit("block"), "anchor", F.when(F.col("is_hot"), F.col("bytes"))
    )
    block_id = F.pmod(salted_hash, F.lit(_total_bytes(slices) // block_bytes + 1))
    assigned_slices = flagged_slices.select(
        block_id.alias("block"), content_key(F.col("bytes")).alias("slice"), "bytes"
    )
    schema = "block long, symbols binary, wanted binary, bounds binary, slices array<struct<high: long, low: long>>"
    blocks = checkpointed(
        assigned_slices.groupBy("block").applyInArrow(
            lambda group: _concat_slices_to_block(group, length), schema
        )
    )
    ranks = compute_suffix_ranks(
        blocks.select("block", "symbols", "wanted"),
        length,
        math.ceil(block_bytes / 2),
        of_bytes=True,
    )
    ranked = blocks.drop("symbols").join(ranks.hint("merge"), "block")
    ties = checkpointed(
        ranked.mapInArrow(
            _extract_tied_ranges,
            "slice struct<high: long, low: long>, start long, end long",
        )
    )
    release_checkpoints(blocks, ranks)
    return ties


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    finder = AnchorFinder(length, gram)
    for texts in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["bytes"])
    ):
        blocks = [
            (np.full(len(repeats), row), *anchor_runs, 1 + repeats)
            for row, text in enumerate(texts["bytes"].to_pylist())
            for anchor_runs, repeats in finder.runs_with_echoes(text)
        ]
        row_indices, *columns = map(np.concatenate, zip(*blocks))
        yield pa.record_batch(
            [texts["key"].take(row_indices), *columns],
            ["key", "anchor", "start", "end", "times"],
        )


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["bytes"])
    ):
        passages = []
        for row, (text, unique_bounds) in enumerate(
            zip(texts["bytes"].to_pylist(), texts["cleared"].to_pylist())
        ):
            bounds = [0, *(unique_bounds or ()), len(text) - length + 1]
            gaps = zip(bounds[::2], bounds[1::2])
            passages += [
                (row, start, text[start : end + length - 1])
                for start, end in gaps
                if start < end
            ]
        yield _build_passage_batch(texts, *zip(*passages))


def _slice_by_anchor(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    finder = AnchorFinder(length, gram)
    for passages in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["bytes"])
    ):
        slices = [
            (anchor, row, offset + start, text[start : end + length - 1])
            for row, (text, offset) in enumerate(
                zip(passages["bytes"].to_pylist(), passages["offset"].to_pylist())
            )
            for anchor_runs in finder.runs(text)
            for anchor, start, end in zip(*(column.tolist() for column in anchor_runs))
        ]
        anchors, *passage_cols = zip(*slices)
        yield _build_passage_batch(passages, *passage_cols).append_column(
            "anchor", pa.array(anchors, pa.int64())
        )


def _build_passage_batch(
    texts: pa.RecordBatch, row_indices: tuple, offsets: tuple, substrings: tuple
) -> pa.RecordBatch:
    key, weight = texts.select(["key", "weight"]).take(pa.array(row_indices)).columns
    return pa.record_batch(
        [key, pa.array(offsets), pa.array(substrings), weight],
        ["key", "offset", "bytes", "weight"],
    )


def _concat_slices_to_block(slices: pa.Table, length: int) -> pa.Table:
    """Concatenate slices into one block. The ``wanted`` mask marks suffixes whose window fits within their slice."""
    symbols, bounds = get_binary_buffers(slices["bytes"].combine_chunks())
    suffix_mask = np.arange(len(symbols)) + length <= np.repeat(
        bounds[1:], np.diff(bounds)
    )
    arrays = {
        "symbols": [packed(symbols)],
        "wanted": [packed(suffix_mask)],
        "bounds": [packed(bounds)],
    }
    keys = pa.ListArray.from_arrays(
        [0, len(slices)], slices["slice"].combine_chunks().cast(_KEY_TYPE)
    )
    return pa.table({"block": slices["block"][:1], **arrays, "slices": keys})


def _extract_tied_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, keys in enumerate(batch["slices"]):
            suffix_mask, bounds, ranks = (
                unpack_array(batch[name][row]) for name in ("wanted", "bounds", "ranks")
            )
            tied_positions = np.flatnonzero(suffix_mask)[ranks % 2 == 1]
            slice_idx = bounds.searchsorted(tied_positions, "right") - 1
            offsets = tied_positions - bounds[slice_idx]
            run_bounds = runs(
                tied_positions + slice_idx - np.arange(len(tied_positions))
            )
            first, last = run_bounds[:-1], run_bounds[1:] - 1
            columns = (
                keys.values.take(slice_idx[first]),
                offsets[first],
                offsets[last] + 1,
            )
            yield pa.record_batch(list(columns), ["slice", "start", "end"])


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("removed_spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        removed_spans, cleaned_texts = [], []
        for content, raw_spans in zip(iter_texts(texts), span_lists):
            removed_spans.append(_merge_spans(raw_spans.as_py() or []))
            bounds = [
                0,
                *(bound for span in removed_spans[-1] for bound in span),
                len(content),
            ]
            cleaned_texts.append(
                b"".join(
                    content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        fields = pa.array(removed_spans, _SPANS_TYPE), pa.array(
            cleaned_texts, pa.binary()
        )
        return pa.StructArray.from_arrays(fields, ["removed_spans", "kept"])

    return remove_spans_udf(text, spans)


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
