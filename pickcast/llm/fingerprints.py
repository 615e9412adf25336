"""Fixed-size document fingerprints from which the changed paragraphs between two versions can be read.

A fingerprint is an invertible Bloom lookup table of paragraph digests, in base64. A paragraph is a line that is not
blank, without the white space around it. Repeats of a paragraph get different digests, and order plays no part. A null
text is an empty one, which has no paragraphs. These are column functions: they need no shuffle, touch no other
column, and give repeated rows the same result and an empty table none.
"""

import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pickcast.llm.batches import iter_chunk_slices
from pickcast.llm.lookup_tables import (
    NUM_SUBTABLES,
    FIELDS_PER_CELL,
    Digests,
    build_tables,
    peel,
)
from pickcast.llm.rows import utf8

DEFAULT_WIDTH = 8
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """The fingerprint of a text. Its ``3 * width`` cells usually reveal up to ``1.5 * width`` differing paragraphs."""

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = (texts[portion] for portion in iter_chunk_slices(texts))
        return pa.concat_arrays(
            [
                _encode_tables(build_tables(_flatten_digests(part), len(part), width))
                for part in parts
            ]
        )

    return sketch(utf8(text))


def compare_fingerprints(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """What changed between two stored fingerprints of that width: a struct of ``removed``, ``added`` and ``likeness``.

    The first two are sorted paragraph digests. Likeness is the share of all paragraphs that both versions have, and 1
    if neither has any. The result is null if a fingerprint is null, or too small for the difference.
    """
    blank = F.lit(
        base64.b64encode(bytes(8 * FIELDS_PER_CELL * NUM_SUBTABLES * width)).decode()
    )

    @F.arrow_udf(_DIFF_SCHEMA)
    def subtract(olds: pa.Array, news: pa.Array) -> pa.Array:
        before = _decode_tables(olds, width)
        removed, added, emptied = peel(before - _decode_tables(news, width))
        fields = _build_diff_fields(before, removed, added)
        return pa.StructArray.from_arrays(
            fields.values(), fields.keys(), mask=pa.array(~emptied)
        )

    return F.when(
        F.isnotnull(old) & F.isnotnull(new),
        subtract(F.coalesce(old, blank), F.coalesce(new, blank)),
    )


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Fingerprint two texts and compare the fingerprints, with tables of twice the size for as long as peeling fails.

    The struct is never null. It has the fields of ``compare_fingerprints``, ``old_fingerprint`` and ``new_fingerprint``
    at the given width, and the number of ``cells`` that sufficed.
    """

    @F.arrow_udf(
        f"{_DIFF_SCHEMA}, old_fingerprint string, new_fingerprint string, cells long"
    )
    def reconcile(olds: pa.Array, news: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _reconcile(olds[portion], news[portion], width)
                for portion in iter_chunk_slices(olds, news)
            ]
        )

    return reconcile(utf8(old), utf8(new))


def paragraph_digests(text: bytes) -> list[int]:
    """The unsigned XXH64 of each paragraph, seeded with the number of times that it came before."""
    paragraphs = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    return [
        xxhash.xxh64_intdigest(line, seed)
        for line, times in paragraphs.items()
        for seed in range(times)
    ]


def _reconcile(olds: pa.Array, news: pa.Array, width: int) -> pa.StructArray:
    versions = _flatten_digests(olds), _flatten_digests(news)
    before, after = (build_tables(digests, len(olds), width) for digests in versions)
    pending, gaps, cells = (
        np.arange(len(olds)),
        before - after,
        np.zeros(len(olds), np.int64),
    )
    removed, added = [], []
    while len(pending):
        only_old, only_new, emptied = peel(gaps)
        removed.append(Digests(pending[only_old.owner], only_old.value))
        added.append(Digests(pending[only_new.owner], only_new.value))
        cells[pending] = NUM_SUBTABLES * width
        pending, width = pending[~emptied], 2 * width
        gaps = np.subtract(
            *(
                build_tables(digests.of(pending), len(pending), width)
                for digests in versions
            )
        )
    fields = _build_diff_fields(before, Digests.joined(removed), Digests.joined(added))
    fields |= {
        "old_fingerprint": _encode_tables(before),
        "new_fingerprint": _encode_tables(after),
        "cells": pa.array(cells),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _flatten_digests(texts: pa.Array) -> Digests:
    lists = pa.array(map(paragraph_digests, texts.to_pylist()), pa.list_(pa.uint64()))
    return Digests(lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy())


def _build_diff_fields(
    before: np.ndarray, removed: Digests, added: Digests
) -> dict[str, pa.Array]:
    paragraphs = before[0, :, 0].sum(axis=1).astype(np.int64)
    lost, gained = (
        np.bincount(side.owner, minlength=len(paragraphs)) for side in (removed, added)
    )
    union = paragraphs + gained
    likeness = np.divide(
        paragraphs - lost, union, out=np.ones(len(union)), where=union > 0
    )
    return {
        "removed": _to_list_array(removed, lost),
        "added": _to_list_array(added, gained),
        "likeness": pa.array(likeness),
    }


def _to_list_array(digests: Digests, counts: np.ndarray) -> pa.ListArray:
    signed = digests.value.view(np.int64)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), signed[np.lexsort((signed, digests.owner))]
    )


def _encode_tables(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [
            base64.b64encode(table.tobytes())
            for table in tables.astype("<u8").swapaxes(0, 1)
        ],
        pa.string(),
    )


def _decode_tables(prints: pa.Array, width: int) -> np.ndarray:
    cells = np.frombuffer(b"".join(map(base64.b64decode, prints.to_pylist())), "<u8")
    return np.ascontiguousarray(
        cells.reshape(len(prints), FIELDS_PER_CELL, NUM_SUBTABLES, width).swapaxes(0, 1)
    )
