"""Tests that substring deduplication removes exactly the bytes covered by duplicate windows."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickcast.llm.anchors import AnchorFinder
from pickcast.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_docs,
    make_text,
    with_conflicting_columns,
)


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[offset : offset + length])
        for text in encoded_texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if window_counts[hash(text[offset : offset + length])] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def assert_removes_exactly(rows: list, docs: list[Doc], length: int) -> None:
    assert Counter(row[:4] for row in rows) == Counter(docs)
    for row, (expected_spans, expected_bytes) in zip(
        rows, reference_remove_repeats([row.text for row in rows], length)
    ):
        assert (row.doc_id, [tuple(span) for span in row.removed_spans]) == (
            row.doc_id,
            expected_spans,
        )
        assert row.kept == expected_bytes


@settings(deadline=None)
@given(st.text("ab", min_size=8, max_size=200).map(str.encode), st.integers(1, 8))
def test_equal_windows_have_equal_anchors(text, ngram_size):
    [runs] = AnchorFinder(8, ngram_size).runs(text)
    window_anchors = [
        (offset, text[offset : offset + 8], anchor)
        for anchor, start, end in zip(*runs)
        for offset in range(start, end)
    ]
    assert [offset for offset, *_ in window_anchors] == list(
        range(len(text) - 7)
    ) and max(runs.end - runs.start) <= 8
    assert len({window for _, window, _ in window_anchors}) == len(
        {(window, anchor) for _, window, anchor in window_anchors}
    )


def test_removes_only_duplicate_substrings(spark):
    exact = make_text(99, 10)[:200]
    short = make_text(99, 11)[:199]
    split = make_text(99, 13)[:300]
    passage = make_text(150, 12, "aäb🙂c")
    texts = [
        *(f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]", short, short),
        *(
            f"{make_text(70, 20 + i)}é{passage}{'äö'[i % 2]}{make_text(70, 30 + i)}"
            for i in range(3)
        ),
        *(split[:150], split[150:], split),
        f"{make_text(60, 14)}|{make_text(40, 15)}#{make_text(60, 14)}",
        *("q" * 200, "w" * 201, "(" + "xyz" * 68 + ")"),
        make_edge_case_docs()[10].text[32_700:33_100],
    ]
    docs = [
        *make_edge_case_docs(),
        *(Doc(doc_id, text) for doc_id, text in enumerate(texts)),
    ]
    rows = remove_duplicate_substrings(
        with_conflicting_columns(create_docs_df(spark, docs))
    ).collect()
    assert_removes_exactly(rows, docs, 200)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    ("length", "letters"), [(1, "abcdefgh"), (16, "ab"), (24, "ab ")]
)
def test_matches_reference_when_frequent_phrases_overflow_blocks(
    spark, length, letters
):
    rng = random.Random(length)
    affixes = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(400)]
    docs = [
        Doc(doc_id, f"{affixes[doc_id]}a frequent phrase!{affixes[-doc_id]}{doc_id}")
        for doc_id in range(200)
    ]
    assert_removes_exactly(
        remove_duplicate_substrings(
            create_docs_df(spark, docs), length, block_bytes=600
        ).collect(),
        docs,
        length,
    )


def test_matches_reference_when_blocks_are_sorted_in_batches(spark):
    docs = [Doc(doc_id, make_text(12, doc_id, "ab")) for doc_id in range(60)]
    rows = remove_duplicate_substrings(
        create_docs_df(spark, docs), 12, block_bytes=2000, blocks_at_once=3
    ).collect()
    assert_removes_exactly(rows, docs, 12)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).collect() == []
