"""Tests that source mixing meets per-source word targets and expected per-document copy counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pickcast.llm.mixing import mix_sources, pivotal_round, plan_mix
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    fail_first_attempt,
    make_edge_case_docs,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def reference_targets(sizes: dict, weights: tuple) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: weights[rank % len(weights)]
        for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(
    plan_rows: list, docs: list, weights: tuple = (5, 2, 1)
) -> None:
    doc_sizes = [
        (doc.doc_id, doc.source, len((doc.text or "").encode().split())) for doc in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan_rows) == Counter(
        doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )
            for row in rows
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def make_skewed_corpus() -> list[Doc]:
    rng = random.Random(1)
    sources = ["big"] * 12 + ["Zeta", "ähnlich", "🙂", "￿", "", None]
    docs = [
        Doc(i, make_text(rng.randint(1, 90), i), source=rng.choice(sources))
        for i in range(600)
    ]
    return [
        *docs,
        Doc(700, "two words", source="tiny"),
        Doc(701, " ", source="blank"),
        *[Doc(702, "a crowd")] * 300,
    ]


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    docs = make_skewed_corpus()
    plan_df = plan_mix(create_docs_df(spark, docs), (5, 2, 1), fan_in=8)
    assert_meets_targets(plan_df.collect(), docs)
    retried_plan_df = plan_mix(
        fail_first_attempt(create_docs_df(spark, docs[::-1]).repartition(3)),
        (5, 2, 1),
        fan_in=8,
    )
    assert collect_sorted(retried_plan_df.drop("row_key")) == collect_sorted(
        plan_df.drop("row_key")
    )


def test_mix_matches_planned_copies_for_edge_case_docs(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    plan_rows = plan_mix(docs_df, (5, 2, 1)).collect()
    mixed_rows = mix_sources(docs_df, (5, 2, 1)).collect()
    assert_meets_targets(plan_rows, make_edge_case_docs())
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == expected_counts
    assert_conflicting_columns_preserved(mixed_rows)


def test_named_weights_exclude_unlisted_sources(spark):
    docs = [
        Doc(i, "five words in each text", source=("a", "b", None)[i % 3])
        for i in range(120)
    ]
    mixed_df = mix_sources(create_docs_df(spark, docs), {"a": 3, None: 1}, share=0.5)
    assert collect_sorted(mixed_df.groupBy("source").count()) == [(None, 15), ("a", 45)]


@given(
    st.lists(
        st.tuples(
            st.floats(0, 3), st.integers(1, 10**6), st.floats(0, 1, exclude_max=True)
        ),
        min_size=1,
    )
)
def test_pivotal_round_preserves_word_count_with_at_most_one_fraction(items):
    copies, sizes, draws = zip(*items)
    rounded = pivotal_round(copies, sizes, draws)
    assert np.dot(rounded, sizes) == pytest.approx(np.dot(copies, sizes))
    assert sum(value % 1 > 0 for value in rounded) <= 1
    assert all(
        math.floor(before) <= after <= math.ceil(before)
        for before, after in zip(copies, rounded)
    )


def test_pivotal_round_is_unbiased():
    copies = [0.1, 0.5, 1.7, 2.95, 0.3]
    sizes = [100, 1, 30, 7, 55]
    trials = [
        pivotal_round(copies, sizes, draws)
        for draws in np.random.default_rng(0).random((20_000, 5)).tolist()
    ]
    assert np.mean(trials, axis=0) == pytest.approx(copies, abs=0.015)


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_docs_df(spark, []), (1,)).count() == 0
