"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from pickcast.llm.components import find_connected_components
from pickcast.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_docs,
    make_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    binary_hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            str(int(2 * bits.count("1") > len(binary_hashes)))
            for bits in zip(*binary_hashes)
        )
        or "0",
        2,
    )


def reference_groups(fingerprints: set[int], max_distance: int = 4) -> list[set[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                candidate
                for candidate in unvisited
                if ((fingerprint ^ candidate) % 2**64).bit_count() <= max_distance
            }
            component += neighbors
            unvisited -= neighbors
        groups.append(set(component))
    return groups


def reference_components(docs: list) -> list[tuple]:
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    component_ids = {}
    for group in reference_groups(set(fingerprints)):
        doc_ids = [
            doc.doc_id
            for doc, fingerprint in zip(docs, fingerprints)
            if fingerprint in group and doc.doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc.doc_id, fingerprint, component_ids[fingerprint])
        for doc, fingerprint in zip(docs, fingerprints)
    ]


def make_corpus_with_duplicates() -> list[Doc]:
    words, revisions = make_text(1500, 7).split(), []
    for i in range(30):
        words[i * 40] = f"edit{i}"
        revisions.append(Doc(100 - i, " ".join(words)))
    uppercase_doc = Doc(3, make_text(50, 8).upper().replace(" ", "\t "))
    unrelated_docs = [Doc(doc_id, make_text(40, doc_id)) for doc_id in range(200, 220)]
    return [
        *make_edge_case_docs(),
        *revisions,
        Doc(5, make_text(50, 8)),
        uppercase_doc,
        *unrelated_docs,
    ]


def test_groups_match_pairwise_reference(spark):
    docs = make_corpus_with_duplicates()
    rows = find_near_duplicate_groups(
        with_conflicting_columns(create_docs_df(spark, docs))
    ).collect()
    expected = reference_components(docs)
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 71
            }
        )
        > 5
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_corpus_with_duplicates()
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, docs))
    ).collect()
    component_ids = {component_id for *_, component_id in reference_components(docs)}
    # Two different texts share doc_id 9005, and each forms a separate group.
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*component_ids, 9005]
    )
    assert {row[:4] for row in deduplicated_rows} <= set(docs)
    assert_conflicting_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize(("max_distance", "tile_size"), [(4, 16), (2, 2048)])
def test_skewed_buckets_preserve_connectivity_with_bounded_edge_count(
    spark, max_distance, tile_size
):
    rng = random.Random(1)
    base_fingerprint = -(2**62) + 12345
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(0, 7)))
        for _ in range(400)
    }
    edges_df = find_near_duplicate_edges(
        create_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in fingerprints],
        ),
        max_distance,
        tile_size,
    )
    expected = [
        (fingerprint, min(group))
        for group in reference_groups(fingerprints, max_distance)
        for fingerprint in group - {min(group)}
    ]
    assert collect_sorted(find_connected_components(edges_df)) == sorted(expected)
    assert edges_df.count() < 8 * len(fingerprints)


def test_connected_components_map_chain_and_star_graphs_to_min_node(spark):
    edges = [(node + 1, node) for node in range(200)] + [
        (5000, node) for node in range(1000, 1300)
    ]
    components_df = find_connected_components(
        create_df(spark, "high bigint, low bigint", edges)
    )
    expected_star_rows = [(node, 1000) for node in [*range(1001, 1300), 5000]]
    assert (
        collect_sorted(components_df)
        == [(node, 0) for node in range(1, 201)] + expected_star_rows
    )


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(5, 10))
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(
    flipped_bits, num_blocks
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(difference & mask == 0 for mask in block_masks(num_blocks, 4))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).count() == 0
