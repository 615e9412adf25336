"""Tests that sequence packing includes every token exactly once, respects all limits and keeps padding low."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pickcast.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split,
    pack_by_dot_product,
    pack_pieces,
)
from pickcast.llm.token_ids import TextEncoder
from pickcast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    fail_first_attempt,
    make_edge_case_docs,
    make_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0᠎  　﻿",
    "  ",
    "'s",
    "'",
    "the",
    "é",
    "🙂",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder().load()


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_within_limits(pieces: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert num_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    batch = pa.array(["cut off", *texts], pa.binary())[1:]
    assert list(map(unpacked, encoder.encode(batch))) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path().with_name("word_bpe_49k.json")
    text = "Mixed  CASE,\nand spaces "
    [ids] = TextEncoder(path).load().encode(pa.array([text], pa.binary()))
    assert unpacked(ids) == encode_text(Tokenizer.from_file(str(path)), text)


def test_packs_each_token_of_edge_case_docs_exactly_once(spark, tokenizer):
    docs = make_edge_case_docs() + [Doc(1, "a crowd")] * 200
    pieces_df = with_conflicting_columns(
        tokenize_and_split(with_conflicting_columns(create_docs_df(spark, docs)))
    )
    packed_rows = pack_pieces(pieces_df, pool_size=100).collect()
    assert_within_limits(packed_rows, SequenceLimits())
    expected = Counter()
    for doc in docs:
        ids = (*encode_text(tokenizer, doc.text), 0)
        expected.update(
            (doc.doc_id, start, len(ids), ids[start : start + 1024])
            for start in range(0, len(ids), 1024)
        )
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, tuple(unpacked(row.ids)))
            for row in packed_rows
        )
        == expected
    )
    assert {(row.key, row.scatter, row.pool) for row in packed_rows} == {
        ("key", "scatter", "pool")
    }


def test_instruction_data_respects_limits_and_round_trips(spark, tokenizer):
    # The prompts and answers are synthetic.
    rng = random.Random(3)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    lengths = [
        (rng.choice([0, 2, 5, 20, 60]), rng.choice([1, 2, 4, 9, 30]))
        for _ in range(400)
    ]
    examples = [
        (i, make_text(prompt_len, i) or None, make_text(answer_len, -i))
        for i, (prompt_len, answer_len) in enumerate(lengths)
    ]
    examples_df = create_df(
        spark, "doc_id bigint, question string, text string", examples
    )
    packed_df = pack_pieces(
        tokenize_and_split(examples_df, limits, prompt="question", end_id=50256),
        limits,
        pool_size=300,
    )
    sequences = assert_within_limits(packed_df.collect(), limits)
    assert max(map(len, sequences)) == limits.segments
    assert (
        len(sequences)
        < 1.25
        * sum(piece.length for pieces in sequences for piece in pieces)
        / limits.tokens
    )

    tokens_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        for offset, doc_id, start, length, loss_tokens in sequence.segments:
            for index, token in enumerate(
                unpacked(sequence.ids)[offset : offset + length]
            ):
                tokens_by_doc[doc_id][start + index] = (
                    token,
                    index >= length - loss_tokens,
                )
    for doc_id, question, answer in examples:
        expected = [(token, False) for token in encode_text(tokenizer, question)]
        expected += [
            (token, True) for token in [*encode_text(tokenizer, answer), 50256]
        ]
        assert tokens_by_doc[doc_id] == dict(enumerate(expected))

    retried_pieces_df = tokenize_and_split(
        fail_first_attempt(examples_df.repartition(3)),
        limits,
        prompt="question",
        end_id=50256,
    )
    assert collect_sorted(
        pack_pieces(retried_pieces_df, limits, pool_size=300)
    ) == collect_sorted(packed_df)


def test_dot_product_packing_pairs_complementary_demands():
    demands = np.array([[8, 1], [8, 1], [2, 2], [2, 9], [2, 9]])
    assert list(pack_by_dot_product(demands, np.array([10, 10]))) == [
        [3, 0],
        [4, 1],
        [2],
    ]


def test_rejects_invalid_limits_and_oversized_pieces():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="does not fit"):
        list(pack_by_dot_product(np.array([[11, 1]]), np.array([10, 10])))


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(create_docs_df(spark, [])))
        ).collect()
        == []
    )
