"""Tests that the automaton's token counts match greedy longest-match tokenization."""

import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pickcast.llm.token_counts import LongestMatchAutomaton, count_tokens
from pickcast.llm.vocabulary import WordPieces, read_word_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_docs,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan

SHORT_PIECES = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


def reference_word_token_count(
    word: bytes, vocab: WordPieces, max_piece_length: int = 130
) -> int | None:
    start = count = 0
    while start < len(word):
        pieces = vocab.continuing if start else vocab.initial
        ends = range(min(len(word), start + max_piece_length), start, -1)
        start, count = (
            next((end for end in ends if word[start:end] in pieces), None),
            count + 1,
        )
        if start is None:
            return None
    return count


def reference_text_counts(text: str | None, vocab: WordPieces) -> tuple[int, int, int]:
    spaced_text = re.sub(f"([{re.escape(string.punctuation)}])", r" \1 ", text or "")
    counts = [
        reference_word_token_count(word, vocab) for word in spaced_text.encode().split()
    ]
    return len(counts), sum(count or 1 for count in counts), counts.count(None)


@settings(max_examples=500, deadline=None)
@given(
    SHORT_PIECES,
    SHORT_PIECES,
    st.booleans(),
    st.text("abc", min_size=1, max_size=16).map(str.encode),
)
def test_automaton_matches_greedy_reference(initial, continuing, include_letters, word):
    letters = {b"a", b"b", b"c"} if include_letters else set()
    vocab = WordPieces(initial | letters, continuing | letters)
    assert LongestMatchAutomaton(vocab).count(word) == reference_word_token_count(
        word, vocab
    )


def test_counts_edge_case_docs_without_truncation_or_shuffle(spark):
    vocab = read_word_pieces()
    counts_df = count_tokens(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    )
    rows = counts_df.collect()
    expected = Counter(
        (*doc, *reference_text_counts(doc.text, vocab)) for doc in make_edge_case_docs()
    )
    assert (
        Counter((*row[:4], row.n_words, row.n_tokens, row.n_unknown) for row in rows)
        == expected
    )
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in get_query_plan(counts_df)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    stems = sorted({*"abc", *make_text(60, 1, "abcd").split()})
    tokens = ["[UNK]", ",", *stems, *(f"##{stem}" for stem in stems[::2])]
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(tokens)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(tokens) + "\n")
    vocab = read_word_pieces(tmp_path / "pieces.json")
    assert read_word_pieces(tmp_path / "vocab.txt") == vocab

    docs = [Doc(doc_id, make_text(200, doc_id, "aabbccd,")) for doc_id in range(10)]
    for row in count_tokens(create_docs_df(spark, docs), vocab).collect():
        token_ids = tokenizer.encode(row.text).ids
        assert (row.n_tokens, row.n_unknown) == (len(token_ids), token_ids.count(0))
        assert 0 < row.n_unknown < row.n_words < row.n_tokens


def test_rejects_unsupported_or_unconfigured_vocabulary(monkeypatch):
    with pytest.raises(ValueError, match="neither"):
        read_word_pieces(resolve_tokenizer_path().with_name("word_bpe_49k.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_word_pieces()


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            create_docs_df(spark, []), WordPieces(frozenset(), frozenset())
        ).collect()
        == []
    )
