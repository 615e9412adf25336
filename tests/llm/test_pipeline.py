"""End-to-end tests that each corpus pipeline stage consumes the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from pickcast.llm.packing import SequenceLimits
from pickcast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_docs,
    make_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_within_limits, encode_text


def run_pipeline(spark, docs, folder):
    with_conflicting_columns(create_docs_df(spark, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(folder), f"{folder}/stages").collect()
    return [
        pq.read_table(f"{folder}/stages/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ], pieces


def test_stage_outputs_propagate_downstream(spark, tmp_path):
    alphabets = {"en": "abcdefghijklmnop", "el": "αβγδεζηθ"}
    languages = enumerate(["en", "el"] * 20)
    clean_docs = [
        Doc(i, make_text(400, 100 + i, alphabets[lang]), lang, f"site{i % 3}")
        for i, lang in languages
    ]
    # The password is a dummy test value.
    doc_with_secret = Doc(
        50,
        f"{make_text(100, 50)} password=made.up.4.test {make_text(100, 51)}",
        source="site0",
    )
    docs = [
        *clean_docs,
        doc_with_secret,
        clean_docs[0]._replace(doc_id=51, text=f"{clean_docs[0].text.upper()} abc"),
        *make_edge_case_docs(),
    ]
    (filtered, deduplicated, redacted, mixed), pieces = run_pipeline(
        spark, docs, tmp_path
    )

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert set(range(40)) | {50, 51, 9007} <= set(count_ids(filtered))
    assert not {9001, 9002, 9003, 9004} & set(count_ids(filtered))
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([51, 9005])
    expected_texts = Counter(
        row["text"].replace("made.up.4.test", "<SECRET>") for row in deduplicated
    )
    assert Counter(row["text"] for row in redacted) == expected_texts
    assert {row["text"] for row in mixed} <= set(expected_texts) and count_ids(mixed)[
        50
    ] > 1
    assert_conflicting_columns_preserved(mixed)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == count_ids(
        mixed
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(encode_text(tokenizer, row["text"])) + 1 for row in mixed
    )
    assert_within_limits(pieces, SequenceLimits())


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, [], tmp_path) == ([[], [], [], []], [])
