"""Tests that reports run on the sample corpus with production settings match naive reference implementations."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pickcast.llm import queries
from pickcast.llm.packing import SequenceLimits
from pickcast.llm.vocabulary import read_word_pieces, resolve_tokenizer_path
from tests.llm.corpus import Doc
from tests.llm.test_mixing import assert_meets_targets
from tests.llm.test_neighbours import assert_high_recall, reference_neighbours
from tests.llm.test_packing import assert_within_limits, encode_text
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_secret_scan import BASE_RULES, reference_base_spans
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_simhash import reference_components
from tests.llm.test_token_counts import reference_text_counts
from tests.support import get_sample_data_path

EXPECTED_SCHEMAS = {
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.word_piece_counts: "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.shard_manifest: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.packing_manifest: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint"
    ),
    queries.secret_report: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.repeat_report: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.language_report: "doc_id bigint, held_out boolean, lang_pred string, score double",
}


@pytest.fixture(scope="module")
def docs():
    table = pq.read_table(
        f"{get_sample_data_path('sf0.01')}/documents.parquet", columns=list(Doc._fields)
    )
    return sorted(Doc(**row) for row in table.to_pylist())


@pytest.fixture(scope="module")
def report(spark):
    """Yield a function that returns a report's sorted rows. Reports run concurrently, as each leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, get_sample_data_path("sf0.01"))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            EXPECTED_SCHEMAS[query]
        )
        return sorted(result_df.collect())

    with ThreadPoolExecutor(3) as pool:
        futures = {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}
        yield lambda query: futures[query].result()


def test_simhash_groups(report, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_components(docs)
    ]
    assert report(queries.simhash_groups) == expected


def test_word_piece_counts(report, docs):
    vocab = read_word_pieces()
    assert report(queries.word_piece_counts) == [
        (doc.doc_id, *reference_text_counts(doc.text, vocab)) for doc in docs
    ]


def test_source_mix(report, docs):
    assert_meets_targets(report(queries.source_mix), docs)
    assert all(
        row.taken == row.copies * row.size <= 3 * row.size
        for row in report(queries.source_mix)
    )


def test_shard_manifest(report, docs):
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()), "rows")
        for doc in docs
    ]
    assert [row[:4] for row in report(queries.shard_manifest)] == expected
    assert_balanced_and_contiguous(report(queries.shard_manifest), 40)


def test_packing_manifest(report, docs):
    tokenizer, expected = Tokenizer.from_file(str(resolve_tokenizer_path())), []
    for doc in docs:
        ids = np.array([*encode_text(tokenizer, doc.text), 0], "<u4")
        pieces = (
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        )
        expected += [
            (doc.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces
        ]
    assert [row[:5] for row in report(queries.packing_manifest)] == expected
    sequences = assert_within_limits(report(queries.packing_manifest), SequenceLimits())
    assert sum(piece[2] for piece in expected) > 0.98 * 1024 * len(sequences)


def test_secret_report(report, docs):
    for row, doc in zip(report(queries.secret_report), docs, strict=True):
        spans = reference_base_spans(doc.text, whole_match=True)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_RULES)
        assert row[:6] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
    assert any(row.n_live for row in report(queries.secret_report))


def test_embedding_neighbours(report):
    table = pq.read_table(
        f"{get_sample_data_path('sf0.01')}/embeddings.parquet"
    ).sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    expected = reference_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert_high_recall(
        [tuple(row) for row in report(queries.embedding_neighbours)], vectors, expected
    )


def test_repeat_report(report, docs):
    expected = reference_remove_repeats([doc.text for doc in docs], 200)
    for row, doc, (spans, retained_bytes) in zip(
        report(queries.repeat_report), docs, expected, strict=True
    ):
        size = len(doc.text.encode())
        assert row == (
            doc.doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


def test_language_report(report, docs):
    rows = report(queries.language_report)
    assert [row[:2] for row in rows] == [
        (doc.doc_id, zlib.crc32(str(doc.doc_id).encode()) % 4 == 2) for doc in docs
    ]
    labels = [doc.lang if any(map(str.isalpha, doc.text)) else "und" for doc in docs]
    assert (
        np.mean(
            [row.lang_pred == lang for row, lang in zip(rows, labels) if row.held_out]
        )
        > 0.97
    )
