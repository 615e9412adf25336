"""Tests for secret detection against reference regexes, classification by ownership, and redaction.

All credentials in this file are fake.
"""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pickcast.llm.queries import secret_report
from pickcast.llm.secret_scan import Ownership, find_secrets, redact_secrets
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP123456"
OWN_TOKEN = "tok_MadeUp0Own1Value2Here"
COPIED_TOKEN = "tok_MadeUp9From8Some7Manual"
BASE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def reference_base_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else 1))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_findings_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "toKen",
        *"=:\"' \n🙂é",
        " = ",
        "short",
        "long.enough",
        "AKIA",
    ]
    fragments += [HEX, HEX[1:], ACCESS, ACCESS[:-1], "password=", "secret: "]
    rng = random.Random(1)
    docs = [
        Doc(doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for doc_id in range(400)
    ]
    docs += [
        *make_edge_case_docs(),
        Doc(500, "token: secret: abcdefghij"),
        Doc(501, f"🙂 {HEX} " * 3000),
        Doc(502, "a" * 300_000),
    ]
    scanned_df = find_secrets(with_conflicting_columns(create_docs_df(spark, docs * 2)))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(scanned_df))
    rows = scanned_df.collect()
    assert Counter(row[:4] for row in rows) == Counter(docs * 2)
    for row in rows:
        assert [
            secret[:3] for secret in row.secrets if secret.kind in BASE_RULES
        ] == reference_base_spans(row.text)
    assert_conflicting_columns_preserved(rows)


def test_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    expected_spans = {
        f'🙂 Token = "{HEX}"': "assign:2:43,hex:11:43",
        f"{HEX}api_key:{ACCESS}": "hex:0:33,assign:32:56,access:40:56",
        "secret=short": "",
        None: "",
        "passwd=made.up. "
        * 5000: ",".join(
            f"assign:{start}:{start + 15}" for start in range(0, 80_000, 16)
        ),
    }
    docs_df = create_docs_df(
        spark, [Doc(doc_id, text) for doc_id, text in enumerate(expected_spans)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_report(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected_spans.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_spans.values()
    ]
    assert [row[1:4] for row in rows] == [
        (1, 0, 1),
        (1, 1, 1),
        (0, 0, 0),
        (0, 0, 0),
        (5000, 0, 0),
    ]


def test_ownership_separates_examples_from_live_credentials(spark):
    files = [
        *((f"owner{i}", "docs", f"use {COPIED_TOKEN} or {ACCESS}") for i in range(4)),
        (None, None, f"use {COPIED_TOKEN} or {ACCESS}"),
        *(("owner0", f"service{i}", f"use {OWN_TOKEN}") for i in range(9)),
        ("owner1", "site", f"{HEX} {HEX} password=changeme123 {'0' * 32}"),
        ("owner2", "site", f"token={OWN_TOKEN[::-1]} Identifier_without_any_digits"),
    ]
    files_df = create_df(
        spark, "account string, project string, text string", files * 2
    ).withColumn("doc_id", F.lit(1))
    scanned_df = find_secrets(
        files_df, Ownership(owner="account", repository="project")
    )
    findings_by_text = {
        row.text: [(secret.kind, *secret[3:6]) for secret in row.secrets]
        for row in scanned_df.collect()
    }
    assert [findings_by_text[files[index][2]] for index in (0, 5, -2, -1)] == [
        [("access", "example", 5, 5)],
        [("owned", "live", 9, 1)],
        [
            ("hex", "live", 1, 1),
            ("hex", "live", 1, 1),
            ("assign", "placeholder", 1, 1),
            ("hex", "placeholder", 1, 1),
        ],
        [("assign", "live", 1, 1)],
    ]


def test_redaction_masks_all_findings_and_preserves_clean_rows(spark):
    expected_redactions = {
        f'🙂 token = "{HEX}.tail" and {OWN_TOKEN}': '🙂 token = "<SECRET>" and <SECRET>',
        f"{ACCESS}\npassword: changeme123 é": "<SECRET>\npassword: <EXAMPLE> é",
        ("é🙂\n" * 99 + HEX) * 5000: ("é🙂\n" * 99 + "<SECRET>") * 5000,
    }
    docs = [*make_edge_case_docs(), *(Doc(1, text) for text in expected_redactions)]
    input_df = with_conflicting_columns(create_docs_df(spark, docs)).withColumns(
        {"n_chars": F.lit(-1), "secrets": F.lit("mine")}
    )
    redacted_df = redact_secrets(input_df)
    rows = redacted_df.collect()
    assert redacted_df.dtypes == input_df.dtypes
    assert Counter(row[:4] for row in rows) == Counter(
        doc._replace(text=expected_redactions.get(doc.text, doc.text)) for doc in docs
    )
    assert all(
        (row.n_chars, row.secrets) == (len(row.text) if row.doc_id == 1 else -1, "mine")
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(create_docs_df(spark, [])).collect() == []
