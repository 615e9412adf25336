"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Iterable
from typing import NamedTuple

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tests.llm
from tests.support import create_df

cloudpickle.register_pickle_by_value(tests.llm)

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row_key found record scatter bucket layout place pool count size weight bytes fingerprint root node "
    "target owner repository start end first tile turn texts Copies odd.`name"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def make_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random text with about twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        + rng.choice(" " * 11 + "\n")
        for _ in range(num_words)
    )
    return "".join(words).strip()


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls in every column, empty and very long text, duplicate rows, and duplicate or extreme IDs."""
    duplicate_doc = Doc(9005, make_text(80, 2))
    return [
        Doc(None, None, None, None),
        Doc(None, make_text(60, 1)),
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\r\n\x0b\x0c ", lang=None),
        Doc(9004, "12 + 34", source=None),
        duplicate_doc,
        duplicate_doc,
        Doc(9005, make_text(80, 3), source=None),
        Doc(9006, "ÄÖ İ Ünï 🙂🙂 \x00 中文 end\n"),
        Doc(9007, make_text(60_000, 4)),
        Doc(-(2**63), "z" * 70_000),
        Doc(2**63 - 1, "one"),
    ]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return create_df(spark, DOC_SCHEMA, docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column from ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but force a retry by failing each task's first attempt after it emits all rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor loss made up for the test")

    return df.mapInArrow(inject_failure, df.schema)
