"""Find credentials, and judge them by how many repositories and owners hold them, in DataFrame functions alone.

A value that many owners have is an example copied from documentation. One that stays with a few owners and looks
random is probably live. Only the SHA-256 of a value is ever stored or counted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickcast.llm.rows import (
    all_columns,
    content_key,
    aggregate_for_skew_join,
    make_temp_column_names,
)
from pickcast.workspace import checkpointed, release_checkpoints


class SecretRule(NamedTuple):
    """A kind of candidate: a value of ``least`` or more characters after a lead-in. Neither pattern captures."""

    kind: str
    lead: str
    value: str
    least: int


# Matches of these are reported whatever the corpus says about them.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        8,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]{12,}", 16),
    SecretRule("hex", "", "[0-9a-f]{32,}", 32),
)
# Long tokens that mix digits with letters of both cases. They are too common to report unless they are judged live.
_TOKEN_CHAR_CLASS = "[A-Za-z0-9_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_TOKEN_CHAR_CLASS}*?[{letters}])" for letters in ("0-9", "A-Z", "a-z")
)
OWNED_RULE = SecretRule(
    "owned",
    "",
    f"(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_TOKEN_CHAR_CLASS}+",
    20,
)
_RULES = (*BASE_RULES, OWNED_RULE)

# Words by which authors mark a value as a stand-in.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx"
# Six different characters: each group takes the first that no group before it has taken.
_DISTINCT_CHARS_PATTERN = "^" + r"(?>.*?(?!\1|\2|\3|\4|\5)(.))" * 6
_BLOCK_CHARS = 256
_FINDING_SCHEMA = (
    "kind: string, start: long, end: long, verdict: string, repositories: long, owners: long, earlier_end: long, "
    "match_start: long"
)


@dataclass(frozen=True)
class Ownership:
    """The columns that say who holds a document, and from how many holders on a value counts as widely copied.

    A repository is told apart within its owner. Null is one more owner, or one more repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    many_owners: int = 3
    many_repositories: int = 5


def find_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Add ``secrets`` to every row: the findings in its whole text, by start and then in the order of the rules.

    A finding has ``kind``, ``start`` and ``end`` of the value (code points, end excluded), the numbers of distinct
    ``repositories`` and ``owners`` that hold the value in all of ``docs``, and a ``verdict``: ``example`` if it is
    widely copied, ``placeholder`` if it does not look random, and otherwise ``live``. Findings may overlap, and
    ``earlier_end`` is how far those before it reach. One of kind ``owned`` is a live token that no base rule covers.
    ``match_start`` is where the rule's whole match begins: at the name in an assignment, and otherwise at ``start``.

    Empty and null texts get an empty array, repeated rows do not add to the counts, and an empty table stays empty.
    A column ``secrets`` is replaced; all others stay.
    """
    key, found = make_temp_column_names(docs, "key", "found")
    text_key = content_key(F.col("doc_id"), F.col("text"))
    owner = F.col(ownership.owner)
    holders = content_key(owner).alias("owner"), content_key(
        owner, F.col(ownership.repository)
    ).alias("repository")
    candidates = _extract_candidates(
        docs.select(text_key.alias("key"), *holders, "text")
    )
    findings = checkpointed(_classify_candidates(candidates, ownership)).toDF(
        key, found
    )
    release_checkpoints(candidates)
    joined = (
        docs.withColumn(key, text_key)
        .join(findings, key, "left")
        .select(*all_columns(docs), found)
    )
    return joined.withColumn(
        "secrets",
        F.coalesce(found, F.array().cast(f"array<struct<{_FINDING_SCHEMA}>>")),
    ).drop(found)


def redact_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """``docs`` with each live finding replaced by ``<SECRET>`` and each other one by ``<EXAMPLE>``.

    Findings that overlap become one mark, that of the first. Texts without findings stay as they are, null included.
    A column ``n_chars`` is brought up to date where the text changes.
    """
    (record,) = make_temp_column_names(docs, "record")
    needed = dict.fromkeys(["doc_id", "text", ownership.owner, ownership.repository])
    scanned = find_secrets(
        docs.select(*needed, F.struct(*all_columns(docs)).alias(record)), ownership
    )
    text = _mask_secrets(F.col("text"), F.col("secrets"))
    changed = F.col(record).withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    kept = F.when(F.size("secrets") > 0, changed).otherwise(F.col(record))
    return scanned.select(F.inline(F.array(kept)))


def _match_rule(rule_no: int, rule: SecretRule) -> Column:
    """The leftmost matches of a rule that do not overlap, each with the code points since the end of the last one."""
    pattern = f"{rule.lead}({rule.value})"

    def describe(pair: Column, index: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        value = F.regexp_extract(match, pattern, 1) if rule.lead else match
        return F.struct(
            F.lit(rule_no).alias("rule_no"),
            index.alias("match_no"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(value).alias("length"),
            F.length(match).alias("match_length"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            (
                value.rlike(_DISTINCT_CHARS_PATTERN)
                & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_random"),
        )

    def described(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        pairs = F.zip_with(
            gaps,
            matches,
            lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
        )
        return F.when(F.size(matches) > 0, F.transform(pairs, describe)).otherwise(
            F.array()
        )

    return _evaluate_once(F.regexp_extract_all("text", F.lit(pattern), 0), described)


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """A checkpoint of every match that is long enough, with its place in the text and its holders."""
    matches = F.concat(
        *(_match_rule(rule_no, rule) for rule_no, rule in enumerate(_RULES))
    )
    rows = texts.select("key", "owner", "repository", F.inline(matches)).distinct()
    so_far = Window.partitionBy("key", "repository", "rule_no").orderBy("match_no")
    starts = {
        "start": F.col("end") - F.col("length"),
        "match_start": F.col("end") - F.col("match_length"),
    }
    rows = rows.withColumn("end", F.sum("advance").over(so_far)).withColumns(starts)
    long_enough = (
        F.col("length") >= F.lit([rule.least for rule in _RULES])[F.col("rule_no")]
    )
    return checkpointed(
        rows.where(long_enough).drop("match_no", "advance", "length", "match_length")
    )


def _classify_candidates(candidates: DataFrame, ownership: Ownership) -> DataFrame:
    """The judged candidates of each text that has any to report."""
    holdings = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    spread = aggregate_for_skew_join(
        holdings,
        "value_hash",
        F.sum("count").alias("repositories"),
        F.count("*").alias("owners"),
    )
    copied = (F.col("owners") >= ownership.many_owners) & (
        F.col("repositories") >= ownership.many_repositories
    )
    verdict = (
        F.when(copied, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    judged = candidates.join(spread, "value_hash").withColumn("verdict", verdict)

    is_base = F.col("rule_no") < len(BASE_RULES)
    covered_to = F.max(F.when(is_base, F.col("end")).otherwise(0)).over(
        Window.partitionBy("key").orderBy("start")
    )
    is_new = (F.col("verdict") == "live") & (F.col("end") > F.col("covered_to"))
    reported = judged.withColumn("covered_to", covered_to).where(is_base | is_new)

    turn = F.col("start") * len(_RULES) + F.col("rule_no")
    earlier = (
        Window.partitionBy("key")
        .orderBy(turn)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    reported = reported.withColumn(
        "earlier_end", F.zeroifnull(F.max("end").over(earlier))
    )
    kind = F.lit([rule.kind for rule in _RULES])[F.col("rule_no")]
    details = "verdict", "repositories", "owners", "earlier_end", "match_start"
    finding = F.struct(kind.alias("kind"), "start", "end", *details)
    in_order = F.sort_array(
        F.collect_set(F.struct("start", "rule_no", finding.alias("finding")))
    )
    return reported.groupBy("key").agg(in_order["finding"])


def _mask_secrets(text: Column, secrets: Column) -> Column:
    """Finding a code point means reading all before it, so the text between findings is taken from short blocks."""

    def up_to_mark(blocks: Column, secret: Column) -> Column:
        start = secret["earlier_end"].cast("int")
        length = (secret["start"] - secret["earlier_end"]).cast("int")
        nearby = F.slice(
            blocks,
            (start / _BLOCK_CHARS + 1).cast("int"),
            (length / _BLOCK_CHARS + 2).cast("int"),
        )
        mark = F.when(secret["verdict"] == "live", "<SECRET>").otherwise("<EXAMPLE>")
        return F.when(
            length >= 0,
            F.concat(
                F.substring(F.array_join(nearby, ""), start % _BLOCK_CHARS + 1, length),
                mark,
            ),
        )

    def up_to_last_mark(blocks: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda secret: up_to_mark(blocks, secret)), ""
        )

    head = _evaluate_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0),
        up_to_last_mark,
    )
    return F.concat(head, F.substr(text, (F.array_max(secrets["end"]) + 1).cast("int")))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. As the argument of a lambda, the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
