"""Reports that each apply one operator to a whole corpus folder, using the production settings.

A corpus folder contains ``documents.parquet`` and, for nearest neighbour search, ``embeddings.parquet``. Reports store
digests instead of texts and token ids, so they are small enough to retain and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.llm.language import identify_language, train_language_model
from pickcast.llm.mixing import plan_mix
from pickcast.llm.neighbours import nearest_neighbours
from pickcast.llm.packing import tokenize_and_split, pack_pieces
from pickcast.llm.repeats import remove_duplicate_substrings
from pickcast.llm.rows import utf8
from pickcast.llm.secret_scan import BASE_RULES, OWNED_RULE, find_secrets
from pickcast.llm.sharding import record_size, shuffle_into_shards
from pickcast.llm.simhash import find_near_duplicate_groups
from pickcast.llm.token_counts import count_tokens
from pickcast.workspace import repartition_single_file

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from a corpus folder."""
    return repartition_single_file(spark.read.parquet(f"{folder}/documents.parquet"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the minimum ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, folder).select("doc_id", "text")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens, for budgeting a training run."""
    return count_tokens(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    plan = plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS)
    sampled_words = F.col("copies") * F.col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position in the shuffled shards, its size and its text checksum (0 for null text).

    ``law`` names the balancing policy, ``rows``: shard row counts differ by at most one. Adding a shard reshuffles all
    rows, so ``grown_shard`` is null.
    """
    return shuffle_into_shards(
        read_documents(spark, folder).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = (
        tokenize_and_split(read_documents(spark, folder))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
    return pack_pieces(pieces).select(*columns)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's findings as ``kind:start:end``, a digest of base-rule findings, and counts by kind and verdict.

    A span covers a rule's full match, so the span of an assignment starts at the variable name.
    """

    def count_secrets(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def to_sortable_span(secret: Column, index: Column) -> Column:
        text = F.concat_ws(":", secret.kind, secret.match_start, secret.end)
        return F.struct(
            secret.match_start.alias("start"), index.alias("place"), text.alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    base_secrets = F.filter("secrets", lambda secret: secret.kind != OWNED_RULE.kind)
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(count_secrets("kind", rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Report the approximate top 20 neighbours by inner product for every vector whose id is a multiple of 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    num_bytes = F.length(utf8("text")).cast("long")
    return remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out from training; null ids never are."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out)
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
