"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory. All stages but the last
preserve the input columns. See each operator for its handling of nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.llm.language import filter_by_language, train_language_model
from pickcast.llm.mixing import mix_sources
from pickcast.llm.packing import tokenize_and_split, pack_pieces
from pickcast.llm.queries import SOURCE_WEIGHTS, read_documents
from pickcast.llm.secret_scan import redact_secrets
from pickcast.llm.simhash import drop_near_duplicates
from pickcast.workspace import resolve_output_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier, then drop texts that are null, have no letters or get a low confidence score."""
    return filter_by_language(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, marking each as a live secret or a copied example. No documents are dropped."""
    return redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ids, their checksum and its sequence position."""
    return pack_pieces(tokenize_and_split(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written to a new Parquet table under ``output_dir`` and read back for the next stage.
    ``output_dir`` defaults to a new subdirectory of the session's shared directory.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
