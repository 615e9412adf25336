"""Document-level language identification using a byte-level CNN trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.llm.batches import iter_chunk_slices
from pickcast.llm.byte_network import PADDING, ByteNetwork, NetworkSettings
from pickcast.llm.rows import utf8
from pickcast.workspace import broadcast_if_few_rows, checkpointed, release_checkpoints

UNDETERMINED = "und"
_EXCERPT_CHARACTERS = 512
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels, sorted by code point."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def guess(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Predict each text's most likely language and its mean probability over windows covering the full text."""
        window_size = self.network.settings.window
        stride = window_size - max(self.network.settings.widths) + 1
        windows, row_indices, lengths = [], [], []
        for row_index, text in enumerate(
            map(_normalize_text, texts) if self.languages else ()
        ):
            for start in range(0, len(text), stride):
                windows.append(
                    text[start : start + window_size].ljust(
                        window_size, bytes([PADDING])
                    )
                )
                row_indices.append(row_index)
                lengths.append(min(stride, len(text) - start))
        if not windows:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probabilities = self.network.probabilities(
            np.frombuffer(b"".join(windows), np.uint8).reshape(-1, window_size)
        )
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(scores, row_indices, probabilities * np.array(lengths)[:, None])
        return [
            (
                (self.languages[best_index], best_score / total_score)
                if total_score
                else (UNDETERMINED, 0.0)
            )
            for best_index, best_score, total_score in zip(
                scores.argmax(axis=1), scores.max(axis=1), scores.sum(axis=1)
            )
        ]


def train_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 8000,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Training runs on the driver, using at most ``sample_size`` excerpts of 512 characters. Excerpts are sampled by text
    hash and balanced across languages, so row order and duplicate rows do not affect the model. If there is no
    labelled text, the model has no languages.
    """
    examples: dict[str, list[bytes]] = {}
    for language, excerpt in sorted(_sample_training_data(labelled_docs, sample_size)):
        examples.setdefault(language, []).append(_normalize_text(bytes(excerpt)))
    network = ByteNetwork(len(examples), settings)
    return LanguageModel(
        tuple(examples), network.fit(list(examples.values())) if examples else network
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, computed from each row's text without a shuffle.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages. Ties
    resolve to the first language. Duplicate rows get identical results, empty input produces empty output, and
    existing columns with either name are overwritten.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all model languages) with at least ``min_score``."""
    prediction = _predict_language(model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.where(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                prediction
                for chunk_slice in iter_chunk_slices(texts)
                for prediction in model.guess(texts[chunk_slice].to_pylist())
            ],
            _PREDICTION_TYPE,
        )

    return predict_udf(utf8("text"))


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and pad it with spaces to mark word boundaries. Return empty bytes if it has no letters."""
    decoded = text.decode(errors="replace")
    return f" {decoded.lower()} ".encode() if any(map(str.isalpha, decoded)) else b""


def _sample_training_data(
    labelled_docs: DataFrame, sample_size: int
) -> list[tuple[str, bytes]]:
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        "lang", "text", F.xxhash64("text").alias("text_hash")
    )
    language_counts = checkpointed(
        valid_docs.groupBy("lang").agg(
            F.approx_count_distinct("text_hash").alias("texts")
        )
    )
    # Approximate rank of each text within its language, ordered by hash.
    approx_rank = F.shiftrightunsigned("text_hash", 11) / 2**53 * F.col("texts")
    start = F.pmod(
        "text_hash", F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0)) + 1
    ).cast("int")
    excerpt = utf8(F.substring("text", start + 1, F.lit(_EXCERPT_CHARACTERS)))
    sampled_df = valid_docs.join(broadcast_if_few_rows(language_counts), "lang").where(
        approx_rank < max(1, sample_size / max(1, language_counts.count()))
    )
    sampled_df = sampled_df.select(
        approx_rank.alias("turn"), "lang", excerpt.alias("excerpt")
    ).distinct()
    rows = sampled_df.orderBy("turn", "lang").limit(sample_size).collect()
    release_checkpoints(language_counts)
    return [(row.lang, row.excerpt) for row in rows]
