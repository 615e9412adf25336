"""Encode texts as token ids with a ``tokenizers`` tokenizer, tokenizing each distinct word once per batch."""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pickcast.llm.batches import (
    get_binary_buffers,
    build_binary_array,
    iter_texts,
    iter_chunk_slices,
)
from pickcast.llm.vocabulary import resolve_tokenizer_path

ID_TYPE = np.dtype("<u4")
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids using a tokenizer JSON file, without adding special tokens.

    A plain byte-level tokenizer starts a new token wherever whitespace follows a non-whitespace character, so texts can
    be split into words at those positions. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        self._definition = resolve_tokenizer_path(path).read_text(encoding="utf-8")
        self._by_word = _splits_at_white_space(json.loads(self._definition))

    def load(self) -> "TextEncoder":
        """Initialize the tokenizer inside the task that uses it. Parallelism is disabled as a task has one core."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return self

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text in a batch. Texts must be non-null, valid UTF-8."""
        if not self._by_word or not len(texts):
            yield from (self._ask(text).tobytes() for text in iter_texts(texts))
            return
        words, text_offsets_by_chunk = zip(
            *(_split_words(texts[chunk]) for chunk in iter_chunk_slices(texts))
        )
        dictionary_chunks = pa.chunked_array(words).dictionary_encode().chunks
        ids_by_word = self._encode_words(dictionary_chunks[-1].dictionary)
        for chunk, text_offsets in zip(
            dictionary_chunks, text_offsets_by_chunk, strict=True
        ):
            ids, offsets = get_binary_buffers(ids_by_word.take(chunk.indices))
            yield from (
                ids[start:end].tobytes()
                for start, end in pairwise(offsets[text_offsets].tolist())
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those the tokenizer would split apart again. Token lengths map ids back to words."""
        data, offsets = get_binary_buffers(words)
        is_word_boundary = np.isin(offsets, _find_word_starts(data), kind="table")
        batch_ranges = pairwise(
            [0, *np.union1d(offsets[~is_word_boundary], offsets[::_WORDS_PER_CALL])]
        )
        ids = np.concatenate(
            [self._ask(data[start:end].tobytes()) for start, end in batch_ranges]
        )
        return build_binary_array(
            ids,
            self._token_bytes[ids].cumsum().searchsorted(offsets, side="right")
            * ID_TYPE.itemsize,
        )

    def _ask(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            ID_TYPE,
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, preceded by one empty word, and the word offsets that delimit each text."""
    data, offsets = get_binary_buffers(texts)
    word_offsets = np.sort(
        np.concatenate(([0], offsets, _find_word_starts(data))), kind="stable"
    )
    return build_binary_array(data, word_offsets), word_offsets.searchsorted(offsets)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow a character known not to be whitespace."""
    candidates = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    prev = data[candidates - 1]
    return candidates[
        (prev > ord(" "))
        & ((prev < 0x80) | ~np.isin(data[candidates - 2], _UNICODE_SPACE_BYTES))
    ]


def _splits_at_white_space(config: dict) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never span from non-whitespace into whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(model.get(option) for option in unsupported_options)
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
