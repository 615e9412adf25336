"""Read the vocabularies of pretrained tokenizers. Files are read on the driver, not on executors."""

import json
import os
from pathlib import Path
from typing import NamedTuple

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class WordPieces(NamedTuple):
    """The word-initial and continuation pieces of a vocabulary, as UTF-8 bytes."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def resolve_tokenizer_path(path: str | os.PathLike | None = None) -> Path:
    """Return ``path`` if given, otherwise the path of the default tokenizer in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_TOKENIZER}"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_word_pieces(path: str | os.PathLike | None = None) -> WordPieces:
    """Read word pieces from a ``vocab.txt`` or from the JSON file of a WordPiece or byte-level BPE tokenizer.

    In a byte-level vocabulary, a token with a leading space starts a word; any other token may start or continue one.
    """
    tokenizer_path = resolve_tokenizer_path(path)
    content = tokenizer_path.read_text(encoding="utf-8")
    if tokenizer_path.suffix != ".json":
        return _parse_prefixed_pieces(content.split("\n"), "##")
    config = json.loads(content)
    model = config["model"]
    if model["type"] == "WordPiece":
        return _parse_prefixed_pieces(
            model["vocab"], model["continuing_subword_prefix"]
        )
    if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{tokenizer_path.name} is neither a WordPiece nor a byte-level tokenizer"
        )
    char_to_byte = _byte_level_alphabet()
    tokens = [bytes(map(char_to_byte.__getitem__, token)) for token in model["vocab"]]
    return WordPieces(
        frozenset(token.removeprefix(b" ") for token in tokens) - {b""},
        frozenset(token for token in tokens if not token.startswith(b" ")),
    )


def _parse_prefixed_pieces(tokens: list[str], prefix: str) -> WordPieces:
    return WordPieces(
        frozenset(token.encode() for token in tokens if not token.startswith(prefix))
        - {b""},
        frozenset(
            token.removeprefix(prefix).encode()
            for token in tokens
            if token.startswith(prefix)
        )
        - {b""},
    )


def _byte_level_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 and up."""
    visible = [
        byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
