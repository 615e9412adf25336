"""Count greedy WordPiece tokens in linear time without materializing them (LinMaxMatch: Song et al., 2021)."""

import re
import string
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.llm.batches import iter_texts
from pickcast.llm.rows import utf8
from pickcast.llm.vocabulary import WordPieces, read_word_pieces

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_PUNCTUATION = re.escape(string.punctuation).encode()
_WORD_PATTERN = re.compile(b"[^%b]+|[%b]" % (_PUNCTUATION, _PUNCTUATION))
_WORD_START, _PIECE_START, _NO_STATE = 0, 1, -1
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 128


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a failure pop count for each state.

    A state represents the bytes consumed since the last emitted piece. When the next byte has no transition, greedy
    matching emits ``popped[state]`` leading pieces and resumes from ``failure[state]``, so it never backtracks.
    """

    def __init__(self, vocabulary: WordPieces):
        self.steps: dict[int, int] = {}
        terminal_states = {
            self._insert(_WORD_START, piece) for piece in sorted(vocabulary.initial)
        }
        terminal_states |= {
            self._insert(_PIECE_START, piece) for piece in sorted(vocabulary.continuing)
        }
        self.failure = [_NO_STATE] * (len(self.steps) + 2)
        self.popped = [0] * len(self.failure)
        self._link(terminal_states)

    def count(self, word: bytes) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching fails."""
        transitions = self.steps
        failure_links = self.failure
        pop_counts = self.popped
        state, piece_count = _WORD_START, 0
        for byte in word:
            while (next_state := transitions.get(state << 8 | byte)) is None:
                state, piece_count = (
                    failure_links[state],
                    piece_count + pop_counts[state],
                )
                if state == _NO_STATE:
                    return None
            state = next_state
        while state not in (_PIECE_START, _NO_STATE):
            state, piece_count = failure_links[state], piece_count + pop_counts[state]
        return piece_count if state == _PIECE_START else None

    def _insert(self, state: int, piece: bytes) -> int:
        for byte in piece:
            state = self.steps.setdefault(state << 8 | byte, len(self.steps) + 2)
        return state

    def _link(self, terminal_states: set[int]) -> None:
        """Build the failure links breadth-first, since each one points to a shallower state."""
        children: list[list[tuple[int, int]]] = [[] for _ in self.failure]
        for transition_key, child in self.steps.items():
            children[transition_key >> 8].append((transition_key & 0xFF, child))
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, child in children[parent]:
                link = (
                    (_PIECE_START, 1)
                    if child in terminal_states
                    else self._fall_back(parent, byte)
                )
                self.failure[child], self.popped[child] = link
                queue.append(child)

    def _fall_back(self, state: int, byte: int) -> tuple[int, int]:
        piece_count = 0
        while self.failure[state] != _NO_STATE:
            state, piece_count = self.failure[state], piece_count + self.popped[state]
            if (next_state := self.steps.get(state << 8 | byte)) is not None:
                return next_state, piece_count
        return _NO_STATE, 0


class _TokenCountCache(dict):
    """Cache of word, token and unknown counts per whitespace-delimited chunk, cleared when over its size limit."""

    def __init__(self, automaton: LongestMatchAutomaton):
        self.automaton, self.held_bytes = automaton, 0

    def __missing__(self, chunk: bytes) -> tuple[int, int, int]:
        if self.held_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self.held_bytes = 0
        counts = [self.automaton.count(word) for word in _WORD_PATTERN.findall(chunk)]
        self.held_bytes += len(chunk) + _CACHE_ENTRY_BYTES
        return self.setdefault(
            chunk,
            (len(counts), sum(count or 1 for count in counts), counts.count(None)),
        )

    def of_text(self, text: bytes) -> tuple[int, ...]:
        return tuple(map(sum, zip((0, 0, 0), *map(self.__getitem__, text.split()))))


def count_tokens(docs_df: DataFrame, vocabulary: WordPieces | None = None) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on ASCII whitespace, each ASCII punctuation mark is a word, and case is preserved. Words of any
    length are tokenized longest-match-first; a word that cannot be matched counts as a single unknown token. Empty and
    null texts get zero counts, duplicate rows are counted separately, and empty input gives empty output. Existing
    columns with these names are overwritten. ``vocabulary`` defaults to that of the default tokenizer.
    """
    automaton = LongestMatchAutomaton(vocabulary or read_word_pieces())
    result_type = pa.struct([(name, pa.int64()) for name in _COUNT_COLUMNS])

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(automaton)
        for texts in batches:
            yield pa.array(
                [cache.of_text(text) for text in iter_texts(texts)], result_type
            )

    counts = count_tokens_udf(utf8("text"))
    return docs_df.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
