"""Minimizers of byte windows (Roberts et al., 2004).

A window's anchor (minimizer) is the minimum hash of its n-grams. Identical windows have the same anchor regardless of
position, and adjacent windows usually share one, so a text splits into a few runs of windows with the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Consecutive runs of windows, each with its anchor, start index (inclusive) and end index (exclusive)."""

    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


class AnchorFinder:
    """Computes anchors for sliding windows of ``window_size`` bytes from their n-grams of ``gram`` bytes."""

    def __init__(self, window_size: int, gram: int):
        self._window, self._gram = window_size, gram
        self._powers, self._inverse_powers = (
            np.cumprod(
                np.full(
                    _WINDOW_BATCH_SIZE + window_size,
                    pow(_HASH_MULTIPLIER, exponent, 2**64),
                    np.uint64,
                )
            )
            for exponent in (1, -1)
        )

    def runs(self, text: bytes) -> Iterator[AnchorRuns]:
        """Yield the anchor runs for each block of the text. A run contains at most ``window_size`` windows."""
        for offset, hashes in self._blocks(text):
            yield self._runs(offset, hashes)

    def runs_with_echoes(self, text: bytes) -> Iterator[tuple[AnchorRuns, np.ndarray]]:
        """Yield each block's runs and a mask of anchors whose n-gram repeats in the block, as in periodic text."""
        for offset, hashes in self._blocks(text):
            runs = self._runs(offset, hashes)
            sorted_hashes = np.sort(hashes)
            yield runs, sorted_hashes.searchsorted(
                runs.anchor, "right"
            ) - sorted_hashes.searchsorted(runs.anchor) > 1

    def _blocks(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's offset and polynomial hashes modulo 2**64. Collisions affect speed, not correctness."""
        text_bytes = np.frombuffer(text, np.uint8)
        for offset in range(0, len(text) - self._window + 1, _WINDOW_BATCH_SIZE):
            block = text_bytes[offset : offset + _WINDOW_BATCH_SIZE + self._window - 1]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * self._powers[1 : len(block) + 1], out=prefix_sums[1:])
            hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
            yield offset, (hashes * self._inverse_powers[: len(hashes)]).view(np.int64)

    def _runs(self, offset: int, hashes: np.ndarray) -> AnchorRuns:
        minimizers = hashes
        span = 1
        ngrams_per_window = self._window - self._gram + 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        bounds = np.flatnonzero(
            np.concatenate(([True], minimizers[1:] != minimizers[:-1], [True]))
        )
        if len(long_runs := np.flatnonzero(bounds[1:] - bounds[:-1] > self._window)):
            bounds = np.union1d(
                bounds,
                np.concatenate(
                    [
                        np.arange(bounds[run], bounds[run + 1], self._window)
                        for run in long_runs
                    ]
                ),
            )
        return AnchorRuns(
            minimizers[bounds[:-1]], offset + bounds[:-1], offset + bounds[1:]
        )
