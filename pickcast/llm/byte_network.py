"""Byte-level CNN classifier: embeddings, filters of several widths, max pooling and a softmax (Kim, 2014)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8, so it is safe for padding a window past the end of the text.
PADDING = 0xFF
_WINDOW_BATCH_SIZE = 32
_MIN_CROP_LENGTH = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    window: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 12
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.01
    seed: int = 0


class ByteNetwork:
    """Predicts class probabilities for byte windows.

    Filters of all widths are stored as columns of one matrix, with narrower filters zero-padded. A batch therefore
    needs one matrix multiplication per position, each small enough for BLAS to stay single-threaded.
    """

    def __init__(self, num_classes: int, settings: NetworkSettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        fan_in = (
            np.repeat(settings.widths, settings.filters_per_width)
            * settings.embedding_size
        )
        self._in_reach = np.arange(fan_in.max())[:, None] < fan_in
        weights = {
            "embedding": rng.normal(size=(256, settings.embedding_size)),
            "filters": rng.normal(size=self._in_reach.shape)
            * self._in_reach
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window. ``windows`` must not be empty."""
        batches = (
            windows[start : start + _WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        return self._head(
            np.concatenate([self._convolve(batch)[-1].max(axis=0) for batch in batches])
        )[1]

    def fit(self, examples_by_class: Sequence[Sequence[bytes]]) -> "ByteNetwork":
        """Train with Adam on random crops of the examples, sampling classes uniformly."""
        settings = self.settings
        rng = np.random.default_rng(settings.seed)
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, settings.steps + 1):
            labels = rng.integers(len(examples_by_class), size=settings.batch_size)
            windows = np.stack(
                [
                    _random_crop(examples_by_class[label], settings.window, rng)
                    for label in labels
                ]
            )
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for name, gradient in self.gradients(windows, labels).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                scale = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / scale
                )
        return self

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients. Max pooling backpropagates to one position per window and filter."""
        ngrams, embeddings, feature_maps = self._convolve(windows)
        hidden, logits_grad = self._head(feature_maps.max(axis=0))
        logits_grad[np.arange(len(labels)), labels] -= 1
        logits_grad /= len(labels)
        pooled_grad = (logits_grad @ self.weights["output"].T) * (hidden > 0)
        argmax_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        input_grad = (pooled_grad[:, :, None] * self.weights["filters"].T).reshape(
            -1, self.settings.embedding_size
        )
        argmax_bytes = ngrams[argmax_indices].ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(argmax_bytes, column, 256) for column in input_grad.T]
            ),
            "filters": np.einsum("wfi,wf->if", embeddings[argmax_indices], pooled_grad)
            * self._in_reach,
            "filter_bias": pooled_grad.sum(axis=0),
            "output": hidden.T @ logits_grad,
            "output_bias": logits_grad.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, each indexed by position and window."""
        ngrams = sliding_window_view(windows.T, max(self.settings.widths), axis=0)
        embeddings = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        return ngrams, embeddings, embeddings @ self.weights["filters"]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = (
            hidden @ self.weights["output"].astype(np.float64)
            + self.weights["output_bias"]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _random_crop(
    texts: Sequence[bytes], window_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a padded window from a random text. About half are truncated to mimic short texts and final windows."""
    text = texts[rng.integers(len(texts))]
    length = min(
        len(text), window_size, rng.integers(_MIN_CROP_LENGTH, 2 * window_size)
    )
    start = rng.integers(len(text) - length + 1)
    return np.frombuffer(
        text[start : start + length].ljust(window_size, bytes([PADDING])), np.uint8
    )
