"""A small character-level CNN that classifies a text span given its surrounding context."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlight.llm.scoring import logistic

CONTEXT = 24
_FOCUS = 64
_WINDOW = CONTEXT + _FOCUS + CONTEXT
# ASCII, with non-ASCII characters mapped to 127. The context and the span use separate code ranges; 0 is padding.
_ALPHABET = 128
_EMBEDDING, _KERNEL, _FILTERS = 12, 5, 32
_CONV_POSITIONS = _WINDOW - _KERNEL + 1
_WINDOW_BATCH_SIZE = 256


class Snippet(NamedTuple):
    """A text span with its left and right context."""

    before: str
    value: str
    after: str

    def windows(self) -> Iterator[np.ndarray]:
        """Yield fixed-size input windows. A long value produces several windows that together cover all of it."""
        codes = (
            np.frombuffer("".join(self).encode("utf-32-le"), np.uint32)
            .clip(1, _ALPHABET - 1)
            .astype(np.uint8)
        )
        start = len(self.before)
        stop = len(self.before) + len(self.value)
        codes[start:stop] += _ALPHABET
        padded = np.concatenate(
            [
                np.zeros(CONTEXT, np.uint8),
                codes[: stop + CONTEXT],
                np.zeros(_WINDOW, np.uint8),
            ]
        )
        for offset in [*range(start, stop - _FOCUS, _FOCUS), max(start, stop - _FOCUS)]:
            yield padded[offset : offset + _WINDOW]


@dataclass(frozen=True)
class CharCnn:
    """A CNN with an embedding layer, one convolution with ReLU, max and mean pooling, and a linear output layer."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> Self:
        return cls(
            rng.normal(0, 0.3, (2 * _ALPHABET, _EMBEDDING)).astype(np.float32),
            rng.normal(
                0, (_KERNEL * _EMBEDDING) ** -0.5, (_KERNEL * _EMBEDDING, _FILTERS)
            ).astype(np.float32),
            np.zeros(_FILTERS, np.float32),
            rng.normal(0, 0.1, 2 * _FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls, positives: np.ndarray, negatives: np.ndarray, steps: int, seed: int = 0
    ) -> Self:
        """Train with Adam on class-balanced batches of windows, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        params = astuple(cls.random(rng))
        exp_avgs = [np.zeros_like(param) for param in params]
        exp_avg_sqs = [np.zeros_like(param) for param in params]
        labels = np.repeat(np.float32([1, 0]), 32)
        for step in range(1, steps + 1):
            windows = np.concatenate(
                [
                    rng.choice(examples, len(labels) // 2)
                    for examples in (positives, negatives)
                ]
            )
            step_size = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, avg, avg_sq, grad in zip(
                params, exp_avgs, exp_avg_sqs, cls(*params).gradients(windows, labels)
            ):
                avg += 0.1 * (grad - avg)
                avg_sq += 0.001 * (grad**2 - avg_sq)
                param -= step_size * avg / (np.sqrt(avg_sq) + 1e-8)
        return cls(*params)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self._forward(windows)[-1]

    def scores(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the maximum logit over each snippet's windows."""
        max_logits = np.full(len(snippets), -np.inf)
        indexed_windows = (
            (index, window)
            for index, snippet in enumerate(snippets)
            for window in snippet.windows()
        )
        for batch in batched(indexed_windows, _WINDOW_BATCH_SIZE):
            indices, windows = map(np.array, zip(*batch))
            np.maximum.at(max_logits, indices, self.logits(windows))
        return max_logits

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter, in field order."""
        patches, features, pooled, logits = self._forward(windows)
        grad_logits = (logistic(logits) - labels) / len(labels)
        grad_max, grad_mean = np.split(
            np.outer(grad_logits, self.output)[:, None], 2, axis=2
        )
        is_max = np.arange(_CONV_POSITIONS)[:, None] == features.argmax(axis=1)[:, None]
        grad_features = (
            (grad_max * is_max + grad_mean / _CONV_POSITIONS) * (features > 0)
        ).reshape(-1, _FILTERS)
        grad_patches = (grad_features @ self.kernel.T).reshape(
            len(windows), _CONV_POSITIONS, _KERNEL, _EMBEDDING
        )
        grad_embedded = np.zeros((*windows.shape, _EMBEDDING), self.embedding.dtype)
        for offset in range(_KERNEL):
            grad_embedded[:, offset : offset + _CONV_POSITIONS] += grad_patches[
                :, :, offset
            ]
        grad_embedding = [
            np.bincount(windows.ravel(), column, 2 * _ALPHABET)
            for column in grad_embedded.reshape(-1, _EMBEDDING).T
        ]
        return (
            np.column_stack(grad_embedding),
            patches.T @ grad_features,
            grad_features.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embedding[windows].reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.kernel), axis=1)[
            :, ::_EMBEDDING
        ].reshape(-1, len(self.kernel))
        features = np.maximum(patches @ self.kernel + self.kernel_bias, 0).reshape(
            len(windows), _CONV_POSITIONS, _FILTERS
        )
        pooled = np.hstack([features.max(axis=1), features.mean(axis=1)])
        return patches, features, pooled, pooled @ self.output + self.output_bias
