"""A small byte-level convolutional text classifier, implemented in NumPy.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution
and max pooling. The pooled features are averaged across chunks and fed to a single logistic unit.
Averaging prevents one outlier line from dominating the score of a long text.

Besides its embedding, each byte has one fixed feature: whether it ends an n-gram that also occurred
shortly before. Filters only a few bytes wide cannot detect the repetition of an arbitrary word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128

_NUM_FILTERS = 32
_FILTER_BYTES = 8
_NUM_CHANNELS = 8
# Chunks overlap just enough for every filter-width window to fit entirely within one chunk.
_STRIDE = CHUNK_BYTES - _FILTER_BYTES + 1
# UTF-8 never uses this byte.
_PADDING = b"\xff"
_REPEAT_BYTES = 8
_REPEAT_LOOKBACK = 24
_CHUNKS_PER_PASS = 64

_BATCH_TEXTS = 32
_BATCH_CHUNKS_PER_TEXT = 4
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, with the last aligned to its end. Short text is padded."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    windows = np.ndarray((last_start + 1, CHUNK_BYTES), np.uint8, data, strides=(1, 1))
    return np.concatenate([windows[:last_start:_STRIDE], windows[last_start:]])


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN with about 4,000 parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the positive-class probability of each text, using all of its chunks."""
        chunks_by_text = [split_into_chunks(text) for text in texts]
        chunk_counts = np.array([len(chunks) for chunks in chunks_by_text])
        chunks = np.concatenate(chunks_by_text)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_PASS):
            batch = slice(start, start + _CHUNKS_PER_PASS)
            pooled = self._responses(self._patches(chunks[batch])).max(axis=0)
            logits[batch] = np.maximum(
                pooled + self.filter_bias, 0
            ) @ self.output.astype(float)
        mean_logits = (
            np.add.reduceat(logits, np.cumsum(chunk_counts) - chunk_counts)
            / chunk_counts
        )
        return _sigmoid(mean_logits + self.output_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Return the gradient of the mean log loss. All texts must have the same chunk count."""
        chunks_per_text = len(chunks) // len(labels)
        patches = self._patches(chunks)
        feature_maps = self._responses(patches)
        max_positions = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = (hidden @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias
        d_chunk = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(chunks)
        d_pooled = (hidden > 0) * np.outer(d_chunk, self.output)

        # Max pooling propagates gradients only to each filter's argmax patch in a chunk.
        chunk_indices = np.arange(len(chunks))[:, None]
        d_filters = np.einsum(
            "cfp,cf->pf", patches[max_positions, chunk_indices], d_pooled
        )
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _NUM_CHANNELS)
        argmax_bytes = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
            chunk_indices, max_positions
        ]
        d_embedding = [
            np.bincount(argmax_bytes.ravel(), d, 256) for d in d_inputs.T[:-1]
        ]
        return ByteCnn(
            np.stack(d_embedding, axis=1),
            d_filters,
            d_pooled.sum(axis=0),
            d_chunk @ hidden,
            d_chunk.sum(keepdims=True),
        )

    def _patches(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution input patches, indexed by position and chunk."""
        lookup = np.vstack(
            [
                np.insert(self.embedding, _NUM_CHANNELS - 1, is_repeat, 1)
                for is_repeat in (0, 1)
            ]
        )
        inputs = lookup.take(
            chunks + 256 * _flag_local_repeats(chunks), axis=0
        ).reshape(len(chunks), -1)
        patches = sliding_window_view(inputs, _FILTER_BYTES * _NUM_CHANNELS, axis=1)[
            :, ::_NUM_CHANNELS
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        n_positions, n_chunks, patch_size = patches.shape
        return (patches.reshape(-1, patch_size) @ self.filters).reshape(
            n_positions, n_chunks, -1
        )


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteCnn:
    """Train a model with Adam on binary labels. Each example is a subset of one text's chunks.

    Batches are class-balanced, and the output bias is corrected for the true class prior
    afterwards. If either class is missing, the model predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    patch_size = _FILTER_BYTES * _NUM_CHANNELS
    model = ByteCnn(
        rng.normal(0, 0.3, (256, _NUM_CHANNELS - 1)).astype(np.float32),
        rng.normal(0, patch_size**-0.5, (patch_size, _NUM_FILTERS)).astype(np.float32),
        *(np.zeros(size, np.float32) for size in (_NUM_FILTERS, _NUM_FILTERS, 1)),
    )
    negatives, positives = (np.flatnonzero(labels == label) for label in (0, 1))
    weights = list(vars(model).values())
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1) if len(negatives) and len(positives) else ():
        batch = np.append(
            *(
                rng.choice(indices, _BATCH_TEXTS // 2)
                for indices in (negatives, positives)
            )
        )
        sampled_chunks = [
            rng.choice(examples[i], _BATCH_CHUNKS_PER_TEXT) for i in batch
        ]
        gradients = vars(
            model.gradients(np.concatenate(sampled_chunks), labels[batch])
        ).values()
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(weights, gradients, moments):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
            weight -= lr * (exp_avg / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weight)
    model.output_bias[:] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return model


def _flag_local_repeats(chunks: np.ndarray) -> np.ndarray:
    """Flag positions that end an 8-byte n-gram already seen within the lookback window."""
    chunks = np.ascontiguousarray(chunks)
    shape = (CHUNK_BYTES - _REPEAT_BYTES + 1, len(chunks))
    ngrams = np.ndarray(shape, np.uint64, chunks, strides=(1, CHUNK_BYTES)).copy()
    is_repeat = np.zeros((CHUNK_BYTES, len(chunks)), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[_REPEAT_BYTES - 1 + lag :] |= ngrams[lag:] == ngrams[:-lag]
    return is_repeat.T & (chunks != _PADDING[0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
