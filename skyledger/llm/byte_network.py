"""A small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden
layer, and mean and max pooling over all chunks feed one output probability. The input is one-hot, so a filter
is a lookup table with a weight for each byte value at each kernel position.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    gather_windows,
)
from skyledger.llm.texts import Texts

CHUNK_BYTES = 256
CHUNK_STRIDE = 224
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN = 32
PADDING = 256
CHUNKS_PER_BATCH = 16

Weights = dict[str, np.ndarray]


def split_into_chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows, and the chunk count per text.

    The last chunk is aligned to the end of its text. Texts shorter than one chunk are padded.
    """
    last_start = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    text_idx = lengths_to_parent_indices(counts)
    starts = texts.offsets[text_idx] + np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_start[text_idx]
    )
    chunks = gather_windows(texts.data, starts, CHUNK_BYTES).astype(np.uint16)
    short = np.flatnonzero(texts.lengths[text_idx] < CHUNK_BYTES)
    chunks[short] = np.where(
        np.arange(CHUNK_BYTES) < texts.lengths[text_idx[short], None],
        chunks[short],
        PADDING,
    )
    return chunks, counts


@dataclass(frozen=True)
class ByteNetwork:
    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        weights = {
            "filters": rng.normal(0, 0.05, (FILTER_WIDTH, PADDING + 1, FILTERS)),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.full(HIDDEN, 0.1),
            "output": rng.normal(0, (2 * HIDDEN) ** -0.5, 2 * HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        chunks, counts = split_into_chunks(texts)
        pooled = [
            self._convolve(batch).max(axis=0) for batch in _split_into_batches(chunks)
        ]
        return self._combine(np.concatenate(pooled), counts)[-1]

    def gradients(self, texts: Texts, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss by backpropagation."""
        chunks, counts = split_into_chunks(texts)
        max_positions = np.concatenate(
            [
                self._convolve(batch).argmax(axis=0)
                for batch in _split_into_batches(chunks)
            ]
        )
        # Only the bytes in each filter's argmax window affect the output. Index their weights by offset and chunk.
        offsets = np.arange(FILTER_WIDTH)[:, None, None]
        active_idx = (
            offsets,
            chunks[np.arange(len(chunks))[:, None], max_positions + offsets],
            np.arange(FILTERS),
        )
        pooled = self.weights["filters"][active_idx].sum(axis=0)
        hidden, text_features, probability = self._combine(pooled, counts)

        text_idx = lengths_to_parent_indices(counts)
        d_logit = (probability - labels) / len(labels)
        d_mean, d_max = np.split(np.outer(d_logit, self.weights["output"]), 2, axis=1)
        is_max = hidden == text_features[text_idx, HIDDEN:]
        ties = np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64)
        d_hidden = (
            (d_mean / counts[:, None])[text_idx] + (d_max / ties)[text_idx] * is_max
        ) * (hidden > 0)
        d_filters = np.zeros(self.weights["filters"].shape)
        np.add.at(d_filters, active_idx, d_hidden @ self.weights["hidden"].T)
        return {
            "filters": d_filters,
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logit @ text_features,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter responses with shape (positions, chunks, filters)."""
        symbols = chunks.T.astype(np.intp, order="C")
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        responses = self.weights["filters"][0].take(symbols[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            responses += self.weights["filters"][offset].take(
                symbols[offset : offset + num_positions], axis=0
            )
        return responses

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, their mean and maximum per text, and each text's probability."""
        starts = lengths_to_offsets(counts)[:-1]
        hidden = np.maximum(
            pooled.astype(np.float64) @ self.weights["hidden"]
            + self.weights["hidden_bias"],
            0,
        )
        features = np.hstack(
            [
                np.add.reduceat(hidden, starts) / counts[:, None],
                np.maximum.reduceat(hidden, starts),
            ]
        )
        logit = features @ self.weights["output"] + self.weights["output_bias"]
        return hidden, features, (1 + np.tanh(logit / 2)) / 2


def _split_into_batches(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into batches small enough for their filter responses to fit in the CPU cache."""
    return [
        chunks[start : start + CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), CHUNKS_PER_BATCH)
    ]


def train_network(
    texts: Texts,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train using Adam with weight decay and linear learning rate decay. With no texts, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(texts):
        network.weights["output"][:] = 0
        return network

    exp_avg = dict.fromkeys(network.weights, 0.0)
    exp_avg_sq = dict(exp_avg)
    for step in range(1, steps + 1):
        batch = rng.choice(len(texts), min(batch_size, len(texts)), replace=False)
        step_size = learning_rate * (1 - step / (steps + 1))
        for name, gradient in network.gradients(
            texts.take(batch), labels[batch]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
            direction = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
            )
            network.weights[name] -= step_size * (
                direction + 0.05 * network.weights[name]
            )
    return network
