"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. A convolution, max pooling and one hidden layer produce
a logit per chunk. The document's probability comes from the length-weighted mean of these logits,
so neither a short run of junk nor a clean opening dominates the score of a long text.

The network has a fixed size and is trained on a bounded sample. Scoring requires no shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.llm.arrays import ByteChunks, slice_by_bytes
from zonescout.llm.expressions import empty_if_null
from zonescout.llm.regression import sigmoid
from zonescout.llm.sampling import sample_texts

CHUNK_BYTES = 192
CHUNK_STRIDE = 176
NUM_FILTERS = 32
FILTER_BYTES = 4
NUM_HIDDEN_UNITS = 24

# Small enough for the convolution outputs to fit in the CPU cache.
_CHUNKS_PER_STEP = 16

_DOCUMENTS_PER_UPDATE = 32
_CHUNKS_PER_DOCUMENT = 3
_LEARNING_RATE = 0.01
_LABEL_SMOOTHING = 0.01


class NetworkWeights(NamedTuple):
    """Network parameters. ``filters[k, byte]`` is each filter's weight for a byte at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> Self:
        """Initialize random weights with a zero output layer, so every text scores 0.5."""
        filters = rng.normal(
            0, 0.1, (FILTER_BYTES, ByteChunks.PADDING + 1, NUM_FILTERS)
        )
        hidden = rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 1, NUM_HIDDEN_UNITS))
        other_params = (
            np.full(NUM_HIDDEN_UNITS, 0.1),
            np.zeros(NUM_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(filters.astype(np.float32), hidden, *other_params)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks = ByteChunks(texts, CHUNK_BYTES, CHUNK_STRIDE)
        pooled = np.empty((len(chunks.owner), NUM_FILTERS), dtype=np.float32)
        for batch in chunks.batches(_CHUNKS_PER_STEP):
            pooled[batch] = self._responses(chunks.rows(batch)).max(axis=0)
        *_, logits = self._head(pooled, chunks.length)
        weights = np.maximum(chunks.length, 1)
        weighted_sums = np.bincount(chunks.owner, weights * logits)
        return sigmoid(weighted_sums / np.bincount(chunks.owner, weights))

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Self:
        """Return the gradients of the mean cross-entropy for ``inputs[document, chunk, byte]``."""
        chunks = inputs.reshape(-1, CHUNK_BYTES)
        lengths = np.count_nonzero(chunks != ByteChunks.PADDING, axis=1)
        conv_output = self._responses(chunks)
        features, activations, logits = self._head(conv_output.max(axis=0), lengths)
        weights = np.maximum(lengths, 1).reshape(inputs.shape[:2])
        norm_weights = weights / weights.sum(axis=1, keepdims=True)
        errors = (
            sigmoid((norm_weights * logits.reshape(norm_weights.shape)).sum(axis=1))
            - labels
        )

        grad_output = (norm_weights * errors[:, None]).ravel() / len(labels)
        grad_hidden = np.outer(grad_output, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:NUM_FILTERS].T
        grad_filters = np.zeros_like(self.filters)
        max_positions = conv_output.argmax(axis=0)
        for offset, grad in enumerate(grad_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad,
                (input_bytes, np.arange(NUM_FILTERS)),
                grad_pooled.astype(grad.dtype),
            )
        return NetworkWeights(
            grad_filters,
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_output,
            grad_output.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by ``[position, chunk, filter]``."""
        columns = chunks.T.astype(np.intp)
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        conv_output = self.filters[0].take(columns[:num_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            conv_output += self.filters[offset].take(
                columns[offset : offset + num_positions], axis=0
            )
        return conv_output

    def _head(self, pooled: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input features, hidden activations and logits.

        Uses ``einsum`` because, unlike ``@``, its floating-point rounding is the same for every row.
        """
        features = np.column_stack([pooled, np.log((1 + lengths) / CHUNK_BYTES)])
        activations = np.maximum(
            np.einsum("cf,fh->ch", features, self.hidden) + self.hidden_bias, 0
        )
        return (
            features,
            activations,
            np.einsum("ch,h->c", activations, self.output) + self.output_bias,
        )


@dataclass(frozen=True)
class QualityClassifier:
    network: NetworkWeights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        per_label: int = 2_000,
        chunks_per_text: int = 8,
        updates: int = 600,
        seed: int = 0,
    ) -> Self:
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        Samples at most ``per_label`` documents per label and ``chunks_per_text`` evenly spaced
        chunks per document, up to 12 MB by default. The two classes are weighted equally. If either
        is missing, every text scores the smoothed fraction of label 1, or 0.5 with no labels at all.
        """
        sample_df = sample_texts(
            docs, labels.filter(F.col("label").isin(0, 1)), per_label
        )

        @F.arrow_udf("binary")
        def sample_chunks_udf(texts: pa.Array) -> pa.Array:
            samples = (
                _sample_chunks(texts[i : i + 1], chunks_per_text)
                for i in range(len(texts))
            )
            return pa.array([chunks.tobytes() for chunks in samples], pa.binary())

        examples = sorted(
            sample_df.select("doc_id", "label", sample_chunks_udf("text")).collect()
        )
        inputs = np.frombuffer(
            b"".join(example[2] for example in examples), dtype=np.int16
        )
        targets = np.array([example["label"] for example in examples])
        return cls(
            _train_network(
                inputs.reshape(-1, chunks_per_text, CHUNK_BYTES), targets, updates, seed
            )
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1, based only on the full text. Null counts as empty."""
        network = self.network

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    np.concatenate([*map(network.probabilities, slice_by_bytes(texts))])
                )

        return quality(empty_if_null(text))


def _sample_chunks(text: pa.Array, count: int) -> np.ndarray:
    """Sample evenly spaced chunks from a hash-based offset. Chunks repeat if the text is short."""
    chunks = ByteChunks(text, CHUNK_BYTES, CHUNK_STRIDE)
    start = zlib.crc32(text[0].as_buffer()) / 2**32
    cum_lengths = np.cumsum(np.maximum(chunks.length, 1))
    return chunks.rows(
        np.searchsorted(
            cum_lengths, (start + np.arange(count)) * cum_lengths[-1] / count
        )
    )


def _train_network(
    inputs: np.ndarray, labels: np.ndarray, updates: int, seed: int
) -> NetworkWeights:
    """Train the network with Adam on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    network = NetworkWeights.initial(rng)
    negatives = np.flatnonzero(labels == 0)
    positives = np.flatnonzero(labels == 1)
    if not len(negatives) or not len(positives):
        return network._replace(
            output_bias=np.log([(1 + len(positives)) / (1 + len(negatives))])
        )

    targets = np.abs(labels - _LABEL_SMOOTHING)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, updates + 1):
        per_class = _DOCUMENTS_PER_UPDATE // 2
        doc_indices = np.concatenate(
            [rng.choice(negatives, per_class), rng.choice(positives, per_class)]
        )
        chunk_indices = rng.integers(
            inputs.shape[1], size=(len(doc_indices), _CHUNKS_PER_DOCUMENT)
        )
        gradients = network.gradients(
            inputs[doc_indices[:, None], chunk_indices], targets[doc_indices]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (updates + 1)))
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
