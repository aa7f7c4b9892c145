"""A small convolutional text classifier in NumPy (based on Kim, 2014).

A word's vector is the sum of the embeddings of its hash and of its hashed byte prefixes, so
inflected forms share what is learned about their stem. Convolutional filters of several widths
are applied to the words, followed by global max pooling and a logistic output unit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from beltline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    parent_indices,
    sorted_unique,
    top_bits,
)
from beltline.llm.texts import PREFIX_BYTE_MASKS, split_normalized_words, slice_by_bytes

HASH_BITS = 24
STEM_BYTES = (4, 5, 6, 7)
# Out-of-vocabulary buckets share embedding row 0, which stays zero and is also used for padding.
ROW_DTYPE = np.uint16
# Prior probability that a bucket is informative about the label.
FEATURE_SELECTION_PRIOR = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and hyperparameters for training with Adam."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    max_buckets: int = 16_384  # buckets with their own embedding; must be below 2 ** 16
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """A trained convolutional text classifier."""

    buckets: np.ndarray  # the hash bucket of each embedding after row 0
    embeddings: np.ndarray
    filters: (
        np.ndarray
    )  # shape (window position, filter, dimension); zero beyond a filter's width
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text, without truncation."""
        row_lookup = _build_row_lookup(self.buckets)
        scores = []
        for text_slice in slice_by_bytes(texts):
            buckets, offsets = _hash_word_features(texts[text_slice])
            feature_ids, offsets = _pad_sequences(
                row_lookup[buckets], offsets, len(self.filters)
            )
            feature_maps = self.responses(self.vectors(feature_ids))
            scores.append(
                self.head(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[1]
            )
        return np.concatenate(scores)

    def vectors(self, feature_ids: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing the embeddings of its features."""
        return sum(self.embeddings.take(ids, axis=0) for ids in feature_ids)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Apply each convolutional filter to the window starting at each word."""
        num_windows = len(vectors) - len(self.filters) + 1
        return sum(
            taps @ vectors[i : i + num_windows].T for i, taps in enumerate(self.filters)
        )

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's hidden activations and probability from its max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = (hidden @ self.output + self.output_bias).astype(np.float64)
        return hidden, _sigmoid(logits)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(
        self, feature_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean log loss on padded texts, in the order of ``weights``."""
        vectors = self.vectors(feature_ids)
        feature_maps = self.responses(vectors)
        max_indices = np.array(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        hidden, scores = self.head(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )

        grad_logits = ((scores - labels) / len(labels)).astype(hidden.dtype)
        grad_pooled = grad_logits[:, None] * self.output * (hidden > 0)
        windows = max_indices + np.arange(len(self.filters))[:, None, None]
        grad_vectors = grad_pooled[None, :, :, None] * self.filters[:, None]
        grad_embeddings = np.zeros_like(self.embeddings)
        dimensions = np.arange(grad_embeddings.shape[1])
        for ids in feature_ids:
            flat_indices = (
                ids[windows].astype(np.int64)[..., None] * len(dimensions) + dimensions
            )
            np.add.at(
                grad_embeddings.reshape(-1), flat_indices.ravel(), grad_vectors.ravel()
            )
        grad_embeddings[0] = 0
        grad_filters = np.einsum("tf,wtfd->wfd", grad_pooled, vectors[windows])
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> TextCnn:
    """Train a model on ``texts`` and their binary (0 or 1) ``labels``."""
    rng = np.random.default_rng(config.seed)
    buckets, bucket_scores = _select_informative_buckets(
        texts, labels, config.max_buckets
    )
    model, filter_mask = _initialize_network(
        buckets, bucket_scores, labels, config, rng
    )
    if not labels.any():
        return model

    row_lookup, sequences = _build_row_lookup(buckets), []
    for text_slice in slice_by_bytes(texts):
        word_buckets, offsets = _hash_word_features(texts[text_slice])
        sequences += np.split(row_lookup[word_buckets], offsets[1:-1], axis=1)
    lengths = np.array([sequence.shape[1] for sequence in sequences])

    num_steps = max(config.min_steps, config.epochs * len(labels) // config.batch_size)
    batch_size = min(config.batch_size, len(labels))
    sample_order = rng.permutation(
        np.resize(np.arange(len(labels)), num_steps * batch_size)
    )
    learning_rates = [config.embedding_rate, *[config.learning_rate] * 4]
    moments = [np.zeros((2, *weight.shape), np.float32) for weight in model.weights]
    for step, batch in enumerate(sample_order.reshape(num_steps, -1), 1):
        feature_ids = np.hstack([sequences[i] for i in batch])
        padded = _pad_sequences(
            feature_ids, lengths_to_offsets(lengths[batch]), len(model.filters)
        )
        gradients = model.gradients(*padded, labels[batch])
        gradients[1] *= filter_mask
        lr_scale = (
            min(1, 2 - 2 * step / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, (exp_avg, exp_avg_sq), lr in zip(
            model.weights, gradients, moments, learning_rates
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
            weight -= lr_scale * lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-4)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets with shape (feature, word), and the word offsets of the texts."""
    words = split_normalized_words(texts)
    stem_hashes = [
        ((words.heads & PREFIX_BYTE_MASKS[size]) << 8 | size) * GOLDEN_RATIO_64
        for size in STEM_BYTES
    ]
    return top_bits(np.vstack((words.hashes, *stem_hashes)), HASH_BITS), words.bounds


def _build_row_lookup(buckets: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << HASH_BITS, ROW_DTYPE)
    table[buckets] = np.arange(1, len(buckets) + 1)
    return table


def _pad_sequences(
    feature_ids: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add ``width`` padding tokens around each text, so that no window spans two texts."""
    padded = np.zeros(
        (len(feature_ids), offsets[-1] + width * len(offsets) - 1), ROW_DTYPE
    )
    padded[:, np.arange(offsets[-1]) + width * (parent_indices(offsets) + 1)] = (
        feature_ids
    )
    return padded, offsets + width * np.arange(len(offsets))


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets most predictive of the positive class, plus the most frequent as context.

    A bucket's score is based on how far the positive rate of its texts exceeds the base rate,
    multiplied by the posterior probability that the difference is not due to chance.
    """

    def iter_doc_buckets(label: int) -> Iterator[np.ndarray]:
        for text_slice in slice_by_bytes(texts):
            buckets, offsets = _hash_word_features(
                texts[text_slice].filter(labels[text_slice] == label)
            )
            yield sorted_unique((buckets << 32 | parent_indices(offsets)).ravel()) >> 32

    doc_buckets = np.concatenate(
        [chunk.astype(np.int32) for chunk in iter_doc_buckets(1)]
    )
    buckets, positives = np.unique(doc_buckets, return_counts=True)
    buckets, positives = buckets[positives > 1], positives[positives > 1]
    doc_freq = positives.copy()
    for doc_buckets in iter_doc_buckets(0):
        doc_freq += np.searchsorted(doc_buckets, buckets, "right") - np.searchsorted(
            doc_buckets, buckets
        )

    negatives = doc_freq - positives
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    log_factorial = np.cumsum(np.log(np.maximum(np.arange(len(labels) + 2), 1)))
    alt_log_likelihood = (
        log_factorial[positives]
        + log_factorial[negatives]
        - log_factorial[doc_freq + 1]
    )
    null_log_likelihood = positives * np.log(base_rate) + negatives * np.log(
        1 - base_rate
    )
    posterior = _sigmoid(
        alt_log_likelihood - null_log_likelihood + np.log(FEATURE_SELECTION_PRIOR)
    )
    scores = posterior * np.maximum((positives + 1) / (doc_freq + 2) - base_rate, 0)
    most_informative = np.argsort(-scores, kind="stable")[
        : min(max_buckets // 2, np.count_nonzero(scores))
    ]
    most_frequent = np.argsort(-doc_freq, kind="stable")[: max_buckets // 2]
    selected = sorted_unique(np.concatenate((most_informative, most_frequent)))
    return buckets[selected], (scores[selected] / scores.max(initial=0.1)) ** 2


def _initialize_network(
    buckets: np.ndarray,
    bucket_scores: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return a model initialized to favor informative words, and a mask of trainable filter taps.

    With max pooling, only a text's highest-scoring window receives a gradient. Under purely random
    initialization, that window would almost never contain one of the rare informative words.
    """

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    embeddings = sample_normal(0.01, len(buckets) + 1, config.dimensions)
    embeddings[1:, 0] = bucket_scores
    embeddings[0] = 0
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[:, :, None]
    filters = sample_normal(0.2, widths.max(), len(widths), config.dimensions)
    filters[:, :, 0] = rng.uniform(0.25, 0.75, filters.shape[:2])
    prior_odds = (labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)
    model = TextCnn(
        buckets,
        embeddings,
        filters * filter_mask,
        np.zeros(len(widths), np.float32),
        np.full(len(widths), 0.1, np.float32),
        np.array([np.log(prior_odds)], np.float32),
    )
    return model, filter_mask
