"""A linear softmax text classifier over mean-pooled subword embeddings (Joulin et al., 2016).

Subwords are character n-grams of length one to four, with word boundaries counted as characters.
They are hashed into a fixed-size embedding table, so the model size is independent of the corpus.

A holdout set calibrates the two rejection criteria. It is used to fit temperature scaling for the
softmax probabilities and to set the minimum fraction of a text's subwords seen in training.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np

LONGEST_SUBWORD = 4
WORD_END = ord(" ")
# Unicode has no letters beyond its first four planes.
CODE_POINT_LIMIT = 0x40000
HASH_FACTOR = np.uint32(0x9E3779B1)
CHARS_AT_ONCE = 1 << 16

# Whole documents are too easy to classify, so examples are passages of these character lengths.
TRAINING_PASSAGE_LENGTHS = (8, 16, 32, 64)
CALIBRATION_PASSAGE_LENGTHS = (4, 8, 16, 32, 64, 128, 256)
PASSAGES_PER_STEP = 32
PASSAGES_PER_CALIBRATION = 500
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, SGD hyperparameters, and the minimum probability to accept a prediction."""

    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_label: int = 300
    max_steps: int = 60_000
    learning_rate: float = 2.0
    min_probability: float = 0.6
    seed: int = 42


@cache
def _letter_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase, the rest to ``WORD_END``."""
    letters = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else WORD_END
        for char in map(chr, range(CODE_POINT_LIMIT))
    ]
    return np.array(letters, np.uint32)


def subword_buckets(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield chunks of bucket ids indexed by subword length and start. Bucket 0 means no subword."""
    padded = " " + text + " " * (LONGEST_SUBWORD - 1)
    for start in range(0, len(text) + 1, CHARS_AT_ONCE):
        chunk = padded[start : start + CHARS_AT_ONCE + LONGEST_SUBWORD - 1].encode(
            "utf-32-le"
        )
        symbols = _letter_table().take(np.frombuffer(chunk, "<u4"), mode="clip")
        n = len(symbols) - LONGEST_SUBWORD + 1
        first, second, third = (symbols[i : i + n] != WORD_END for i in range(3))
        buckets = np.empty((LONGEST_SUBWORD, n), np.uint32)
        digest = np.uint32(0)
        for i, within_word in enumerate(
            (first, first | second, second, second & third)
        ):
            digest = (digest + symbols[i : i + n]) * HASH_FACTOR
            np.multiply(digest >> (32 - bucket_bits), within_word, out=buckets[i])
        yield buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TemperatureScaler:
    """Converts logits to probabilities, with higher confidence for texts with more subwords."""

    scale: float
    power: float

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for each row of logits."""
        length_ratio = np.minimum(
            n_subwords / (LONGEST_SUBWORD * max(CALIBRATION_PASSAGE_LENGTHS)), 1
        )
        return _softmax(logits * (self.scale * length_ratio**self.power)[:, None])


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. ``seen`` marks the buckets observed during training."""

    labels: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    temperature: TemperatureScaler
    min_probability: float
    min_seen_share: float

    def predict(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the most likely label, its probability and a rejection flag for each full text."""
        bucket_bits = (len(self.embeddings) - 1).bit_length()
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        n_subwords = np.zeros(len(texts))
        n_seen = np.zeros(len(texts))
        for row, text in enumerate(texts):
            for chunk in subword_buckets(text, bucket_bits):
                buckets = chunk.ravel().astype(np.intp)
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, 0
                )
                n_subwords[row] += np.count_nonzero(chunk)
                n_seen[row] += np.count_nonzero(self.seen.take(buckets))

        logits = sums / np.maximum(n_subwords, 1)[:, None] @ self.output
        probabilities = self.temperature.probabilities(logits, n_subwords)
        confidence = probabilities.max(axis=1)
        rejected = (confidence < self.min_probability) | (
            n_seen < self.min_seen_share * n_subwords
        )
        return (
            np.array(self.labels, object)[probabilities.argmax(axis=1)],
            confidence,
            rejected,
        )


class _PassageSampler:
    """Samples passages from labelled texts, with equal probability for each label."""

    def __init__(
        self, texts: Sequence[Sequence[str]], bucket_bits: int, seed: int
    ) -> None:
        encoded = [
            np.hstack(list(subword_buckets(t, bucket_bits)))
            for group in texts
            for t in group
        ]
        self.buckets = np.hstack(encoded).T.copy()
        self.sizes = np.array([text.shape[1] for text in encoded])
        self.ends = np.cumsum(self.sizes)
        self.label_bounds = np.cumsum([0, *map(len, texts)])
        self.random = np.random.default_rng(seed)

    def draw(self, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample ``count`` passages and return their buckets (one row per passage) and labels."""
        labels = self.random.integers(len(self.label_bounds) - 1, size=count)
        text_indices = self.random.integers(
            self.label_bounds[labels], self.label_bounds[labels + 1]
        )
        sizes = self.sizes[text_indices, None]
        ends = self.ends[text_indices, None]
        starts = ends - sizes + self.random.integers(np.maximum(sizes - length, 0) + 1)
        positions = starts + np.arange(length)
        buckets = (
            self.buckets[np.minimum(positions, ends - 1)]
            * (positions < ends)[..., None]
        )
        return buckets.reshape(count, -1).astype(np.intp), labels


def fit(texts: dict[str, list[str]], config: TrainingConfig) -> SubwordClassifier:
    """Fit a classifier on the texts of each label, holding out a fifth for calibration."""
    labels, stride = sorted(texts), CALIBRATION_STRIDE
    train_texts = [
        [t for n, t in enumerate(texts[label], 1) if n % stride] for label in labels
    ]
    holdout_texts = [
        texts[label][stride - 1 :: stride] or texts[label] for label in labels
    ]

    train_sampler = _PassageSampler(train_texts, config.bucket_bits, config.seed)
    embeddings, output = _train_sgd(train_sampler, len(labels), config)
    seen = embeddings.any(axis=1)
    if len(labels) < config.dimensions:
        # Mean pooling and the output layer are linear, so fuse the weights into a smaller table.
        embeddings = embeddings @ output
        output = np.eye(len(labels), dtype=np.float32)

    holdout_sampler = _PassageSampler(holdout_texts, config.bucket_bits, config.seed)
    results = []
    for length in CALIBRATION_PASSAGE_LENGTHS:
        buckets, targets = holdout_sampler.draw(PASSAGES_PER_CALIBRATION, length)
        means, n_subwords = _mean_pool(embeddings, buckets)
        results.append(
            (
                means @ output,
                n_subwords,
                seen[buckets].sum(axis=1) / n_subwords,
                targets,
            )
        )
    logits, n_subwords, seen_shares, targets = map(
        np.concatenate, zip(*results, strict=True)
    )

    temperature = _fit_temperature(logits, n_subwords, targets)
    thresholds = config.min_probability, float(np.median(seen_shares)) / 2
    return SubwordClassifier(labels, embeddings, output, seen, temperature, *thresholds)


def _mean_pool(
    embeddings: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_subwords = np.maximum(np.count_nonzero(buckets, axis=1), 1).astype(np.float32)
    sums = np.ones(buckets.shape[1], np.float32) @ embeddings.take(buckets, axis=0)
    return sums / n_subwords[:, None], n_subwords


def _train_sgd(
    sampler: _PassageSampler, n_labels: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    dim = config.dimensions
    steps = min(config.steps_per_label * n_labels, config.max_steps)
    # Initialize embeddings to zero so that unseen subwords do not favour any label.
    embeddings = np.zeros((1 << config.bucket_bits, dim), np.float32)
    output = sampler.random.normal(0, dim**-0.5, (dim, n_labels)).astype(np.float32)
    for step in range(steps):
        length = TRAINING_PASSAGE_LENGTHS[step % len(TRAINING_PASSAGE_LENGTHS)]
        buckets, targets = sampler.draw(PASSAGES_PER_STEP, length)
        means, n_subwords = _mean_pool(embeddings, buckets)
        errors = _softmax(means @ output)
        errors[np.arange(len(targets)), targets] -= 1
        errors *= config.learning_rate * (1 - step / steps)

        updates = np.repeat(
            errors @ output.T / n_subwords[:, None], buckets.shape[1], axis=0
        )
        flat_indices = buckets.reshape(-1, 1) * dim + np.arange(dim)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        embeddings[0] = 0
        output -= means.T @ errors / len(targets)
    return embeddings, output


def _fit_temperature(
    logits: np.ndarray, n_subwords: np.ndarray, targets: np.ndarray
) -> TemperatureScaler:
    def log_loss(temperature: TemperatureScaler) -> float:
        target_probs = temperature.probabilities(logits, n_subwords)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1e-4).mean()

    grid = product(np.geomspace(0.25, 32, 15).tolist(), (0, 0.25, 0.5, 0.75, 1))
    return min((TemperatureScaler(*params) for params in grid), key=log_loss)
