"""Quality classifier using regularised quadratic discriminant analysis on text features.

See Friedman, "Regularized Discriminant Analysis" (1989). High-quality text clusters tightly in
feature space while low-quality text is widely dispersed, so each class has its own covariance matrix.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from sheetpanel.llm.texts import (
    apply_text_udf,
    sorted_distinct,
    window_hashes,
    word_hashes,
)
from sheetpanel.session import materialize_as_table

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&",
    "markup": b"|<>{}[]\\/=_~^",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = (
    "words",
    "word_length",
    "byte_entropy",
    "repeated_words",
    "stutters",
    "repeated_triples",
    *BYTE_CLASSES,
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in BYTE_CLASSES.values()
    ],
    float,
)
_NUM_FEATURES = len(FEATURE_NAMES)

# Smooth ratios by adding this many typical words to the denominator, which stabilises them for short texts.
_PADDING_WORDS = 5
_BYTES_PER_WORD = 6

# Variance floor for every feature, including those that are constant in the training data.
_MIN_VARIANCE = 1e-5


@dataclass(frozen=True)
class Gaussian:
    """Gaussian model of one class. `whitener` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (feature_matrix - self.mean) @ self.whitener.T
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted classifier."""

    bad: Gaussian
    good: Gaussian

    def score(self, features: Column) -> Column:
        """Return the probability of label 1, given the output of `extract_text_features`."""

        def predict_probability(rows: pa.Array) -> pa.Array:
            feature_matrix = _to_feature_matrix(rows)
            log_odds = self.good.log_density(feature_matrix) - self.bad.log_density(
                feature_matrix
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return arrow_udf(predict_probability, "double")(features)


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.1
) -> DataFrame:
    """Train on documents labelled 0 or 1 in `labels` (`doc_id`, `quality`) and return `doc_id` and `score` per row.

    Texts are read once and only their features are shuffled. A score depends only on the text and is
    between 0 and 1, even for null or empty texts. Duplicate rows are preserved. Rows with a null id or
    label are scored but excluded from training. If the labels contain fewer than two classes, every
    score is the smoothed proportion of label 1. An empty corpus returns no rows.
    """
    features_df = materialize_as_table(
        docs.select("doc_id", extract_text_features(col("text")).alias("statistics"))
    )
    model = fit_discriminant(
        features_df.join(labels.select("doc_id", "quality").distinct(), "doc_id"),
        pooling,
        shrinkage,
    )
    return features_df.select("doc_id", model.score(col("statistics")).alias("score"))


def extract_text_features(text: Column) -> Column:
    """Return a text's features as an array in `FEATURE_NAMES` order, transformed to be approximately normal."""
    return apply_text_udf(_compute_features, "array<double>", text)


def fit_discriminant(
    training_df: DataFrame, pooling: float, shrinkage: float
) -> Discriminant:
    """Fit the classifier on the `statistics` (features) and `quality` (label) columns.

    Each class covariance is shrunk towards the pooled covariance with weight `pooling`, and then
    towards its own diagonal with weight `shrinkage`.
    """
    moments = _compute_class_moments(training_df)
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return Discriminant(
            *(
                Gaussian(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES), log_prior)
                for log_prior in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    covariances += pooling * (
        np.average(covariances, axis=0, weights=counts) - covariances
    )
    covariances = (1 - shrinkage) * covariances + (
        shrinkage * covariances + _MIN_VARIANCE
    ) * np.eye(_NUM_FEATURES)
    return Discriminant(
        *map(
            Gaussian, means, np.linalg.inv(np.linalg.cholesky(covariances)), log_priors
        )
    )


def _compute_class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving the count, sums and cross products in one matrix."""
    shape = (2, _NUM_FEATURES + 1, _NUM_FEATURES + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            design_matrix = np.insert(
                _to_feature_matrix(batch["statistics"]), 0, 1, axis=1
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["quality"].to_numpy() == label]
                moments[label] += class_rows.T @ class_rows
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    labelled_df = training_df.filter(col("quality").isin(0, 1)).select(
        "statistics", "quality"
    )
    cell_totals = (
        labelled_df.mapInArrow(aggregate_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    return np.bincount(
        cell_totals[0].to_numpy(), cell_totals[1].to_numpy(), np.prod(shape)
    ).reshape(shape)


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _compute_features(text: bytes) -> np.ndarray:
    words = word_hashes(text.split())
    trigrams = window_hashes(words, 3)
    padded_words = len(words) + _PADDING_WORDS
    padded_bytes = len(text) + _PADDING_WORDS * _BYTES_PER_WORD
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_probs = byte_counts[byte_counts > 0] / len(text)
    repeat_counts = (
        len(words) - len(sorted_distinct(words)),
        np.count_nonzero(words[1:] == words[:-1]),
        len(trigrams) - len(sorted_distinct(trigrams)),
    )
    length_features = np.log([padded_words, padded_bytes / padded_words])
    ratios = np.concatenate(
        [
            np.divide(repeat_counts, padded_words),
            _BYTE_CLASS_MATRIX @ byte_counts / padded_bytes,
        ]
    )
    return np.concatenate(
        [
            length_features,
            [-byte_probs @ np.log(byte_probs)],
            np.arcsin(np.sqrt(ratios)),
        ]
    )
