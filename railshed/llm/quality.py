"""Document quality classifier using regularised quadratic discriminant analysis on document-level features."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from railshed.llm.words import Words, byte_class, ngram_hashes, text_slices

SIZE_STATISTICS = ("words", "word_length", "line_words")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)
STATISTICS = SIZE_STATISTICS + RATIO_STATISTICS

_PUNCTUATION = ".,;:!?"
_SYMBOLS = "#$%&*+<=>@[\\]^_`{|}~"
_SHORT_WORD_BYTES = 3


def _count_repeats(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    text_bits = len(n_words).bit_length()
    text_ids = segment_ids(n_words)
    keys = np.sort(
        (text_ids.astype(np.uint64) << (64 - text_bits)) | (hashes >> text_bits)
    )
    return np.bincount(text_ids[~run_start_mask(keys)], minlength=len(n_words))


def _slice_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = words.per_text(words.starts)
    n_bytes = np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(n_words)])
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(n_bytes, 1)
    positions = concat_ranges(0, n_words)

    def count_chars(characters: str) -> np.ndarray:
        return words.per_text(words.positions_of(byte_class(characters)))

    raw_features = {
        "words": n_words,
        "word_length": n_bytes * per_word,
        "line_words": n_words / count_chars("\n"),
        "capitals": count_chars(string.ascii_uppercase) * per_byte,
        "digits": count_chars(string.digits) * per_byte,
        "symbols": count_chars(_SYMBOLS) * per_byte,
        "punctuation": count_chars(_PUNCTUATION) * per_byte,
        "short_words": words.per_text(words.starts[lengths <= _SHORT_WORD_BYTES])
        * per_word,
        "doubled_words": words.per_text(
            words.starts[~run_start_mask(hashes) & (positions > 0)]
        )
        * per_word,
        "repeated_words": _count_repeats(hashes, n_words) * per_word,
        "repeated_trigrams": _count_repeats(ngram_hashes(hashes, positions, 3), n_words)
        * per_word,
    }
    size_features = [np.log1p(raw_features[name]) for name in SIZE_STATISTICS]
    ratio_features = [
        np.arcsin(np.sqrt(np.minimum(raw_features[name], 1)))
        for name in RATIO_STATISTICS
    ]
    return np.column_stack(size_features + ratio_features)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to make them approximately normal.
    """
    batches = [_slice_statistics(texts[rows]) for rows in text_slices(texts)]
    return np.concatenate([np.empty((0, len(STATISTICS))), *batches])


@dataclass(frozen=True)
class Gaussian:
    """Multivariate Gaussian for one class. ``whitening`` is the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, factorising the covariance once so that scoring is a matrix product."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each feature row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier.

    Holds the prior log odds of high quality and the (low-quality, high-quality) class distributions.
    ``classes`` is None if either class had no training examples.
    """

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the high-quality class for each feature row."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Return a column with the probability that ``text`` is high quality. Null text is scored as empty."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(text_statistics(texts)))

        return quality_score(text)


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per label, yielding the count, sums and cross products."""
    width = len(STATISTICS) + 1

    @F.arrow_udf("array<double>")
    def augmented_features(texts: pa.Array) -> pa.Array:
        features = np.insert(text_statistics(texts), 0, 1, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * width, features.ravel()
        )

    valid_labels = (
        labels.select("doc_id", F.col("label").try_cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    labelled = docs.select("doc_id", augmented_features("text").alias("row")).join(
        valid_labels, "doc_id"
    )
    # Aggregate in Spark: a second Python step in this stage would double the Python workers per executor.
    index_pairs = list(combinations_with_replacement(range(width), 2))
    totals = labelled.groupBy("label").agg(
        *[F.sum(F.col("row")[i] * F.col("row")[j]) for i, j in index_pairs]
    )
    moments = np.zeros((2, width, width))
    for label, *sums in totals.collect():
        for (i, j), value in zip(index_pairs, sums):
            moments[label, i, j] = moments[label, j, i] = value
    return moments


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, shrinkage: float = 0.2
) -> QualityModel:
    """Fit the classifier on documents (``doc_id``, ``text``) whose ``label`` is 1 (high quality) or 0 (low).

    Following Friedman (1989), each class covariance is blended with the pooled covariance by ``pooling``,
    then shrunk by ``shrinkage`` towards a diagonal matrix, here that of the overall variances. Only two
    small moment matrices are collected to the driver.

    Null and other label values are ignored, and labels are deduplicated. Duplicate document rows are each
    counted. If either class has no examples, as with an empty table, the model scores every text with the
    smoothed fraction of high-quality documents.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    moments = _class_moments(docs, labels)
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)

    means = sums / counts[:, None]
    scatters = products - sums[:, :, None] * means[:, None, :]
    pooled_cov = scatters.sum(axis=0) / counts.sum()
    variances = np.diag(products.sum(axis=0)) / counts.sum() - np.square(
        sums.sum(axis=0) / counts.sum()
    )
    # Constant features get the same unit variance in both classes, so they do not affect the score.
    diagonal_cov = np.diag(np.where(variances > 1e-9, variances, 1))
    blended_covs = (1 - pooling) * scatters / counts[
        :, None, None
    ] + pooling * pooled_cov
    low_quality, high_quality = map(
        Gaussian.of, means, (1 - shrinkage) * blended_covs + shrinkage * diagonal_cov
    )
    return QualityModel(prior_log_odds, (low_quality, high_quality))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) columns."""
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter to rows with a quality score of at least ``threshold``, leaving the schema unchanged."""
    return docs.filter(model.score(F.col("text")) >= threshold)
