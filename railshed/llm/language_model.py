"""Stupid Backoff document scoring, using distributed n-gram count tables that are never collected."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.llm.arrays import segment_ids
from railshed.llm.ngram_counts import (
    DocumentBlock,
    CountedCorpus,
    Layout,
    NgramSpec,
    BlockCounts,
)

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backoffs long, log10_score double"
)


def backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    layout: Layout = Layout(),
) -> DataFrame:
    """Score each document with a Stupid Backoff n-gram language model (Brants et al., 2007).

    A word scores ``count(context, word) / count(context)``, where the context is up to ``order - 1``
    preceding words. While the n-gram count is 0, the first context word is dropped and the score is
    multiplied by ``backoff``. With no context left, the score is the word's relative frequency; an
    out-of-vocabulary word backs off once more and is then given a count of 1.

    Counts come from all of ``training_docs``. If omitted, they come from all *other* rows of ``docs``
    (leave-one-out), so no document inflates its own score. Duplicates do inflate each other's scores,
    so deduplicate first. Counts are not pruned.

    Returns one row per input row with a non-null ``doc_id``: that id, ``n_words``, ``n_unknown``,
    ``n_backoffs``, ``log10_score`` (summed over its words) and ``perplexity``. A null or empty text has
    zeros and a null perplexity. Other input columns are ignored, and empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    corpus = CountedCorpus(docs, training_docs, layout)
    return score_corpus(
        corpus,
        corpus.counted_words,
        order,
        backoff,
        own_weight=int(training_docs is None),
    )


def score_corpus(
    corpus: CountedCorpus,
    total_words: int,
    order: int,
    backoff: float,
    own_weight: int = 0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`backoff_scores` from the ``counts`` table if given, otherwise from the corpus's own counts.

    The counts cover ``total_words`` words. A document's own n-grams are subtracted from them ``own_weight`` times.
    """

    def score_block(
        block: DocumentBlock, counts_by_order: Iterator[BlockCounts]
    ) -> pa.Table:
        doc_indices = segment_ids(block.lengths)
        context_counts = np.maximum(total_words - own_weight * block.lengths, 1)[
            doc_indices
        ]
        scores = 1 / context_counts
        backoffs = np.zeros(len(doc_indices), np.int32)
        is_unknown = np.ones(len(doc_indices), bool)
        for block_counts in counts_by_order:
            ngram_counts = np.zeros(len(doc_indices), np.int64)
            adjusted_counts = (
                block_counts.in_corpus - own_weight * block_counts.in_document
            )
            ngram_counts[block_counts.last_words] = np.repeat(
                adjusted_counts, block_counts.in_document
            )
            is_seen = ngram_counts > 0
            np.divide(ngram_counts, context_counts, out=scores, where=is_seen)
            backoffs[block_counts.last_words] += 1
            backoffs[is_seen] = 0
            is_unknown &= ~is_seen
            context_counts = np.roll(ngram_counts, 1)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values, len(block.lengths)).astype(
                np.float64
            )

        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": block.lengths,
                "n_unknown": sum_by_document(is_unknown).astype(np.int64),
                "n_backoffs": sum_by_document(backoffs).astype(np.int64),
                "log10_score": sum_by_document(
                    np.log10(scores) + backoffs * np.log10(backoff)
                ),
            }
        )

    scored = corpus.map_tallies(
        [NgramSpec(n) for n in range(1, order + 1)], score_block, _SCORES_SCHEMA, counts
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words"))
    )
