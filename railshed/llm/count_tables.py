"""Stupid Backoff scoring from an n-gram count table that can be persisted, merged and reused.

Only the count table has one row per n-gram. Counting and scoring shuffle packed arrays of n-grams (see
:mod:`railshed.llm.ngram_counts`), since individual rows would take many times the corpus size on disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.llm.dataflow import freeing_shuffles, store
from railshed.llm.language_model import score_corpus
from railshed.llm.ngram_counts import CountedCorpus, HashRange, Layout, NgramSpec

# Parquet v2 delta-encodes the sorted hashes. Small row groups let a scan skip hash ranges it does not need.
_COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ngram": "false",
    "parquet.block.size": str(8 << 20),
    "compression": "zstd",
}


def pack_documents(docs: DataFrame, layout: Layout = Layout()) -> CountedCorpus:
    """Tokenize and materialize documents once, for reuse in counting and scoring. Requires integer document ids."""
    return CountedCorpus(docs, layout=layout, count_unnamed=True)


def build_count_table(
    docs: DataFrame | CountedCorpus, order: int = 3, hash_range: HashRange = HashRange()
) -> DataFrame:
    """Return ``ngram`` (a 64-bit hash), ``width`` and ``count`` for all n-grams of up to ``order`` words in ``text``.

    Null text has no words, and duplicate rows are each counted. ``hash_range`` selects a subset of the table.
    """
    corpus = (
        docs
        if isinstance(docs, CountedCorpus)
        else pack_documents(docs.select(F.lit(0).alias("doc_id"), "text"))
    )
    counts_by_width = [
        corpus.count_rows(NgramSpec(width), hash_range).select(
            "ngram", F.lit(width).alias("width"), "count"
        )
        for width in range(1, order + 1)
    ]
    return reduce(DataFrame.unionByName, counts_by_width)


def write_count_table(corpus: CountedCorpus, path: str, order: int = 3) -> None:
    """Write the full :func:`build_count_table` output to a new directory.

    Hash ranges are written sequentially, so only one range's shuffle files are on disk at a time.
    """
    with freeing_shuffles(corpus.spark):
        for index, hash_range in enumerate(corpus.hash_ranges()):
            writer = build_count_table(corpus, order, hash_range).write.options(
                **_COMPACT_PARQUET_OPTIONS
            )
            writer.parquet(str(path), mode="append" if index else "errorifexists")


def merge_count_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the count tables of two corpora by summing the counts for each n-gram."""
    return (
        left.unionByName(right)
        .groupBy("ngram", "width")
        .agg(F.sum("count").alias("count"))
    )


def scores_from_counts(
    docs: DataFrame | CountedCorpus,
    counts: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score documents like ``backoff_scores``, using saved :func:`build_count_table` output instead of a corpus.

    Returns one row per input row with a non-null ``doc_id``; null or empty text yields zeros and a null perplexity.
    N-gram lookups are deduplicated within each block of documents, so frequent n-grams do not cause task skew.
    """
    if isinstance(docs, CountedCorpus):
        total_words = counts.filter("width = 1").agg(F.sum("count")).first()[0] or 1
        return score_corpus(docs, total_words, order, backoff, counts=counts)
    if docs.select("doc_id").dtypes[0][1] == "bigint":
        return scores_from_counts(CountedCorpus(docs), counts, order, backoff)

    # Blocks store ids as 64-bit integers, so ids of any other type need a surrogate key.
    texts = store(
        docs.dropna(subset="doc_id").select(
            F.monotonically_increasing_id().alias("line"), "doc_id", "text"
        )
    )
    scores = scores_from_counts(
        texts.selectExpr("line AS doc_id", "text"), counts, order, backoff
    )
    return (
        texts.drop("text")
        .join(scores.withColumnRenamed("doc_id", "line"), "line")
        .drop("line")
    )
