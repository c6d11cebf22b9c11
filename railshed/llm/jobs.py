"""Jobs that apply each corpus operator to a directory of tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.llm.count_tables import (
    pack_documents,
    scores_from_counts,
    write_count_table,
)
from railshed.llm.decontamination import flag_contaminated
from railshed.llm.exact_duplicates import find_exact_duplicates
from railshed.llm.jaccard import jaccard_join
from railshed.llm.language_model import backoff_scores
from railshed.llm.merkle import leaf_digest, merkle_manifest
from railshed.llm.packing import pack_pieces
from railshed.llm.page_archive import read_archive_index, archive_pages
from railshed.llm.prefix_trie import prefix_trie
from railshed.llm.quality import fit_quality_model, score_quality
from railshed.llm.search import nearest_neighbours, filter_valid_vectors
from railshed.llm.sharding import assign_balanced_shards
from railshed.llm.site_templates import extract_main_text
from railshed.llm.tables import held_out, read_corpus_table, read_training_labels
from railshed.llm.tokens import tokenize_and_chunk
from railshed.llm.toxicity import score_toxicity
from railshed.llm.toxicity_fit import fit_toxicity_model
from railshed.session import resolve_output_dir
from railshed.sources.publishing import publish_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 8
NEIGHBOURS = 20
QUERY_EVERY = 20
STEPS_PER_UNIT = 64


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training labels (excluding the held-out set) and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels, score every document and locate its offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, after quantizing to steps of 1/64."""
    quantized = F.transform(
        "embedding", lambda x: F.floor(STEPS_PER_UNIT * x.cast("double"))
    )
    vectors = filter_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    ).withColumn("embedding", quantized)
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even if its numbers or names were changed."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed location of each document chunk, with a checksum in place of its token ids.

    The tokenizer is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, co-locating identical texts. Null text is treated as empty."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    return assign_balanced_shards(
        doc_sizes, F.col("size"), F.col("text_hash"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the WARC archive with all pages, using revisit records for duplicates, and read back its index."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/pages_warc"
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive_index(spark, archive_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model of the corpus."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def saved_language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the corpus trigram counts for reuse on later corpora, and score every document against them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_dir = f"{resolve_output_dir(spark, output_dir)}/ngram_counts"
    corpus = pack_documents(docs)
    publish_dir(spark, counts_dir, lambda path: write_count_table(corpus, path))
    return scores_from_counts(corpus, spark.read.parquet(counts_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), count_links=False
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate groups with exact link counts per document. Slower for large, loosely connected groups."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest with one root hash, a subroot per language and an inclusion proof per document."""
    leaves = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", leaf_digest().alias("leaf")
    )
    return merkle_manifest(leaves)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with the savings from encoding it only once."""
    return prefix_trie(read_corpus_table(spark, data_dir, "conversations")).nodes
