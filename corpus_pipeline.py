"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last filters rows and preserves the input columns,
regardless of their names. Empty input produces empty output. Texts are never truncated, and duplicate rows
are processed like any other row, except that deduplication keeps one row per near-duplicate cluster.

All stages share the same executors, so stages that send text to Python use small Arrow batches. A stage
called on its own leaves that setting in the session, because its result is evaluated lazily.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.llm.dataflow import SMALL_BATCH_CONF, use_small_batches
from railshed.llm.decontamination import drop_contaminated
from railshed.llm.jaccard import drop_near_duplicates
from railshed.llm.jobs import packing_manifest
from railshed.llm.quality import drop_poor, fit_quality_model
from railshed.llm.tables import read_corpus_table, read_training_labels
from railshed.llm.toxicity import drop_toxic
from railshed.llm.toxicity_fit import fit_toxicity_model
from railshed.operators.columns import union_feeds
from railshed.session import resolve_output_dir, settings_unless_set
from railshed.sources.deliveries import list_files
from railshed.sources.folders import exists, publish_json
from railshed.sources.publishing import recover_interrupted_publish, publish_dir
from railshed.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is treated as empty; without labels, keep all rows."""
    use_small_batches(spark)
    return drop_poor(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def keep_inoffensive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is treated as empty; without labels, keep all rows."""
    use_small_batches(spark)
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Blank texts and null ids are not clustered."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence. Null or empty text yields a single EOS token."""
    use_small_batches(spark)
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_inoffensive),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("packing", pack),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a marker file name derived from the paths, sizes and timestamps of all input files."""
    files = union_feeds(
        list_files(spark, table_path(sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    )
    return f"_input-{files.agg(F.hex(F.bit_xor(F.xxhash64('*')))).first()[0]}.json"


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage's output is written as Parquet to a subdirectory of ``output_dir`` (by default a new directory
    under the session's shared directory) and read back as the next stage's input. A rerun on the same input
    files resumes after the last completed stage; if the inputs have changed, all stages are overwritten.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    marker_file = _input_fingerprint(spark, sf_dir)

    def write_stage(result: DataFrame, path: str) -> None:
        result.write.parquet(path)
        publish_json(spark, f"{path}/{marker_file}", {"input": str(sf_dir)})

    docs = read_corpus_table(spark, sf_dir, "documents")
    is_complete = True
    with settings_unless_set(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            recover_interrupted_publish(spark, f"{base_dir}/{name}")
            is_complete = is_complete and exists(
                spark, f"{base_dir}/{name}/{marker_file}"
            )
            if not is_complete:
                publish_dir(
                    spark,
                    f"{base_dir}/{name}",
                    partial(write_stage, stage(spark, docs, sf_dir)),
                )
            docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
