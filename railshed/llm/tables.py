"""Readers for corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.schemas import require_columns
from railshed.session import repartition_small_scan
from railshed.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its required columns. Small text tables are repartitioned across all cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(df.columns, REQUIRED_COLUMNS[name], path)
    return repartition_small_scan(df) if name in ("documents", "pages") else df


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, chosen by ``doc_id`` hash. Never train on its labels."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and the given label column, aliased to ``label``, excluding the holdout set."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label).alias("label"))
    )
