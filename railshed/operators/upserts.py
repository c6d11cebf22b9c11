"""Upsert incoming rows into a stored table, keeping the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_base_rows(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """Align the base rows to the incoming columns, filling missing ones with null, and set ``action`` to "kept"."""
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in incoming.schema
        if field.name not in base.columns
    }
    return base.withColumns(null_columns).selectExpr(
        *incoming.columns, "'kept' AS action"
    )


def prepare_incoming_rows(incoming: DataFrame) -> DataFrame:
    """Set ``action`` to "inserted", the default for rows whose key is not in the base table."""
    return incoming.withColumn("action", F.lit("inserted"))


def get_latest_records(df: DataFrame, key_col: str, position_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``file_id`` and then ``position_col``.

    ``action`` describes the change relative to the base table: "kept", "updated" or "inserted".
    Rows retain their file ID and position in the file, so merges are order-independent and idempotent.
    """
    value_columns = [name for name in df.columns if name not in (key_col, "action")]
    action_expr = """
        CASE WHEN winner.file_id IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END
    """
    latest = df.groupBy(key_col).agg(
        F.max_by(F.struct(*value_columns), F.struct("file_id", position_col)).alias(
            "winner"
        ),
        F.bool_or(F.col("action") != "inserted").alias("known"),
    )
    return latest.selectExpr(key_col, "winner.*", f"{action_expr} AS action")
