"""Read and write the published station table, the CSV that links ingestion to model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railshed.operators.columns import nans_to_null
from railshed.sources.folders import exists, publish_json, read_json
from railshed.sources.publishing import find_published_dir, publish_dir

# Lossless plain CSV: quotes are escaped by doubling, backslashes are literal, and
# leading/trailing whitespace and line breaks within a field are preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_SCHEMA_FILENAME = "_schema.json"


def _format_options(file_format: str) -> dict[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a fully written station table."""
    published_dir = find_published_dir(spark, path)
    return published_dir is not None and exists(
        spark, f"{published_dir}/{_SCHEMA_FILENAME}"
    )


def write_station_table(
    stations: DataFrame, path: str, file_format: str = "csv"
) -> None:
    """Publish ``stations`` as a plain directory of files, replacing any previous table.

    The entire directory is swapped (see :mod:`railshed.sources.publishing`), so it never contains a
    mix of two versions. Nulls, NaNs and, in CSV, empty strings are written as empty fields.
    """

    def write_files(staging_dir: str) -> None:
        nans_to_null(stations).write.options(**_format_options(file_format)).save(
            staging_dir, file_format
        )
        publish_json(
            stations.sparkSession,
            f"{staging_dir}/{_SCHEMA_FILENAME}",
            stations.schema.jsonValue(),
        )

    publish_dir(stations.sparkSession, path, write_files)


def read_station_table(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read the latest published table using its saved schema. Fails if none has been published."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"No finished station table at {path}")
    published_dir = find_published_dir(spark, path)
    schema = StructType.fromJson(
        read_json(spark, f"{published_dir}/{_SCHEMA_FILENAME}")
    )
    return (
        spark.read.schema(schema)
        .options(**_format_options(file_format))
        .load(published_dir, file_format)
    )
