"""A Spark data source for WARC archives.

Paths without a scheme resolve against the session's default file system, which PyArrow must also
support: a mounted directory, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railshed.llm.warc_records import FIELDS, WarcError, format_record, read_records
from railshed.llm.warc_splits import (
    MANIFEST,
    RUN_PREFIX,
    SPLIT_BYTES,
    FileSplit,
    plan_file_splits,
    write_splits,
)
from railshed.sources.folders import qualified

COLUMNS = {
    "file": "string",
    "offset": "long",
    **dict.fromkeys(FIELDS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}
_NULL_TESTS = (datasource.IsNull, datasource.IsNotNull)
# Maps Hadoop URI schemes for remote file systems to their PyArrow equivalents.
_SCHEMES = {"hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_BUFFER_BYTES = 1 << 20


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"WARC files need a path that starts with file:, {':, '.join(_SCHEMES)}:, not {path}"
        )
    return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}:{rest}")


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    return (
        isinstance(predicate, (*_COMPARISONS, *_NULL_TESTS))
        and predicate.attribute[0] in FIELDS
    )


def _evaluate_filter(predicate: datasource.Filter, record: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, record)
        return None if child_result is None else not child_result
    value = record[predicate.attribute[0]]
    if isinstance(predicate, _NULL_TESTS):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class ArchivePartition(datasource.InputPartition):
    """The file splits that one task reads."""

    stretches: list[FileSplit]


class WarcReader(datasource.DataSourceReader):
    """Applies pushed-down filters to each record's header before reading its payload."""

    def __init__(self, schema: StructType, options: dict):
        self._schema = to_arrow_schema(schema)
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._pushdown = options.get("pushdown") == "true"
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down filters on header fields and return the rest for Spark to evaluate."""
        self._conditions = [
            predicate
            for predicate in filters
            if self._pushdown and _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self._conditions]

    def partitions(self) -> list[ArchivePartition]:
        """Plan input partitions, combining small files and splitting large ones at known record boundaries."""
        return [
            ArchivePartition(splits)
            for splits in plan_file_splits(*_locate(self._path), self._partition_bytes)
        ]

    def _records(self, splits: list[FileSplit]) -> Iterator[dict]:
        filesystem, _ = _locate(self._path)
        with_content = not {"http_head", "payload"}.isdisjoint(self._schema.names)

        def matches_filters(record: dict) -> bool:
            return all(
                _evaluate_filter(predicate, record) for predicate in self._conditions
            )

        for path, start, end in splits:
            try:
                with io.BufferedReader(
                    filesystem.open_input_file(path), _BUFFER_BYTES
                ) as file:
                    for record in read_records(
                        file, matches_filters, with_content, start, end
                    ):
                        yield record | {"file": path}
            except (WarcError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error

    def read(self, partition: ArchivePartition) -> Iterator[pa.RecordBatch]:
        """Stream a partition's records in batches of a few megabytes."""
        records, batch_bytes = [], 0
        for record in self._records(partition.stretches):
            records.append(record)
            batch_bytes += _HEADER_BYTES + len(record.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, self._schema)
                records, batch_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, self._schema)


class WarcDataSource(datasource.DataSource):
    """The ``warc`` format. Pass a schema with a subset of its columns to prune the rest."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema_ddl(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


def _schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Sequence[str] = tuple(COLUMNS),
) -> DataFrame:
    """Read the records of an archive, or of all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates in ``where`` on header columns are pushed down to the reader, which skips the payloads of
    non-matching records. All payloads are skipped unless ``columns`` includes ``http_head`` or ``payload``.
    Missing fields are null, an empty directory returns no rows, and a corrupt file raises an error with its path.

    A large file is split across tasks if :func:`write_warc` wrote it or :func:`make_splittable` indexed it.
    Python data source filter pushdown is enabled for the session, since Spark checks it whenever a query runs.
    """
    path = qualified(spark, path)
    _locate(path)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").schema(_schema_ddl(columns))
    records_df = reader.options(
        partition_bytes=partition_bytes, pushdown=where is not None
    ).load(path)
    if where is None:
        return records_df
    # Spark 4.1 reuses the filters pushed down for one query in all other queries on the same DataFrame.
    # A non-deterministic filter acts as a pushdown barrier, so every query pushes down only ``where``.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


def make_splittable(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> None:
    """Scan the headers of externally written archives once and index a record offset about every ``split_bytes``.

    The archives themselves are not modified. An archive that is a single gzip member remains unsplittable.
    """
    filesystem, _ = _locate(qualified(spark, path))

    def write_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, offsets in zip(
                batch["file"].to_pylist(), batch["offsets"].to_pylist()
            ):
                write_splits(
                    filesystem, file, offsets, filesystem.get_file_info(file).size
                )
            yield batch

    offsets_df = read_warc(spark, path, columns=["file", "offset"]).where(
        F.col("offset") >= split_bytes
    )
    splits_df = offsets_df.groupBy("file", F.floor(F.col("offset") / split_bytes)).agg(
        F.min("offset").alias("offset")
    )
    index_df = splits_df.groupBy("file").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )
    index_df.mapInArrow(write_indexes, index_df.schema).write.format("noop").mode(
        "append"
    ).save()


def write_warc(
    records_df: DataFrame,
    path: str,
    compress: bool = True,
    max_file_bytes: int = 1 << 30,
    split_bytes: int = SPLIT_BYTES,
) -> None:
    """Append one WARC record per row to a directory of archives, using whichever reader columns are present.

    Tasks write to a new subdirectory, and Spark commits the file names from successful attempts as its manifest.
    Readers only see files in the manifest, so an interrupted write adds nothing and task retries add no duplicates.
    The files are splittable about every ``split_bytes``. An empty DataFrame adds no archives.
    """
    run_uri = qualified(
        records_df.sparkSession, f"{path}/{RUN_PREFIX}{uuid.uuid4().hex}"
    )
    filesystem, run_dir = _locate(run_uri)
    filesystem.create_dir(run_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        serialised = (format_record(row, compress) for row in rows)
        for first_record in serialised:
            name = uuid.uuid4().hex + (".warc.gz" if compress else ".warc")
            with filesystem.open_output_stream(
                f"{run_dir}/{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                split_offsets, file_size = [0], file.write(first_record)
                while file_size < max_file_bytes and (record := next(serialised, None)):
                    if file_size - split_offsets[-1] >= split_bytes:
                        split_offsets.append(file_size)
                    file_size += file.write(record)
            if len(split_offsets) > 1:
                write_splits(filesystem, f"{run_dir}/{name}", split_offsets, file_size)
            yield pa.record_batch({"name": [name]})

    projected_df = records_df.select(
        [name for name in records_df.columns if name in COLUMNS]
    )
    projected_df.mapInArrow(write_partition, "name string").write.text(
        f"{run_uri}/{MANIFEST}"
    )
