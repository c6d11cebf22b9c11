"""Partition training examples into cached shards of bounded size, for models that need many passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railshed.functions.columns import ColumnOrName, as_column
from railshed.model.network import soft_clip
from railshed.operators.features import ONE_FLAG_LAYOUT, PLAIN_FEATURES
from railshed.session import materialize, settings_unless_set

# The default shard count depends only on the data, so a given seed produces the same model on any cluster.
USUAL_SHARDS = 8
MIN_SHARD_ROWS = 2048
MAX_SHARD_VALUES = 8_000_000

# Above this many shards, results are pre-aggregated into this many groups before being collected.
MAX_FETCHED_RESULTS = 64

# Shards are stored and transferred in blocks. A single value would be copied in full at each step on its way to Python.
BLOCK_BYTES = 256 << 10

_FEW_BLOCKS_PER_BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
_BLOCK_SCHEMA = "shard int, start bigint, rows bigint, matrix binary"
_RESULT_SCHEMA = "shard int, result binary"


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def network_inputs(examples: DataFrame) -> list[Column]:
    """Return the network's input columns, derived from the ``features`` array or vector.

    These are the stored ``values``, the ``position`` of the last value, and the number of ``inputs``.
    """
    field = examples.schema["features"]
    if field.metadata.get(ONE_FLAG_LAYOUT) and PLAIN_FEATURES in examples.columns:
        values, position, num_inputs = (
            F.col(PLAIN_FEATURES)[name] for name in ("values", "position", "inputs")
        )
    elif field.metadata.get(ONE_FLAG_LAYOUT):
        vector = F.unwrap_udt("features")
        values = vector["values"]
        position = F.element_at(vector["indices"], -1)
        num_inputs = vector["size"]
    else:
        values = (
            F.col("features")
            if isinstance(field.dataType, ArrayType)
            else vector_to_array("features")
        )
        position = F.size(values) - 1
        num_inputs = F.size(values)
    return [
        values.alias("values"),
        position.alias("position"),
        num_inputs.alias("inputs"),
    ]


def shuffle_into_shards(
    examples: DataFrame,
    key: str,
    seed: int,
    max_values: int = MAX_SHARD_VALUES,
    count: int | None = None,
) -> DataFrame:
    """Shuffle rows with ``features`` into ``count`` partitions, by default enough for each to fit in one task.

    Rows are partitioned and sorted by a hash of the unique ``key``, so every partition is a random
    sample of all agencies, and a lost partition is recomputed deterministically.
    """
    num_rows, num_values = examples.agg(
        F.count("*"), F.sum(F.size(network_inputs(examples)[0]))
    ).first()
    min_shards = max(1, math.ceil((num_values or 0) / max_values))
    if count is None:
        count = max(min_shards, min(USUAL_SHARDS, num_rows // MIN_SHARD_ROWS))
    elif count < min_shards:
        raise ValueError(f"These examples need at least {min_shards} shards")
    key_hash = F.xxhash64(F.lit("shard"), F.lit(seed), key)
    return examples.repartition(count, key_hash).sortWithinPartitions(key_hash, key)


class Shard(NamedTuple):
    """One task's examples: a feature matrix plus each row's label, part number and last-value position."""

    number: int
    features: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    positions: np.ndarray


def _pack_blocks(
    input_limit: float | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise a partition into blocks whose boundaries do not depend on the Arrow batch size."""

    def make_block(
        shard_id: pa.Array, start: int, matrix: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": shard_id,
                "start": [start],
                "rows": [len(matrix)],
                "matrix": [matrix.tobytes()],
            }
        )

    start, buffer = 0, ()
    for batch in filter(len, batches):
        values = soft_clip(
            as_matrix(batch["values"]).astype(np.float64, copy=False), input_limit
        )
        matrix = np.column_stack(
            [batch["part"], batch["label"], batch["position"], values]
        )
        buffer = np.concatenate([buffer, matrix]) if len(buffer) else matrix
        shard_id, rows_per_block = batch["shard"][:1], max(
            1, BLOCK_BYTES // matrix[0].nbytes
        )
        while len(buffer) >= rows_per_block:
            yield make_block(shard_id, start, buffer[:rows_per_block])
            start, buffer = start + rows_per_block, buffer[rows_per_block:]
    if len(buffer):
        yield make_block(shard_id, start, buffer)


def _unpack_shard(batches: Iterator[pa.RecordBatch], max_rows: int) -> Shard | None:
    """Reassemble a shard from its blocks as they stream in, so the task holds only one copy in memory."""
    matrix, rows_read = None, 0
    for batch in batches:
        for shard_id, start, num_rows, payload in zip(*batch.columns):
            block = np.frombuffer(payload.as_buffer()).reshape(num_rows.as_py(), -1)
            if matrix is None:
                matrix = np.empty((max_rows, block.shape[1]))
            matrix[start.as_py() : start.as_py() + len(block)] = block
            rows_read += len(block)
    if matrix is None:
        return None
    matrix = matrix[:rows_read]
    return Shard(
        shard_id.as_py(),
        matrix[:, 3:],
        matrix[:, 1],
        matrix[:, 0],
        matrix[:, 2].astype(int),
    )


def _sum_results(results: pa.Table) -> pa.Table:
    results = results.sort_by("shard")
    total = sum(np.frombuffer(result.as_buffer()) for result in results["result"])
    return pa.table({"shard": results["shard"][:1], "result": [total.tobytes()]})


class ShardedDataset:
    """Context manager that caches examples with ``features`` and ``label`` on the executors.

    If an executor is lost, its shards are reloaded from the shared directory. If ``input_limit`` is set, features
    are soft-clipped before they are stored, to avoid repeating that work on every pass.
    """

    def __init__(
        self,
        examples: DataFrame,
        part: ColumnOrName,
        key: str,
        seed: int,
        max_values: int = MAX_SHARD_VALUES,
        count: int | None = None,
        input_limit: float | None = None,
    ) -> None:
        df = examples.withColumn("part", as_column(part))
        sharded = shuffle_into_shards(df, key, seed, max_values, count).withColumn(
            "shard", F.spark_partition_id()
        )
        projected = sharded.select("shard", "part", "label", *network_inputs(sharded))
        self._packed = materialize(
            projected.mapInArrow(partial(_pack_blocks, input_limit), _BLOCK_SCHEMA)
        )

    def __enter__(self) -> ShardedDataset:
        shard_sizes = (
            self._packed.persist().groupBy("shard").agg(F.sum("rows").alias("rows"))
        )
        self._count, self._max_rows = shard_sizes.agg(
            F.count("*"), F.max("rows")
        ).first()
        return self

    def __exit__(self, *error: object) -> None:
        self._packed.unpersist()

    def __len__(self) -> int:
        return self._count

    def checksum(self) -> int:
        """Return a hash of all examples, including their shard assignment and order."""
        return self._packed.agg(
            F.bit_xor(F.xxhash64("shard", "start", "matrix"))
        ).first()[0]

    def total(self, shard_fn: Callable[[Shard], np.ndarray]) -> np.ndarray:
        """Apply ``shard_fn`` to every shard in one Spark job and sum the resulting equal-length vectors."""
        max_rows = self._max_rows

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (shard := _unpack_shard(batches, max_rows)) is not None:
                result = shard_fn(shard).astype(np.float64).tobytes()
                yield pa.record_batch(
                    {"shard": pa.array([shard.number], pa.int32()), "result": [result]}
                )

        results = self._packed.mapInArrow(process_partition, _RESULT_SCHEMA)
        if self._count > MAX_FETCHED_RESULTS:
            buckets = results.withColumn(
                "lane", F.col("shard") % MAX_FETCHED_RESULTS
            ).groupBy("lane")
            results = buckets.applyInArrow(_sum_results, _RESULT_SCHEMA)
        with settings_unless_set(results.sparkSession, _FEW_BLOCKS_PER_BATCH):
            return sum(np.frombuffer(result) for _, result in sorted(results.collect()))
