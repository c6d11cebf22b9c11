"""Tests for sharding: load balance, group co-location and contiguous slot numbers."""

import heapq
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from railshed.llm import jobs
from railshed.llm.sharding import assign_balanced_shards, karmarkar_karp
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import with_conflicting_columns

ROWS_SCHEMA = "doc_id long, bytes long, site string"


def shard(df, **options):
    return assign_balanced_shards(df, F.col("bytes"), F.col("site"), **options)


def assert_intact_groups_and_contiguous_slots(pdf, group_col):
    assert (pdf.groupby(group_col, dropna=False).shard.nunique() == 1).all()
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_two_shard_imbalance_matches_reference_differencing():
    rng = random.Random(1)
    for _ in range(200):
        weights = [rng.randrange(1000) for _ in range(rng.randint(1, 30))]
        heap = sorted(-weight for weight in weights)
        while len(heap) > 1:
            heapq.heappush(heap, heapq.heappop(heap) - heapq.heappop(heap))
        assert (
            np.ptp(np.bincount(karmarkar_karp(weights, [0, 0]), weights, 2)) == -heap[0]
        )


def test_karmarkar_karp_outperforms_greedy_and_balances_initial_loads():
    weights = np.random.default_rng(2).integers(10**8, 10**9, 400).tolist()
    greedy_loads = [0] * 8
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(greedy_loads, greedy_loads[0] + weight)
    assert (
        np.ptp(np.bincount(karmarkar_karp(weights, [0] * 8), weights))
        < np.ptp(greedy_loads) / 10
    )
    assert karmarkar_karp([5, 9], [0, 9, 4]) == [2, 0]


def test_max_shard_load_is_within_approximation_ratio_of_optimum():
    rng, n_optimal = random.Random(4), 0
    for _ in range(60):
        weights = [rng.randint(1, 30) for _ in range(7)]
        optimum = min(
            np.bincount(shards, weights).max()
            for shards in product(range(3), repeat=len(weights))
        )
        actual = np.bincount(karmarkar_karp(weights, [0] * 3), weights).max()
        assert optimum <= actual <= (4 / 3 - 1 / 9) * optimum
        n_optimal += actual == optimum
    assert n_optimal >= 40


def test_imbalance_does_not_accumulate_across_cells(spark):
    df = spark.range(12_000).selectExpr(
        "id AS doc_id", "100L AS bytes", "STRING(id) AS site"
    )
    loads = (
        shard(df, n_shards=4, cell_groups=200)
        .groupBy("shard")
        .sum("bytes")
        .toPandas()
        .iloc[:, 1]
    )
    assert loads.max() - loads.min() <= 100


def test_oversized_document_gets_its_own_shard(spark, tmp_path):
    texts = ["é" * 3_000_000, None, *map(str, range(30))]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    result = jobs.document_shards(spark, tmp_path).toPandas().set_index("doc_id")
    assert (
        list(result["size"][[0, 1]]) == [6_000_001, 1]
        and (result.shard == result.shard[0]).sum() == 1
    )


def test_balances_skewed_group_using_multiple_cells(spark):
    rng = random.Random(3)
    rows = [
        (i, 20, "giant") if i % 3 == 0 else (i, rng.randint(1, 100), f"site {i}")
        for i in range(9000)
    ]
    df = make_df(spark, ROWS_SCHEMA, rows)
    sharded = shard(df, n_shards=4, cell_groups=300)
    result = sharded.toPandas()
    assert_intact_groups_and_contiguous_slots(result, "site")
    loads = result.groupby("shard").bytes.sum()
    assert len(loads) == 4 and loads.max() < 1.001 * loads.min()
    assert_rows(
        shard(df.repartition(5), n_shards=4, cell_groups=300), sharded.collect()
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    df = with_conflicting_columns(
        make_df(
            spark,
            ROWS_SCHEMA,
            [(None, None, None), (2, 9, None), (1, 4, "a"), (1, 4, "a")],
        )
    )
    sharded = shard(df.withColumn("slot", F.lit("earlier")))
    assert_rows(sharded.drop("shard", "slot"), df.collect())
    assert_intact_groups_and_contiguous_slots(sharded.toPandas(), "site")
    assert shard(make_df(spark, ROWS_SCHEMA, [])).collect() == []


def test_job_balances_bytes_and_colocates_duplicate_texts(spark, data_dir):
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(data_dir, "documents")
    }
    sharded = jobs.document_shards(spark, data_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in contents.items()
    ]
    assert_rows(sharded.drop("shard", "slot"), expected)
    result = sharded.toPandas()
    assert_intact_groups_and_contiguous_slots(
        result.assign(text=result.doc_id.map(contents)), "text"
    )
    loads = result.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(8)) and loads.max() - loads.min() < 50
