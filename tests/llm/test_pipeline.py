"""Tests for the end-to-end pipeline from documents to packed sequences, and for the CLI."""

import os
import shutil

import pytest

import corpus_pipeline
from railshed.llm.__main__ import JOBS, main
from railshed.llm.decontamination import find_leaks
from railshed.llm.jaccard import jaccard_join
from railshed.llm.quality import fit_quality_model, score_quality
from railshed.llm.tables import read_corpus_table, read_training_labels
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import DOCS_SCHEMA, edge_case_rows, with_conflicting_columns


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_filters_previous_stage_output(spark, medium_dir, tmp_path):
    packed = corpus_pipeline.run(spark, medium_dir, tmp_path)
    docs, benchmark = (
        read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "benchmark")
    )
    high_quality, non_toxic, deduplicated, decontaminated = stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == docs.dtypes and df.exceptAll(docs).isEmpty()
        for df in stage_outputs
    )
    assert (
        ids(docs)
        > ids(high_quality)
        > ids(non_toxic)
        > ids(deduplicated)
        > ids(decontaminated)
        == ids(packed)
    )

    def retention_rate(quality, toxic):
        labels = read_table_rows(medium_dir, "labels")
        labelled_ids = {
            row["doc_id"]
            for row in labels
            if (row["quality"], row["toxic"]) == (quality, toxic)
        }
        return len(labelled_ids & ids(non_toxic)) / len(labelled_ids)

    assert (
        retention_rate(1, 0) > 0.98
        and retention_rate(0, 0) < 0.05
        and retention_rate(1, 1) < 0.2
    )
    assert ids(deduplicated) == ids(
        jaccard_join(non_toxic).filter("doc_id = component_id")
    )
    assert ids(decontaminated) == ids(deduplicated) - ids(
        find_leaks(deduplicated, benchmark)
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(spark, small_dir, name, rows):
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    if name == "packing":
        assert ids(result) == ids(docs)
        return
    expected = list(dict.fromkeys(rows)) if name == "near_duplicates" else rows
    if name == "quality":
        model = fit_quality_model(
            docs, read_training_labels(spark, small_dir, "quality")
        )
        expected = (
            score_quality(docs, model)
            .filter("predicted = 1")
            .select("doc_id", "text")
            .collect()
        )
    assert result.columns == docs.columns and bool(expected) == bool(rows)
    assert_rows(result.select("doc_id", "text"), expected)


def test_rerun_skips_completed_stages_unless_input_changed(
    spark, small_dir, tmp_path, monkeypatch
):
    for table in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    executed = []

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            executed.append(name)
            return docs.filter(
                "IF(doc_id = 3, raise_error('stopped'), true)"
                if len(executed) == 2
                else "doc_id < 9"
            )

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    for _ in range(2):
        assert corpus_pipeline.run(spark, tmp_path, tmp_path / "out").count() == 9
    os.utime(tmp_path / "labels.parquet", (1e9, 1e9))
    corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    assert "".join(executed) == "ab" + "bc" + "abc"


def test_cli_registers_all_jobs_and_saves_output(spark, small_dir, tmp_path):
    assert len(JOBS) == 15
    main(["document_shards", small_dir, "--save", str(tmp_path / "shards")])
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(
        read_table_rows(small_dir, "documents")
    )


def test_drops_document_with_passage_shared_by_many_benchmark_items(spark, tmp_path):
    # The passage and its questions are synthetic.
    passage = "the old ferry left the harbour at dawn and reached the island long before the storm broke"
    items = [(n, f"{passage} what does line {chr(97 + n)} mean") for n in range(20)]
    make_df(spark, "item_id long, text string", items).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, f"we read that {passage} and went home"),
            (2, "the old ferry left the harbour"),
        ],
    )
    assert ids(corpus_pipeline.keep_unseen(spark, docs, str(tmp_path))) == {2}
