"""Test resume points and layer assembly against a sequential pagination reference."""

import json
import random

import pytest

from railshed.operators.downloads import PaginatedDownloads
from railshed.plans import deliveries
from railshed.sources.stored import VersionedTable
from tests.helpers import assert_rows, make_df, write_tables

PAGES_SCHEMA = "page_id bigint, layer_id bigint, result_offset bigint, total_count bigint, feature_count int"


def reference_pagination(layer_id, pages):
    total_count = max(page[3] for page in pages)
    by_offset = {
        offset: (page_id, size)
        for page_id, _, offset, _, size in sorted(pages)
        if size is not None
    }
    offset, used_pages = 0, []
    while offset < total_count and offset in by_offset and by_offset[offset][1]:
        offset, used_pages = offset + by_offset[offset][1], [
            *used_pages,
            by_offset[offset][:1],
        ]
    status = (
        "complete"
        if offset >= total_count
        else "empty_page" if offset in by_offset else "missing_page"
    )
    return (
        layer_id,
        total_count,
        offset,
        len(used_pages),
        sum(page[4] is None for page in pages),
        status,
    ), used_pages


@pytest.mark.parametrize("offsets_per_block", [1 << 20, 7])
def test_pagination_handles_overlapping_duplicate_and_missing_pages(
    spark, offsets_per_block
):
    rng = random.Random(8)
    pages = [
        (
            layer,
            rng.randint(-1, 30),
            rng.randint(0, 28),
            rng.choice([None, 0, *[1, 2, 3] * 5]),
        )
        for layer in range(60)
        for _ in range(1 + 2 * layer)
    ]
    pages += [(-1, offset, 100, 2) for offset in range(0, 120, 2)] + [(-2, 0, 0, 5)]
    pages = [(page_id, *page) for page_id, page in enumerate(pages)]
    expected, used_pages = zip(
        *[
            reference_pagination(layer, [p for p in pages if p[1] == layer])
            for layer in range(-2, 60)
        ]
    )
    assert {row[-1] for row in expected} == {"complete", "empty_page", "missing_page"}
    downloads = PaginatedDownloads(
        make_df(spark, PAGES_SCHEMA, pages), offsets_per_block
    )
    assert_rows(downloads.resume_points(), expected)
    assert_rows(
        downloads.pages_used(),
        [page for layer_pages in used_pages for page in layer_pages],
    )


def test_layer_assembly_preserves_raw_attribute_values(spark, tmp_path):
    body = """{"features": [
        {"attributes": {"é": 1.50, "b": "first", "B": true, "a.b": null, "b": " \\"7\\" ", "": "[1, 2]",
                        "nested": { "k": [1e2, "3", null], "x": -0.0 }}, "geometry": {"x": 1e1, "y": "2"}},
        {"attributes": []}, {}]}"""
    layers_df = deliveries.assemble_map_layers(
        spark, write_tables(tmp_path, feature_pages=[(5, 1, 0, 3, body)])
    )
    names = ["", "B", "a.b", "b", "nested", "é"]
    values = ["[1, 2]", "true", None, ' "7" ', '{"k":[1e2,"3",null],"x":-0.0}', "1.50"]
    empty_features = [
        (1, feature_no, 5, "complete", [], [], None, None) for feature_no in (1, 2)
    ]
    assert_rows(
        layers_df, [(1, 0, 5, "complete", names, values, None, 10.0), *empty_features]
    )


def test_assembles_layers_from_directory_and_reports_incomplete_layers(spark, tmp_path):
    def make_page(*names):
        return {"features": [{"attributes": {"name": name}} for name in names]}

    responses = {
        "rail-count": {"count": 3},
        "rail-0": make_page("old"),
        "rail-0_retry": make_page("a", "b"),
        "rail-2": make_page("c"),
    }
    responses |= {
        "bus-count": {"count": 9},
        "bus-0": make_page("d"),
        "bus-1": {"error": {}},
        "bus-5": make_page("beyond"),
    }
    responses |= {"tram-count": {"count": 4}}
    (tmp_path / "feature_pages.json").mkdir()
    for name, response in responses.items():
        (tmp_path / "feature_pages.json" / f"{name}.json").write_text(
            json.dumps(response)
        )

    layer_name_expr = "substring_index(layer_id, '/', -1)"
    layers_df = deliveries.assemble_map_layers(spark, tmp_path, tmp_path)
    assert_rows(
        layers_df.selectExpr(
            layer_name_expr, "feature_no", "status", "attribute_values[0]"
        ),
        [
            *[
                ("rail", feature_no, "complete", name)
                for feature_no, name in enumerate("abc")
            ],
            ("bus", 0, "missing_page", "d"),
        ],
    )
    incomplete_df = VersionedTable(spark, tmp_path / "incomplete_layers").read()
    assert_rows(
        incomplete_df.selectExpr(layer_name_expr, "next_offset", "unreadable_pages"),
        [("bus", 1, 1), ("tram", 0, 0)],
    )
    assert (
        VersionedTable(spark, tmp_path / "rejected/feature_pages")
        .read()
        .first()
        .page_id.endswith("bus-1.json")
    )
