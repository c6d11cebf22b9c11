"""Streaming enrichment of stops with census indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railshed.operators.census import (
    join_census_records,
    build_census_records,
    flatten_census,
)
from railshed.operators.joins import broadcast_if_small
from railshed.operators.stops import normalize_stops
from railshed.operators.tract_cover import TractCover
from railshed.operators.tracts import get_distinct_positions
from railshed.session import materialize
from railshed.sources.stored import VersionedTable
from railshed.streaming.runner import start_table_stream


def start_stop_census(
    stops: DataFrame,
    tracts: DataFrame,
    acs: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each stop with its ``geoid`` and census indicators, and append it to the result table.

    Tracts are preprocessed once, and each micro-batch shuffles only the tracts near its stops.
    """
    tract_cover = TractCover.of(tracts).materialized()
    census_df = materialize(build_census_records(acs))

    def append_enriched(table: VersionedTable, batch: DataFrame, load_id: str) -> None:
        nearby = tract_cover.around(get_distinct_positions(batch))
        pruned_df = census_df.join(
            broadcast_if_small(nearby.strips.select("geoid").distinct()),
            "geoid",
            "left_semi",
        )
        table.append(
            flatten_census(join_census_records(batch, nearby, pruned_df)), load_id
        )

    return start_table_stream(
        normalize_stops(stops), append_enriched, output_dir, every
    )
