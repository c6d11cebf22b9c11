"""Check paginated downloads for completeness.

A download starts at offset 0, and each page points to the offset just past its last feature. A
*jump* spans one or more consecutive pages and records its ``start``, ``end`` and number of ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.operators.joins import lookup
from railshed.schemas import MissingColumnsError
from railshed.session import materialize

OFFSETS_PER_BLOCK = 1 << 20


class PaginatedDownloads:
    """Follows each layer's chain of saved pages from offset 0.

    ``pages`` has ``page_id``, ``layer_id``, ``result_offset``, ``total_count`` and ``feature_count``, which is
    null for an unreadable page. Uses the latest readable copy of each page and the largest ``total_count``
    reported for each layer. Raises ``MissingColumnsError`` if a layer has no ``total_count``.
    """

    def __init__(
        self, pages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
    ) -> None:
        readable_id = F.when(F.isnotnull("feature_count"), F.col("page_id"))
        self._offsets = materialize(
            pages.groupBy("layer_id", F.col("result_offset").alias("start")).agg(
                F.max(readable_id).alias("page_id"),
                F.max_by("feature_count", readable_id).alias("feature_count"),
                F.max("total_count").alias("announced"),
                F.count_if(F.isnull("feature_count")).alias("unreadable"),
            )
        )
        self._layers = self._offsets.groupBy("layer_id").agg(
            F.max("announced").alias("total_count"),
            F.sum("unreadable").alias("unreadable_pages"),
        )
        if layer_without_count := self._layers.filter("total_count IS NULL").first():
            raise MissingColumnsError(
                f"No total_count is known for a layer; save it as {layer_without_count.layer_id}-count.json"
            )
        page_ranges = (
            lookup(self._offsets, self._layers, "layer_id")
            .filter("feature_count > 0 AND start >= 0 AND start < total_count")
            .selectExpr("layer_id", "page_id", "start", "start + feature_count AS end")
        )
        self._hops = _build_jump_tables(
            _merge_contiguous_pages(page_ranges, offsets_per_block)
        )

    def resume_points(self) -> DataFrame:
        """Return the offset at which each layer's contiguous pages end, and the reason.

        ``status`` is ``complete``, ``empty_page`` or ``missing_page``.
        """
        progress = self._layers.join(
            self._hops[-1].filter("start = 0"), "layer_id", "left"
        ).selectExpr(
            "layer_id",
            "total_count",
            "coalesce(end, 0) AS next_offset",
            "coalesce(pages, 0) AS pages_used",
            "unreadable_pages",
        )
        saved_pages = self._offsets.selectExpr(
            "layer_id", "start AS next_offset", "feature_count"
        )
        status = (
            F.when(F.col("next_offset") >= F.col("total_count"), "complete")
            .when(F.col("feature_count") == 0, "empty_page")
            .otherwise("missing_page")
        )
        with_next_page = progress.join(saved_pages, ["layer_id", "next_offset"], "left")
        return with_next_page.select(*progress.columns, status.alias("status"))

    def pages_used(self) -> DataFrame:
        """Return the ``page_id`` of every page reachable from offset 0. Together they contain each feature once."""
        runs = self._hops[0]
        reachable = self._layers.select(
            "layer_id", F.lit(0).cast("bigint").alias("start")
        )
        for jumps in self._hops[:-1]:
            next_offsets = reachable.join(jumps, reachable.columns).selectExpr(
                "layer_id", "end AS start"
            )
            reachable = materialize(reachable.unionByName(next_offsets).distinct())
        entry_offsets = runs.join(reachable, reachable.columns).selectExpr(
            "layer_id", "block", "run", "start AS entry"
        )
        return (
            runs.join(entry_offsets, ["layer_id", "block", "run"])
            .filter("start >= entry")
            .select("page_id")
        )


def _merge_contiguous_pages(
    page_ranges: DataFrame, offsets_per_block: int
) -> DataFrame:
    """Extend each page's ``end`` to the end of its ``run`` of contiguous pages, within a ``block`` of offsets."""
    blocks = page_ranges.withColumn("block", F.expr(f"start DIV {offsets_per_block}"))
    block_window = Window.partitionBy("layer_id", "block").orderBy("start")
    is_run_start = ~F.lag("end").over(block_window).eqNullSafe(F.col("start"))
    run_id = F.count_if("breaks").over(block_window)
    runs = (
        blocks.withColumn("breaks", is_run_start)
        .withColumn("run", run_id)
        .drop("breaks")
    )
    run_window_desc = Window.partitionBy("layer_id", "block", "run").orderBy(
        F.desc("start")
    )
    return runs.withColumns(
        {
            "end": F.max("end").over(run_window_desc),
            "pages": F.count("*").over(run_window_desc),
        }
    )


def _build_jump_tables(jumps: DataFrame) -> list[DataFrame]:
    """Build jump tables spanning 1, 2, 4... runs by pointer doubling, until no jump from offset 0 can be extended."""
    jump_tables = []
    while True:
        jumps = materialize(jumps)
        jump_tables.append(jumps)
        next_jumps = jumps.selectExpr(
            "layer_id", "start AS end", "end AS next_end", "pages AS more"
        )
        extended = lookup(jumps, next_jumps, ["layer_id", "end"])
        if extended.filter("start = 0 AND more IS NOT NULL").isEmpty():
            return jump_tables
        jumps = extended.selectExpr(
            "layer_id",
            "start",
            "coalesce(next_end, end) AS end",
            "pages + coalesce(more, 0) AS pages",
        )
