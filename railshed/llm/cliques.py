"""Clique detection in large families of near-duplicates, using set sizes instead of pairwise comparison.

If two sets contain h and k elements of a centroid C, their intersection has at least h + k - |C| elements.
Sets that are close enough to the same centroid therefore form a clique and need no pairwise comparison.
This holds for any centroid: a poor choice affects performance, but never correctness.

When link counts are not needed, more distant rows can join a clique by linking to one of its *hubs*, a few
rows near the centroid. Rows that are already connected need no comparison either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.llm.components import connected_components
from railshed.llm.dataflow import salted_left_join, store
from railshed.operators.joins import broadcast_if_small

BLOCK_ENTRIES = 500_000

_NUM_MINHASHES = 8
_MAX_HUBS = 256
_HUB_BLOCK = -1


def _minhash_signatures(df: DataFrame) -> DataFrame:
    """Return a few MinHash values per row, taken from its rarer ``columns`` to exclude common passages."""
    rarer_half = F.slice("columns", 1, F.ceil(F.size("columns") / 2).cast("int"))
    return df.select(
        "row",
        F.explode(F.slice(F.sort_array(rarer_half), 1, _NUM_MINHASHES)).alias("mark"),
    )


def _family_centroids(family_rows: DataFrame) -> DataFrame:
    """Return each family's centroid: the ``columns`` in a majority of its rows, at most twice the mean row size."""
    counts = (
        family_rows.select("family", F.explode("columns").alias("column"))
        .groupBy("family", "column")
        .count()
    )
    family_sizes = family_rows.groupBy("family").agg(F.count("*").alias("n_rows"))
    majority_columns = salted_left_join(
        counts, family_sizes, "family", "column"
    ).filter("2 * count > n_rows")
    return majority_columns.groupBy("family").agg(
        F.collect_list("column").alias("centre")
    )


def blocks_needed(block_rows: int, entries_col: str) -> Column:
    """Return an aggregate for the number of blocks needed, given per-block limits on rows and matrix entries."""
    return F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum(entries_col) / BLOCK_ENTRIES)
    ).alias("blocks")


def select_hubs(df: DataFrame, max_hubs: int) -> DataFrame:
    """Select up to ``max_hubs`` rows near each family's centroid, limited to what fits in one block.

    Each family is hashed into ``max_hubs`` buckets, and the closest row in each bucket becomes a candidate. Only
    the candidates are shuffled to a single task, regardless of the family's size or how many partitions it spans.
    """
    buckets = df.groupBy("family", F.pmod(F.xxhash64("row"), F.lit(max_hubs)))
    candidates = buckets.agg(
        F.max(F.struct("closeness", "row", "size")).alias("winner")
    ).select("family", "winner.*")
    rank = F.row_number().over(
        Window.partitionBy("family").orderBy(F.desc("closeness"), "row")
    )
    hubs = candidates.withColumn("place", rank).filter(
        f"(place - 1) * size < {BLOCK_ENTRIES}"
    )
    return df.join(broadcast_if_small(hubs.select("row")), "row", "left_semi")


def _cliques_via_hubs(
    family_rows: DataFrame, block_rows: int, link_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compare rows outside each clique with their family's hubs, and label large connected components as cliques."""
    df = family_rows.withColumn("leader", F.col("row"))
    hubs = select_hubs(df, min(_MAX_HUBS, block_rows)).withColumn(
        "block", F.lit(_HUB_BLOCK)
    )

    outliers = df.filter("closeness < 0")
    sizes = store(outliers.groupBy("family").agg(blocks_needed(block_rows, "size")))
    block_id = F.pmod(F.xxhash64("row"), "blocks")
    tiled = salted_left_join(outliers, sizes, "family", "row").withColumns(
        {"block": block_id, "right_block": block_id}
    )
    replicas = hubs.join(sizes, "family").withColumn(
        "right_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    links = link_fn(
        tiled.unionByName(replicas).withColumn("left_block", F.lit(_HUB_BLOCK))
    )

    core = df.filter("closeness >= 0").select("row", "family")
    core_links = salted_left_join(
        core, core.groupBy("family").agg(F.min("row").alias("reaches")), "family", "row"
    )
    roots = connected_components(
        links.select("row", "reaches").union(core_links.select("row", "reaches"))
    )
    components = family_rows.drop("columns").join(
        roots.withColumnRenamed("node", "row"), "row", "left"
    )
    components = store(components.withColumn("root", F.coalesce("root", "row")))
    cliques = (
        components.groupBy("root")
        .count()
        .filter(4 * F.col("count") > block_rows)
        .selectExpr("root", "root AS clique")
    )
    return salted_left_join(components, cliques, "root", "row")


def find_cliques(
    df: DataFrame,
    threshold_pct: int,
    block_rows: int,
    link_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``row``, ``leader``, ``members``, ``family`` and a nullable ``clique`` for rows in large families.

    Any two rows in a clique have a Jaccard similarity of at least ``threshold_pct`` percent. If ``link_fn`` is
    provided to find links within tiles, they are only guaranteed to be connected. Families are formed only where
    more than ``block_rows`` rows share a MinHash value, since smaller groups are cheap to compare pairwise.
    """
    output_cols = ["row", "leader", "members", "family", "clique"]
    minhashes = _minhash_signatures(df)
    buckets = minhashes.groupBy("mark").agg(
        F.min("row").alias("family"), F.count("*").alias("n_rows")
    )
    large_buckets = store(buckets.filter(F.col("n_rows") > block_rows))
    if large_buckets.isEmpty():
        return (
            df.withColumns({"family": F.col("row"), "clique": F.col("row")})
            .select(output_cols)
            .limit(0)
        )

    matched = salted_left_join(minhashes, large_buckets, "mark", "row").dropna(
        subset="family"
    )
    families = matched.groupBy("row").agg(F.min("family").alias("family"))
    family_rows = store(
        df.drop("kin", "n_rare").join(broadcast_if_small(families), "row")
    )
    overlap = F.size(F.array_intersect("columns", "centre")).cast("long")
    closeness = (100 + threshold_pct) * (
        2 * overlap - F.size("centre")
    ) - 2 * threshold_pct * F.col("size")
    with_centroids = salted_left_join(
        family_rows, store(_family_centroids(family_rows)), "family", "row"
    )
    scored = with_centroids.withColumn("closeness", closeness).drop("centre")
    if (
        link_fn is not None
        and not (scored := store(scored)).filter("closeness < 0").isEmpty()
    ):
        return store(_cliques_via_hubs(scored, block_rows, link_fn).select(output_cols))
    return store(
        scored.withColumn(
            "clique", F.when(F.col("closeness") >= 0, F.col("family"))
        ).select(output_cols)
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each row's link count within its clique (``n_links``) and the clique's smallest leader (``reaches``)."""
    cliques = cliques.dropna(subset="clique")
    totals = cliques.groupBy("clique").agg(
        F.min("leader").alias("reaches"), F.sum("members").alias("documents")
    )
    with_totals = salted_left_join(cliques, totals, "clique", "row")
    return with_totals.selectExpr(
        "row", "leader", "reaches", "documents - members AS n_links"
    )
