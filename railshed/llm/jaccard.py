"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

With A the document-by-shingle incidence matrix, A times its transpose holds the overlap of every
pair. Bounds derived from the set sizes prune most of that product before it is computed:

* A column with one entry contributes to no pair, and a row with too few other columns cannot be linked.
* Equivalent rows that are linked with each other, such as exact duplicates, are collapsed into one row.
* Rows close enough to one centre form a clique. Their links are guaranteed, so they are counted directly.
* Prefix filtering: two linked rows share one of their rarest columns. A row is therefore compared only with
  blocks that contain such a column in a row of compatible size, and common boilerplate generates no candidates.

The remaining tiles are multiplied exactly. Pruning never causes false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.llm.arrays import lengths_to_offsets
from railshed.llm.cliques import blocks_needed, clique_links, find_cliques
from railshed.llm.components import connected_components
from railshed.llm.dataflow import salted_left_join, store
from railshed.llm.ngram_counts import (
    DocumentBlock,
    CountedCorpus,
    Layout,
    NgramSpec,
    BlockCounts,
)
from railshed.llm.tile_product import TILE_LINKS_SCHEMA, link_tile
from railshed.operators.joins import broadcast_if_small

MAX_BROADCAST_IDS = 2_000_000

_NO_CLIQUE = -1


def _build_incidence_matrix(
    docs: DataFrame, shingle_words: int, percent: int, layout: Layout
) -> DataFrame:
    """Compute each document's shingle set ``size`` and, if it can be linked, its shared ``columns``, rarest first.

    ``kin`` is a deduplication key: documents that share it are linked and have equal overlaps with all others.
    """

    def build_incidence_rows(
        block: DocumentBlock, block_counts: Iterator[BlockCounts]
    ) -> pa.Table:
        counts = next(block_counts)
        n_docs = len(block.doc_ids)
        is_shared = counts.in_corpus > counts.in_document
        sizes = np.bincount(counts.documents, minlength=n_docs)
        n_shared = np.bincount(counts.documents[is_shared], minlength=n_docs)
        n_shared[100 * n_shared < percent * sizes] = 0

        indices = np.flatnonzero(is_shared & (n_shared > 0)[counts.documents])
        indices = indices[
            np.lexsort((counts.in_corpus[indices], counts.documents[indices]))
        ]
        columns = counts.keys[indices].view(np.int64)
        offsets = lengths_to_offsets(n_shared)

        dedup_keys = [None] * n_docs
        is_collapsible = 100 * n_shared >= percent * (2 * sizes - n_shared)
        for doc in np.flatnonzero(n_shared):
            key_prefix = (
                f"{sizes[doc]};" if is_collapsible[doc] else f"{block.number},{doc};"
            )
            content = (
                key_prefix.encode() + columns[offsets[doc] : offsets[doc + 1]].tobytes()
            )
            dedup_keys[doc] = hashlib.blake2b(content, digest_size=16).digest()
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "size": sizes,
                "kin": pa.array(dedup_keys, pa.binary()),
                "columns": pa.ListArray.from_arrays(offsets, columns),
            }
        )

    shingle_specs = [NgramSpec(shingle_words, short_texts=True)]
    schema = "doc_id long, size long, kin binary, columns array<long>"
    return CountedCorpus(docs, layout=layout).map_tallies(
        shingle_specs, build_incidence_rows, schema
    )


def _build_matrix_rows(incidence: DataFrame, percent: int) -> DataFrame:
    """Collapse documents into one row per ``kin``. Any linked row shares one of its first ``n_rare`` columns."""
    rows = (
        incidence.dropna(subset="kin")
        .groupBy("kin", "size")
        .agg(
            F.min("doc_id").alias("leader"),
            F.count("*").alias("members"),
            F.first("columns").alias("columns"),
        )
    )
    min_overlap = F.expr(f"({percent} * size + 99) DIV 100")
    prefix_length = (F.size("columns") - min_overlap + 1).cast("int")
    return rows.withColumns(
        {"row": F.monotonically_increasing_id(), "n_rare": prefix_length}
    )


def _assign_row_blocks(
    rows: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Assign rows to blocks of bounded size.

    Each clique gets dedicated blocks, as do the remaining rows of its ``family``. All other rows are
    bucketed by a min-hash, which co-locates similar rows and reduces the number of tiles.
    """
    prefixes = rows.select(
        "row",
        "size",
        F.size("columns").alias("n_shared"),
        F.slice("columns", 1, "n_rare").alias("rare"),
        F.array_min(F.slice("columns", "n_rare", F.size("columns"))).alias("anchor"),
    )
    blocking_key = F.coalesce("clique", F.bitwise_not("family"), "anchor")
    keyed = prefixes.join(
        cliques.select("row", "family", "clique"), "row", "left"
    ).withColumns(
        {"anchor": blocking_key, "clique": F.coalesce("clique", F.lit(_NO_CLIQUE))}
    )
    blocks_per_key = keyed.groupBy("anchor").agg(blocks_needed(block_rows, "n_shared"))
    joined = salted_left_join(keyed, blocks_per_key, "anchor", "row")
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("row"), "blocks"))
    return joined.select(
        "row", "size", "n_shared", "rare", "clique", block_id.alias("block")
    )


def _candidate_tiles(blocked_rows: DataFrame, percent: int) -> DataFrame:
    """Return the tiles (pairs of blocks) in which each row may have a link outside its clique."""
    # Positional filter: if a column is the first that two rows share, the columns from there on bound
    # their overlap, which in turn bounds the size of the other row.
    max_match_size = F.expr(
        f"({100 + percent}L * (n_shared - place)) DIV {percent} - size"
    )
    entries = blocked_rows.select(
        "*", F.posexplode("rare").alias("place", "column")
    ).select("column", "row", "block", "clique", "size", max_match_size.alias("reach"))
    postings = entries.groupBy(
        "column", F.col("block").alias("other"), F.col("clique").alias("other_clique")
    ).agg(
        F.count("*").alias("holders"),
        F.min("size").alias("other_size"),
        F.max("reach").alias("other_reach"),
    )
    # Salt each column's entries by block, and replicate its postings only to the salts that have entries.
    n_salts = F.lit(
        int(blocked_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    used_salts = postings.groupBy("column", F.col("other_clique").alias("clique")).agg(
        F.collect_set(F.pmod("other", n_salts)).alias("salt")
    )
    inverted_index = postings.join(used_salts, "column").filter(
        f"clique = {_NO_CLIQUE} OR clique != other_clique"
    )
    salted = entries.withColumn("salt", F.pmod("block", n_salts))
    candidates = salted.join(
        inverted_index.withColumn("salt", F.explode("salt")),
        ["column", "clique", "salt"],
    ).filter(
        "(other != block OR holders > 1) AND other_size <= reach AND size <= other_reach"
    )
    return candidates.selectExpr(
        "row",
        "block",
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
    ).distinct()


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    block_rows: int = 512,
    layout: Layout = Layout(),
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split into words on ASCII whitespace, with A to Z lower-cased. A text of fewer than
    ``shingle_words`` words is one shingle. A null or blank text has no shingles and is never linked.

    Returns one row per input row with a non-null ``doc_id``: that id, ``n_shingles``, ``component_id``
    (the smallest id in its connected component) and, with ``count_links``, ``n_links``. Repeated rows are
    treated like any other duplicate. Other input columns are ignored, and empty input returns no rows.

    Exact duplicates cost no more than one document, and lightly edited variants of one text take linear
    time. Without ``count_links`` so do less similar variants, if they are linked with one of the closest. Every
    other variant is compared with its whole group, in tiles of about ``block_rows`` rows per side.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")

    def compute_links(tile_rows: DataFrame, *group_cols: str) -> DataFrame:
        tiles = tile_rows.groupBy(*group_cols, "left_block", "right_block")
        return tiles.applyInArrow(
            lambda tile: link_tile(tile, percent), TILE_LINKS_SCHEMA
        )

    incidence = store(_build_incidence_matrix(docs, shingle_words, percent, layout))
    rows = store(_build_matrix_rows(incidence, percent))
    cliques = find_cliques(
        rows,
        percent,
        block_rows,
        None if count_links else lambda df: compute_links(df, "family"),
    )
    tiles = _candidate_tiles(
        store(_assign_row_blocks(rows, cliques, block_rows)), percent
    )
    tile_rows = tiles.join(
        rows.select("row", "leader", "members", "size", "columns"), "row"
    )
    links = store(compute_links(tile_rows).unionByName(clique_links(cliques)))

    roots = connected_components(links.select("leader", "reaches")).withColumnRenamed(
        "node", "leader"
    )
    row_results = (
        rows.join(
            links.groupBy("row").agg(F.sum("n_links").alias("outside")), "row", "left"
        )
        .join(roots, "leader", "left")
        .selectExpr(
            "kin",
            "coalesce(root, leader) AS root",
            "members - 1 + coalesce(outside, 0) AS n_links",
        )
    )
    documents = incidence.select("doc_id", F.col("size").alias("n_shingles"), "kin")
    singletons = documents.filter("kin IS NULL").withColumns(
        {"root": F.col("doc_id"), "n_links": F.lit(0)}
    )
    joined = salted_left_join(
        documents.dropna(subset="kin"), row_results, "kin", "doc_id"
    ).unionByName(singletons)
    return joined.select(
        "doc_id",
        "n_shingles",
        F.col("root").alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id or blank text are kept, except that rows with the same non-null id and text are
    deduplicated. With up to ``MAX_BROADCAST_IDS`` dropped documents, only rows with repeated ids are shuffled.
    """

    def join_on_doc_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return rows.alias("doc").join(
            ids.alias("listed"), F.expr("doc.doc_id = listed.doc_id"), how
        )

    groups = store(jaccard_join(docs, shingle_words, percent, count_links=False))
    ids_to_drop = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id"), MAX_BROADCAST_IDS
    )
    retained_docs = join_on_doc_id(docs, ids_to_drop, "left_anti")
    repeated_ids = broadcast_if_small(
        groups.groupBy("doc_id").count().filter("count > 1"), MAX_BROADCAST_IDS
    )
    if repeated_ids.isEmpty():
        return retained_docs
    deduplicated = join_on_doc_id(
        retained_docs, repeated_ids, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_doc_id(retained_docs, repeated_ids, "left_anti").union(deduplicated)
