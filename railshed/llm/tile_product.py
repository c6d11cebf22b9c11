"""Compute one tile of the product of a document-by-shingle incidence matrix and its transpose."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railshed.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

TILE_LINKS_SCHEMA = "row long, leader long, reaches long, n_links long"

_PANEL_COLUMNS = 2048
# Number of dense multiply-adds that cost as much as accumulating one pair of sparse entries.
_DENSE_SPEEDUP = 512


def _entries_by_column(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the (column, row) indices of the non-zero entries in ``rows``, sorted by column."""
    column_lists = rows["columns"].combine_chunks()
    columns = column_lists.flatten().to_numpy()
    order = np.argsort(columns)
    return columns[order], pc.list_parent_indices(column_lists).to_numpy()[order]


def _dense_panel(
    columns: np.ndarray, rows: np.ndarray, height: int, width: int
) -> np.ndarray:
    panel = np.zeros((height, width), np.float32)
    panel[rows, columns] = 1
    return panel


def count_overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the ``columns`` that each left row shares with each right row.

    Counts are accumulated over column panels, using scatter-add for sparse panels and matrix
    multiplication for dense ones.
    """
    (left_keys, left_rows), (right_keys, right_rows) = _entries_by_column(
        left
    ), _entries_by_column(right)
    keys = np.sort(np.concatenate([left_keys, right_keys]), kind="stable")
    keys = keys[run_start_mask(keys)]
    left_columns = np.searchsorted(keys, left_keys)
    right_columns = np.searchsorted(keys, right_keys)

    counts = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise([*range(0, len(keys), _PANEL_COLUMNS), len(keys)]):
        left_span, right_span = (
            slice(*np.searchsorted(side, [start, end]))
            for side in (left_columns, right_columns)
        )
        left_idx = left_columns[left_span] - start
        right_idx = right_columns[right_span] - start
        width = end - start
        right_counts = np.bincount(right_idx, minlength=width)
        n_matches = right_counts[left_idx]
        if n_matches.sum() * _DENSE_SPEEDUP > counts.size * width:
            left_panel = _dense_panel(left_idx, left_rows[left_span], len(left), width)
            right_panel = _dense_panel(
                right_idx, right_rows[right_span], len(right), width
            )
            counts += (left_panel @ right_panel.T).astype(np.int64)
        else:
            matched_rows = right_rows[right_span][
                concat_ranges(lengths_to_offsets(right_counts)[left_idx], n_matches)
            ]
            np.add.at(
                counts.reshape(-1),
                np.repeat(left_rows[left_span], n_matches) * len(right) + matched_rows,
                1,
            )
    return counts


def _propagate_min_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Propagate ids across the bipartite graph until each row has the minimum id in its connected component."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(new_left, left):
            return left, right
        left = new_left


def link_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Link the rows of a tile that meet the Jaccard similarity threshold, returning one record per linked row.

    ``n_links`` is the number of documents linked to the row in this tile. ``reaches`` is the minimum
    ``leader`` reachable through those links, which preserves connectivity without emitting every pair.
    """
    if tile["left_block"][0] == tile["right_block"][0]:
        sides = [tile]
    else:
        sides = [
            tile.filter(pc.equal(tile["block"], tile[side]))
            for side in ("left_block", "right_block")
        ]
    left, right = sides[0], sides[-1]
    if not len(left) or not len(right):
        return pa.table(
            dict.fromkeys(
                ["row", "leader", "reaches", "n_links"], np.empty(0, np.int64)
            )
        )

    intersection = count_overlaps(left, right)
    union = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection
    adjacency = 100 * intersection >= threshold_percent * union
    same_row = left["row"].to_numpy()[:, None] == right["row"].to_numpy()
    min_ids = _propagate_min_ids(
        adjacency | same_row, left["leader"].to_numpy(), right["leader"].to_numpy()
    )
    adjacency &= ~same_row
    link_counts = (
        adjacency @ right["members"].to_numpy(),
        left["members"].to_numpy() @ adjacency,
    )
    return pa.concat_tables(
        pa.table(
            {"row": side["row"], "leader": side["leader"], "reaches": ids, "n_links": n}
        ).filter(n > 0)
        for side, ids, n in zip(sides, min_ids, link_counts)
    )
