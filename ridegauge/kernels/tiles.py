"""Merge adjacent regions within a single map tile."""

import numpy as np
import pandas as pd

# A grid cell's id is y * ROW_STRIDE + x, and a region's id is its minimum cell id.
ROW_STRIDE = 2**31
TILE_GROWTH_FACTOR = 8

_FORWARD_NEIGHBOUR_OFFSETS = (1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1)


def merge_tile(cells: pd.DataFrame, sum_cols: list[str]) -> pd.DataFrame:
    """Merge adjacent regions and return only the cells needed by later passes.

    Each region keeps its root (minimum id) cell, which holds its sums, and its cells on the tile
    boundary. Regions on the boundary get a larger ``side``, which assigns them to a larger tile.
    """
    side = cells["side"].iloc[0]
    cell_ids = cells["y"] * ROW_STRIDE + cells["x"]
    region = _merge_labels(pd.Index(cell_ids), cells["region"].to_numpy())
    is_root = cell_ids == region
    on_boundary = (cells[["y", "x"]] % side).isin([0, side - 1]).any(axis=1)

    merged = cells.assign(region=region)
    merged[sum_cols] = (
        merged.groupby("region")[sum_cols].transform("sum").mul(is_root, axis=0)
    )
    merged["side"] = np.where(
        on_boundary.groupby(region).transform("any"), side * TILE_GROWTH_FACTOR, side
    )
    return merged[is_root | on_boundary]


def _merge_labels(cell_ids: pd.Index, labels: np.ndarray) -> np.ndarray:
    """Merge the labels of adjacent cells with union-find, keeping each set's minimum label."""
    parent = {label: label for label in labels.tolist()}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for offset in _FORWARD_NEIGHBOUR_OFFSETS:
        neighbour = cell_ids.get_indexer(cell_ids + offset)
        has_neighbour = neighbour >= 0
        for pair in zip(
            labels[has_neighbour].tolist(), labels[neighbour[has_neighbour]].tolist()
        ):
            low, high = sorted(map(find_root, pair))
            parent[high] = low
    return np.array([find_root(label) for label in labels.tolist()])
