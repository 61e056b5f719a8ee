"""Stochastic gradient boosting for a single series, with squared loss (Friedman, 2002).

Trees are stored in level order: node n routes rows above its threshold to node 2n + 2 and the rest
to 2n + 1. Unsplit nodes have an infinite threshold.
"""

import numpy as np

_MIN_SPLIT_GAIN = 1e-12
_ROWS_PER_CHUNK = 1024


def fit(inputs: np.ndarray, target: np.ndarray, settings) -> dict:
    """Fit the ensemble and return the target mean and the concatenated node and leaf arrays."""
    rng, (n_rows, n_features) = np.random.default_rng(settings.seed), inputs.shape
    edges = [_compute_bin_edges(column, settings.bins) for column in inputs.T]
    # Use one bin index across all features so a single bincount fills every histogram.
    bin_feature = np.repeat(np.arange(n_features), list(map(len, edges)))
    upper_edge = np.concatenate(edges)
    bins = np.array(list(map(np.searchsorted, edges, inputs.T))).T
    bins += np.searchsorted(bin_feature, np.arange(n_features))

    residual, trees = target - target.mean(), []
    for _ in range(settings.trees):
        in_bag = rng.permutation(n_rows)[
            : max(1, round(n_rows * settings.row_fraction))
        ]
        feature_mask = rng.permutation(n_features) < max(
            1, round(n_features * settings.feature_fraction)
        )
        splits, leaf = _grow_tree(
            bins, in_bag, residual[in_bag], bin_feature, feature_mask, settings
        )
        leaf_sizes = np.bincount(leaf[in_bag], minlength=2**settings.depth)
        means = np.bincount(
            leaf[in_bag], residual[in_bag], len(leaf_sizes)
        ) / np.maximum(leaf_sizes, 1)
        leaf_values = settings.learning_rate * means
        trees.append(
            (
                bin_feature[splits],
                np.where(splits < 0, np.inf, upper_edge[splits]),
                leaf_values,
            )
        )
        residual -= leaf_values[leaf]
    parts = map(np.concatenate, zip(*trees))
    return {
        "base_score": target.mean(),
        **dict(zip(("features", "thresholds", "leaves"), parts)),
    }


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the distinct values, or evenly spaced quantiles if there are over ``max_bins``."""
    distinct = np.unique(column)
    if len(distinct) <= max_bins:
        return distinct
    return np.unique(np.quantile(column, np.linspace(0, 1, max_bins), method="lower"))


def _grow_tree(
    bins, in_bag, residual, bin_feature, feature_mask, settings
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree on the in-bag rows. Return each node's split bin and every row's leaf index.

    Unsplit nodes use -1, which indexes the last bin, so all their rows go left.
    """
    row_indices = np.arange(len(bins))
    node = np.zeros(len(bins), dtype=int)
    sampled_bins = bins[in_bag].T[feature_mask]
    weights = np.tile(residual, feature_mask.sum())
    n_preceding_features = (feature_mask.cumsum(dtype=float) - feature_mask)[
        bin_feature
    ]
    splits = np.full(2**settings.depth - 1, -1)
    remaining_splits = settings.leaves - 1

    for depth in range(settings.depth):
        n_nodes, in_bag_nodes = 2**depth, node[in_bag]
        # Nodes that are too small to split all share histogram 0, which is dropped.
        can_split = (
            np.bincount(in_bag_nodes, minlength=n_nodes)
            >= 2 * settings.min_rows_per_leaf
        )
        if not can_split.any():
            return splits, node << (settings.depth - depth)
        splittable_nodes, offsets = can_split.nonzero()[
            0
        ], can_split * can_split.cumsum() * len(bin_feature)
        flat_bins = (sampled_bins + offsets[in_bag_nodes]).ravel()

        def sum_left_and_total(values: np.ndarray | None):
            histograms = np.bincount(
                flat_bins, values, (len(splittable_nodes) + 1) * len(bin_feature)
            )
            cumulative = histograms.reshape(-1, len(bin_feature))[1:].cumsum(
                axis=1, dtype=float
            )
            node_total = cumulative[:, -1:] / len(sampled_bins)
            return cumulative - node_total * n_preceding_features, node_total

        (left_count, count), (left_sum, total) = sum_left_and_total(
            None
        ), sum_left_and_total(weights)
        count_product = left_count * (count - left_count)
        count_product[
            count_product
            < settings.min_rows_per_leaf * (count - settings.min_rows_per_leaf)
        ] = np.inf
        gains = (left_sum - left_count * (total / count)) ** 2 / count_product
        best_gain = gains.max(axis=1) * count[:, 0]
        selected = np.argsort(-best_gain)[
            : min(remaining_splits, np.count_nonzero(best_gain > _MIN_SPLIT_GAIN))
        ]

        level_splits = splits[n_nodes - 1 : 2 * n_nodes - 1]
        level_splits[splittable_nodes[selected]] = gains.argmax(axis=1)[selected]
        remaining_splits -= len(selected)
        node = 2 * node + (
            bins[row_indices, bin_feature[level_splits][node]]
            > (level_splits % len(bin_feature))[node]
        )
    return splits, node


def predict_ensemble(
    inputs: np.ndarray, features, thresholds, leaves, depth: int
) -> np.ndarray:
    """Return the sum of the tree predictions for each row."""
    n_internal = 2**depth - 1
    predictions = np.zeros(len(inputs))
    tree = np.arange(len(features) // n_internal)[:, None]
    for rows in np.array_split(
        np.arange(len(inputs)), len(inputs) // _ROWS_PER_CHUNK + 1
    ):
        node = np.zeros_like(tree)
        for _ in range(depth):
            flat_index = tree * n_internal + node
            node = (
                2 * node
                + 1
                + (inputs[rows, features[flat_index]] > thresholds[flat_index])
            )
        predictions[rows] = leaves[tree * (n_internal + 1) + node - n_internal].sum(
            axis=0
        )
    return predictions
