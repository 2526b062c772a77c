"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied to batches inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
# Skip a row for one round if its predicted probability is this close to its label (Friedman's influence trimming).
_CONVERGENCE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``, and the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        logits = np.zeros(len(samples))
        flat_values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.ones(len(samples), np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                node_ids = 2 * node_ids + (
                    flat_values[row_offsets + features[node_ids]] > thresholds[node_ids]
                )
            logits += leaves[node_ids - len(leaves)]
        return logits


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Minimise the logistic loss with one Newton step per tree, using histogram-based split finding."""
    quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
    bin_edges = [
        np.unique([column.min(), *np.quantile(column, quantiles[1:], method="lower")])
        for column in samples.T
    ]
    binned = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, samples.T)
        ]
    )
    shape = (num_trees, 2**depth)
    logits = np.zeros(len(samples))
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.full(shape, np.inf, samples.dtype), np.zeros(shape)
    )

    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-logits))
        active = np.abs(probs - labels) > _CONVERGENCE_TOLERANCE
        gradient = (probs - labels)[active]
        hessian = (probs * (1 - probs))[active]
        bins = binned[active]
        node_ids = np.zeros(len(gradient), np.intp)
        histograms = _build_histograms(bins, node_ids, 1, gradient, hessian)
        for width in 2 ** np.arange(depth):
            histograms = (
                _build_child_histograms(histograms, bins, node_ids, gradient, hessian)
                if width > 1
                else histograms
            )
            split_features, split_bins = _find_best_splits(histograms)
            model.features[tree, width : 2 * width] = split_features
            for node in np.flatnonzero(split_bins < _NUM_BINS):
                model.thresholds[tree, width + node] = bin_edges[split_features[node]][
                    split_bins[node]
                ]
            node_ids = 2 * node_ids + (
                bins[np.arange(len(node_ids)), split_features[node_ids]]
                > split_bins[node_ids]
            )
        newton_step = np.bincount(node_ids, gradient, shape[1]) / (
            np.bincount(node_ids, hessian, shape[1]) + _L2_REGULARIZATION
        )
        model.leaves[tree] = -learning_rate * newton_step
        logits += BoostedTrees(
            *(array[tree : tree + 1] for array in vars(model).values())
        ).log_odds(samples)
    return model


def _build_histograms(
    bins: np.ndarray, node_ids: np.ndarray, num_nodes: int, *stats: np.ndarray
) -> np.ndarray:
    """Sum each statistic by node, feature and bin."""
    histograms = np.empty((len(stats), num_nodes, bins.shape[1], _NUM_BINS))
    node_offsets = node_ids * _NUM_BINS
    for feature, column in enumerate(np.ascontiguousarray(bins.T)):
        flat_bins = node_offsets + column
        histograms[:, :, feature] = [
            np.bincount(flat_bins, stat, num_nodes * _NUM_BINS).reshape(num_nodes, -1)
            for stat in stats
        ]
    return histograms


def _build_child_histograms(
    parent_histograms: np.ndarray,
    bins: np.ndarray,
    node_ids: np.ndarray,
    *stats: np.ndarray,
) -> np.ndarray:
    """Build the next level's histograms: sum the smaller child, then subtract it from the parent to get its sibling."""
    parent_ids = np.arange(parent_histograms.shape[1])
    smaller_children = 2 * parent_ids + np.bincount(
        node_ids, minlength=2 * len(parent_ids)
    ).reshape(-1, 2).argmin(axis=1)
    mask = node_ids == smaller_children[node_ids // 2]
    histograms = parent_histograms.repeat(2, axis=1)
    histograms[:, smaller_children] = _build_histograms(
        bins[mask],
        node_ids[mask] // 2,
        len(parent_ids),
        *(stat[mask] for stat in stats),
    )
    histograms[:, smaller_children ^ 1] -= histograms[:, smaller_children]
    return histograms


def _find_best_splits(histograms: np.ndarray) -> tuple:
    """Return each node's split feature and the last bin that goes left, or ``_NUM_BINS`` if the gain is too small."""
    g_left, h_left = histograms.cumsum(axis=3)
    g_total = g_left[..., -1:]
    h_total = h_left[..., -1:]
    gain = (
        g_left**2 / (h_left + _L2_REGULARIZATION)
        + (g_total - g_left) ** 2 / (h_total - h_left + _L2_REGULARIZATION)
        - g_total**2 / (h_total + _L2_REGULARIZATION)
    ).reshape(len(g_left), -1)
    split_features, split_bins = np.divmod(gain.argmax(axis=1), _NUM_BINS)
    return split_features, np.where(gain.max(axis=1) > 0.1, split_bins, _NUM_BINS)
