"""Gradient-boosted decision trees for binary classification (Friedman, 2001), with Newton steps on binned features.

The trees are oblivious: all nodes at the same depth share one split, so prediction takes a few column comparisons.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32
# L2 regularisation added to each leaf's Hessian sum, which shrinks the values of leaves with few samples.
RIDGE = 4.0


@dataclass(frozen=True)
class ObliviousTree:
    """A tree whose ``feature > threshold`` split results form the bits of a leaf index into ``values``."""

    questions: tuple[tuple[int, float], ...]
    values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) of ``features``."""
        leaf_ids = np.zeros(features.shape[1], np.uint8)
        for feature, threshold in self.questions:
            leaf_ids = 2 * leaf_ids + (features[feature] > threshold)
        return self.values.take(leaf_ids)


def log_odds(trees: list[ObliviousTree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's log odds for each sample. ``features`` has shape ``(n_features, n_samples)``."""
    return sum((tree.predict(features) for tree in trees), np.zeros(features.shape[1]))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges from quantiles of all values and, so rare values can be separated, of the distinct values."""
    quantiles = np.linspace(0, 1, BINS)[:-1]
    frequency_edges = np.quantile(values, quantiles[0::2], method="lower")
    return np.sort(
        np.concatenate(
            [
                frequency_edges,
                np.quantile(np.unique(values), quantiles[1::2], method="lower"),
            ]
        )
    )


def _build_histograms(
    bins: np.ndarray, derivatives: np.ndarray, leaf_ids: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Build a cumulative histogram of each row of ``derivatives`` per feature and leaf."""
    histograms = [
        [np.bincount(bin_ids, weights, BINS * n_leaves) for weights in derivatives]
        for bin_ids in leaf_ids * BINS + bins
    ]
    return (
        np.reshape(histograms, (len(bins), len(derivatives), n_leaves, BINS))
        .cumsum(axis=-1)
        .swapaxes(0, 1)
    )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list, np.ndarray]:
    """Greedily pick the highest-gain splits. Return them as ``(row of bins, bin)`` pairs, with the leaf values."""
    leaf_ids, splits = np.zeros(bins.shape[1], np.intp), []
    derivatives = np.stack([residuals, hessians])
    histograms = _build_histograms(bins, derivatives, leaf_ids, 1)
    for level in range(depth):
        g, h = histograms
        gains = g**2 / (h + RIDGE) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + RIDGE)
        feature, split_bin = divmod(int(gains.sum(axis=1)[:, :-1].argmax()), BINS - 1)
        splits.append((feature, split_bin))
        goes_right = bins[feature] > split_bin
        if level + 1 < depth:
            # Histogram subtraction: scan only the smaller side of the split and derive its sibling from the parent.
            right_is_smaller = goes_right.mean() < 0.5
            rows = np.flatnonzero(goes_right == right_is_smaller)
            smaller_hist = _build_histograms(
                bins.take(rows, axis=1),
                derivatives.take(rows, axis=1),
                leaf_ids[rows],
                1 << level,
            )
            child_hists = (
                (histograms - smaller_hist, smaller_hist)
                if right_is_smaller
                else (smaller_hist, histograms - smaller_hist)
            )
            histograms = np.stack(child_hists, axis=3).reshape(2, len(bins), -1, BINS)
        leaf_ids = 2 * leaf_ids + goes_right
    residual_sums, hessian_sums = (
        np.bincount(leaf_ids, w, 1 << depth) for w in (residuals, hessians)
    )
    return splits, residual_sums / (hessian_sums + RIDGE)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 160,
    depth: int = 6,
    learning_rate: float = 0.25,
    rows_per_tree: int = 12_000,
    features_per_tree: int = 40,
    seed: int = 0,
) -> list[ObliviousTree]:
    """Minimise the logistic loss. Each tree is fit on a reweighted importance sample that favours large residuals."""
    bin_edges = np.stack([_compute_bin_edges(row) for row in features])
    bins = np.stack(
        [
            np.searchsorted(edges, row).astype(np.uint8)
            for edges, row in zip(bin_edges, features)
        ]
    )
    rng = np.random.default_rng(seed)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-scores))
        residuals = labels - probs
        importance = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
        sample_probs = np.minimum(1, rows_per_tree * importance / importance.sum())
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_idx = rng.permutation(len(features))[:features_per_tree]
        derivatives = (
            residuals[sample_idx] / sample_probs[sample_idx],
            probs[sample_idx] * (1 - probs[sample_idx]) / sample_probs[sample_idx],
        )
        splits, leaf_values = _grow_tree(
            np.stack([bins[row].take(sample_idx) for row in feature_idx]),
            *derivatives,
            depth,
        )
        trees.append(
            ObliviousTree(
                tuple(
                    (feature_idx[row], bin_edges[feature_idx[row], split_bin])
                    for row, split_bin in splits
                ),
                learning_rate * leaf_values,
            )
        )
        scores += trees[-1].predict(features)
    return trees
