"""An R-tree over count vectors, for exact set similarity search (Zhang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts.
Two sets share at most the smaller count in each bucket, so the sum of the element-wise minima is an
upper bound on their overlap. Using a bounding box's upper corner bounds it for all points inside.
"""

from collections.abc import Sequence

import numpy as np

FANOUT = 16


class CountTree:
    """A packed R-tree of non-empty sets of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        # About one token per bucket keeps the bound close to the true overlap.
        n_buckets = max(int(np.sort(self.sizes)[(len(sets) - 1) // 2]), 32) | 1
        self.points = np.array(
            [_count_vector(tokens, n_buckets) for tokens in sets], np.int32
        )
        self._order = self._packed(np.arange(len(sets)))

        # Each level stores the upper corner and minimum set size of each box. Leaves come last.
        self._levels = [(self.points[self._order], self.sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            boxes = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, boxes)

    def candidates(
        self, probe: int, min_percent: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible sets whose Jaccard similarity to set ``probe`` may reach ``min_percent``."""
        boxes = np.zeros(1, np.int64)
        for depth, (corners, min_sizes) in enumerate(self._levels, 1):
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(min_sizes)]
            if depth == len(self._levels):
                boxes = boxes[is_eligible[self._order[boxes]]]
            max_overlap = np.minimum(corners[boxes], self.points[probe]).sum(
                axis=1, dtype=np.int64
            )
            boxes = boxes[
                is_similar(
                    max_overlap, self.sizes[probe] + min_sizes[boxes], min_percent
                )
            ]
        return self._order[boxes]

    def _packed(self, indices: np.ndarray) -> np.ndarray:
        """Order points so that neighbours share a box, splitting on the highest-variance axis."""
        if len(indices) <= FANOUT:
            return indices
        coordinates = np.column_stack([self.sizes[indices], self.points[indices]])
        split_values = coordinates[:, coordinates.var(axis=0).argmax()]
        indices = indices[np.argsort(split_values, kind="stable")]
        split_at = 1 << (len(indices) - 1).bit_length() - 1
        return np.concatenate(
            [self._packed(indices[:split_at]), self._packed(indices[split_at:])]
        )


def is_similar(overlap, total_size, min_percent: int):
    """Check whether sets with this overlap have a Jaccard similarity of at least ``min_percent``."""
    return 100 * overlap >= min_percent * (total_size - overlap)


def cluster_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Cluster sets connected by similarity or equal ``labels``, using each cluster's minimum label.

    Pairs that are already connected aren't verified, so a clique of n sets takes n - 1 checks.
    """
    tree, labels = CountTree(sets), labels.copy()
    for probe, tokens in enumerate(sets):
        is_eligible = labels != labels[probe]
        is_eligible[:probe] = False
        if not is_eligible.any():
            continue
        for candidate in tree.candidates(probe, min_percent, is_eligible):
            min_label, max_label = sorted(labels[[probe, candidate]])
            if min_label == max_label:
                continue
            overlap = len(np.intersect1d(tokens, sets[candidate], assume_unique=True))
            if is_similar(overlap, len(tokens) + len(sets[candidate]), min_percent):
                labels[labels == max_label] = min_label
    return labels


def _count_vector(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    return np.bincount(
        (tokens % np.uint64(n_buckets)).astype(np.int64), minlength=n_buckets
    )
