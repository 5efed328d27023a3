"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming radius.

Each node splits points by their distance to its vantage point. By the triangle inequality, these
distances differ by at most ``radius`` for two points within ``radius`` of each other. Either both
exceed the node's threshold, or both are at most the threshold plus ``radius``. Using these two
overlapping sets as branches guarantees that every close pair shares a leaf, so only points in the
same leaf need to be compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_LEAF_POINTS = 256
_NUM_VANTAGE_CANDIDATES = 4

# A split must shrink both branches. Its overlap may slightly increase the number of comparisons,
# which is acceptable because it still spreads a dense cluster across several tasks.
_MAX_BRANCH_SHARE = 0.9
_MAX_PAIRS_SHARE = 1.125


@dataclass(frozen=True)
class VantageSplit:
    """A vantage point with the outer branch's minimum distance and the inner branch's maximum."""

    vantage: int
    outer_from: int
    inner_to: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = hamming_distances(points, self.vantage)
        return points[distances <= self.inner_to], points[distances >= self.outer_from]


# A leaf id, or a split with its inner and outer subtrees.
type Tree = int | tuple[VantageSplit, Tree, Tree]


def hamming_distances(points: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Count the differing bits between signed 64-bit integers."""
    return np.bitwise_count((points ^ others).view(np.uint64))


def fit_tree(points: np.ndarray, radius: int, leaf_size: int) -> Tree:
    """Build a tree whose leaves hold at most ``leaf_size`` points or are too dense to split."""
    leaf_ids = count()

    def build_subtree(members: np.ndarray) -> Tree:
        split = _find_best_split(members, radius) if len(members) > leaf_size else None
        return (
            (split, *map(build_subtree, split.branches(members)))
            if split
            else next(leaf_ids)
        )

    return build_subtree(points)


def assign_to_leaves(
    tree: Tree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and assigned points of each leaf that ``points`` reach.

    The points may differ from those used to fit the tree.
    """
    if isinstance(tree, int):
        yield tree, points
        return
    split, *subtrees = tree
    for subtree, members in zip(subtrees, split.branches(points)):
        if len(members):
            yield from assign_to_leaves(subtree, members)


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of points within ``radius`` as batches of (larger, smaller) arrays.

    ``points`` must be sorted and distinct. Pairs in a branch overlap are yielded more than once.
    """
    for _, leaf in assign_to_leaves(fit_tree(points, radius, _LEAF_POINTS), points):
        for row_start in range(0, len(leaf), _LEAF_POINTS):
            row_block = leaf[row_start : row_start + _LEAF_POINTS]
            for col_start in range(0, row_start + 1, _LEAF_POINTS):
                col_block = leaf[col_start : col_start + _LEAF_POINTS]
                rows, cols = np.nonzero(
                    hamming_distances(row_block[:, None], col_block) <= radius
                )
                below_diagonal = row_start + rows > col_start + cols
                if below_diagonal.any():
                    yield row_block[rows[below_diagonal]], col_block[
                        cols[below_diagonal]
                    ]


def _find_best_split(points: np.ndarray, radius: int) -> VantageSplit | None:
    """Return the split that leaves the fewest pairs to compare, or None if no split qualifies.

    Evaluates every distance threshold for a few candidate vantage points.
    """
    best_split, best_cost = None, _MAX_PAIRS_SHARE
    for vantage in points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)].tolist():
        cum_counts = np.bincount(
            hamming_distances(points, vantage), minlength=65 + radius
        ).cumsum()
        inner_share = cum_counts[radius:] / len(points)
        outer_share = 1 - cum_counts[:65] / len(points)
        costs = np.where(
            np.maximum(inner_share, outer_share) <= _MAX_BRANCH_SHARE,
            inner_share**2 + outer_share**2,
            np.inf,
        )
        threshold = int(costs.argmin())
        if costs[threshold] < best_cost:
            best_split = VantageSplit(vantage, threshold + 1, threshold + radius)
            best_cost = costs[threshold]
    return best_split
