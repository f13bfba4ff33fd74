"""A k-d tree with batched queries, used both to partition points across tasks and to search within each task.

Two points are comparable only if their first ``n_exact`` coordinates match exactly; distance is Euclidean over the
remaining coordinates.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 4096


@dataclass
class _Node:
    """A tree node. Points with coordinate ``axis`` at most ``cut`` go to the left child. Leaves have no children."""

    axis: int = 0
    cut: float = 0.0
    children: tuple["_Node", ...] = ()
    leaf_no: int = -1
    low: np.ndarray | float = np.inf
    high: np.ndarray | float = -np.inf


class PointTree:
    """A k-d tree with at most ``leaf_size`` points per leaf, unless all points in the leaf are identical."""

    def __init__(self, points: np.ndarray, n_exact: int, leaf_size: int) -> None:
        self._n_exact = n_exact
        self._n_leaves = 0
        self._root = self._grow(points, leaf_size)

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to leaves, yielding (leaf id, point indices) for each leaf that receives any."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node.children:
                left_mask = points[indices, node.axis] <= node.cut
                stack += zip(node.children, (indices[left_mask], indices[~left_mask]))
            elif len(indices):
                yield node.leaf_no, indices

    def enclose(self, leaf_bounds: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Set each node's bounding box from the per-leaf (min, max) coordinates. ``within`` uses these for pruning."""

        def update_bounds(node: _Node) -> None:
            node.low, node.high = leaf_bounds.get(node.leaf_no, (np.inf, -np.inf))
            for child in node.children:
                update_bounds(child)
                node.low, node.high = np.minimum(node.low, child.low), np.maximum(
                    node.high, child.high
                )

        update_bounds(self._root)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf id, point indices) for points closer to the leaf's bounding box than their search radius."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            axis_distances = np.maximum(
                np.maximum(node.low - points[indices], points[indices] - node.high), 0
            )
            indices = indices[
                _compute_distances(axis_distances, self._n_exact) < radii[indices]
            ]
            if len(indices) and node.children:
                stack += [(child, indices) for child in node.children]
            elif len(indices):
                yield node.leaf_no, indices

    def _grow(self, points: np.ndarray, leaf_size: int) -> _Node:
        if len(points) <= leaf_size or not (spans := np.ptp(points, axis=0)).any():
            self._n_leaves += 1
            return _Node(leaf_no=self._n_leaves - 1)
        axis = int(
            np.argmax(spans[: self._n_exact] if spans[: self._n_exact].any() else spans)
        )
        values = points[:, axis]
        threshold = min(
            np.quantile(values, 0.5, method="lower"),
            values[values < values.max()].max(),
        )
        return _Node(
            axis,
            threshold,
            tuple(
                self._grow(points[mask], leaf_size)
                for mask in (values <= threshold, values > threshold)
            ),
        )


def nearest(
    queries: np.ndarray, points: np.ndarray, n_exact: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indices of each query's ``k`` nearest neighbours. Missing ones have infinite distance."""
    tree = PointTree(points, n_exact, _LEAF_SIZE)
    indices_by_leaf = dict(tree.homes(points))
    tree.enclose(
        {
            leaf_id: (points[indices].min(axis=0), points[indices].max(axis=0))
            for leaf_id, indices in indices_by_leaf.items()
        }
    )
    distances = np.full((len(queries), k), np.inf)
    neighbour_indices = np.zeros((len(queries), k), np.intp)

    def search_leaf(leaf_id: int, query_indices: np.ndarray) -> None:
        point_indices = indices_by_leaf.get(leaf_id, query_indices[:0])
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch = query_indices[start : start + _QUERY_BATCH_SIZE]
            candidate_distances = np.hstack(
                [
                    distances[batch],
                    _compute_distances(
                        queries[batch, None] - points[point_indices], n_exact
                    ),
                ]
            )
            top_k = np.argsort(candidate_distances, axis=1, kind="stable")[:, :k]
            neighbour_indices[batch] = np.take_along_axis(
                np.hstack(
                    [neighbour_indices[batch], np.tile(point_indices, (len(batch), 1))]
                ),
                top_k,
                axis=1,
            )
            distances[batch] = np.take_along_axis(candidate_distances, top_k, axis=1)

    query_leaf_ids = np.zeros(len(queries), np.intp)
    for leaf_id, query_indices in tree.homes(queries):
        query_leaf_ids[query_indices] = leaf_id
        search_leaf(leaf_id, query_indices)
    # The radii are a view of ``distances``, so each leaf searched tightens the bounds for the remaining leaves.
    for leaf_id, query_indices in tree.within(queries, distances[:, -1]):
        search_leaf(leaf_id, query_indices[query_leaf_ids[query_indices] != leaf_id])
    return distances, neighbour_indices


def _compute_distances(differences: np.ndarray, n_exact: int) -> np.ndarray:
    is_comparable = ~differences[..., :n_exact].any(axis=-1)
    return np.where(
        is_comparable,
        np.hypot.reduce(differences[..., n_exact:], axis=-1, initial=0),
        np.inf,
    )
