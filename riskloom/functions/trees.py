"""Vectorized tree evaluation over Arrow batches, the only scoring step that runs in Python.

A hundred trees written as CASE expressions exceed the JVM's method size limit for compilation and take seconds to
plan in every micro-batch. Here each split is one vectorized comparison over a whole batch instead. Parsing, feature
building and all aggregation stay in Spark.

A tree is a sequence of nodes ``(feature, threshold, left_pos, right_pos, risk)`` with its root first; a leaf has
None for ``feature``. The trees are serialized to the executors in the function's closure, like any Spark ML model.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Tree = Sequence[tuple]

# Up to this many nodes, evaluating every split for every row is faster than traversing each row's own path.
_SMALL_TREE_NODES = 128


def mean_risk(trees: Sequence[Tree], features: Column) -> Column:
    """Return the mean leaf risk across all trees for each feature vector."""

    @F.arrow_udf("double")
    def forest_risk(vectors: pa.Array) -> pa.Array:
        return pa.array(_predict_mean_risk(trees, vectors))

    return forest_risk(features)


def mean_risk_by_key(
    forests: Mapping[int, Sequence[Tree]], key: Column, features: Column
) -> Column:
    """Return ``mean_risk`` using the forest selected by each row's key, or null if the key is null."""

    @F.arrow_udf("double")
    def keyed_forest_risk(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        risks = np.full(len(keys), np.nan)
        for forest_key in keys.drop_null().unique():
            row_indices = pc.indices_nonzero(pc.equal(keys, forest_key))
            risks[row_indices.to_numpy()] = _predict_mean_risk(
                forests[forest_key.as_py()], vectors.take(row_indices)
            )
        return pa.array(risks, from_pandas=True)

    return keyed_forest_risk(key, features)


def running_mean_risk(trees: Sequence[Tree], features: Column) -> Column:
    """Return an array whose k-th element is the mean leaf risk over the first k trees."""

    @F.arrow_udf("array<double>")
    def running_forest_risk(vectors: pa.Array) -> pa.Array:
        cumulative_risks = np.cumsum(list(_predict_leaf_risks(trees, vectors)), axis=0)
        return _to_list_array(cumulative_risks.T / np.arange(1, len(trees) + 1))

    return running_forest_risk(features)


def mean_leaf_values(
    trees: Sequence[Tree], node_values: Sequence[np.ndarray], features: Column
) -> Column:
    """Look up each predicted leaf's vector in ``node_values[tree][position]`` and average across trees."""

    @F.arrow_udf("array<double>")
    def forest_leaf_values(vectors: pa.Array) -> pa.Array:
        leaf_values = (
            values.take(leaves, axis=0)
            for values, leaves in zip(
                node_values, _predict_leaf_indices(trees, vectors)
            )
        )
        return _to_list_array(sum(leaf_values) / len(trees))

    return forest_leaf_values(features)


def count_rows_per_leaf(trees: Sequence[Tree], df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_positive`` per ``tree_no`` and ``leaf`` from ``features`` and ``positive`` columns.

    Each task pre-aggregates its partition, so the shuffle size does not grow with the row count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(trees), max(map(len, trees)), 2), np.int64)
        for batch in batches:
            positive = batch["positive"].to_numpy(zero_copy_only=False).astype(np.intp)
            for tree_counts, leaves in zip(
                counts, _predict_leaf_indices(trees, batch["features"])
            ):
                tree_counts += np.bincount(
                    2 * leaves.astype(np.intp) + positive, minlength=tree_counts.size
                ).reshape(tree_counts.shape)
        nonempty_leaves = np.nonzero(counts.any(axis=2))
        columns = [
            *nonempty_leaves,
            counts[nonempty_leaves].sum(axis=1),
            counts[nonempty_leaves][:, 1],
        ]
        yield pa.record_batch(columns, ["tree_no", "leaf", "n_rows", "n_positive"])

    partial_counts = df.mapInArrow(
        count_partition, "tree_no bigint, leaf bigint, n_rows bigint, n_positive bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_positive")]
    return partial_counts.groupBy("tree_no", "leaf").agg(*sums)


def _predict_mean_risk(trees: Sequence[Tree], vectors: pa.Array) -> np.ndarray:
    return sum(_predict_leaf_risks(trees, vectors)) / len(trees)


def _predict_leaf_risks(
    trees: Sequence[Tree], vectors: pa.Array
) -> Iterator[np.ndarray]:
    for tree, leaves in zip(trees, _predict_leaf_indices(trees, vectors)):
        yield np.take([risk for *_, risk in tree], leaves, mode="clip")


def _predict_leaf_indices(
    trees: Sequence[Tree], vectors: pa.Array
) -> Iterator[np.ndarray]:
    """Yield one array per tree with the index of the leaf that each row reaches."""
    by_feature = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
        .T.copy()
    )

    # The trees of a forest share a small set of splits, so evaluate each only once per batch.
    @cache
    def goes_left(feature: int, threshold: float) -> np.ndarray:
        return (by_feature[feature] <= threshold).view(np.int8)

    for tree in trees:
        if len(tree) <= _SMALL_TREE_NODES:
            yield np.broadcast_to(_traverse_subtree(tree, 0, goes_left), len(vectors))
        else:
            yield _traverse_by_level(tree, by_feature)


def _traverse_by_level(tree: Tree, by_feature: np.ndarray) -> np.ndarray:
    """Traverse the tree one level at a time for all rows, so cost scales with depth rather than node count."""
    features, thresholds, left, right, _ = np.array(tree, float).T
    is_internal = ~np.isnan(features)
    features, left, right = (
        np.where(is_internal, column, 0).astype(np.intp)
        for column in (features, left, right)
    )
    positions = np.zeros(by_feature.shape[1], np.intp)
    while len(rows := np.flatnonzero(is_internal[positions])):
        nodes = positions[rows]
        positions[rows] = np.where(
            by_feature[features[nodes], rows] <= thresholds[nodes],
            left[nodes],
            right[nodes],
        )
    return positions


def _traverse_subtree(tree: Tree, position: int, goes_left: Callable) -> np.ndarray:
    feature, threshold, left_pos, right_pos, _ = tree[position]
    if feature is None:
        return np.int8(position)
    left = _traverse_subtree(tree, left_pos, goes_left)
    right = _traverse_subtree(tree, right_pos, goes_left)
    # Branchless int8 arithmetic uses SIMD, whereas np.where would branch on every row.
    return right + goes_left(feature, threshold) * (left - right)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
