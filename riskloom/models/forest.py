"""A random forest represented as plain lists of nodes, the storage format used by releases."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import trees as tree_functions
from riskloom.schemas import LABEL, MODEL_INPUTS


class Node(NamedTuple):
    """A tree node. Rows with a feature value <= threshold go left. Leaves set only ``risk``, the class 1 fraction."""

    feature: int | None
    threshold: float | None
    left_pos: int | None
    right_pos: int | None
    risk: float


@dataclass(frozen=True)
class Forest:
    """Trees stored as node lists, root first. A row's predicted probability is its mean leaf risk across trees."""

    trees: list[list[Node]]

    @classmethod
    def from_rows(cls, trees: Iterable[Iterable[Mapping[str, Any]]]) -> Self:
        """Build a forest from the ``trees`` column of a release."""
        return cls([[Node(**node) for node in tree] for tree in trees])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a binary ``RandomForestClassificationModel`` from Spark ML's saved format (one row per node)."""
        nodes = F.sort_array(F.collect_list("nodeData")).alias("nodes")
        saved_trees = (
            spark.read.parquet(f"{path}/data")
            .groupBy("treeID")
            .agg(nodes)
            .toArrow()
            .sort_by("treeID")
        )
        return cls(
            [
                [_from_spark_ml(node) for node in tree]
                for tree in saved_trees["nodes"].to_pylist()
            ]
        )

    @property
    def base_rate(self) -> float:
        """The baseline prediction before any split: the mean risk of the root nodes."""
        return sum(tree[0].risk for tree in self.trees) / len(self.trees)

    @property
    def plain_trees(self) -> list[list[tuple]]:
        """The trees as built-in types, so executors can unpickle them without this package installed."""
        return [[tuple(node) for node in tree] for tree in self.trees]

    def thresholds(self, feature: int) -> list[float]:
        """Return the feature's distinct, finite split thresholds in ascending order."""
        split_thresholds = {
            node.threshold
            for tree in self.trees
            for node in tree
            if node.feature == feature
        }
        return sorted(filter(math.isfinite, split_thresholds))

    def probability(self, features: Column) -> Column:
        """Predict the class 1 probability as the mean leaf risk across trees."""
        return tree_functions.mean_risk(self.plain_trees, features)

    def running_probability(self, features: Column) -> Column:
        """Return an array of the probabilities predicted by the first tree, the first two trees, and so on."""
        return tree_functions.running_mean_risk(self.plain_trees, features)

    def explanation(self, features: Column, feature_to_input: Sequence[int]) -> Column:
        """Return an array of the predicted probability followed by each model input's contribution.

        Each split on the decision path attributes its change in risk to the input it tests. The leaf determines the
        path, so contributions are precomputed once per node instead of once per row.
        """
        node_values = []
        for tree in self.trees:
            contributions = np.zeros((len(tree), len(MODEL_INPUTS)))
            for parent, child in _iter_edges(tree):
                contributions[child] = contributions[parent]
                contributions[child, feature_to_input[tree[parent].feature]] += (
                    tree[child].risk - tree[parent].risk
                )
            node_values.append(
                np.column_stack([[node.risk for node in tree], contributions])
            )
        return tree_functions.mean_leaf_values(self.plain_trees, node_values, features)

    def node_counts(self, labelled_df: DataFrame) -> list[np.ndarray]:
        """Count the total and class 1 rows reaching each node of each tree. Requires ``features`` and label columns."""
        counts = [np.zeros((len(tree), 2), np.int64) for tree in self.trees]
        samples = labelled_df.select("features", (F.col(LABEL) == 1).alias("positive"))
        for tree_index, leaf, *leaf_counts in tree_functions.count_rows_per_leaf(
            self.plain_trees, samples
        ).collect():
            counts[tree_index][leaf] = leaf_counts
        for tree, tree_counts in zip(self.trees, counts):
            for parent, child in reversed(list(_iter_edges(tree))):
                tree_counts[parent] += tree_counts[child]
        return counts


def _from_spark_ml(node: Mapping[str, Any]) -> Node:
    class_weights = node["impurityStats"]
    split = node["split"]
    risk = sum(class_weights[1:]) / sum(class_weights) if any(class_weights) else 0.0
    if node["leftChild"] < 0:
        return Node(None, None, None, None, risk)
    children = (node["leftChild"], node["rightChild"])
    [split_value, *_] = split["leftCategoriesOrThreshold"]
    if split["numCategories"] < 0:
        return Node(split["featureIndex"], split_value, *children, risk)
    if split["numCategories"] > 2:
        raise ValueError(
            "the forest splits on a category index; only numbers and 0/1 slots are supported"
        )
    # Spark ML treats one-hot features as categorical and may route either value to the left child.
    return Node(
        split["featureIndex"],
        0.5,
        *(children if split_value == 0 else reversed(children)),
        risk,
    )


def _iter_edges(tree: Sequence[Node], parent: int = 0) -> Iterable[tuple[int, int]]:
    """Yield the (parent, child) indices of every edge in preorder."""
    if tree[parent].feature is not None:
        for child in (tree[parent].left_pos, tree[parent].right_pos):
            yield parent, child
            yield from _iter_edges(tree, child)
