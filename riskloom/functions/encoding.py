"""Encoding and scaling expressions for building the feature vector."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schemas import NUMERIC_INPUTS


def label_index(category: Column, labels: Sequence[str]) -> Column:
    """Return the category's zero-based index in ``labels``, or ``len(labels)`` if it is null or unseen."""
    # A single JSON literal is constant-folded into an array; one literal per label would bloat the query plan.
    position = F.array_position(
        F.from_json(F.lit(json.dumps(list(labels))), "array<string>"), category
    ).cast("int")
    return F.pmod(F.coalesce(position, F.lit(0)) - 1, F.lit(len(labels) + 1))


def one_hot(index: Column, size: Column) -> Column:
    """One-hot encode ``index`` as an array of length ``size``; all zeros if ``index`` equals ``size``."""
    # Every one-hot vector is a slice of the same array 0..0 1 0..0, which is constant whenever the size is.
    zeros = F.array_repeat(F.lit(0.0), size)
    return F.slice(F.concat(zeros, F.lit([1.0]), zeros), size + 1 - index, size)


def standardise(value: Column, mean: float, std: float) -> Column:
    """Return the value's z-score, or 0 if the standard deviation is 0."""
    return (value - mean) / std if std else F.lit(0.0)


def round_for_display(vector: Column, decimals: int = 6) -> Column:
    """Round the vector's leading scaled features. The remaining flags and one-hot values are already whole numbers."""
    rounded_features = F.array(
        *[F.round(vector[i], decimals) for i in range(len(NUMERIC_INPUTS))]
    )
    return F.concat(
        rounded_features, F.slice(vector, len(NUMERIC_INPUTS) + 1, F.size(vector))
    )
