"""Isotonic calibration: a monotonic mapping from a release's class-weighted scores to observed outcome rates.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Range partitions of the
scores are therefore pooled in parallel, and the few remaining steps are pooled over progressively larger partitions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite
from riskloom.operators.ordered import SLICE_COLUMN, forward_fill, partition_by_range
from riskloom.schemas import to_ddl

CALIBRATION_STEPS_SCHEMA = {
    "release_id": "bigint",
    "probability_from": "double",
    "n_cases": "bigint",
    "n_positive": "bigint",
    "calibrated": "double",
}

_SLICES_MERGED_AT_ONCE = 64

# Maximum number of steps to broadcast with the tasks. Fitting n cases yields roughly n^(1/3) steps.
MAX_BROADCAST_STEPS = 2**15


def _pool_within_slices(steps: DataFrame) -> DataFrame:
    def pool_adjacent_violators(group: pa.Table) -> pa.Table:
        sorted_steps = group.sort_by("probability_from")
        starts, cases, positives = [], [], []
        for start, (n_cases, n_positive) in enumerate(
            zip(
                sorted_steps["n_cases"].to_pylist(),
                sorted_steps["n_positive"].to_pylist(),
            )
        ):
            # Compare rates by integer cross-multiplication to avoid floating-point error.
            while starts and positives[-1] * n_cases >= n_positive * cases[-1]:
                start = starts.pop()
                n_cases = n_cases + cases.pop()
                n_positive = n_positive + positives.pop()
            starts.append(start)
            cases.append(n_cases)
            positives.append(n_positive)
        first_rows = sorted_steps.drop_columns(["n_cases", "n_positive"]).take(starts)
        return first_rows.append_column("n_cases", pa.array(cases)).append_column(
            "n_positive", pa.array(positives)
        )

    output_schema = {
        SLICE_COLUMN: "int",
        **{
            name: CALIBRATION_STEPS_SCHEMA[name]
            for name in steps.columns
            if name != SLICE_COLUMN
        },
    }
    return steps.groupBy("release_id", SLICE_COLUMN).applyInArrow(
        pool_adjacent_violators, to_ddl(output_schema)
    )


def fit_isotonic(score_counts: DataFrame) -> DataFrame:
    """Fit a least-squares non-decreasing step function per release to ``evaluation.count_cases_by_score`` output.

    Each step applies from its ``probability_from`` up to the next step's; ``calibrated`` is its positive rate.
    """
    points = score_counts.select(
        "release_id",
        F.col("probability").alias("probability_from"),
        (F.col("n_positive") + F.col("n_negative")).alias("n_cases"),
        "n_positive",
    )
    partitioned = partition_by_range(points, ["release_id", "probability_from"])
    max_slice_id = partitioned.agg(F.max(SLICE_COLUMN)).first()[0]
    steps = _pool_within_slices(partitioned)
    while max_slice_id:
        steps = _pool_within_slices(
            steps.withColumn(
                SLICE_COLUMN, (F.col(SLICE_COLUMN) / _SLICES_MERGED_AT_ONCE).cast("int")
            )
        )
        max_slice_id //= _SLICES_MERGED_AT_ONCE
    return steps.withColumn(
        "calibrated", F.col("n_positive") / F.col("n_cases")
    ).select(*CALIBRATION_STEPS_SCHEMA)


def apply_isotonic(
    scores: DataFrame, steps: DataFrame, max_broadcast_steps: int = MAX_BROADCAST_STEPS
) -> DataFrame:
    """Add ``calibrated`` to rows that have a ``release_id`` and a ``probability``.

    Scores below a release's first step use that step. The result is null if the release has no steps or the
    probability is not finite. Steps are looked up per row without a shuffle, unless there are more than
    ``max_broadcast_steps``, in which case steps and scores are sorted together and forward-filled.
    """
    collected_steps = (
        steps.select("release_id", "probability_from", "calibrated")
        .limit(max_broadcast_steps + 1)
        .toArrow()
    )
    if len(collected_steps) > max_broadcast_steps:
        return _merge_with_steps(scores, steps)
    return scores.withColumn(
        "calibrated",
        F.when(is_finite(F.col("probability")), _lookup_step(collected_steps)),
    )


def _lookup_step(steps: pa.Table) -> Column:
    """Binary-search for the last step at or before the row's release and probability."""
    sorted_steps = steps.sort_by(
        [("release_id", "ascending"), ("probability_from", "ascending")]
    )
    release_ids, lower_bounds, values = (
        column.to_numpy().copy() for column in sorted_steps.columns
    )
    lower_bounds[np.unique(release_ids, return_index=True)[1]] = -np.inf
    release_ids, lower_bounds, values = (
        F.lit(release_ids),
        F.lit(lower_bounds),
        F.lit(values),
    )

    def advance(index: Column, stride: Column) -> Column:
        release_id = F.get(release_ids, index + stride)
        lower_bound = F.get(lower_bounds, index + stride)
        can_advance = F.when(
            release_id == F.col("release_id"), lower_bound <= F.col("probability")
        )
        return F.when(
            can_advance.otherwise(release_id < F.col("release_id")), index + stride
        ).otherwise(index)

    strides = F.lit([2**power for power in range(len(steps).bit_length(), -1, -1)])
    return F.aggregate(
        strides,
        F.lit(0),
        advance,
        lambda index: F.when(
            F.get(release_ids, index) == F.col("release_id"), F.get(values, index)
        ),
    )


def _merge_with_steps(scores: DataFrame, steps: DataFrame) -> DataFrame:
    sentinel_steps = steps.groupBy("release_id").agg(
        F.lit(float("-inf")).alias("probability"),
        F.min("calibrated").alias("calibrated"),
    )
    step_bounds = steps.select(
        "release_id", F.col("probability_from").alias("probability"), "calibrated"
    )
    # Steps have a null tie_break, so they sort before equal scores. The hash salts frequent scores to avoid skew.
    salted_scores = scores.withColumn("tie_break", F.xxhash64(*scores.columns))
    combined = salted_scores.unionByName(
        step_bounds.unionByName(sentinel_steps), allowMissingColumns=True
    )
    filled = forward_fill(
        combined, ["release_id"], ["probability", "tie_break"], "calibrated"
    )
    calibrated = F.when(is_finite(F.col("probability")), F.col("calibrated")).alias(
        "calibrated"
    )
    return filled.filter(F.col("tie_break").isNotNull()).select(
        *scores.columns, calibrated
    )
