"""Hamming-distance similarity search over fingerprints, using pivot-based pruning.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance. A table of distances to many pivots therefore prunes most pairs, and only the remaining candidates
are compared exactly.

A single table for the whole corpus would still examine a constant fraction of all pairs. Fingerprints are therefore
first assigned to *buckets* of bounded size, such that every close pair shares a bucket, and each bucket gets its own
table. A bucket contains all fingerprints with the same ``bits`` under a ``mask``.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.sources.workspace import materialize

N_PIVOTS = 32
MAX_BUCKET_ROWS = 2048

_BUCKET_KEY = ["mask", "bits"]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int = N_PIVOTS,
    max_cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct fingerprints, with the same connectivity as all close pairs.

    Each bucket emits a star graph per connected component, so even a dense component needs only one edge per member.
    """
    pivots = np.random.default_rng(SEED).integers(0, 2**64, n_pivots, np.uint64)
    return (
        _build_bounded_buckets(
            fingerprints.select("fingerprint"), max_distance, max_cell_rows
        )
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(
            partial(_build_bucket_edges, pivots=pivots, max_distance=max_distance),
            "left bigint, right bigint",
        )
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return (mask, bits, fingerprint) rows, repeatedly splitting oversized buckets on their varying bits."""
    # A bucket above this limit has at least one varying bit for each band, which guarantees termination.
    limit = max(max_cell_rows, 2 ** min(max_distance, 62))
    root_bucket = fingerprints.withColumns(
        {
            "mask": F.lit(0).cast("bigint"),
            "parts": _initial_band_masks(max_distance + 1),
        }
    )
    buckets = _split_buckets(root_bucket)
    bounded_buckets = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = buckets.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        band_masks = _split_bits_round_robin(F.col("varying"), max_distance + 1).alias(
            "parts"
        )
        oversized = materialize(
            bucket_stats.filter(F.col("n") > limit).select(*_BUCKET_KEY, band_masks),
            "full-cells",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_buckets, buckets)
        bounded_buckets.append(buckets.join(oversized, _BUCKET_KEY, "left_anti"))
        buckets = materialize(
            _split_buckets(buckets.join(oversized, _BUCKET_KEY)).distinct(), "cells"
        )


def _split_buckets(df: DataFrame) -> DataFrame:
    """Assign each row to one bucket per band. With ``max_distance + 1`` bands, a close pair matches on at least one."""
    mask = F.col("mask").bitwiseOR(F.col("part"))
    return df.withColumn("part", F.explode("parts")).select(
        mask.alias("mask"),
        mask.bitwiseAND(F.col("fingerprint")).alias("bits"),
        "fingerprint",
    )


def _initial_band_masks(n_bands: int) -> Column:
    masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _split_bits_round_robin(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits round-robin across ``n_bands`` masks."""
    set_bits = F.filter(_initial_band_masks(64), lambda bit: bit.bitwiseAND(bits) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(n_bands))), build_band_mask)


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for bucket_ids, fingerprints in _iter_complete_buckets(batches):
        roots = _find_component_roots(
            len(fingerprints),
            *find_close_pairs(
                bucket_ids, fingerprints.view(np.uint64), pivots, max_distance
            ),
        )
        members = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            [fingerprints[roots[members]], fingerprints[members]], ["left", "right"]
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and fingerprints from sorted batches, buffering each batch's last bucket until it is complete."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending,
                [batch[name].to_numpy() for name in (*_BUCKET_KEY, "fingerprint")],
            ]
        )
        bucket_ids = np.cumsum(np.diff(rows[:2], prepend=rows[:2, :1]).any(axis=0))
        is_complete = bucket_ids < bucket_ids.max(initial=0)
        yield bucket_ids[is_complete], rows[2, is_complete]
        pending = rows[:, ~is_complete]
    yield np.zeros(pending.shape[1], np.int64), pending[2].copy()


def find_close_pairs(
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all fingerprint pairs that share a bucket and differ in at most ``max_distance`` bits.

    Rows are scanned in order of distance to the first pivot, so pairs pruned by that pivot are never generated.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((distances[:, 0], bucket_ids))
    bucket_ids = bucket_ids[order]
    fingerprints = fingerprints[order]
    distances = distances[order]

    pairs = [np.empty((2, 0), np.int64)]
    left = right = np.arange(len(fingerprints))
    while len(left):
        has_next = right + 1 < len(fingerprints)
        left, right = left[has_next], right[has_next] + 1
        in_range = (bucket_ids[left] == bucket_ids[right]) & (
            distances[right, 0] - distances[left, 0] <= max_distance
        )
        left, right = left[in_range], right[in_range]
        candidates = np.stack([left, right])[
            :, np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        ]
        pairs.append(
            candidates[
                :,
                np.bitwise_count(
                    fingerprints[candidates[0]] ^ fingerprints[candidates[1]]
                )
                <= max_distance,
            ]
        )
    return tuple(order[np.hstack(pairs)])


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges (``left``, ``right``)."""
    parents = np.arange(n_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
