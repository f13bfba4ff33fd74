"""Distributed nearest-neighbour index: vectors and their binary codes, hash-partitioned by id into bounded-size shards.

A search runs every query block against every shard and merges the per-shard top-k results. Partitioning by id rather
than by code avoids skew, even when a single vector makes up much of the table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.functions.draws import assign_random_bucket, random_sort_key
from riskloom.llm.neighbours.codes import BinaryEncoder, fit_encoder
from riskloom.llm.neighbours.shard import Shard
from riskloom.operators.keyed import top_n_per_group
from riskloom.sources.workspace import materialize

MAX_SAMPLE_ROWS = 10_000

# Target number of vector components per shard and per query block: roughly 100 MB per task.
SHARD_COMPONENTS = 2**23
BLOCK_COMPONENTS = 2**22

_MIN_SHARDS = 4


@dataclass(frozen=True)
class HashIndex:
    """A binary encoder and the indexed rows (``id``, ``vector``, ``code``, ``shard``)."""

    encoder: BinaryEncoder
    rows: DataFrame
    n_shards: int

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = 0.95,
        exclude_self: bool = True,
        block_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours by inner product for each query (``vec_id``, ``embedding``).

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner product of the
        original vectors. Ties go to the smaller id. Queries are filtered and deduplicated as in ``build_index``.
        A ``recall`` of 1 expands the search radius to cover all codes, which makes the result exact.
        """
        return self._ranked(
            Shard.nearest, queries_df, k, recall, exclude_self, block_components
        )

    def measured_recall(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = 0.95,
        exclude_self: bool = True,
    ) -> float | None:
        """Return the recall@k of ``search`` against brute force, or None if there are no true neighbours."""
        search_args = (queries_df, k, recall, exclude_self, BLOCK_COMPONENTS)
        exact_df = self._ranked(Shard.truly_nearest, *search_args).select(
            "query_id", "vec_id"
        )
        joined_df = exact_df.join(
            self.search(*search_args), ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]

    def _ranked(
        self,
        search_fn: Callable,
        queries_df: DataFrame,
        k: int,
        recall: float,
        exclude_self: bool,
        block_components: int,
    ) -> DataFrame:
        """Run the ``Shard`` method ``search_fn`` on every shard and return the global top ``k`` for each query."""
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        dimensions = len(self.encoder.directions)
        valid_df = _deduplicate_by_id(_filter_valid_vectors(queries_df), dimensions)
        encoded_df = materialize(
            valid_df.withColumn("code", _encode_vectors(self.encoder)), "queries"
        )
        cores_per_shard = (
            queries_df.sparkSession.sparkContext.defaultParallelism / self.n_shards
        )
        n_blocks = math.ceil(
            max(encoded_df.count() * dimensions / block_components, cores_per_shard)
        )
        encoded_df = encoded_df.withColumn(
            "block", assign_random_bucket(F.col("id"), n_blocks, "query block")
        )
        substring_bits = self.encoder.substring_bits

        def search_shard(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(query_block) and len(shard_rows):
                shard = Shard(*_to_numpy_arrays(shard_rows), substring_bits, recall)
                for query_id, vector, code in zip(*_to_numpy_arrays(query_block)):
                    ids, scores = search_fn(
                        shard, vector, code, k, query_id if exclude_self else None
                    )
                    results.append((np.full(len(ids), query_id), ids, scores))
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        def replicate_and_group(
            df: DataFrame, col_name: str, n_copies: int
        ) -> GroupedData:
            return df.withColumn(
                col_name, F.explode(F.sequence(F.lit(1), F.lit(n_copies)))
            ).groupBy("shard", "block")

        shard_results_df = (
            replicate_and_group(encoded_df, "shard", self.n_shards)
            .cogroup(replicate_and_group(self.rows, "block", n_blocks))
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        )
        top_k_df = top_n_per_group(
            shard_results_df, "query_id", [F.desc("score"), F.asc("vec_id")], k
        )
        return top_k_df.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )


def build_index(
    vectors_df: DataFrame,
    n_substrings: int = 10,
    substring_bits: int = 12,
    shard_components: int = SHARD_COMPONENTS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> HashIndex:
    """Index (``vec_id``, ``embedding``) rows, fitting the rotations on a sample of at most ``max_sample_rows``.

    A row is dropped if its id or vector is null, if the vector is zero or has a null or non-finite component, or if
    its dimension is not the most common one. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and searching an empty index returns no rows.
    """
    if not 1 <= substring_bits <= 16:
        raise ValueError("a substring has 1 to 16 bits")
    valid_df = _filter_valid_vectors(vectors_df)
    dimension_counts_df = valid_df.groupBy(F.size("vector").alias("dimensions")).count()
    dimensions, n_rows = dimension_counts_df.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    deduped_df = materialize(_deduplicate_by_id(valid_df, dimensions), "vectors")

    # Sample the ids first to keep the vectors out of the sort.
    sample_ids_df = (
        deduped_df.select("id")
        .orderBy(random_sort_key(F.col("id"), "rotation sample"), "id")
        .limit(max_sample_rows)
    )
    sample = deduped_df.join(F.broadcast(sample_ids_df), "id").toArrow().sort_by("id")
    encoder = fit_encoder(
        _flatten_to_numpy(sample["vector"]).reshape(-1, dimensions).astype(float),
        n_substrings,
        substring_bits,
    )

    n_shards = max(math.ceil(n_rows * dimensions / shard_components), _MIN_SHARDS)
    encoded_df = deduped_df.withColumns(
        {
            "code": _encode_vectors(encoder),
            "shard": assign_random_bucket(F.col("id"), n_shards, "shard"),
        }
    )
    return HashIndex(encoder, encoded_df, n_shards)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return (
        df.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("embedding").alias("vector"),
        )
        .filter(F.col("id").isNotNull() & is_finite)
        .filter(F.exists("vector", lambda component: component != 0))
    )


def _deduplicate_by_id(df: DataFrame, dimensions: int) -> DataFrame:
    return (
        df.filter(F.size("vector") == dimensions)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _encode_vectors(encoder: BinaryEncoder) -> Column:
    @F.arrow_udf("array<int>")
    def binary_code(vectors: pa.Array) -> pa.Array:
        codes = encoder.encode(
            vectors.flatten().to_numpy().reshape(len(vectors), len(encoder.directions))
        )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int32())
        )

    return binary_code("vector")


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, codes = (
        _flatten_to_numpy(table[name]).reshape(len(table), -1)
        for name in ("vector", "code")
    )
    return table["id"].to_numpy(), vectors, codes
