"""Exact k-nearest-neighbour join between two large tables of low-dimensional points.

A tree built from a bounded sample partitions the space into cells with similar row counts. Each query is searched in
its own cell first, which gives an upper bound on the distance to its true neighbours. Only the few queries whose search
radius overlaps other cells are replicated to them. The sample affects partition balance, never the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.point_tree import PointTree, nearest
from riskloom.operators.keyed import top_n_per_group
from riskloom.session import run_in_parallel
from riskloom.sources.workspace import materialize

CELL_ROWS = 500_000
MAX_SAMPLE_ROWS = 2_000_000

_SAMPLE_ROWS_PER_CELL = 100


def find_nearest_neighbours(
    queries: DataFrame,
    cases: DataFrame,
    n_exact: int,
    k: int,
    rows_per_cell: int = CELL_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest comparable cases per distinct query ``point``, as ``place``, ``case`` and ``distance``.

    ``cases`` has a ``point`` and a ``case`` that describes it. Points are arrays of finite doubles, and are comparable
    if their first ``n_exact`` coordinates are equal. To avoid hot keys, query points are first deduplicated and cases
    are limited to ``k`` per point.
    """
    spark = queries.sparkSession
    query_points, case_points = run_in_parallel(
        spark,
        lambda: materialize(queries.select("point").distinct(), "query-points"),
        lambda: materialize(
            top_n_per_group(cases, "point", [F.col("case")], k).select("point", "case"),
            "case-points",
        ),
    )
    tree, n_dims = _build_balanced_tree(
        query_points.union(case_points.select("point")), n_exact, rows_per_cell
    )
    case_points = case_points.withColumn("cell", _assign_cell(tree))
    bounding_box = [
        F.array(*[agg_func(F.col("point")[axis]) for axis in range(n_dims)])
        for agg_func in (F.min, F.max)
    ]
    tree.enclose(
        {
            cell: tuple(map(np.array, bounds))
            for cell, *bounds in case_points.groupBy("cell")
            .agg(*bounding_box)
            .collect()
        }
    )

    local_matches = materialize(
        _search_cells(
            query_points.withColumn("cell", _assign_cell(tree)), case_points, n_exact, k
        ),
        "nearest-at-home",
    )
    radius = F.coalesce(F.get("found", k - 1)["distance"], F.lit(math.inf))
    other_cells = F.array_remove(_find_cells_within_radius(tree, radius), F.col("cell"))
    cross_cell_queries = local_matches.select(
        "point", F.explode(other_cells).alias("cell")
    )
    candidates = local_matches.unionByName(
        _search_cells(cross_cell_queries, case_points, n_exact, k)
    ).select("point", F.inline("found"))
    return top_n_per_group(candidates, "point", [F.col("distance"), F.col("case")], k)


def _build_balanced_tree(
    points: DataFrame, n_exact: int, rows_per_cell: int
) -> tuple[PointTree, int]:
    n_rows = points.count()
    n_cells = max(
        math.ceil(n_rows / rows_per_cell),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    sample_modulus = math.ceil(
        max(n_rows, 1) / min(n_cells * _SAMPLE_ROWS_PER_CELL, MAX_SAMPLE_ROWS)
    )
    sample_df = (
        points.filter(F.xxhash64("point") % sample_modulus == 0)
        .limit(2 * MAX_SAMPLE_ROWS)
        .union(points.limit(1))
    )
    sample = np.array(sample_df.toArrow()["point"].to_pylist(), float, ndmin=2)
    return PointTree(sample, n_exact, math.ceil(len(sample) / n_cells)), sample.shape[1]


def _assign_cell(tree: PointTree) -> Column:
    @F.arrow_udf("int")
    def find_containing_cell(points: pa.Array) -> pa.Array:
        cells = np.zeros(len(points), np.int32)
        for cell, indices in tree.homes(
            points.flatten().to_numpy().reshape(len(points), -1)
        ):
            cells[indices] = cell
        return pa.array(cells)

    return find_containing_cell("point")


def _find_cells_within_radius(tree: PointTree, radius: Column) -> Column:
    @F.arrow_udf("array<int>")
    def find_overlapping_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        cells = [[] for _ in range(len(points))]
        for cell, indices in tree.within(
            points.flatten().to_numpy().reshape(len(points), -1), radii.to_numpy()
        ):
            for index in indices:
                cells[index].append(cell)
        return pa.array(cells, pa.list_(pa.int32()))

    return find_overlapping_cells("point", radius)


def _search_cells(
    query_points: DataFrame, case_points: DataFrame, n_exact: int, k: int
) -> DataFrame:
    """Return each query's ``point`` and ``cell``, with its neighbours from that cell in ``found``, nearest first."""

    def search_cell(queries: pa.Table, cases: pa.Table) -> pa.Table:
        cases = cases.sort_by("case")
        n_dims = len((queries if len(queries) else cases)["point"][0])
        points = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(-1, n_dims)
            for table in (queries, cases)
        )
        distances, indices = nearest(*points, n_exact, k)
        is_match = distances < np.inf
        fields = [
            cases["case"].combine_chunks().take(indices[is_match]),
            pa.array(distances[is_match]),
        ]
        offsets = np.insert(is_match.sum(axis=1).cumsum(), 0, 0).astype(np.int32)
        neighbours = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["case", "distance"])
        )
        return queries.select(["point", "cell"]).append_column("found", neighbours)

    case_type = case_points.schema["case"].dataType.simpleString()
    schema = f"point array<double>, cell int, found array<struct<case: {case_type}, distance: double>>"
    return (
        query_points.groupBy("cell")
        .cogroup(case_points.groupBy("cell"))
        .applyInArrow(search_cell, schema)
    )
