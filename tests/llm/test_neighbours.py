import math

import numpy as np
import pytest

from riskloom.llm.neighbours import build_index
from riskloom.llm.neighbours.codes import fit_encoder
from riskloom.llm.neighbours.shard import SubstringTables
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows
from tests.llm.builders import with_conflicting_columns


def make_vectors_df(spark, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    df = create_small_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": "array<float>"}
    )
    return with_conflicting_columns(df, "id", "code")


def compute_recall_at_k(
    results: list[dict], vectors: dict[int, np.ndarray], query_ids, k: int
) -> float:
    """Return recall@k against brute force, asserting that results are ranked by exact inner product."""
    n_hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(vector @ vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = [row for row in results if row["query_id"] == query_id]
        neighbours.sort(key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row["score"] for row in neighbours] == pytest.approx(
            [scores[row["vec_id"]] for row in neighbours], abs=1e-12
        )
        n_hits += len(
            {row["vec_id"] for row in neighbours}
            & set(sorted(scores, key=lambda n: (-scores[n], n))[:k])
        )
    return n_hits / (k * len(query_ids))


def test_probe_retrieves_all_codes_within_radius():
    codes = np.random.default_rng(1).integers(0, 2**6, (3000, 5), np.int32)
    tables = SubstringTables(codes, 6)
    retrieved = set()
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    assert (tables.distances(codes[0], np.arange(3000)) == distances).all()
    assert len(tables.probe(codes[0], range(5))) < 300
    for radius in range(31):
        retrieved |= set(tables.probe(codes[0], range(radius, radius + 1)))
        assert retrieved >= set(np.flatnonzero(distances <= radius))


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    sample = np.random.default_rng(2).normal(size=(900, 16)) * np.geomspace(1, 9, 16)
    rotation = fit_encoder(sample, 2, 8).directions
    assert rotation.T @ rotation == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(sample @ rotation).sum() > 1.1 * np.abs(sample).sum()


@pytest.mark.parametrize(
    "shape", ["scattered", "clustered", "uneven lengths", "one-sided", "a third equal"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(2400, 32))
    matrix = {
        "scattered": noise,
        "clustered": noise[np.arange(2400) % 17] + 0.3 * noise,
        "uneven lengths": noise * rng.lognormal(0, 0.5, (2400, 1)),
        "one-sided": np.abs(noise),
        "a third equal": np.where(np.arange(2400)[:, None] % 3 == 0, noise[0], noise),
    }[shape].astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors_df, shard_components=500 * 32)
    results = collect_rows(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10, block_components=20 * 32)
    )
    assert (
        compute_recall_at_k(
            results, dict(enumerate(matrix.astype(float))), range(0, 2400, 50), 10
        )
        >= 0.95
    )


@pytest.mark.parametrize("aim", [0.01, 1.0])
def test_measured_recall_matches_brute_force_and_full_recall_search_is_exact(
    spark, aim
):
    matrix = np.random.default_rng(4).normal(size=(1200, 16)).astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results = collect_rows(index.search(queries_df, 10, recall=aim))
    expected_recall = compute_recall_at_k(
        results, dict(enumerate(matrix.astype(float))), range(0, 1200, 50), 10
    )
    assert index.measured_recall(queries_df, 10, recall=aim) == pytest.approx(
        expected_recall
    )
    assert (expected_recall == 1) == (aim == 1)


def test_search_skips_invalid_vectors_and_returns_all_neighbours_for_large_k(spark):
    valid = [(1, [1, 0]), (1, [1, 0]), (2, [-1, 0]), (3, [2, 5]), (4, [2, -5])]
    invalid = enumerate(
        [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1], [1, 1, 1]],
        start=10,
    )
    vectors_df = make_vectors_df(spark, [*valid, *invalid, (None, [1, 1])])
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 9
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = build_index(make_vectors_df(spark, []))
    queries_df = make_vectors_df(spark, [(1, [1.0])])
    assert index.search(queries_df, 3).collect() == []
    assert index.measured_recall(queries_df, 3) is None


@pytest.mark.parametrize(("k", "recall"), [(0, 0.9), (3, 0.0), (3, 1.5)])
def test_search_rejects_invalid_k_or_recall(spark, k, recall):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    with pytest.raises(ValueError, match="k must be positive"):
        build_index(vectors_df).search(vectors_df, k, recall)
