import dataclasses
import random
import subprocess
import sys
from statistics import fmean

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from riskloom.functions import trees
from riskloom.models.forest import Forest, Node
from riskloom.models.release import Registry
from riskloom.schemas import RELEASES_SCHEMA
from riskloom.sources.workspace import create_small_dataframe
from tests.awkward import generate_random_tree
from tests.builders import PREPROCESSING, RELEASE, make_timestamp, collect_rows


def predict_tree_risk(tree: list[Node], features: list[float]) -> float:
    node = tree[0]
    while node.feature is not None:
        node = tree[
            (
                node.left_pos
                if features[node.feature] <= node.threshold
                else node.right_pos
            )
        ]
    return node.risk


@pytest.fixture(scope="module")
def forest():
    rng = random.Random(5)
    model = Forest.from_rows(
        generate_random_tree(rng, 6, depth) for depth in (0, 1, 5, 5, 10, 10, 10)
    )
    assert max(map(len, model.trees)) > 256
    return model


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(6)
    rows = [
        {"features": rng.choices([-2.0, -0.5, 0.0, 0.3, 0.5, 1.0, 4.0], k=6)}
        for _ in range(200)
    ]
    return create_small_dataframe(spark, rows, {"features": "array<double>"})


def test_scores_match_reference_tree_traversal(forest, vectors):
    features = F.col("features")
    score_cols = {
        "whole": forest.probability(features),
        "running": forest.running_probability(features),
    }
    for row in collect_rows(vectors.withColumns(score_cols)):
        risks = [predict_tree_risk(tree, row["features"]) for tree in forest.trees]
        assert row["whole"] == pytest.approx(fmean(risks))
        assert row["running"] == pytest.approx(
            [fmean(risks[:n]) for n in range(1, len(risks) + 1)]
        )


def test_feature_contributions_and_base_rate_sum_to_score(forest, vectors):
    for row in collect_rows(
        vectors.withColumn(
            "parts", forest.explanation(F.col("features"), [0, 1, 2, 5, 5, 5])
        )
    ):
        probability, *contributions = row["parts"]
        assert probability == pytest.approx(forest.base_rate + sum(contributions))
        assert contributions[3] == contributions[4] == contributions[6] == 0


def test_scoring_code_unpickles_without_package_installed(forest, tmp_path):
    script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)"
    pickled_scorer = cloudpickle.dumps((trees.mean_risk, forest.plain_trees))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_scorer, cwd=tmp_path, check=True
    )


def test_registry_assigns_sequential_ids_and_round_trips_releases(
    spark, forest, tmp_path
):
    registry = Registry(spark, f"{tmp_path}/releases")
    first = registry.publish(PREPROCESSING, RELEASE.forest, make_timestamp())
    second = registry.publish(
        dataclasses.replace(PREPROCESSING, gender_labels=[]),
        forest,
        make_timestamp(days=1),
    )

    assert (first, second.release_id) == (RELEASE, 2)
    assert registry.all() == [first, second]
    assert registry.latest() == second
    assert [
        registry.live_at(make_timestamp(hours=hours)) for hours in (-1, 0, 23, 24)
    ] == [None, first, first, second]
    assert registry.live_between(make_timestamp(hours=1), make_timestamp(days=5)) == [
        first,
        second,
    ]


def test_latest_raises_for_empty_registry(spark, tmp_path):
    create_small_dataframe(spark, [], RELEASES_SCHEMA).write.parquet(
        f"{tmp_path}/releases"
    )
    with pytest.raises(LookupError, match="no release"):
        Registry(spark, f"{tmp_path}/releases").latest()
