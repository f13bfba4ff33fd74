"""Tests for jobs that use historical cohort data: similar-case search, patient history and risk refresh."""

import math
from itertools import permutations

import numpy as np
import pytest

from riskloom.functions.point_tree import nearest
from riskloom.jobs.patient_history import PatientHistory
from riskloom.jobs.retraining import refresh_risks
from riskloom.models.forest import Forest, Node
from riskloom.models.release import Registry
from riskloom.operators.cohort import EmptyClassError, filter_labelled, filter_complete
from riskloom.operators.messages import clean_messages
from riskloom.plans.inputs import load_deployed_release
from riskloom.plans.scoring import similar_past_cases
from riskloom.schemas import DELIVERY_LINES_SCHEMA, SCREENINGS_SCHEMA
from riskloom.sources.dataset import read_table
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import (
    PREPROCESSING,
    RELEASE,
    to_indexed_pandas,
    make_timestamp,
    list_parquet_files,
    make_leaf,
    make_csv_line,
    collect_rows,
    make_screening,
)


def test_point_tree_finds_nearest_neighbours_within_group_including_outliers():
    rng = np.random.default_rng(1)
    samples = np.column_stack(
        [rng.poisson(1, 3400), rng.standard_cauchy((3400, 2)).round(1)]
    )
    points, queries = samples[:3000], samples[3000:]
    pairwise_distances = np.linalg.norm(queries[:, None, 1:] - points[:, 1:], axis=2)
    pairwise_distances[queries[:, None, 0] != points[:, 0]] = np.inf
    distances, indices = nearest(queries, points, n_exact=1, k=4)
    np.testing.assert_allclose(distances, np.sort(pairwise_distances)[:, :4])
    has_neighbour = distances < np.inf
    np.testing.assert_allclose(
        np.take_along_axis(pairwise_distances, indices, 1)[has_neighbour],
        distances[has_neighbour],
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_similar_cases_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    release = load_deployed_release(spark, data_dir)
    at_risk_df = release.score(
        clean_messages(read_table(spark, data_dir, "topic_messages"))
    ).where("prediction = 1")
    past_cases = to_indexed_pandas(
        release.preprocessing.transform(
            filter_labelled(filter_complete(read_table(spark, data_dir, "screenings")))
        )
    )
    actual_rows = collect_rows(similar_past_cases(spark, data_dir), "place")

    n_expected = 0
    for message_id, features in (
        release.preprocessing.transform(at_risk_df)
        .select("message_id", "features")
        .collect()
    ):
        candidates = {
            record_id: vector
            for record_id, vector in past_cases.features.items()
            if list(vector[3:]) == features[3:]
        }
        distances = {
            record_id: math.dist(vector[:3], features[:3])
            for record_id, vector in candidates.items()
        }
        neighbours = [row for row in actual_rows if row["message_id"] == message_id]
        assert [row["distance"] for row in neighbours] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert [row["place"] for row in neighbours] == list(
            range(1, len({row["record_id"] for row in neighbours}) + 1)
        )
        for row in neighbours:
            assert row["distance"] == pytest.approx(distances[row["record_id"]])
            assert row["stroke"] == past_cases.stroke[row["record_id"]]
        n_expected += len(neighbours)
    assert len(actual_rows) == n_expected


def test_patient_history_is_order_independent_and_idempotent(spark, tmp_path):
    def make_delivery(line_id: int, age: int):
        return create_small_dataframe(
            spark,
            [
                {
                    "line_id": line_id,
                    "line_no": 2,
                    "line_text": make_csv_line(1, age=age),
                }
            ],
            DELIVERY_LINES_SCHEMA,
        )

    cohort_df = create_small_dataframe(
        spark, [make_screening(9, patient_id=1), make_screening(2)], SCREENINGS_SCHEMA
    )
    for index, ordered_deliveries in enumerate(
        permutations(
            [make_delivery(1, 50).union(make_delivery(3, 50)), make_delivery(2, 70)]
        )
    ):
        history = PatientHistory(f"{tmp_path}/{index}", RELEASE)
        history.add_screenings(cohort_df)
        for lines_df in ordered_deliveries:
            history.add_deliveries(lines_df)
        files_before = list_parquet_files(history.root)
        versions_df = history.add_deliveries(ordered_deliveries[0]).drop(
            "source_table", "probability", "prediction"
        )
        assert list_parquet_files(history.root) == files_before
        assert sorted(versions_df.collect()) == [
            (1, 1, 9, 2, "first", False),
            (1, 2, 2, 1, "rose", False),
            (1, 3, 3, 1, "fell", True),
            (2, 1, 2, 1, "first", True),
        ]


def test_refresh_risks_balances_classes_and_publishes_new_release(spark, tmp_path):
    registry = Registry(spark, f"{tmp_path}/releases")
    tree_split_at_60_and_90 = [
        Node(0, 1.0, 1, 2, 0.4),
        make_leaf(0.1),
        Node(0, 4.0, 3, 4, 0.6),
        make_leaf(0.7),
        make_leaf(0.9),
    ]
    original_release = registry.publish(
        PREPROCESSING, Forest([tree_split_at_60_and_90]), make_timestamp()
    )
    cases = [(70, 1), (70, 0), (50, 0), (50, 0), (50, 0), (70, 9)]
    rows = [
        make_screening(n, age=age, stroke=stroke)
        for n, (age, stroke) in enumerate(cases)
    ]
    with pytest.raises(EmptyClassError, match="stroke = 1"):
        refresh_risks(
            create_small_dataframe(spark, rows[1:], SCREENINGS_SCHEMA), registry
        )

    nodes_df = refresh_risks(
        create_small_dataframe(spark, rows, SCREENINGS_SCHEMA), registry
    ).select("n_rows", "n_strokes", "new_risk")
    assert nodes_df.collect() == [
        (5, 1, 0.5),
        (3, 0, 0),
        (2, 1, 0.8),
        (2, 1, 0.8),
        (0, 0, 0.9),
    ]
    first, second = registry.all()
    assert (first, [node.risk for node in second.forest.trees[0]]) == (
        original_release,
        [0.5, 0, 0.8, 0.8, 0.9],
    )
