"""Test the generic operators against brute-force results, using realistically skewed groups."""

import math
import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.calibration import CALIBRATION_STEPS_SCHEMA, apply_isotonic
from riskloom.operators.cohort import (
    EmptyClassError,
    TrainTestSplit,
    with_class_weights,
)
from riskloom.operators.keyed import latest_per_key, top_n_per_group
from riskloom.operators.ordered import (
    SLICE_COLUMN,
    forward_fill,
    partition_by_range,
    with_row_numbers,
    with_running_totals,
)
from riskloom.operators.quality import measure_patient_leakage
from riskloom.operators.reshape import with_bin
from riskloom.plans.cohort import train_test_split
from riskloom.plans.quality import split_leakage
from riskloom.schemas import SCREENINGS_SCHEMA
from riskloom.sources.dataset import read_table
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import column, collect_rows, make_screening

SCHEMA = {"group": "string", "position": "int", "amount": "bigint"}


@pytest.fixture
def lopsided():
    rng = random.Random(3)
    return [
        {"group": rng.choice("aaaaaabbc"), "position": n, "amount": rng.randrange(9)}
        for n in range(700)
    ]


def test_range_partitioning_balances_skewed_groups(spark, lopsided, many_slices):
    sizes = Counter(
        column(
            partition_by_range(
                create_small_dataframe(spark, lopsided, SCHEMA), ["group", "position"]
            ),
            SLICE_COLUMN,
        )
    )
    assert len(sizes) == 7
    assert max(sizes.values()) < 150


def test_row_numbers_are_consecutive_across_partitions_and_include_duplicates(
    spark, lopsided, many_slices
):
    rows = [*lopsided, *lopsided[:50]]
    numbered_df = with_row_numbers(
        create_small_dataframe(spark, rows, SCHEMA),
        ["group", "amount"],
        [F.desc("position")],
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["group"], row["amount"], -row["position"])
    )
    assert collect_rows(numbered_df, "row_no") == [
        row | {"row_no": n} for n, row in enumerate(sorted_rows, start=1)
    ]


def test_running_totals_accumulate_across_partitions(spark, lopsided, many_slices):
    result_df = with_running_totals(
        create_small_dataframe(spark, lopsided, SCHEMA),
        ["group"],
        ["position"],
        ["amount"],
    )
    assert result_df.count() == len(lopsided)
    for row in collect_rows(result_df):
        group_rows = [other for other in lopsided if other["group"] == row["group"]]
        assert row["amount_total"] == sum(other["amount"] for other in group_rows)
        assert row["amount_before"] == sum(
            other["amount"]
            for other in group_rows
            if other["position"] < row["position"]
        )


def test_forward_fill_spans_all_null_partitions(spark, lopsided, many_slices):
    sparse_rows = [
        row | {"amount": row["position"] if row["position"] % 190 == 20 else None}
        for row in lopsided
    ]
    last_seen, expected = {}, []
    for row in sparse_rows:
        last_seen[row["group"]] = row["amount"] or last_seen.get(row["group"])
        expected.append(row | {"amount": last_seen[row["group"]]})
    filled_df = forward_fill(
        create_small_dataframe(spark, sparse_rows, SCHEMA),
        ["group"],
        ["position"],
        "amount",
    )
    assert collect_rows(filled_df, "position") == expected


@pytest.mark.parametrize("n", [3, 120])
def test_top_n_per_group(spark, lopsided, n):
    top_rows = collect_rows(
        top_n_per_group(
            create_small_dataframe(spark, lopsided, SCHEMA),
            "group",
            [F.desc("position")],
            n,
        ),
        "place",
    )
    for group in "abc":
        expected = [
            row["position"] for row in reversed(lopsided) if row["group"] == group
        ][:n]
        assert [
            row["position"] for row in top_rows if row["group"] == group
        ] == expected


def test_latest_per_key_preserves_nulls(spark):
    rows = [
        {"group": "a", "position": 1, "amount": 5},
        {"group": "a", "position": 2, "amount": None},
    ]
    assert (
        collect_rows(
            latest_per_key(
                create_small_dataframe(spark, rows * 2, SCHEMA), "group", "position"
            )
        )
        == rows[1:]
    )


@pytest.mark.parametrize("cuts", [[], [0.0], [-1.5, 0.0, 2.0]])
def test_boundary_value_is_assigned_to_lower_bin(spark, cuts):
    values = [-math.inf, -1.5, -0.0, 0.0, 5e-324, 2.0, math.nextafter(2, 3), math.inf]
    binned_df = with_bin(
        create_small_dataframe(spark, [{"x": x} for x in values], {"x": "double"}),
        "bin",
        F.col("x"),
        cuts,
    )
    assert [row["bin"] for row in collect_rows(binned_df)] == [
        bisect_left(cuts, x) for x in values
    ]


@pytest.mark.parametrize("max_shipped_steps", [4, 3])
def test_calibration_is_independent_of_step_lookup_strategy(spark, max_shipped_steps):
    steps = [(1, 0.2, 0.01), (1, 0.5, 0.1), (1, 0.8, 0.3), (3, 0.4, 0.2)]
    expected = {
        (1, 0.1): 0.01,
        (1, 0.5): 0.1,
        (1, 0.79): 0.1,
        (1, 2.0): 0.3,
        (3, 0.0): 0.2,
    }
    expected |= dict.fromkeys([(0, 0.5), (2, 0.5), (4, 0.5), (1, None), (1, math.inf)])
    step_rows = [
        dict(zip(("release_id", "probability_from", "calibrated"), step))
        for step in steps
    ]
    schema = {"release_id": "bigint", "probability": "double"}
    scores_df = create_small_dataframe(
        spark, [dict(zip(schema, score)) for score in expected], schema
    )
    calibrated_df = apply_isotonic(
        scores_df,
        create_small_dataframe(spark, step_rows, CALIBRATION_STEPS_SCHEMA),
        max_shipped_steps,
    )
    assert {row[:2]: row.calibrated for row in calibrated_df.collect()} == expected


def test_class_weights_balance_labelled_rows(spark):
    rows = [
        make_screening(n, stroke=label) for n, label in enumerate([0, 0, 0, 1, None, 9])
    ]
    assert column(
        with_class_weights(create_small_dataframe(spark, rows, SCREENINGS_SCHEMA)),
        "weight",
    ) == [4 / 6] * 3 + [2.0]


def test_class_weights_error_identifies_empty_class(spark):
    with pytest.raises(EmptyClassError, match="stroke = 1"):
        with_class_weights(
            create_small_dataframe(
                spark,
                [make_screening(1), make_screening(2, stroke=2)],
                SCREENINGS_SCHEMA,
            )
        )


def test_split_holds_out_about_20_percent_of_each_subset(spark, medium_dir):
    rows = collect_rows(train_test_split(spark, medium_dir), "record_id")
    for subset in (
        rows,
        rows[:500],
        rows[::2],
        [row for row in rows if row["stroke"] == 1],
    ):
        n_test = sum(row["side"] == "test" for row in subset)
        assert abs(n_test - len(subset) / 5) <= 2 * math.sqrt(len(subset))


def test_split_assignment_depends_only_on_key_and_seed(spark):
    test_ids = column(TrainTestSplit("id").test(spark.range(500)), "id")
    assert (
        column(
            TrainTestSplit("id")
            .test(spark.range(900).repartition(5))
            .filter("id < 500"),
            "id",
        )
        == test_ids
    )
    assert column(TrainTestSplit("id", seed=7).test(spark.range(500)), "id") != test_ids


def test_leakage_counts_test_records_of_patients_seen_in_training(spark, awkward_dir):
    screenings_df = read_table(spark, awkward_dir, "screenings")
    rows = collect_rows(
        train_test_split(spark, awkward_dir).join(
            screenings_df.select("record_id", "patient_id"), "record_id"
        )
    )
    train_ids = {row["patient_id"] for row in rows if row["side"] == "train"} - {None}
    test_ids = [row["patient_id"] for row in rows if row["side"] == "test"]
    leaked_ids = [patient_id for patient_id in test_ids if patient_id in train_ids]
    expected = (
        len(test_ids),
        len(set(leaked_ids)),
        len(leaked_ids),
        100 * len(leaked_ids) / len(test_ids),
    )
    assert split_leakage(spark, awkward_dir).first() == expected
    assert (
        measure_patient_leakage(screenings_df, TrainTestSplit("patient_id")).first()[
            "n_leaked"
        ]
        == 0
    )
