"""Tests for named queries using small tables with hand-calculated expected results."""

import math
from dataclasses import asdict

import pytest

from riskloom.jobs.reporting import Report
from riskloom.plans import cohort, evaluation, quality, scoring, topic
from tests.awkward import write_tables
from tests.builders import (
    PREPROCESSING,
    RELEASE,
    make_timestamp,
    make_leaf,
    make_message,
    payload,
    prediction,
    make_outcome_report,
    collect_rows,
    make_screening,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the selected columns as sorted tuples."""

    def run_query(query, columns: str, **tables: list[dict]) -> list[tuple]:
        column_names = columns.split()
        result_df = query(spark, write_tables(tmp_path, tables)).select(column_names)
        return [tuple(row.values()) for row in collect_rows(result_df, *column_names)]

    return run_query


def make_release_row(release_id: int, trees=RELEASE.forest.trees) -> dict:
    serialized_trees = [[node._asdict() for node in tree] for tree in trees]
    return {
        "release_id": release_id,
        "saved_at": make_timestamp(),
        **asdict(PREPROCESSING),
        "trees": serialized_trees,
    }


def test_outcome_coverage_measures_latency_from_first_prediction_and_counts_early_reports_separately(
    result,
):
    predictions = [
        *map(prediction, range(1, 7)),
        prediction(2, scored_at=make_timestamp(days=3), prediction=1.0),
    ]
    reports = [
        make_outcome_report(1, 0, make_timestamp(days=1)),
        make_outcome_report(2, 1, make_timestamp(days=2)),
        make_outcome_report(3, 0, make_timestamp(hours=-1)),
        make_outcome_report(4, 0, make_timestamp(hours=-1)),
        make_outcome_report(4, 0, make_timestamp(days=7)),
        make_outcome_report(5, 0, None),
        make_outcome_report(6, 9, make_timestamp(hours=1)),
    ]
    columns = (
        "scored_on at_risk n_messages n_early n_within_day n_within_week n_reported"
    )
    actual = result(
        quality.outcome_coverage,
        columns,
        stored_predictions=predictions,
        outcome_reports=reports,
    )
    assert actual == [(make_timestamp().date(), False, 6, 2, 1, 3, 5)]


def test_implausible_values_are_counted_below_and_above_valid_range(result):
    screenings = [
        make_screening(i, age=age)
        for i, age in enumerate([-1, 0, 120, 240, 241, math.nan])
    ]
    messages = [
        make_message(1, payload=payload(avg_glucose_level=5.5)),
        make_message(2),
        make_message(3, payload=None),
    ]
    columns = "source column_name n_values n_below n_above implausible_pct"
    actual = result(
        quality.implausible_values,
        columns,
        screenings=screenings,
        topic_messages=messages,
    )
    expected = [
        ("cohort", "age", 5, 1, 2, 60),
        ("live", "avg_glucose_level", 2, 1, 0, 50),
    ]
    assert (len(actual), [row for row in actual if row[-1]]) == (10, expected)


def test_rescoring_flips_compares_first_and_latest_predictions(result):
    def make_rescored_prediction(message_id: int, probability: float) -> dict:
        scores = {"probability": probability, "prediction": float(probability > 0.5)}
        return prediction(
            message_id, release_id=2, scored_at=make_timestamp(days=1), **scores
        )

    initial_predictions = [
        prediction(1),
        prediction(2),
        prediction(3, prediction=1.0, probability=0.75),
        prediction(4),
    ]
    rows = [
        *initial_predictions,
        prediction(4),
        make_rescored_prediction(1, 1.0),
        make_rescored_prediction(2, 0.5),
        make_rescored_prediction(3, 0.5),
    ]
    columns = (
        "first_release_id last_release_id n_messages n_now_at_risk n_cleared mean_shift"
    )
    assert result(quality.rescoring_flips, columns, stored_predictions=rows) == [
        (1, 2, 3, 1, 1, 0.25)
    ]


def test_operating_point_is_highest_threshold_meeting_target_recall(result):
    scores_and_labels = [
        (0.9, 1),
        (0.8, 1),
        (0.7, 0),
        (0.6, 1),
        (0.5, 1),
        (0.5, 0),
        (0.3, 0),
        (0.2, 1),
        (0.1, 0),
    ]
    predictions = [
        prediction(i, probability=score)
        for i, (score, _) in enumerate(scores_and_labels)
    ]
    reports = [
        make_outcome_report(i, label) for i, (_, label) in enumerate(scores_and_labels)
    ]
    tables = {"stored_predictions": predictions, "outcome_reports": reports}
    actual = result(
        evaluation.recall_operating_points, "recall_pct cut_off tp fp fn tn", **tables
    )
    assert actual == [
        (80, 0.5, 4, 2, 1, 2),
        (90, 0.2, 5, 3, 0, 1),
        (95, 0.2, 5, 3, 0, 1),
    ]


def test_cleaning_preview_imputes_bmi_with_mean_of_all_valid_records(result):
    rows = [
        make_screening(1, bmi="N/A"),
        make_screening(2, bmi="99", age=None),
        make_screening(30, bmi=" 45 "),
    ]
    rows += [make_screening(i, bmi="25") for i in range(3, 22)]
    actual = result(
        cohort.cleaning_preview, "record_id bmi_text bmi kept", screenings=rows
    )
    assert actual == [
        (1, "N/A", 26.0, True),
        (2, "99", None, False),
        *[(i, "25", 25.0, True) for i in range(3, 21)],
    ]


def test_feature_drift_is_zero_for_baseline_and_high_for_single_bin_day(result):
    ages = range(10, 110, 10)
    messages = [make_message(age, payload=payload(age=age)) for age in ages] + [
        make_message(1, make_timestamp(days=1))
    ]
    tables = {
        "screenings": [make_screening(age, age=age) for age in ages],
        "topic_messages": messages,
    }
    actual = result(
        topic.feature_drift, "feature arrived_on n_values stability_index", **tables
    )
    single_bin_psi = 0.9 * math.log(10) + 9 * 0.0999 * math.log(1000)
    assert [row[2:] for row in actual[:2]] == [
        (10, 0),
        (1, pytest.approx(single_bin_psi)),
    ]


def test_offset_gaps_are_detected_between_consecutive_messages_per_partition(result):
    partition_offsets = [(0, 5), (0, 6), (0, 9), (0, 2**40), (1, 7)]
    messages = [
        make_message(
            i, make_timestamp(hours=i), shard_no=partition, shard_offset=offset
        )
        for i, (partition, offset) in enumerate(partition_offsets)
    ]
    columns = "shard_no first_missing last_missing n_missing before_at after_at"
    assert result(topic.topic_offset_gaps, columns, topic_messages=messages) == [
        (0, 7, 8, 2, make_timestamp(hours=1), make_timestamp(hours=2)),
        (
            0,
            10,
            2**40 - 1,
            2**40 - 10,
            make_timestamp(hours=2),
            make_timestamp(hours=3),
        ),
    ]


def test_train_serve_skew_reflects_age_truncation_defaults_and_bmi_imputation(result):
    rows = [
        make_screening(1),
        make_screening(2, age=60.5),
        make_screening(3, age=None),
        make_screening(4, age=70, bmi="N/A"),
    ]
    columns = "batch_result stream_result n_rows max_gap"
    assert result(
        scoring.train_serve_skew,
        columns,
        screenings=rows,
        saved_models=[make_release_row(1)],
    ) == [
        ("0", "0", 1, 0),
        ("1", "0", 1, 0.5),
        ("1", "dropped", 1, None),
        ("dropped", "0", 1, None),
    ]


def test_releases_are_compared_on_the_same_records(result):
    rows = [
        make_screening(1, age=70, stroke=1),
        make_screening(2, age=70),
        make_screening(3),
        make_screening(4),
    ]
    tables = {
        "screenings": rows,
        "saved_models": [make_release_row(1), make_release_row(2, [[make_leaf(0.5)]])],
    }
    assert result(
        scoring.release_comparison,
        "release_id tp fp fn tn squared_error roc_area n_changed",
        **tables
    ) == [
        (1, 1, 1, 0, 2, 3 / 16, pytest.approx(5 / 6), None),
        (2, 0, 0, 1, 3, 1 / 4, 1 / 2, 2),
    ]


def test_quarantine_repair_preserves_integer_codes(result):
    # Ages are deliberately passed as strings to cause a type mismatch.
    flags = [9, "2", True, 0.5]
    messages = [
        make_message(i, payload=payload(age="7", hypertension=flag))
        for i, flag in enumerate(flags)
    ]
    actual = result(
        topic.quarantine_repair, "message_id age hypertension", topic_messages=messages
    )
    assert actual == [(0, 7, 9), (1, 7, 2), (2, 7, 1)]


def test_report_raises_when_section_exceeds_max_rows(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        Report(spark).add_summaries({"Long": spark.range(4)}, max_rows=3)
