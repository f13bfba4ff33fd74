"""Check sketch, bootstrap and permutation estimates against reference values, and the isotonic fit against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.functions.draws import uniform
from riskloom.models.inspection import with_permuted_columns
from riskloom.operators import calibration
from riskloom.operators.cohort import filter_labelled, filter_complete
from riskloom.operators.evaluation import get_latest_predictions
from riskloom.plans import cohort, evaluation, scoring, topic
from riskloom.plans.inputs import load_deployed_release
from riskloom.schemas import MODEL_INPUTS, PREDICTIONS_SCHEMA
from riskloom.sources.dataset import read_table
from tests.builders import column, prediction, compute_roc_auc
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def assert_within_rank_error(
    estimate: float, values: list, quantile: float, relative_error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - relative_error) * len(values) - 1
    )


def test_feature_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = {
        (label, feature): values
        for label, feature, values in run_exact_query(
            cohort.FEATURE_VALUES_BY_LABEL_SQL, data_dir
        )
    }
    rows = cohort.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(values_by_group)
    for row in rows:
        assert row.n_values == len(values_by_group[row.stroke, row.feature])
        assert_within_rank_error(
            row.estimate, values_by_group[row.stroke, row.feature], row.pct / 100, 0.001
        )


def test_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    delays = dict(run_exact_query(topic.DELAYS_BY_CLINIC_SQL, data_dir))
    rows = topic.approx_delay_percentiles(spark, data_dir).collect()
    assert len(rows) == len(delays)
    for row in rows:
        assert (row.n_messages, row.max_delay_us) == (
            len(delays[row.clinic_id]),
            max(delays[row.clinic_id]),
        )
        for pct in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{pct}_us"], delays[row.clinic_id], pct / 100, 0.005
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = sorted(topic.approx_distinct_counts(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates,
        run_exact_query(topic.EXACT_DISTINCT_COUNTS_SQL, data_dir),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_bootstrap_intervals_match_row_resampling(spark, filled_dir):
    cases = np.array(run_exact_query(evaluation.CASE_CLASSES_SQL, filled_dir))
    predictions, labels = cases[
        np.random.default_rng(0).integers(len(cases), size=(len(cases), 2000))
    ].transpose(2, 0, 1)
    bootstrap_scores = {
        "accuracy": (predictions == labels).mean(axis=0),
        "precision": labels.mean(axis=0, where=predictions),
        "recall": predictions.mean(axis=0, where=labels),
        "specificity": (~predictions).mean(axis=0, where=~labels),
    }
    intervals = {
        row.metric: row
        for row in evaluation.bootstrap_metric_intervals(spark, filled_dir).collect()
    }
    assert all(
        0 <= row.ci_low < row.score < row.ci_high <= 1 for row in intervals.values()
    )
    for metric, scores in bootstrap_scores.items():
        bounds = [intervals[metric].ci_low, intervals[metric].ci_high]
        assert bounds == pytest.approx(
            np.percentile(scores, [2.5, 97.5]), abs=scores.std() / 2
        )


def test_bootstrap_intervals_are_zero_for_empty_input(spark, empty_dir):
    assert (
        evaluation.bootstrap_metric_intervals(spark, empty_dir).drop("metric").collect()
        == [(0, 0, 0)] * 5
    )


def test_permutation_uses_each_row_once_and_is_uncorrelated_with_input(spark):
    original_ids, permuted_ids = np.array(
        with_permuted_columns(spark.range(9000), "id", ["id"])
        .select("id", "donor.id")
        .collect()
    ).T
    assert sorted(permuted_ids) == list(range(9000))
    assert abs(np.corrcoef(original_ids, permuted_ids)[0, 1]) < 0.05


def test_permutation_importance_matches_numpy_reference(spark, filled_dir):
    records = (
        filter_labelled(filter_complete(read_table(spark, filled_dir, "screenings")))
        .select("stroke", *MODEL_INPUTS)
        .toArrow()
    )
    permuted_records = records.take(
        np.random.default_rng(0).permutation(len(records))
    ).to_struct_array()
    df = spark.createDataFrame(records.append_column("donor", permuted_records))
    release = load_deployed_release(spark, filled_dir)
    permuted_score_cols = {
        feature: release.probability({feature: df["donor"][feature]})
        for feature in MODEL_INPUTS
    }
    scores = df.withColumns(
        permuted_score_cols | {"base": release.probability()}
    ).toArrow()

    rows = scoring.permutation_importance(spark, filled_dir).collect()
    # Two random permutations differ by sampling noise, which shrinks as the minority class grows.
    tolerance = 0.8 / math.sqrt(np.bincount(scores["stroke"]).min())
    assert sorted(row.feature for row in rows) == sorted(MODEL_INPUTS)
    for row in rows:
        assert row.base_roc_area == pytest.approx(
            compute_roc_auc(scores["stroke"], scores["base"])
        )
        assert row.shuffled_roc_area == pytest.approx(
            compute_roc_auc(scores["stroke"], scores[row.feature]), abs=tolerance
        )


def test_age_is_the_most_important_feature(spark, medium_dir):
    assert (
        scoring.permutation_importance(spark, medium_dir)
        .orderBy("shuffled_roc_area")
        .first()
        .feature
        == "age"
    )


def test_importance_is_null_without_both_classes(spark, empty_dir):
    assert (
        scoring.permutation_importance(spark, empty_dir).drop("feature").collect()
        == [(None, None, None)] * 7
    )


def fit_isotonic_minimax(n_cases: list[int], n_positive: list[int]) -> list[float]:
    """Fit isotonic regression in closed form: max over starts, min over ends, of the positive rate of intervals containing each point."""
    cumulative_cases = np.cumsum([0, *n_cases])
    cumulative_positives = np.cumsum([0, *n_positive])

    def compute_min_rate(start: int, index: int) -> float:
        return (
            (cumulative_positives[index + 1 :] - cumulative_positives[start])
            / (cumulative_cases[index + 1 :] - cumulative_cases[start])
        ).min()

    return [
        max(compute_min_rate(start, index) for start in range(index + 1))
        for index in range(len(n_cases))
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_calibration_matches_reference_isotonic_regression(
    spark, request, monkeypatch, many_slices, folder
):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(calibration, "_SLICES_MERGED_AT_ONCE", 2)
    fitted_rows = sorted(evaluation.isotonic_calibration(spark, data_dir).collect())
    assert [row[:4] for row in fitted_rows] == run_exact_query(
        evaluation.CASES_PER_SCORE_SQL, data_dir
    )
    curves = defaultdict(list)
    for row in fitted_rows:
        curves[row.release_id].append(row)
    for curve in curves.values():
        _, _, n_cases, n_positive, calibrated = zip(*curve)
        assert calibrated == pytest.approx(fit_isotonic_minimax(n_cases, n_positive))

    def get_calibrated_score(release_id: int, score: float | None) -> float | None:
        if release_id not in curves or score is None or not math.isfinite(score):
            return None
        curve = curves[release_id]
        return max(
            (row.calibrated for row in curve if row.probability <= score),
            default=curve[0].calibrated,
        )

    current_scores = run_exact_query(evaluation.CURRENT_SCORES_SQL, data_dir)
    calibrated_rows = (
        evaluation.calibrated_predictions(spark, data_dir)
        .select("message_id", "calibrated")
        .collect()
    )
    assert Counter(calibrated_rows) == Counter(
        (message_id, get_calibrated_score(*lookup_key))
        for message_id, *lookup_key in current_scores
    )
