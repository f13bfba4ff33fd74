"""Queries that evaluate the stored predictions against the outcomes reported later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import metrics
from riskloom.jobs.scoring import save_calibration
from riskloom.operators import evaluation
from riskloom.operators.calibration import apply_isotonic
from riskloom.plans import shared_sql as sql
from riskloom.sources.dataset import read_table
from riskloom.sources.workspace import materialize, create_run_folder

_RELEASE_KEYS = ["release_id"]


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "stored_predictions")
    return evaluation.build_labelled_cases(
        predictions, read_table(spark, data_dir, "outcome_reports")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and classification metrics for each release."""
    counts = evaluation.compute_confusion_matrix(_cases(spark, data_dir), _RELEASE_KEYS)
    return counts.withColumns(metrics.metric_columns(*metrics.scores()))


CLASSIFICATION_METRICS_SQL = f"""
WITH {sql.CASES_CTE}, counts AS (SELECT release_id, {sql.confusion_counts("prediction = 1")} FROM cases GROUP BY release_id)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {sql.RATES},
    {sql.safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_positive,
    (f1_positive * (tp + fn) + {sql.safe_divide("2 * tn", "2 * tn + fp + fn")} * (tn + fp)) / (tp + fp + fn + tn) AS f1
FROM counts
"""


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics by gender, smoking status, age band and clinic to check for disparities."""
    return evaluation.compute_subgroup_metrics(_cases(spark, data_dir))


SUBGROUP_METRICS_SQL = f"""
WITH {sql.CASES_CTE},
items AS (
    SELECT prediction, stroke, unnest(['gender', 'smoking_status', 'age_band', 'clinic_id']) AS factor,
        unnest([gender, smoking_status, ({sql.AGE_BAND})::TEXT, clinic_id::TEXT]) AS item
    FROM cases
)
SELECT *, {sql.RATES} FROM (SELECT factor, item, {sql.confusion_counts("prediction = 1")} FROM items GROUP BY factor, item)
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each release."""
    return evaluation.compute_ranking_metrics(
        evaluation.count_cases_by_score(_cases(spark, data_dir), _RELEASE_KEYS),
        _RELEASE_KEYS,
    )


RANKING_QUALITY_SQL = f"""
WITH {sql.CASES_CTE},
finite AS (SELECT * FROM cases WHERE isfinite(probability)),
per_positive AS (
    SELECT a.message_id,
        avg((1 + sign(a.probability - b.probability)) / 2) FILTER (b.stroke = 0) AS won,
        avg(b.stroke) FILTER (b.probability >= a.probability) AS precision_here
    FROM finite AS a JOIN finite AS b USING (release_id) WHERE a.stroke = 1 GROUP BY a.message_id
)
SELECT release_id, count(*) FILTER (stroke = 1) AS n_positive, count(*) FILTER (stroke = 0) AS n_negative,
    avg(won) AS roc_area, avg(precision_here) AS average_precision
FROM finite LEFT JOIN per_positive USING (message_id) GROUP BY release_id
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's precision, recall and specificity across decision thresholds."""
    return evaluation.sweep_thresholds(_cases(spark, data_dir), _RELEASE_KEYS)


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.CASES_CTE},
swept AS (SELECT *, unnest(range(101))::INT AS threshold_pct FROM cases WHERE isfinite(probability))
SELECT *, {sql.RATES} FROM (
    SELECT release_id, threshold_pct, {sql.confusion_counts("probability > threshold_pct::DOUBLE / 100")}
    FROM swept GROUP BY release_id, threshold_pct
)
"""


def recall_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each release's exact thresholds for 80%, 90% and 95% recall, with the resulting false positives."""
    score_counts = evaluation.count_cases_by_score(
        _cases(spark, data_dir), _RELEASE_KEYS
    )
    return evaluation.find_thresholds_for_recall(
        score_counts, _RELEASE_KEYS, [80, 90, 95]
    )


RECALL_OPERATING_POINTS_SQL = f"""
WITH {sql.CASES_CTE},
finite AS (SELECT * FROM cases WHERE isfinite(probability)),
strokes AS (
    SELECT release_id, list(probability ORDER BY probability DESC) AS scores FROM finite WHERE stroke = 1 GROUP BY ALL
),
cut_offs AS (
    SELECT release_id, recall_pct, scores[(recall_pct * len(scores) + 99) // 100] AS cut_off
    FROM strokes, (VALUES (80), (90), (95)) AS targets(recall_pct)
)
SELECT *, {sql.RATES} FROM (
    SELECT release_id, recall_pct, cut_off, {sql.confusion_counts("probability >= cut_off")}
    FROM cut_offs JOIN finite USING (release_id) GROUP BY ALL
)
"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk in ten bins per release, showing how much class weighting inflates scores."""
    return evaluation.compute_calibration_bins(_cases(spark, data_dir), _RELEASE_KEYS)


CALIBRATION_BINS_SQL = f"""
WITH {sql.CASES_CTE}
SELECT release_id, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS n_cases,
    count(*) FILTER (stroke = 1) AS n_positive, avg(probability) AS mean_probability, avg(stroke) AS observed_rate,
    avg((probability - stroke) ** 2) AS squared_error
FROM cases WHERE probability BETWEEN 0 AND 1 GROUP BY ALL
"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration per release, and return its fitted value at each observed score."""
    score_counts = materialize(
        evaluation.count_cases_by_score(_cases(spark, data_dir), _RELEASE_KEYS),
        "tallies",
    )
    calibration = save_calibration(
        score_counts, f"{create_run_folder(spark, 'calibration')}/steps"
    )
    n_cases = (F.col("n_positive") + F.col("n_negative")).alias("n_cases")
    return apply_isotonic(
        score_counts.select("release_id", "probability", n_cases, "n_positive"),
        calibration,
    )


# Expected output of isotonic_calibration, excluding the fitted value.
CASES_PER_SCORE_SQL = f"""
WITH {sql.CASES_CTE}
SELECT release_id, probability, count(*) AS n_cases, count(*) FILTER (stroke = 1) AS n_positive
FROM cases WHERE isfinite(probability) GROUP BY ALL ORDER BY ALL
"""


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's latest score with its calibrated stroke probability."""
    score_counts = evaluation.count_cases_by_score(
        _cases(spark, data_dir), _RELEASE_KEYS
    )
    calibration = save_calibration(
        score_counts, f"{create_run_folder(spark, 'calibration')}/steps"
    )
    latest = evaluation.get_latest_predictions(
        read_table(spark, data_dir, "stored_predictions")
    )
    return apply_isotonic(
        latest.select("message_id", "release_id", "probability"), calibration
    )


# Expected output of calibrated_predictions, excluding the calibrated value.
CURRENT_SCORES_SQL = f"WITH {sql.LATEST_PREDICTIONS_CTE} SELECT message_id, release_id, probability FROM latest"


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five main metrics over all cases, with 95% bootstrap confidence intervals."""
    return evaluation.compute_bootstrap_intervals(_cases(spark, data_dir))


# The cases that bootstrap_metric_intervals resamples.
CASE_CLASSES_SQL = f"WITH {sql.CASES_CTE} SELECT prediction = 1 AS flagged, stroke = 1 AS positive FROM cases ORDER BY ALL"


def highest_risk_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's ten highest-risk predictions that have no reported outcome yet."""
    predictions = read_table(spark, data_dir, "stored_predictions")
    ranked = evaluation.get_follow_up_cases(
        predictions, read_table(spark, data_dir, "outcome_reports")
    )
    return ranked.select(
        "clinic_id", "place", "message_id", "probability", "age", "scored_at"
    )


HIGHEST_RISK_PER_CLINIC_SQL = f"""
WITH {sql.CASES_CTE}
SELECT clinic_id,
    row_number() OVER (PARTITION BY clinic_id ORDER BY probability DESC, scored_at DESC, message_id DESC)::INT AS place,
    message_id, probability, age, scored_at
FROM latest ANTI JOIN outcomes USING (message_id)
WHERE clinic_id IS NOT NULL AND prediction = 1 AND isfinite(probability) QUALIFY place <= 10
"""
