"""Queries that apply saved releases in batch: scoring, explaining, comparing and backfilling."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import scoring
from riskloom.jobs.patient_history import PatientHistory
from riskloom.jobs.similar_cases import find_similar_cases
from riskloom.models import inspection
from riskloom.operators import cohort
from riskloom.plans import shared_sql as sql
from riskloom.plans.inputs import (
    load_deployed_release,
    load_registry,
    read_repartitioned_table,
)
from riskloom.schemas import LABEL, MODEL_INPUTS
from riskloom.sources.dataset import read_table
from riskloom.sources.workspace import create_run_folder

_SCORED_COHORT_CTE = f"{sql.USABLE_SCREENINGS_CTE}, inputs AS (SELECT *, {sql.LATEST_RELEASE_ID} AS release_id FROM usable), {sql.SCORED_CTE}"


def _read_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "screenings").select(
        "record_id", LABEL, *MODEL_INPUTS
    )


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete screening with the latest release and return its probability and predicted class."""
    output_path = f"{create_run_folder(spark, 'scores')}/scores"
    return scoring.score_screenings(
        _read_screenings(spark, data_dir),
        load_deployed_release(spark, data_dir),
        output_path,
    )


SCORE_SAVED_FOREST_SQL = f"WITH {_SCORED_COHORT_CTE} SELECT record_id, release_id, probability, prediction FROM scored"


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each screening's risk into a base rate plus a contribution from each of the seven features."""
    records = cohort.filter_complete(_read_screenings(spark, data_dir))
    return inspection.with_contributions(
        records, load_deployed_release(spark, data_dir)
    ).drop(LABEL, *MODEL_INPUTS)


PREDICTION_CONTRIBUTIONS_SQL = f"""
WITH {_SCORED_COHORT_CTE}, {sql.DEPLOYED_RELEASE_CTE},
steps AS (
    SELECT row_no, pos, risk, gain / (SELECT max(tree_no) FROM visits) AS credit,
        CASE WHEN tested < 5 THEN tested WHEN tested < 5 + len(smoking_labels) THEN 5 ELSE 6 END AS input_no
    FROM visits JOIN deployed USING (release_id)
)
SELECT record_id, probability, avg(risk) FILTER (pos = 0) AS base,
    sum(if(input_no = 0, credit, 0)) AS from_age, sum(if(input_no = 1, credit, 0)) AS from_glucose,
    sum(if(input_no = 2, credit, 0)) AS from_bmi, sum(if(input_no = 3, credit, 0)) AS from_hypertension,
    sum(if(input_no = 4, credit, 0)) AS from_heart_disease, sum(if(input_no = 5, credit, 0)) AS from_smoking_status,
    sum(if(input_no = 6, credit, 0)) AS from_gender
FROM scored JOIN steps USING (row_no) GROUP BY record_id, probability
"""


def age_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's mean risk with age set to 0, 10, ..., 100 and all other features held fixed."""
    records = cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    return inspection.partial_dependence_on_age(
        records, load_deployed_release(spark, data_dir), range(0, 101, 10)
    )


AGE_PARTIAL_DEPENDENCE_SQL = f"""
WITH {sql.USABLE_SCREENINGS_CTE},
ages AS (SELECT unnest(range(0, 101, 10))::INT AS set_age),
inputs AS (SELECT * REPLACE (set_age AS age), {sql.LATEST_RELEASE_ID} AS release_id FROM usable, ages),
{sql.SCORED_CTE}
SELECT set_age, count(probability) AS n_rows, avg(probability) AS mean_probability,
    count(*) FILTER (prediction = 1) AS n_at_risk
FROM ages LEFT JOIN scored USING (set_age) GROUP BY set_age
"""


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed forest as trees are added one by one, to show how many are needed for scoring."""
    records = cohort.filter_labelled(
        cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    )
    return inspection.evaluate_by_forest_size(
        records, load_deployed_release(spark, data_dir)
    )


FOREST_SIZE_CURVE_SQL = f"""
WITH {_SCORED_COHORT_CTE},
partial AS (
    SELECT tree_no, stroke, prediction, avg(risk) OVER (PARTITION BY row_no ORDER BY tree_no) AS so_far
    FROM visits JOIN scored USING (row_no) WHERE feature IS NULL AND stroke IN (0, 1)
)
SELECT tree_no::INT AS n_trees, {sql.confusion_counts("so_far > 0.5")}, avg((so_far - stroke) ** 2) AS squared_error,
    count(*) FILTER ((so_far > 0.5) <> (prediction = 1)) AS n_differing
FROM (SELECT tree_no FROM forests WHERE release_id = {sql.LATEST_RELEASE_ID}) LEFT JOIN partial USING (tree_no)
GROUP BY tree_no
"""


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved release on the labelled cohort and count predictions changed since the previous release."""
    records = cohort.filter_labelled(
        cohort.filter_complete(_read_screenings(spark, data_dir))
    )
    return inspection.compare_releases(records, load_registry(spark, data_dir).all())


RELEASE_COMPARISON_SQL = f"""
WITH {sql.USABLE_SCREENINGS_CTE},
inputs AS (SELECT usable.*, release_id FROM usable, saved_models WHERE stroke IN (0, 1)),
{sql.SCORED_CTE},
ranked AS (
    SELECT *, prediction <> lag(prediction) OVER (PARTITION BY record_id ORDER BY release_id) AS changed,
        sum(1 - stroke) OVER (PARTITION BY release_id ORDER BY probability)
            - sum(1 - stroke) OVER (PARTITION BY release_id, probability) / 2 AS negatives_beaten
    FROM scored
)
SELECT release_id, {sql.confusion_counts("prediction = 1")}, avg((probability - stroke) ** 2) AS squared_error,
    avg(negatives_beaten) FILTER (stroke = 1) / nullif(sum(1 - stroke), 0) AS roc_area,
    CASE WHEN release_id > (SELECT min(release_id) FROM saved_models) THEN count(*) FILTER (changed) END AS n_changed
FROM (SELECT release_id FROM saved_models) LEFT JOIN ranked USING (release_id) GROUP BY release_id
"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance for the deployed forest, measured by ROC AUC."""
    records = cohort.filter_labelled(
        cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    )
    return inspection.compute_permutation_importance(
        records, load_deployed_release(spark, data_dir), "record_id"
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by scoring the same screenings through the batch and streaming paths."""
    return inspection.compare_batch_and_stream(
        _read_screenings(spark, data_dir), load_deployed_release(spark, data_dir)
    )


TRAIN_SERVE_SKEW_SQL = f"""
WITH {sql.USABLE_SCREENINGS_CTE},
sent AS (
    SELECT record_id, trunc(coalesce(age, 0)) AS age, coalesce(hypertension, 0) AS hypertension,
        coalesce(heart_disease, 0) AS heart_disease, coalesce(avg_glucose_level, 0) AS avg_glucose_level,
        {sql.parse_decimal("bmi")} AS bmi, coalesce(smoking_status, 'unknown') AS smoking_status,
        coalesce(gender, 'unknown') AS gender
    FROM screenings
),
inputs AS (
    SELECT *, {sql.LATEST_RELEASE_ID} AS release_id FROM (
        SELECT 'batch' AS path, record_id, {sql.INPUT_COLUMNS} FROM usable
        UNION ALL
        SELECT 'stream', * FROM sent
        WHERE bmi IS NOT NULL AND isfinite(avg_glucose_level) AND age BETWEEN -2147483648 AND 2147483647
    )
),
{sql.SCORED_CTE}
SELECT coalesce(b.prediction::INT::TEXT, 'dropped') AS batch_result,
    coalesce(s.prediction::INT::TEXT, 'dropped') AS stream_result, count(*) AS n_rows,
    avg(abs(b.probability - s.probability)) AS mean_gap, max(abs(b.probability - s.probability)) AS max_gap
FROM screenings
LEFT JOIN (FROM scored WHERE path = 'batch') AS b USING (record_id)
LEFT JOIN (FROM scored WHERE path = 'stream') AS s USING (record_id)
GROUP BY ALL
"""


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate predictions by message, write them partitioned by day and count the rows removed per message."""
    output_path = f"{create_run_folder(spark, 'compacted')}/predictions"
    return scoring.compact(
        read_table(spark, data_dir, "stored_predictions"), output_path
    )


COMPACT_PREDICTIONS_SQL = f"""
WITH {sql.LATEST_PREDICTIONS_CTE}
SELECT latest.*, scored_at::DATE AS scored_on, n_removed
FROM latest JOIN (SELECT message_id, count(*) - 1 AS n_removed FROM predictions GROUP BY ALL) USING (message_id)
"""


def rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the prediction history with the latest release and return the merged result."""
    history_path = f"{create_run_folder(spark, 'backfill')}/history"
    scoring.append_to_history(
        read_table(spark, data_dir, "stored_predictions"), history_path
    )
    merged = scoring.backfill(
        spark, history_path, load_deployed_release(spark, data_dir)
    )
    return merged.select(
        "message_id",
        "release_id",
        "probability",
        "prediction",
        "old_prediction",
        "rescored",
    )


RESCORE_BACKFILL_SQL = f"""
WITH {sql.LATEST_PREDICTIONS_CTE},
inputs AS (
    SELECT * EXCLUDE (prediction, probability)
        REPLACE (coalesce(smoking_status, 'unknown') AS smoking_status, {sql.LATEST_RELEASE_ID} AS release_id)
    FROM latest WHERE latest.release_id < {sql.LATEST_RELEASE_ID} AND {sql.IS_COMPLETE} AND isfinite(bmi)
),
{sql.SCORED_CTE}
SELECT message_id, coalesce(scored.release_id, latest.release_id) AS release_id,
    coalesce(scored.probability, latest.probability) AS probability,
    coalesce(scored.prediction, latest.prediction) AS prediction,
    latest.prediction AS old_prediction, scored.row_no IS NOT NULL AS rescored
FROM latest LEFT JOIN scored USING (message_id)
"""


def patient_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each patient's record from the cohort and deliveries, with risk class changes."""
    history = PatientHistory(
        create_run_folder(spark, "patient-history"),
        load_deployed_release(spark, data_dir),
    )
    history.add_screenings(read_repartitioned_table(spark, data_dir, "screenings"))
    return history.add_deliveries(
        read_repartitioned_table(spark, data_dir, "screening_lines")
    )


PATIENT_RISK_HISTORY_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE},
inputs AS (
    SELECT * REPLACE ({sql.parse_decimal("bmi")} AS bmi), {sql.LATEST_RELEASE_ID} AS release_id
    FROM (SELECT * FROM screenings UNION ALL BY NAME SELECT * FROM accepted)
    WHERE patient_id IS NOT NULL AND {sql.IS_COMPLETE}
),
{sql.SCORED_CTE},
openers AS (
    SELECT *, row_number() OVER patient AS place, count(*) OVER (PARTITION BY patient_id) AS n_all
    FROM scored WINDOW patient AS (PARTITION BY patient_id ORDER BY record_id NULLS LAST, line_id)
    QUALIFY ({sql.INPUT_COLUMNS}) IS DISTINCT FROM lag(({sql.INPUT_COLUMNS})) OVER patient
)
SELECT patient_id, (row_number() OVER patient)::INT AS version_no,
    if(record_id IS NULL, 'screening_lines', 'screenings') AS source_table, coalesce(record_id, line_id) AS source_id,
    coalesce(lead(place) OVER patient, n_all + 1) - place AS n_records, probability, prediction,
    CASE prediction - lag(prediction) OVER patient WHEN 1 THEN 'rose' WHEN -1 THEN 'fell' WHEN 0 THEN 'same'
        ELSE 'first' END AS risk_change,
    lead(place) OVER patient IS NULL AS is_current
FROM openers WINDOW patient AS (PARTITION BY patient_id ORDER BY place)
"""


def similar_past_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar labelled screenings, with outcomes, for each live message predicted at risk."""
    messages = read_repartitioned_table(spark, data_dir, "topic_messages")
    return find_similar_cases(
        messages,
        _read_screenings(spark, data_dir),
        load_deployed_release(spark, data_dir),
    )
