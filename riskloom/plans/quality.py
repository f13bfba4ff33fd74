"""Data quality checks on the data used to train, serve and evaluate the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cohort, quality
from riskloom.operators.messages import parse_payloads
from riskloom.operators.profile import with_finite_numbers
from riskloom.plans import shared_sql as sql
from riskloom.plans.inputs import read_repartitioned_table
from riskloom.sources.dataset import read_table


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correctly typed but out-of-range values, such as age 240, in the training cohort and live messages."""
    cohort_counts = quality.count_out_of_range(
        with_finite_numbers(read_table(spark, data_dir, "screenings"))
    )
    live_counts = quality.count_out_of_range(
        parse_payloads(read_repartitioned_table(spark, data_dir, "topic_messages"))
    )
    return cohort_counts.select(F.lit("cohort").alias("source"), "*").union(
        live_counts.select(F.lit("live"), "*")
    )


IMPLAUSIBLE_VALUES_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}, live AS (FROM parsed), cohort AS (SELECT * REPLACE ({sql.parse_decimal("bmi")} AS bmi) FROM screenings)
""" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS n_values,
        count(*) FILTER ({name} < {low}) AS n_below, count(*) FILTER ({name} > {high}) AS n_above,
        100 * avg(({name} NOT BETWEEN {low} AND {high})::INT) AS implausible_pct
    FROM {source} WHERE isfinite({name}::DOUBLE)
    """
    for source in ("cohort", "live")
    for name, (low, high) in quality.PLAUSIBLE_RANGES.items()
)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the 20% test set belongs to patients who also appear in the training set."""
    records = cohort.filter_labelled(
        cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    )
    return quality.measure_patient_leakage(records, cohort.TrainTestSplit("record_id"))


def outcome_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure outcome reporting delay and coverage by the date and class of each message's first prediction."""
    predictions = read_table(spark, data_dir, "stored_predictions")
    return quality.compute_daily_outcome_coverage(
        predictions, read_table(spark, data_dir, "outcome_reports")
    )


OUTCOME_COVERAGE_SQL = f"""
WITH {sql.PREDICTIONS_CTE},
earliest AS (FROM predictions QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY scored_at) = 1),
reports AS (SELECT * REPLACE (make_timestamp(epoch_us(reported_at)) AS reported_at) FROM outcome_reports),
followed AS (
    SELECT message_id, scored_at, prediction, count(stroke) > 0 AS is_reported,
        bool_or(reported_at < scored_at) AS is_early, min(reported_at) FILTER (reported_at >= scored_at) AS first_at
    FROM earliest LEFT JOIN (FROM reports WHERE stroke IN (0, 1)) USING (message_id) GROUP BY ALL
)
SELECT scored_at::DATE AS scored_on, prediction = 1 AS at_risk, count(*) AS n_messages,
    count(*) FILTER (is_early) AS n_early,
    count(*) FILTER (first_at <= scored_at + INTERVAL 1 DAY) AS n_within_day,
    count(*) FILTER (first_at <= scored_at + INTERVAL 7 DAYS) AS n_within_week,
    count(*) FILTER (is_reported) AS n_reported, 100 * avg(is_reported::INT) AS reported_pct
FROM followed GROUP BY ALL
"""


def rescoring_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rescored messages whose latest predicted class differs from their first."""
    return quality.count_prediction_flips(
        read_table(spark, data_dir, "stored_predictions")
    )


RESCORING_FLIPS_SQL = f"""
WITH {sql.LATEST_PREDICTIONS_CTE},
earliest AS (FROM predictions QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY scored_at) = 1)
SELECT a.release_id AS first_release_id, b.release_id AS last_release_id, count(*) AS n_messages,
    count(*) FILTER (a.prediction <> 1 AND b.prediction = 1) AS n_now_at_risk,
    count(*) FILTER (a.prediction = 1 AND b.prediction <> 1) AS n_cleared,
    avg(b.probability - a.probability) FILTER (a.probability BETWEEN 0 AND 1 AND b.probability BETWEEN 0 AND 1)
        AS mean_shift
FROM earliest AS a JOIN latest AS b USING (message_id) WHERE a.scored_at < b.scored_at GROUP BY ALL
"""
