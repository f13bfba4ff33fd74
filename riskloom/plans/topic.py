"""Batch queries over the archived topic: message parsing, drift detection and topic health."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift, topic_audit
from riskloom.operators.messages import parse_payloads, repair_messages, unusable_reason
from riskloom.operators.profile import with_finite_numbers
from riskloom.plans import shared_sql as sql
from riskloom.plans.inputs import load_deployed_release, read_repartitioned_table
from riskloom.schemas import MESSAGE_FIELDS
from riskloom.sources.dataset import read_table


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(read_repartitioned_table(spark, data_dir, "topic_messages"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's seven typed fields and whether its payload is a JSON object."""
    return _read_parsed_messages(spark, data_dir).select(
        "message_id", "is_object", *MESSAGE_FIELDS
    )


PARSE_MESSAGES_SQL = f"WITH {sql.PARSED_MESSAGES_CTE} SELECT message_id, is_object, {sql.INPUT_COLUMNS} FROM parsed"


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusable messages that are scorable after repair, with the original rejection reason and repaired fields."""
    quarantine_df = _read_parsed_messages(spark, data_dir).select(
        "message_id", "payload", unusable_reason().alias("reason")
    )
    return parse_payloads(repair_messages(quarantine_df)).select(
        "message_id", "reason", *MESSAGE_FIELDS
    )


QUARANTINE_REPAIR_SQL = rf"""
WITH {sql.PARSED_MESSAGES_CTE}, {sql.UNUSABLE_MESSAGES_CTE},
spelled AS (
    SELECT *, list_transform(
        decode(payload) ->> ['$.age', '$.avg_glucose_level', '$.bmi', '$.hypertension', '$.heart_disease'],
        lambda x, i: CASE WHEN i > 3 AND x = 'true' THEN '1' WHEN i > 3 AND x = 'false' THEN '0'
            ELSE regexp_replace(x, ',([0-9][0-9]? *)$', '.\1') END
    ) AS sent
    FROM unusable WHERE is_object
),
numbers AS (SELECT *, list_transform(sent, lambda x: {sql.parse_decimal("x")}) AS n FROM spelled)
SELECT message_id, reason, trunc(n[1])::INT AS age, n[4]::INT AS hypertension, n[5]::INT AS heart_disease,
    n[2] AS avg_glucose_level, n[3] AS bmi, smoking_status, gender
FROM numbers
WHERE list_count(n) = 5 AND try_cast(trunc(n[1]) AS INT) IS NOT NULL
    AND n[4] = try_cast(n[4] AS INT) AND n[5] = try_cast(n[5] AS INT)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily population stability index (PSI) of live age, glucose and bmi against the training cohort."""
    baseline = drift.compute_baseline_deciles(
        with_finite_numbers(read_table(spark, data_dir, "screenings"))
    )
    return drift.compute_daily_psi(_read_parsed_messages(spark, data_dir), baseline)


FEATURE_DRIFT_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE},
readings AS (
    SELECT arrived_on, unnest(['age', 'avg_glucose_level', 'bmi']) AS feature, unnest(numbers) AS number FROM (
        SELECT NULL::DATE AS arrived_on, [age, avg_glucose_level, {sql.parse_decimal("bmi")}] AS numbers FROM screenings
        UNION ALL SELECT arrived_at::DATE, [age, avg_glucose_level, bmi] FROM parsed
    )
),
sorted AS (
    SELECT feature, list(number ORDER BY number) AS numbers
    FROM readings WHERE arrived_on IS NULL AND isfinite(number) GROUP BY feature
),
cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: numbers[(k * len(numbers) + 9) // 10]) AS cuts FROM sorted
),
binned AS (
    SELECT arrived_on, feature, len(list_filter(cuts, lambda cut: cut < number)) AS own_bin, unnest(range(10)) AS bin_no
    FROM readings JOIN cuts USING (feature) WHERE isfinite(number)
),
shares AS (
    SELECT arrived_on, feature, bin_no, count(*) AS n_values, greatest(avg((own_bin = bin_no)::INT), 0.0001) AS share
    FROM binned GROUP BY ALL
)
SELECT q.arrived_on, feature, q.n_values, sum((q.share - p.share) * ln(q.share / p.share)) AS stability_index
FROM shares AS q JOIN shares AS p USING (feature, bin_no)
WHERE q.arrived_on IS NOT NULL AND p.arrived_on IS NULL GROUP BY ALL
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live categories unknown to the deployed release, which silently encodes them as all zeros."""
    return drift.find_unknown_categories(
        _read_parsed_messages(spark, data_dir),
        load_deployed_release(spark, data_dir).preprocessing.labels,
    )


UNSEEN_CATEGORIES_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}, {sql.DEPLOYED_RELEASE_CTE},
sightings AS (
    SELECT clinic_id, arrived_at, unnest(['smoking_status', 'gender']) AS column_name,
        unnest([smoking_status, gender]) AS category, unnest([smoking_labels, gender_labels]) AS known
    FROM parsed, deployed
)
SELECT column_name, category, count(*) AS n_messages, count(DISTINCT clinic_id) AS n_clinics,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM sightings WHERE NOT list_contains(known, category) GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing offsets in each shard, which indicate lost records."""
    return topic_audit.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT shard_no, shard_offset + 1 AS first_missing, lead(shard_offset) OVER shard - 1 AS last_missing,
    lead(shard_offset) OVER shard - 1 - shard_offset AS n_missing,
    arrived_at AS before_at, lead(arrived_at) OVER shard AS after_at
FROM messages WINDOW shard AS (PARTITION BY shard_no ORDER BY shard_offset) QUALIFY n_missing > 0
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct senders and payloads, and payloads to date, to detect a producer replaying old data."""
    return topic_audit.estimate_daily_distinct_counts(
        read_table(spark, data_dir, "topic_messages")
    )


# The exact counts that approx_distinct_counts estimates.
EXACT_DISTINCT_COUNTS_SQL = f"""
WITH {sql.MESSAGES_CTE},
dated AS (SELECT arrived_at::DATE AS arrived_on, clinic_id, nullif(payload, '') AS payload FROM messages)
SELECT arrived_on, count(*) AS n_messages, count(DISTINCT clinic_id) AS n_clinics,
    count(DISTINCT payload) AS n_payloads,
    (SELECT count(DISTINCT payload) FROM dated WHERE arrived_on <= today.arrived_on) AS n_payloads_to_date
FROM dated AS today GROUP BY arrived_on ORDER BY arrived_on
"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clinic's delivery delay percentiles, to help choose a watermark delay for late messages."""
    return topic_audit.estimate_delay_percentiles(
        read_table(spark, data_dir, "topic_messages")
    )


# The raw delays whose percentiles approx_delay_percentiles estimates.
DELAYS_BY_CLINIC_SQL = """
SELECT clinic_id, list(epoch_us(arrived_at) - epoch_us(sent_at)) AS delays
FROM topic_messages WHERE sent_at IS NOT NULL GROUP BY ALL
"""
