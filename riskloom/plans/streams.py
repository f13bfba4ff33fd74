"""Queries that run a streaming job over archived tables until it catches up, then return its stored output.

Tables are streamed in place unless the job needs time-ordered input. In that case the table is replayed one range at
a time, and the job restarts from its checkpoint for each range.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.encoding import round_for_display
from riskloom.models.release import Registry
from riskloom.operators.dashboard import PANEL_COLUMNS
from riskloom.plans import shared_sql as sql
from riskloom.plans.inputs import (
    open_archived_topic,
    load_deployed_release,
    playback,
    load_registry,
    read_repartitioned_table,
    replay_topic,
    open_batched_topic,
)
from riskloom.schemas import (
    MESSAGE_FIELDS,
    OUTCOME_REPORTS_SCHEMA,
    PREDICTIONS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from riskloom.sources.dataset import read_table, table_path
from riskloom.sources.feeds import Feed, create_batched_feed, replay_table
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import BatchTable
from riskloom.sources.topics import FolderTopic
from riskloom.sources.workspace import create_run_folder
from riskloom.streaming import (
    alerts,
    dashboard,
    monitor,
    outcomes,
    preprocessing,
    progress,
    resends,
    scoring,
    sessions,
)
from riskloom.streaming.consumers import Consumers
from riskloom.streaming.retraining import DECISIONS_SCHEMA, Retrainer, backtest
from riskloom.streaming.runner import AVAILABLE_NOW, await_all


def _open_predictions_feed(data_dir: str, *columns: str) -> Feed:
    return Feed(
        table_path(data_dir, "stored_predictions"),
        {name: PREDICTIONS_SCHEMA[name] for name in columns},
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and offset range per shard, aggregated from the counting stream's batch log."""
    run_dir = create_run_folder(spark, "counting")
    count_log = BatchTable(f"{run_dir}/count_log", monitor.COUNT_LOG_SCHEMA)
    metadata_schema = {
        name: data_type
        for name, data_type in TOPIC_MESSAGES_SCHEMA.items()
        if name != "payload"
    }
    with playback(spark):
        topic = create_batched_feed(
            spark, FolderTopic(open_archived_topic(data_dir).path, metadata_schema)
        )
        monitor.start_counting(
            spark, topic, count_log, f"{run_dir}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return monitor.compute_shard_totals(count_log.read(spark))


STREAM_INGEST_MONITOR_SQL = """
SELECT shard_no, count(*) AS n_messages, min(shard_offset) AS first_offset, max(shard_offset) AS last_offset
FROM topic_messages GROUP BY shard_no
"""


def stream_preprocess_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessing stream's output: cleaned fields, encoded categories and scaled features per message."""
    run_dir = create_run_folder(spark, "preprocessing")
    table = BatchTable(f"{run_dir}/preprocessed", preprocessing.PREPROCESSED_SCHEMA)
    topic = open_archived_topic(data_dir)
    preprocessor = load_deployed_release(spark, data_dir).preprocessing
    preprocessing.start_preprocessing(
        spark, topic, preprocessor, table, f"{run_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    preprocessed_df = table.read(spark).select(
        "message_id", *MESSAGE_FIELDS, *preprocessing.INTERMEDIATE_COLUMNS
    )
    return preprocessed_df.withColumn(
        "scaled_num_features", round_for_display(F.col("scaled_num_features"))
    )


STREAM_PREPROCESS_STORE_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}, {sql.DEPLOYED_RELEASE_CTE}
SELECT message_id, {sql.INPUT_COLUMNS},
    coalesce(list_position(smoking_labels, smoking_status) - 1, len(smoking_labels))::DOUBLE AS smoking_status_idx,
    list_transform(smoking_labels, lambda x: (x = smoking_status)::DOUBLE) AS smoking_status_enc,
    coalesce(list_position(gender_labels, gender) - 1, len(gender_labels))::DOUBLE AS gender_idx,
    list_transform(gender_labels, lambda x: (x IS NOT DISTINCT FROM gender)::DOUBLE) AS gender_enc,
    [age, avg_glucose_level, bmi] AS num_features,
    list_transform(({sql.FEATURE_VECTOR})[1:3], lambda v: round(v, 6)) AS scaled_num_features
FROM measured, deployed
"""


def stream_predict_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring stream's output: each scorable message with its prediction and batch timestamp."""
    run_dir = create_run_folder(spark, "scoring")
    table = BatchTable(f"{run_dir}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA)
    topic = open_archived_topic(data_dir)
    release = load_deployed_release(spark, data_dir)
    scoring.start_scoring(
        spark, topic, release, table, f"{run_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read(spark).select(
        "message_id", *MESSAGE_FIELDS, "prediction", "scored_at"
    )


# Matches stream_predict_store except for scored_at, which depends on when the job runs.
MESSAGE_PREDICTIONS_SQL = f"WITH {sql.SCORED_MESSAGES_CTE} SELECT message_id, {sql.INPUT_COLUMNS}, prediction FROM scored"


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, dropped and scored row counts, duration, throughput and backlog for each scoring micro-batch."""
    run_dir = create_run_folder(spark, "progress")
    predictions_table = BatchTable(
        f"{run_dir}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA
    )
    progress_table = BatchTable(f"{run_dir}/batches", progress.BATCH_PROGRESS_SCHEMA)
    with playback(spark):
        topic = open_batched_topic(spark, data_dir)
        release = load_deployed_release(spark, data_dir)
        query = scoring.start_scoring(
            spark,
            topic,
            release,
            predictions_table,
            f"{run_dir}/checkpoint",
            AVAILABLE_NOW,
        )
        progress.record_progress(spark, query, topic, progress_table)
    return progress_table.read(spark).select(*progress.BATCH_PROGRESS_SCHEMA)


def stream_release_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scorable message with the release that was live when it arrived."""
    run_dir = create_run_folder(spark, "releases")
    table = BatchTable(f"{run_dir}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA)
    topic = open_archived_topic(data_dir)
    registry = load_registry(spark, data_dir)
    query = scoring.start_scoring_across_releases(
        spark, topic, registry, table, f"{run_dir}/checkpoint", AVAILABLE_NOW
    )
    query.awaitTermination()
    return table.read(spark).select(
        "message_id", "release_id", "probability", "prediction"
    )


STREAM_RELEASE_SWITCH_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE},
inputs AS (
    SELECT scorable.*, release_id FROM scorable JOIN saved_models ON epoch_us(saved_at) <= epoch_us(arrived_at)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY saved_at DESC, release_id DESC) = 1
),
{sql.SCORED_CTE}
SELECT message_id, release_id, probability, prediction FROM scorable LEFT JOIN scored USING (message_id)
"""


def stream_consumers_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly row counts across the counting, preprocessing and scoring consumers of the same topic."""
    consumers = Consumers(create_run_folder(spark, "consumers"))
    consumers.run(
        spark,
        open_archived_topic(data_dir),
        load_deployed_release(spark, data_dir),
        AVAILABLE_NOW,
    )
    return consumers.reconcile(spark)


STREAM_CONSUMERS_RECONCILE_SQL = f"""
WITH {sql.SCORED_MESSAGES_CTE}
SELECT date_trunc('hour', parsed.arrived_at) AS hour_start, count(*) AS n_received,
    count(measured.age) AS n_preprocessed, count(prediction) AS n_scored, count(*) FILTER (prediction = 1) AS n_at_risk
FROM parsed LEFT JOIN measured USING (message_id) LEFT JOIN scored USING (message_id) GROUP BY ALL
"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that scoring would silently drop, each with its rejection reason."""
    run_dir = create_run_folder(spark, "triage")
    topic = open_archived_topic(data_dir)
    scorable_table = BatchTable(
        f"{run_dir}/scorable", preprocessing.TYPED_MESSAGES_SCHEMA
    )
    quarantine_table = BatchTable(
        f"{run_dir}/quarantine", preprocessing.QUARANTINE_SCHEMA
    )
    preprocessing.start_message_validation(
        spark,
        topic,
        scorable_table,
        quarantine_table,
        f"{run_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    payload_bytes = F.octet_length("payload").alias("payload_bytes")
    return quarantine_table.read(spark).select(
        "message_id", "clinic_id", "reason", payload_bytes
    )


STREAM_QUARANTINE_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}, {sql.UNUSABLE_MESSAGES_CTE}
SELECT message_id, clinic_id, reason, octet_length(payload)::INT AS payload_bytes FROM unusable
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that remain after dropping duplicates within 24 hours."""
    run_dir = create_run_folder(spark, "resends")
    deduplicated_table = BatchTable(f"{run_dir}/kept", TOPIC_MESSAGES_SCHEMA)
    late_table = BatchTable(f"{run_dir}/late", TOPIC_MESSAGES_SCHEMA)
    with playback(spark):
        for topic in replay_topic(spark, data_dir):
            resends.start_deduplication(
                spark,
                topic,
                deduplicated_table,
                late_table,
                f"{run_dir}/checkpoint",
                AVAILABLE_NOW,
            ).awaitTermination()
    return deduplicated_table.read(spark).select(
        "message_id", "clinic_id", "sent_at", "arrived_at"
    )


STREAM_DROP_RESENDS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, clinic_id, sent_at, arrived_at FROM messages
WINDOW matches AS (PARTITION BY clinic_id, sent_at, payload ORDER BY arrived_at, message_id)
QUALIFY sent_at IS NULL OR coalesce(lag(arrived_at) OVER matches < arrived_at - INTERVAL 24 HOURS, true)
"""


def stream_clinic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status row per clinic: total, unusable and late message counts, and the latest arrival."""
    run_dir = create_run_folder(spark, "clinic-status")
    topic = open_archived_topic(data_dir)
    status_table = monitor.clinic_status_table(f"{run_dir}/status")
    with playback(spark):
        monitor.start_clinic_status(
            spark, topic, status_table, f"{run_dir}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return status_table.read(spark)


STREAM_CLINIC_STATUS_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}
SELECT clinic_id, count(*) AS n_messages,
    count(*) FILTER (message_id NOT IN (SELECT message_id FROM scorable)) AS n_unusable,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 10 MINUTES) AS n_late,
    last(message_id ORDER BY arrived_at, message_id) AS last_message_id, max(arrived_at) AS last_arrived_at
FROM parsed GROUP BY clinic_id
"""


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's upload sessions, including open ones, with message and byte counts."""
    run_dir = create_run_folder(spark, "sessions")
    table = sessions.get_sessions_table(f"{run_dir}/sessions")
    with playback(spark):
        for topic in replay_topic(spark, data_dir):
            sessions.start_sessions_stream(
                spark, topic, table, f"{run_dir}/checkpoint", AVAILABLE_NOW
            ).awaitTermination()
    return table.read(spark)


STREAM_UPLOAD_SESSIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
marked AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER clinic + INTERVAL 5 MINUTES, true) AS opens
    FROM messages WHERE clinic_id IS NOT NULL WINDOW clinic AS (PARTITION BY clinic_id ORDER BY arrived_at)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY clinic_id ORDER BY arrived_at) AS session_no FROM marked)
SELECT clinic_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS n_messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM numbered GROUP BY clinic_id, session_no
"""


def stream_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk and age of on-time messages per five-minute ``sent_at`` window."""
    run_dir = create_run_folder(spark, "risk-windows")
    windows_table = dashboard.risk_windows_table(f"{run_dir}/windows")
    untimely_table = BatchTable(
        f"{run_dir}/untimely", dashboard.UNTIMELY_PREDICTIONS_SCHEMA
    )
    release = load_deployed_release(spark, data_dir)
    checkpoint_dir = f"{run_dir}/checkpoints"
    with playback(spark):
        for topic in replay_topic(spark, data_dir):
            await_all(
                dashboard.start_risk_windows(
                    spark,
                    topic,
                    release,
                    windows_table,
                    untimely_table,
                    checkpoint_dir,
                    AVAILABLE_NOW,
                )
            )
    return windows_table.read(spark)


STREAM_RISK_WINDOWS_SQL = f"""
WITH {sql.SCORED_MESSAGES_CTE}
SELECT time_bucket(INTERVAL 5 MINUTES, sent_at) AS window_start, count(*) AS n_rows,
    100 * avg(prediction) AS risk_pct, avg(age) AS mean_age
FROM scored WHERE arrived_at BETWEEN sent_at AND sent_at + INTERVAL 10 MINUTES GROUP BY ALL
"""


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that open when at least 10 of a clinic's last 20 screenings are at risk and close at 5 or fewer."""
    run_dir = create_run_folder(spark, "alerts")
    table = alerts.alerts_table(f"{run_dir}/alerts")
    release = load_deployed_release(spark, data_dir)
    with playback(spark):
        for topic in replay_topic(spark, data_dir):
            alerts.start_alerts(
                spark, topic, release, table, f"{run_dir}/checkpoint", AVAILABLE_NOW
            ).awaitTermination()
    return table.read(spark)


STREAM_RISK_ALERTS_SQL = f"""
WITH {sql.SCORED_MESSAGES_CTE},
levels AS (
    SELECT clinic_id, message_id, arrived_at, row_number() OVER clinic AS place,
        (sum(prediction) OVER (clinic ROWS 19 PRECEDING))::INT AS level
    FROM scored WHERE clinic_id IS NOT NULL WINDOW clinic AS (PARTITION BY clinic_id ORDER BY arrived_at, message_id)
    QUALIFY place >= 20
),
states AS (
    SELECT *, coalesce(last_value(CASE WHEN level >= 10 THEN true WHEN level <= 5 THEN false END IGNORE NULLS)
        OVER (PARTITION BY clinic_id ORDER BY place ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), false) AS was_open
    FROM levels
),
alerted AS (
    SELECT *, (sum((NOT was_open)::INT) OVER (PARTITION BY clinic_id ORDER BY place))::INT AS alert_no
    FROM states WHERE was_open OR level >= 10
)
SELECT clinic_id, alert_no, arg_min(message_id, place) AS opened_by, min(arrived_at) AS opened_at,
    max(message_id) FILTER (level <= 5) AS closed_by, max(arrived_at) FILTER (level <= 5) AS closed_at,
    count(*) AS n_messages, max(level) AS peak_level
FROM alerted GROUP BY ALL
"""


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard totals maintained by a stream over the predictions table."""
    run_dir = create_run_folder(spark, "totals")
    totals_table = SnapshotTable(f"{run_dir}/totals", dashboard.DASHBOARD_TOTALS_SCHEMA)
    with playback(spark):
        predictions_feed = _open_predictions_feed(
            data_dir, "scored_at", "age", *PANEL_COLUMNS
        )
        predictions_df = create_batched_feed(spark, predictions_feed).stream(spark)
        dashboard.start_dashboard_totals(
            predictions_df, totals_table, f"{run_dir}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return totals_table.read(spark)


STREAM_DASHBOARD_TOTALS_SQL = f"""
WITH {sql.PREDICTIONS_CTE}
SELECT prediction, gender, smoking_status, hypertension, heart_disease, count(*) AS n_rows, avg(age) AS mean_age,
    max(scored_at) AS last_scored_at
FROM predictions WHERE {sql.DASHBOARD_FILTER} GROUP BY ALL
"""


def stream_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the outcomes reported within seven days and label each match as tp, fp, fn or tn."""
    run_dir = create_run_folder(spark, "outcomes")
    matches_table = BatchTable(f"{run_dir}/matches", outcomes.MATCHES_SCHEMA)
    predictions_feed = _open_predictions_feed(
        data_dir, "message_id", "scored_at", "prediction"
    )
    reports_feed = Feed(table_path(data_dir, "outcome_reports"), OUTCOME_REPORTS_SCHEMA)
    with playback(spark):
        feeds = [None, None]
        for updated_feeds in zip_longest(
            replay_table(spark, predictions_feed, ["scored_at"]),
            replay_table(spark, reports_feed, ["reported_at"]),
        ):
            feeds = [
                feed or previous_feed
                for feed, previous_feed in zip(updated_feeds, feeds)
            ]
            if all(feeds):
                streams = [feed.stream(spark) for feed in feeds]
                outcomes.start_outcome_join(
                    *streams, matches_table, f"{run_dir}/checkpoint", AVAILABLE_NOW
                ).awaitTermination()
    return matches_table.read(spark).select(*outcomes.MATCHES_SCHEMA)


STREAM_OUTCOME_JOIN_SQL = f"""
WITH {sql.PREDICTIONS_CTE},
reports AS (SELECT * REPLACE (make_timestamp(epoch_us(reported_at)) AS reported_at) FROM outcome_reports)
SELECT DISTINCT message_id, scored_at, reported_at, stroke, prediction,
    if(prediction = 1, if(stroke = 1, 'tp', 'fp'), if(stroke = 1, 'fn', 'tn')) AS verdict
FROM predictions JOIN reports USING (message_id)
WHERE stroke IN (0, 1) AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 7 DAYS
"""


def stream_continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest continuous retraining from the first release and return its decisions with rows scored per new release."""
    run_dir = create_run_folder(spark, "continuous-retraining")
    first_release = load_registry(spark, data_dir).earliest()
    predictions_table = BatchTable(
        f"{run_dir}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA
    )
    registry = Registry(spark, f"{run_dir}/releases")
    registry.add(first_release)
    retrainer = Retrainer(predictions_table, registry, run_dir)
    with playback(spark):
        messages_df = read_repartitioned_table(spark, data_dir, "topic_messages")
        backtest(retrainer, messages_df, read_table(spark, data_dir, "outcome_reports"))

    scored_counts_df = (
        predictions_table.read(spark)
        .groupBy(F.col("release_id").alias("new_release_id"))
        .count()
    )
    decisions_df = retrainer.decisions.read(spark).join(
        scored_counts_df, "new_release_id", "left"
    )
    return decisions_df.select(
        "batch_id",
        *DECISIONS_SCHEMA,
        F.coalesce("count", F.lit(0)).alias("n_scored_by_new"),
    )
