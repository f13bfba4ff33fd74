"""CLI commands for streaming jobs. Each runs until stopped or, with ``--interval drain``, until it has caught up."""

from datetime import timedelta

from pyspark.sql import SparkSession

from riskloom.cli.options import Settings, resolve_prediction_table
from riskloom.models.release import Registry
from riskloom.models.training import ForestSettings
from riskloom.schemas import (
    DELIVERY_LINES_SCHEMA,
    OUTCOME_REPORTS_SCHEMA,
    PREDICTIONS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from riskloom.sources.feeds import Feed
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import BatchTable
from riskloom.sources.topics import Topic
from riskloom.streaming import (
    alerts,
    dashboard,
    deliveries,
    monitor,
    outcomes,
    preprocessing,
    progress,
    resends,
    scoring,
    sessions,
)
from riskloom.streaming.consumers import Consumers
from riskloom.streaming.retraining import Retrainer
from riskloom.streaming.runner import TriggerInterval, await_all


def archive(
    spark: SparkSession,
    folder: str,
    archive: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Append lines from incoming CSV files to the delivery archive."""
    archive_table = BatchTable(archive, DELIVERY_LINES_SCHEMA)
    deliveries.start_archiving(
        spark, folder, archive_table, checkpoint, interval
    ).awaitTermination()


def count(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Consume the topic and log the record count of each micro-batch."""
    monitor.start_counting(
        spark, topic, BatchTable(output, monitor.COUNT_LOG_SCHEMA), checkpoint, interval
    ).awaitTermination()


def preprocess(
    spark: SparkSession,
    topic: Topic,
    registry: str,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Consume the topic and write each message's encoded and scaled columns to Parquet."""
    preprocessor = Registry(spark, registry).latest().preprocessing
    sink = BatchTable(output, preprocessing.PREPROCESSED_SCHEMA)
    preprocessing.start_preprocessing(
        spark, topic, preprocessor, sink, checkpoint, interval
    ).awaitTermination()


def predict(
    spark: SparkSession,
    topic: Topic,
    registry: str,
    table: str,
    database_url: str | None,
    database_option: Settings,
    checkpoint: str,
    interval: TriggerInterval,
    follow_releases: bool,
    fill_bmi: bool,
    progress_log: str | None,
) -> None:
    """Consume the topic and append each message's prediction to the prediction table."""
    model_registry = Registry(spark, registry)
    sink = resolve_prediction_table(table, database_url, database_option)
    if follow_releases:
        query = scoring.start_scoring_across_releases(
            spark, topic, model_registry, sink, checkpoint, interval, fill_bmi
        )
    else:
        query = scoring.start_scoring(
            spark, topic, model_registry.latest(), sink, checkpoint, interval, fill_bmi
        )
    if progress_log:
        progress.record_progress(
            spark,
            query,
            topic,
            BatchTable(progress_log, progress.BATCH_PROGRESS_SCHEMA),
        )
    query.awaitTermination()


def consume(
    spark: SparkSession,
    topic: Topic,
    registry: str,
    output: str,
    interval: TriggerInterval,
) -> None:
    """Run the count, preprocess and predict streams concurrently."""
    Consumers(output).run(spark, topic, Registry(spark, registry).latest(), interval)


def triage(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Validate topic messages, writing scorable ones to a table and quarantining the rest with a rejection reason."""
    scorable_table = BatchTable(
        f"{output}/scorable", preprocessing.TYPED_MESSAGES_SCHEMA
    )
    quarantine_table = BatchTable(
        f"{output}/quarantine", preprocessing.QUARANTINE_SCHEMA
    )
    preprocessing.start_message_validation(
        spark, topic, scorable_table, quarantine_table, checkpoint, interval
    ).awaitTermination()


def drop_resends(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
    shard_lag: timedelta,
) -> None:
    """Deduplicate topic messages into a directory that other streams can use as their topic.

    Messages read too late to be checked for duplicates go to a sibling directory with the suffix -late.
    """
    deduplicated_table = BatchTable(output, TOPIC_MESSAGES_SCHEMA)
    late_table = BatchTable(f"{output.rstrip('/')}-late", TOPIC_MESSAGES_SCHEMA)
    resends.start_deduplication(
        spark, topic, deduplicated_table, late_table, checkpoint, interval, shard_lag
    ).awaitTermination()


def clinic_status(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Maintain one row per clinic with its total, invalid and late message counts and last-seen time."""
    status_table = monitor.clinic_status_table(output)
    monitor.start_clinic_status(
        spark, topic, status_table, checkpoint, interval
    ).awaitTermination()


def upload_sessions(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Track each clinic's upload sessions, including open sessions."""
    sessions.start_sessions_stream(
        spark, topic, sessions.get_sessions_table(output), checkpoint, interval
    ).awaitTermination()


def risk_windows(
    spark: SparkSession,
    topic: Topic,
    registry: str,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Aggregate risk in five-minute windows by send time, and write untimely messages to a separate table."""
    windows_table = dashboard.risk_windows_table(f"{output}/windows")
    untimely_table = BatchTable(
        f"{output}/untimely", dashboard.UNTIMELY_PREDICTIONS_SCHEMA
    )
    release = Registry(spark, registry).latest()
    await_all(
        dashboard.start_risk_windows(
            spark, topic, release, windows_table, untimely_table, checkpoint, interval
        )
    )


def risk_alerts(
    spark: SparkSession,
    topic: Topic,
    registry: str,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Open an alert when a clinic's recent screenings have a high at-risk rate, and close it when the rate recovers."""
    release = Registry(spark, registry).latest()
    alerts.start_alerts(
        spark, topic, release, alerts.alerts_table(output), checkpoint, interval
    ).awaitTermination()


def totals(
    spark: SparkSession,
    predictions: str,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Update the dashboard counts as predictions are appended."""
    predictions_df = Feed(predictions, PREDICTIONS_SCHEMA).stream(spark)
    totals_table = SnapshotTable(output, dashboard.DASHBOARD_TOTALS_SCHEMA)
    dashboard.start_dashboard_totals(
        predictions_df, totals_table, checkpoint, interval
    ).awaitTermination()


def match_outcomes(
    spark: SparkSession,
    predictions: str,
    reports: str,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Join the prediction and outcome report streams, and record whether each matched prediction was correct."""
    predictions_df = Feed(predictions, PREDICTIONS_SCHEMA).stream(spark)
    reports_df = Feed(reports, OUTCOME_REPORTS_SCHEMA).stream(spark)
    matches_table = BatchTable(output, outcomes.MATCHES_SCHEMA)
    outcomes.start_outcome_join(
        predictions_df, reports_df, matches_table, checkpoint, interval
    ).awaitTermination()


def watch(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    interval: TriggerInterval,
) -> None:
    """Update summary statistics for the numeric delivery columns as CSV files arrive."""
    statistics_table = SnapshotTable(output, deliveries.DELIVERY_STATISTICS_SCHEMA)
    deliveries.start_delivery_statistics(
        spark, folder, statistics_table, checkpoint, interval
    ).awaitTermination()


def keep_training(
    spark: SparkSession,
    table: str,
    database_url: str | None,
    database_option: Settings,
    reports: str,
    registry: str,
    output: str,
    every: TriggerInterval,
    trees: int,
    depth: int,
    seed: int,
) -> None:
    """Retrain as outcome reports arrive, and release each model that outperforms the deployed one.

    A predict stream running with --follow-releases picks up the new release in its next micro-batch.
    """
    prediction_table = resolve_prediction_table(table, database_url, database_option)
    retrainer = Retrainer(
        prediction_table,
        Registry(spark, registry),
        output,
        ForestSettings(trees, depth, seed),
    )
    retrainer.start(
        Feed(reports, OUTCOME_REPORTS_SCHEMA).stream(spark), every
    ).awaitTermination()
