"""Streaming queries that monitor topic volume and per-clinic status."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import floor_time, to_micros, micros_between
from riskloom.operators.messages import parse_payloads, unusable_reason
from riskloom.sources.snapshots import HashPartitioning, SnapshotTable
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.topics import Topic
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    start_stream,
    make_upsert_handler,
)

log = logging.getLogger(__name__)

# A message is late if it reaches the topic more than this long after it was sent.
MAX_ON_TIME_DELAY = timedelta(minutes=10)

COUNT_LOG_SCHEMA = {
    "shard_no": "int",
    "hour_start": "timestamp",
    "n_messages": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
}

CLINIC_STATUS_SCHEMA = {
    "clinic_id": "bigint",
    "n_messages": "bigint",
    "n_unusable": "bigint",
    "n_late": "bigint",
    "last_message_id": "bigint",
    "last_arrived_at": "timestamp",
}


def with_arrival_hour(messages: DataFrame) -> DataFrame:
    """Add ``hour_start``, the UTC hour in which each message arrived."""
    return messages.withColumn(
        "hour_start", floor_time(F.col("arrived_at"), timedelta(hours=1))
    )


def start_counting(
    spark: SparkSession,
    topic: Topic,
    count_log: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Log each micro-batch's record count and append the counts by shard and hour. Payloads are not read."""

    def write_counts(batch_df: DataFrame, batch: Batch) -> None:
        counts = batch_df.groupBy("shard_no", "hour_start").agg(
            F.count("*").alias("n_messages"),
            F.min("shard_offset").alias("first_offset"),
            F.max("shard_offset").alias("last_offset"),
        )
        observation = Observation()
        if count_log.append(
            counts.observe(observation, F.sum("n_messages").alias("n_messages")), batch
        ):
            log.info(
                "Batch %d: received %d records",
                batch.batch_id,
                observation.get["n_messages"],
            )

    offsets = with_arrival_hour(topic.stream(spark)).select(
        "shard_no", "shard_offset", "hour_start"
    )
    return start_stream("counting", offsets, write_counts, checkpoint, interval)


def compute_shard_totals(count_log: DataFrame) -> DataFrame:
    """Return the record count and offset range for each shard."""
    return count_log.groupBy("shard_no").agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def clinic_status_table(path: str) -> SnapshotTable:
    """Return the clinic status table, hash-partitioned by clinic so a batch rewrites only the affected buckets."""
    return SnapshotTable(path, CLINIC_STATUS_SCHEMA, HashPartitioning("clinic_id"))


def start_clinic_status(
    spark: SparkSession,
    topic: Topic,
    status_table: SnapshotTable,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert one row per clinic with its total, unusable and late message counts and its latest arrival.

    All aggregates are counts or maxima, so partial aggregation reduces a high-volume clinic's rows in each task before
    they reach the state store.
    """
    is_late = micros_between(F.col("sent_at"), F.col("arrived_at")) > to_micros(
        MAX_ON_TIME_DELAY
    )
    latest_message = F.max(F.struct("arrived_at", "message_id"))
    clinic_status = (
        parse_payloads(topic.stream(spark))
        .groupBy("clinic_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count(unusable_reason()).alias("n_unusable"),
            F.count_if(is_late).alias("n_late"),
            latest_message["message_id"].alias("last_message_id"),
            latest_message["arrived_at"].alias("last_arrived_at"),
        )
    )
    upsert = make_upsert_handler(status_table, ["clinic_id"])
    return start_stream(
        "clinic_status", clinic_status, upsert, checkpoint, interval, "update"
    )
