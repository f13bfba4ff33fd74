"""Sessionization of clinic uploads, where a session ends after more than five minutes of inactivity.

A streaming session window would need a watermark, which drops late data. Instead, the sessions table itself serves
as the state: each micro-batch is merged with the stored sessions it could affect, so a late message extends or
merges existing sessions just as it would have if it had been read on time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import floor_time, to_micros, micros_between
from riskloom.sources.snapshots import TimePartitioning, SnapshotTable
from riskloom.sources.tables import Batch
from riskloom.sources.topics import Topic
from riskloom.sources.workspace import materialize, scratch_scope
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    start_stream,
)

SESSION_GAP = timedelta(minutes=5)

SESSIONS_SCHEMA = {
    "clinic_id": "bigint",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "n_messages": "bigint",
    "payload_bytes": "bigint",
}

_PARTITION_DURATION = timedelta(hours=6)

# Merge sessions locally before the shuffle to avoid skew; otherwise a high-volume clinic's messages all go to one task.
_SESSION_WINDOW_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def get_sessions_table(path: str) -> SnapshotTable:
    """Return the sessions table, partitioned by end time so that on-time batches rewrite only recent partitions."""
    return SnapshotTable(
        path, SESSIONS_SCHEMA, TimePartitioning("ended_at", _PARTITION_DURATION)
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions of the same clinic that overlap or are at most ``SESSION_GAP`` apart."""
    window_micros = micros_between(F.col("started_at"), F.col("ended_at")) + to_micros(
        SESSION_GAP
    )
    window_duration = F.make_interval(
        secs=window_micros.cast("decimal(18, 0)") / 1_000_000
    )
    return (
        sessions.groupBy("clinic_id", F.session_window("started_at", window_duration))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .select(*SESSIONS_SCHEMA)
    )


def start_sessions_stream(
    spark: SparkSession,
    topic: Topic,
    table: SnapshotTable,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain all open and closed sessions in a table returned by ``get_sessions_table``.

    The table is tagged with the last batch applied, so a replayed batch is not counted twice.
    """

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_spark = batch_df.sparkSession
        if batch.name in table.tags(batch_spark):
            return
        with scratch_scope():
            new_sessions = materialize(merge_sessions(batch_df), "new-sessions")
            earliest_end = F.timestamp_micros(
                F.unix_micros(F.min("started_at")) - to_micros(SESSION_GAP)
            )
            first_partition = new_sessions.agg(
                F.unix_seconds(floor_time(earliest_end, _PARTITION_DURATION))
            ).first()[0]
            if first_partition is not None:
                partitions = range(first_partition, 2**63 - 1)
                table.replace(
                    merge_sessions(
                        table.read(batch_spark, partitions).unionByName(new_sessions)
                    ),
                    [batch.name],
                    partitions,
                )

    single_message_sessions = (
        topic.stream(spark)
        .filter(F.col("clinic_id").isNotNull())
        .select(
            "clinic_id",
            F.col("arrived_at").alias("started_at"),
            F.col("arrived_at").alias("ended_at"),
            F.lit(1).cast("bigint").alias("n_messages"),
            F.coalesce(F.octet_length("payload"), F.lit(0))
            .cast("bigint")
            .alias("payload_bytes"),
        )
    )
    return start_stream(
        "sessions",
        single_message_sessions,
        merge_batch,
        checkpoint,
        interval,
        settings=_SESSION_WINDOW_CONF,
    )
