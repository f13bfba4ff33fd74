"""Streaming deduplication of resent messages, so that a screening is not scored and counted twice.

The deduplication key is the clinic, send time and payload. A message is a duplicate if another with the same key
arrived at most one deduplication window (24 hours) earlier, whether or not that earlier message was kept.

``dropDuplicatesWithinWatermark`` keeps an arbitrary copy, does not let a chain of duplicates extend the window, and
shuffles all copies to one task. This module uses a plain windowed aggregation instead. Time is split into buckets
the length of the deduplication window. Within a bucket, every message after the first for a key is a duplicate, and
the first is a duplicate only if the key's last arrival in the previous bucket is recent enough. A window of two
buckets, sliding by one, covers both checks. They need only a min and a max, so partial aggregation collapses
duplicates before the shuffle, and the watermark evicts the state of expired windows.

Only digests, timestamps and IDs enter the aggregation and its state. The full messages bypass it and are joined with
its results when the micro-batch is written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import format_interval, to_micros, micros_between
from riskloom.schemas import TOPIC_MESSAGES_SCHEMA
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.topics import Topic
from riskloom.sources.workspace import materialize, scratch_scope
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    ROCKSDB_STATE_STORE_SETTINGS,
    TriggerInterval,
    make_append_handler,
    start_stream,
)

DEDUPLICATION_WINDOW = timedelta(hours=24)

# Watermark delay: how far one shard may lag the others with all its messages still guaranteed a duplicate check.
DEFAULT_SHARD_LAG = timedelta(hours=1)


def find_first_arrivals(
    messages: DataFrame, dedup_window: timedelta = DEDUPLICATION_WINDOW
) -> DataFrame:
    """Return the non-duplicate message ID (``first_id``), if any, per key and bucket starting at ``judged_from``."""
    dedup_key = F.to_json(
        F.struct("clinic_id", F.unix_micros("sent_at").alias("sent_at"), "payload")
    )
    windowed = messages.filter(F.col("sent_at").isNotNull()).select(
        "message_id",
        "arrived_at",
        F.unhex(F.sha2(dedup_key, 224)).alias("digest"),
        F.window(
            "arrived_at",
            format_interval(2 * dedup_window),
            format_interval(dedup_window),
        ).alias("window"),
    )
    current_bucket_start = F.timestamp_micros(
        F.unix_micros("window.start") + to_micros(dedup_window)
    )
    in_current_bucket = F.col("arrived_at") >= current_bucket_start
    aggregated = windowed.groupBy("digest", "window").agg(
        F.max(F.when(~in_current_bucket, F.col("arrived_at"))).alias("last_before"),
        F.min(F.when(in_current_bucket, F.struct("arrived_at", "message_id"))).alias(
            "first"
        ),
    )
    gap_micros = micros_between(F.col("last_before"), F.col("first.arrived_at"))
    is_duplicate = F.coalesce(gap_micros <= to_micros(dedup_window), F.lit(False))
    first_id = F.when(~is_duplicate, F.col("first.message_id"))
    return aggregated.select(
        current_bucket_start.alias("judged_from"), first_id.alias("first_id")
    )


def start_deduplication(
    spark: SparkSession,
    topic: Topic,
    deduplicated_sink: AppendSink,
    late_sink: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    shard_lag: timedelta = DEFAULT_SHARD_LAG,
) -> StreamingQuery:
    """Append each non-duplicate message, including its payload, to ``deduplicated_sink`` in the batch it arrives in.

    A message goes to ``late_sink`` instead if it is read so late that the state needed to check it has been evicted.
    Messages with a null ``sent_at`` are never treated as duplicates and are always kept.
    """
    write_deduplicated = make_append_handler(deduplicated_sink, "first messages")
    write_late = make_append_handler(late_sink, "messages too late to judge")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with scratch_scope():
            batch_df = materialize(batch_df, "judged-messages")
            # The watermark expires whole buckets, so a message is late if and only if its bucket produced no result.
            late_cutoff = F.timestamp_micros(
                F.lit(batch_df.agg(F.unix_micros(F.min("judged_from"))).first()[0])
            )
            messages = batch_df.filter(F.col("judged_from").isNull()).select(
                *TOPIC_MESSAGES_SCHEMA
            )
            has_sent_at = F.col("sent_at").isNotNull()
            first_ids = batch_df.select(F.col("first_id").alias("message_id")).dropna()
            write_deduplicated(
                messages.join(first_ids, "message_id", "left_semi").union(
                    messages.filter(~has_sent_at)
                ),
                batch,
            )
            write_late(
                messages.filter(
                    has_sent_at
                    & F.coalesce(F.col("arrived_at") < late_cutoff, F.lit(True))
                ),
                batch,
            )

    records = topic.stream(spark)
    first_arrivals = find_first_arrivals(
        records.withWatermark("arrived_at", format_interval(shard_lag))
    )
    combined = records.unionByName(first_arrivals, allowMissingColumns=True)
    return start_stream(
        "resends",
        combined,
        write_batch,
        checkpoint,
        interval,
        "update",
        ROCKSDB_STATE_STORE_SETTINGS,
    )
