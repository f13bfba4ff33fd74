"""Message topics backed by Kafka in production, or by a Parquet folder holding the same records."""

import ast
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from riskloom.schemas import TOPIC_MESSAGES_SCHEMA, Schema
from riskloom.sources import files
from riskloom.sources.feeds import Feed

_CONNECTOR = "kafka"

# Message ids hold the shard in the high bits and the offset in the low bits: 8 million shards of a trillion records.
_OFFSET_BITS = 40

# monotonically_increasing_id stores the row number within each partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1

# Assumed maximum delay between a file's modification time and the job commit that makes the file visible.
_MAX_PUBLISH_DURATION = timedelta(hours=6)


class ConsumerPosition(NamedTuple):
    """A consumer's progress after a batch: the batch start time, source offsets and total records consumed."""

    started_at: datetime
    source: SourceProgress
    n_consumed: int


# Maps a consumer's successive positions to its backlog: the records available at batch start but not yet consumed.
BacklogCalculator = Callable[[Sequence[ConsumerPosition]], list[int]]


class Topic(Protocol):
    """The message log interface used by the publisher and the streaming jobs."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest offset, with schema ``TOPIC_MESSAGES_SCHEMA``."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the binary ``payload`` of each row, with the other columns as headers.

        Bulk loads have no clinic or send time. A shared timestamp would make patients with identical inputs look
        like duplicate messages, and would put the entire load into one window of the live risk series.
        """

    def backlog_meter(self, spark: SparkSession) -> BacklogCalculator:
        """Create a backlog calculator for a single consumer."""


def open_topic(address: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name[?connector.option=value]`` or from a folder path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError("a Kafka address has the form kafka://host:port/topic")
    return KafkaTopic(
        url.netloc, url.path.strip("/"), options=dict(parse_qsl(url.query))
    )


def _message_id(shard_no: Column, shard_offset: Column) -> Column:
    return F.shiftleft(shard_no.cast("bigint"), _OFFSET_BITS) + shard_offset


@dataclass(frozen=True)
class FolderTopic(Feed):
    """A Parquet-backed topic for archives and deployments without a broker. Supports one publisher at a time."""

    layout: Schema = field(default_factory=TOPIC_MESSAGES_SCHEMA.copy)

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages as one new shard per task, which gives contiguous offsets without a shuffle."""
        sharded_df = messages_df.withColumns(
            {
                "shard_no": F.spark_partition_id()
                + self._next_shard(messages_df.sparkSession),
                "shard_offset": F.monotonically_increasing_id().bitwiseAND(
                    _ROW_IN_TASK_MASK
                ),
                "clinic_id": F.lit(None).cast("bigint"),
                "sent_at": F.lit(None).cast("timestamp"),
                "arrived_at": F.current_timestamp(),
            }
        )
        records_df = sharded_df.withColumn(
            "message_id", _message_id(F.col("shard_no"), F.col("shard_offset"))
        )
        records_df.write.parquet(self.path, mode="append")

    def backlog_meter(self, spark: SparkSession) -> BacklogCalculator:
        """Create a calculator that counts records by file mtime, many batches per scan. Old files are counted once."""
        modified_at = F.col("_metadata.file_modification_time")
        watermark, n_finalized = datetime.fromtimestamp(-1, UTC), 0

        def compute_backlogs(positions: Sequence[ConsumerPosition]) -> list[int]:
            nonlocal watermark, n_finalized
            recent_df = self.read(spark).filter(modified_at > F.lit(watermark))
            watermark = max(watermark, positions[-1].started_at - _MAX_PUBLISH_DURATION)
            cutoffs = [watermark, *(position.started_at for position in positions)]
            counts = recent_df.agg(
                *[F.count_if(modified_at <= F.lit(cutoff)) for cutoff in cutoffs]
            ).first()
            n_finalized, *published_counts = (n_finalized + count for count in counts)
            return [
                max(n - position.n_consumed, 0)
                for n, position in zip(published_counts, positions)
            ]

        return compute_backlogs

    def _next_shard(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return (
            self.read(spark).agg(F.coalesce(F.max("shard_no") + 1, F.lit(0))).first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it."""

    servers: str
    name: str
    max_records_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest offsets, in micro-batches of bounded size."""
        reader = spark.readStream.format(_CONNECTOR).options(
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders=True,
            maxOffsetsPerTrigger=self.max_records_per_batch,
            # Allow a hot Kafka partition's offset range to be split across tasks.
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(reader.options(**self._connection()).load())

    def publish(self, messages_df: DataFrame) -> None:
        """Publish from all tasks in parallel. Delivery is at-least-once: a retried task resends its rows."""
        writer = to_kafka_records(messages_df).write.format(_CONNECTOR).mode("append")
        writer.options(topic=self.name, **self._connection()).save()

    def backlog_meter(self, spark: SparkSession) -> BacklogCalculator:
        """Create a calculator that derives the backlog from the offsets reported by each batch."""
        return lambda positions: [
            self.backlog(position.source) for position in positions
        ]

    def backlog(self, progress: SourceProgress) -> int:
        """Return the consumer lag: latest offset minus consumed offset, summed over Kafka partitions."""
        # PySpark reports offsets as JSON to a listener, but as a dict repr in a query's recent progress.
        latest_offsets = ast.literal_eval(progress.latestOffset)[self.name]
        end_offsets = ast.literal_eval(progress.endOffset)[self.name]
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages. The key is the clinic id; header sent_at is in epoch microseconds."""
    sent_at = F.get(F.filter("headers", lambda header: header["key"] == "sent_at"), 0)[
        "value"
    ]
    return records_df.select(
        _message_id(F.col("partition"), F.col("offset")).alias("message_id"),
        F.col("partition").alias("shard_no"),
        F.col("offset").alias("shard_offset"),
        F.col("key").cast("string").try_cast("bigint").alias("clinic_id"),
        F.timestamp_micros(sent_at.cast("string").try_cast("bigint")).alias("sent_at"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka values and headers. Records have no key, so they spread across all partitions."""
    header_columns = [name for name in messages_df.columns if name != "payload"]
    entries = F.array(
        *[F.struct(F.lit(name), F.col(name).cast("string")) for name in header_columns]
    )
    headers = entries.cast("array<struct<key: string, value: binary>>")
    return messages_df.select(F.col("payload").alias("value"), headers.alias("headers"))
