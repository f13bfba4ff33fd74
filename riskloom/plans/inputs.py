"""Helpers that load tables, releases and topics from a data directory for the named queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.release import Registry, Release
from riskloom.session import SHUFFLE_PARTITIONS, temporary_settings
from riskloom.sources.dataset import read_table, table_path
from riskloom.sources.feeds import create_batched_feed, replay_table
from riskloom.sources.parquet import repartition_small_input
from riskloom.sources.topics import FolderTopic
from riskloom.sources.workspace import scratch_scope

ARRIVAL_ORDER = ("arrived_at", "message_id")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions to use all cores for parsing, encoding or scoring."""
    return repartition_small_input(read_table(spark, data_dir, table_name))


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the model registry from the data directory."""
    return Registry(spark, table_path(data_dir, "saved_models"))


def load_deployed_release(spark: SparkSession, data_dir: str) -> Release:
    """Load the latest release from the model registry."""
    return load_registry(spark, data_dir).latest()


def open_archived_topic(data_dir: str) -> FolderTopic:
    """Open the archived messages as a topic. Files are streamed in place, so order is not guaranteed."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def open_batched_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the archived messages as a topic that delivers them in several micro-batches."""
    return create_batched_feed(spark, open_archived_topic(data_dir))


def replay_topic(spark: SparkSession, data_dir: str) -> Iterator[FolderTopic]:
    """Replay the archived messages in arrival order, yielding the topic after each batch is appended."""
    return replay_table(spark, open_archived_topic(data_dir), ARRIVAL_ORDER)


@contextmanager
def playback(spark: SparkSession) -> Iterator[None]:
    """Match state partitions to the current core count, and delete replayed copies on exit.

    Intended for streams that do not outlive the ``with`` block.
    """
    with scratch_scope(), temporary_settings(
        spark, {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    ):
        yield
