"""Helpers for starting and supervising ``foreachBatch`` streaming queries."""

import logging
import zlib
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import format_interval
from riskloom.session import get_unset_defaults, temporary_settings
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import BATCH_COLUMNS, AppendSink, Batch
from riskloom.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], object]

# The time between micro-batches. AVAILABLE_NOW processes all available data and then stops.
TriggerInterval = timedelta | None
DEFAULT_TRIGGER_INTERVAL = timedelta(seconds=5)
AVAILABLE_NOW = None

# No query here waits for a watermark to emit results, so state eviction can wait for the next batch with data.
NO_DATA_MICRO_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

# For queries with per-message state, which would outgrow the executor heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: TriggerInterval,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch to ``handler``, which must be idempotent on retries.

    ``settings`` apply to this query only and do not override values already set on the session.
    """
    spark = stream_df.sparkSession
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        writer_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, Batch(writer_id, batch_id, may_repeat=is_first_batch))
        is_first_batch = False

    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": format_interval(interval)}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with temporary_settings(
        spark,
        get_unset_defaults(spark, {NO_DATA_MICRO_BATCHES: "false", **(settings or {})}),
    ):
        return writer.start(
            queryName=f"{name}_{zlib.crc32(checkpoint.encode()):08x}",
            checkpointLocation=checkpoint,
        )


def make_append_handler(table: AppendSink, log_label: str) -> BatchHandler:
    """Return a handler that appends each micro-batch to the table and logs the number of rows written."""

    def append(batch_df: DataFrame, batch: Batch) -> None:
        if n_rows := table.append(batch_df, batch):
            log.info("Batch %d: stored %d %s", batch.batch_id, n_rows, log_label)

    return append


def make_insert_if_absent_handler(
    table: AppendSink, key: str, log_label: str
) -> BatchHandler:
    """Return a handler like ``make_append_handler`` that preserves rows written by an earlier attempt at the batch.

    Consumers may have read those rows already, and a query restarted with a newer model would write different values.
    """
    append = make_append_handler(table, log_label)

    def insert_if_absent(batch_df: DataFrame, batch: Batch) -> None:
        with scratch_scope():
            if (
                batch.may_repeat
                and not (
                    existing_df := table.read(batch_df.sparkSession).filter(
                        batch.is_stamped()
                    )
                ).isEmpty()
            ):
                existing_df = materialize(
                    existing_df.drop(*BATCH_COLUMNS).dropDuplicates([key]),
                    "earlier-attempt",
                )
                batch_df = existing_df.unionByName(
                    batch_df.join(existing_df.select(key), key, "left_anti").select(
                        *existing_df.columns
                    )
                )
            append(batch_df, batch)

    return insert_if_absent


def make_upsert_handler(table: SnapshotTable, keys: Sequence[str]) -> BatchHandler:
    """Return an upsert handler for an update-mode aggregation. Rows hold totals, not deltas, so it is idempotent."""

    def upsert(batch_df: DataFrame, _: Batch) -> None:
        with scratch_scope():
            table.upsert(materialize(batch_df, "changes"), keys)

    return upsert


def make_overwrite_handler(table: SnapshotTable) -> BatchHandler:
    """Return an overwrite handler for a complete-mode aggregation, where each batch contains the full result."""
    return lambda batch_df, _: table.replace(batch_df)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise an error naming the failed query."""
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            try:
                if not query.awaitTermination(1):
                    active_queries.append(query)
            except StreamingQueryException as exc:
                raise RuntimeError(f"stream {query.name} failed") from exc
    finally:
        for query in queries:
            query.stop()
