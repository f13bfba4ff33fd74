"""Persistent progress metrics for the scoring stream. By default, Spark retains only the last 100 progress updates."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from riskloom.functions.numbers import total
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.topics import ConsumerPosition, Topic
from riskloom.sources.workspace import create_small_dataframe
from riskloom.streaming.scoring import SCORED_METRIC

BATCH_PROGRESS_SCHEMA = {
    "batch_no": "bigint",
    "started_at": "timestamp",
    "n_in": "bigint",
    "n_dropped": "bigint",
    "n_scored": "bigint",
    "duration_ms": "bigint",
    "rows_per_second": "double",
    "n_backlog": "bigint",
}


def record_progress(
    spark: SparkSession,
    query: StreamingQuery,
    topic: Topic,
    table: AppendSink,
    poll_seconds: int = 10,
) -> None:
    """Poll a scoring query until it terminates, recording each batch's row counts, duration, throughput and backlog.

    Runs outside the micro-batches, so collecting metrics does not slow the query. Raises ``RuntimeError`` if Spark
    evicts a progress update between two polls; poll more often or increase ``numRecentProgressUpdates`` to avoid this.
    """
    writer_id = str(query.id)
    recorded_progress = table.read(spark).filter(F.col("writer_id") == writer_id)
    n_consumed, last_batch_id = recorded_progress.agg(
        total(F.col("n_in")), F.coalesce(F.max("batch_no"), F.lit(-1))
    ).first()
    measure_backlogs = topic.backlog_meter(spark)
    max_retained_updates = int(
        spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    )
    terminated = False
    while not terminated:
        try:
            terminated = query.awaitTermination(poll_seconds)
        finally:
            updates = query.recentProgress
            if (
                len(updates) >= max_retained_updates - 1
                and updates
                and updates[0].batchId > last_batch_id + 1
            ):
                raise RuntimeError(
                    f"the progress of batches {last_batch_id + 1} to {updates[0].batchId - 1} is lost"
                )
            rows, positions = [], []
            for progress in updates:
                if (
                    progress.batchId > last_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    n_consumed, last_batch_id = (
                        n_consumed + progress.numInputRows,
                        progress.batchId,
                    )
                    rows.append(_extract_batch_metrics(progress))
                    positions.append(
                        ConsumerPosition(
                            rows[-1]["started_at"], progress.sources[0], n_consumed
                        )
                    )
            if rows:
                rows = [
                    row | {"n_backlog": backlog}
                    for row, backlog in zip(rows, measure_backlogs(positions))
                ]
                table.append(
                    create_small_dataframe(spark, rows, BATCH_PROGRESS_SCHEMA),
                    Batch(writer_id, last_batch_id),
                )


def _extract_batch_metrics(progress: StreamingQueryProgress) -> dict:
    scored_metrics = progress.observedMetrics.get(SCORED_METRIC)
    n_scored = scored_metrics["n_rows"] if scored_metrics else 0
    return {
        "batch_no": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "n_in": progress.numInputRows,
        "n_dropped": progress.numInputRows - n_scored,
        "n_scored": n_scored,
        "duration_ms": progress.batchDuration,
        "rows_per_second": progress.processedRowsPerSecond,
    }
