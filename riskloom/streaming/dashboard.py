"""Streaming dashboard aggregates, so a refresh reads a small table instead of scanning all predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import format_interval, to_micros, micros_between
from riskloom.models.release import Release
from riskloom.operators.dashboard import (
    PANEL_COLUMNS,
    SERIES_STEP,
    DashboardFilter,
    headline_figures,
)
from riskloom.operators.messages import clean_messages
from riskloom.schemas import PREDICTIONS_SCHEMA
from riskloom.sources.snapshots import TimePartitioning, SnapshotTable
from riskloom.sources.tables import AppendSink
from riskloom.sources.topics import Topic
from riskloom.streaming.monitor import MAX_ON_TIME_DELAY
from riskloom.streaming.preprocessing import TYPED_MESSAGES_SCHEMA
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    make_append_handler,
    make_overwrite_handler,
    start_stream,
    make_upsert_handler,
)

DASHBOARD_TOTALS_SCHEMA = {
    **{name: PREDICTIONS_SCHEMA[name] for name in PANEL_COLUMNS},
    "n_rows": "bigint",
    "mean_age": "double",
    "last_scored_at": "timestamp",
}

RISK_WINDOWS_SCHEMA = {
    "window_start": "timestamp",
    "n_rows": "bigint",
    "risk_pct": "double",
    "mean_age": "double",
}

UNTIMELY_PREDICTIONS_SCHEMA = {
    **TYPED_MESSAGES_SCHEMA,
    "sent_at": "timestamp",
    **{
        name: PREDICTIONS_SCHEMA[name]
        for name in ("prediction", "probability", "release_id")
    },
}


def start_dashboard_totals(
    predictions_df: DataFrame,
    totals_table: SnapshotTable,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that aggregates predictions by the panel columns and overwrites the totals after each batch."""
    totals_df = (
        DashboardFilter()
        .apply(predictions_df)
        .groupBy(*PANEL_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("age").alias("mean_age"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    return start_stream(
        "totals",
        totals_df,
        make_overwrite_handler(totals_table),
        checkpoint,
        interval,
        "complete",
    )


def risk_windows_table(path: str) -> SnapshotTable:
    """Return the risk series table, partitioned by day so that a batch rewrites only the affected days."""
    return SnapshotTable(path, RISK_WINDOWS_SCHEMA, TimePartitioning("window_start"))


def start_risk_windows(
    spark: SparkSession,
    topic: Topic,
    release: Release,
    windows_table: SnapshotTable,
    untimely_sink: AppendSink,
    checkpoint_root: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Aggregate risk in five-minute windows of send time, routing messages that are not on time to a side table.

    Timeliness depends only on a message's send and arrival times, not on batch boundaries. There is no watermark:
    an on-time message is counted however late it is processed, and state grows by only 288 rows per day at any volume.
    The two streams are split before parsing, so each message is parsed and scored once.
    """
    delay_micros = micros_between(F.col("sent_at"), F.col("arrived_at"))
    is_on_time = F.coalesce(
        delay_micros.between(0, to_micros(MAX_ON_TIME_DELAY)), F.lit(False)
    )

    windows_df = (
        release.score(clean_messages(topic.stream(spark).filter(is_on_time)))
        .select("sent_at", "prediction", "age")
        .groupBy(F.window("sent_at", format_interval(SERIES_STEP)))
        .agg(*headline_figures())
        .withColumn("window_start", F.col("window.start"))
    )
    untimely_df = release.score(clean_messages(topic.stream(spark).filter(~is_on_time)))
    upsert_windows = make_upsert_handler(windows_table, ["window_start"])
    append_untimely = make_append_handler(untimely_sink, "untimely predictions")
    return [
        start_stream(
            "risk_windows",
            windows_df,
            upsert_windows,
            f"{checkpoint_root}/windows",
            interval,
            "update",
        ),
        start_stream(
            "untimely",
            untimely_df,
            append_untimely,
            f"{checkpoint_root}/untimely",
            interval,
        ),
    ]
