"""Streaming join of predictions with outcome reports, for live monitoring of model accuracy.

Spark's stream-stream join would drop rows behind its watermark, and can neither deduplicate before the shuffle nor
split a skewed key. Instead, the join state is stored as narrow Parquet files partitioned by day, and each micro-batch
is joined against it in a batch query, where Spark does both. A micro-batch scans only the partitions within the
follow-up window and filters them to its own message IDs, so shuffle size scales with the size of the micro-batch.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.metrics import confusion_cell
from riskloom.functions.times import to_micros, micros_between, utc_day
from riskloom.operators.cohort import filter_labelled
from riskloom.operators.keyed import semi_join
from riskloom.schemas import LABEL, to_ddl
from riskloom.session import run_in_parallel
from riskloom.sources import files
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.workspace import (
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    make_append_handler,
    start_stream,
)

# A report matches a prediction only if it is made at most this long after the prediction.
FOLLOW_UP_WINDOW = timedelta(days=7)

MATCHES_SCHEMA = {
    "message_id": "bigint",
    "scored_at": "timestamp",
    "reported_at": "timestamp",
    LABEL: "int",
    "prediction": "double",
    "verdict": "string",
}

# Shared by prediction and report events: ``value`` holds the predicted class or the reported label.
_EVENT_SCHEMA = {
    "message_id": "bigint",
    "is_report": "boolean",
    "instant": "timestamp",
    "value": "double",
}


def _event_day() -> Column:
    return F.unix_date(utc_day(F.col("instant")))


@dataclass(frozen=True)
class _EventStore:
    """Parquet store of all distinct events processed so far, partitioned by day and batch ID."""

    path: str

    def add(self, events: DataFrame, batch_id: int) -> None:
        partitioned = events.withColumns(
            {"day": _event_day(), "batch_id": F.lit(batch_id)}
        ).hint("rebalance", "day")
        writer = partitioned.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=["day", "batch_id"])

    def before(self, spark: SparkSession, batch_id: int, days: set[int]) -> DataFrame:
        partition_paths = files.glob_paths(spark, f"{self.path}/day=*")
        selected_paths = [
            path for path in partition_paths if int(path.rpartition("=")[2]) in days
        ]
        if not selected_paths:
            return create_small_dataframe(spark, [], _EVENT_SCHEMA)
        reader = spark.read.schema(
            to_ddl(_EVENT_SCHEMA | {"batch_id": "bigint"})
        ).option("basePath", self.path)
        return (
            reader.parquet(*selected_paths)
            .filter(F.col("batch_id") < batch_id)
            .select(*_EVENT_SCHEMA)
        )


def _matches(left_events: DataFrame, right_events: DataFrame) -> DataFrame:
    """Join the predictions in ``left_events`` with the reports in ``right_events`` within the follow-up window."""
    predictions = (
        left_events.filter(~F.col("is_report"))
        .drop("is_report")
        .toDF("message_id", "scored_at", "prediction")
    )
    reports = (
        right_events.filter("is_report")
        .drop("is_report")
        .toDF("message_id", "reported_at", LABEL)
    )
    in_window = micros_between(F.col("scored_at"), F.col("reported_at")).between(
        0, to_micros(FOLLOW_UP_WINDOW)
    )
    verdict = confusion_cell(F.col("prediction") == 1, F.col(LABEL) == 1)
    joined = predictions.join(reports, "message_id").filter(in_window)
    return joined.withColumns({LABEL: F.col(LABEL).cast("int"), "verdict": verdict})


def start_outcome_join(
    predictions: DataFrame,
    reports: DataFrame,
    matches_sink: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each distinct prediction-report match, with ``verdict`` set to 'tp', 'fp', 'fn' or 'tn'.

    Either stream may run ahead of the other, and rows are matched no matter how late they are read. The join state is
    stored in the checkpoint's ``seen`` subdirectory.
    """
    event_store = _EventStore(f"{checkpoint}/seen")
    write_matches = make_append_handler(matches_sink, "matches")

    def join_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        with scratch_scope():
            batch_events = materialize(batch_df.distinct(), "arrived-events")
            counts_by_day = dict(batch_events.groupBy(_event_day()).count().collect())
            days_to_scan = {
                day + offset
                for day in counts_by_day
                for offset in range(-FOLLOW_UP_WINDOW.days, FOLLOW_UP_WINDOW.days + 1)
            }
            prior_events = semi_join(
                event_store.before(spark, batch.batch_id, days_to_scan),
                batch_events,
                "message_id",
                sum(counts_by_day.values()),
            )
            prior_events = materialize(prior_events, "earlier-events")
            new_events = materialize(
                batch_events.join(prior_events, list(_EVENT_SCHEMA), "left_anti"),
                "new-events",
            )
            new_matches = _matches(
                new_events, prior_events.unionByName(new_events)
            ).unionByName(_matches(prior_events, new_events))
            run_in_parallel(
                spark,
                lambda: write_matches(new_matches, batch),
                lambda: event_store.add(new_events, batch.batch_id),
            )

    def to_events(
        df: DataFrame, is_report: bool, timestamp_col: str, value_col: str
    ) -> DataFrame:
        timestamped = df.filter(F.col(timestamp_col).isNotNull())
        return timestamped.select(
            "message_id",
            F.lit(is_report),
            timestamp_col,
            F.col(value_col).cast("double"),
        ).toDF(*_EVENT_SCHEMA)

    prediction_events = to_events(predictions, False, "scored_at", "prediction")
    events = prediction_events.unionByName(
        to_events(filter_labelled(reports), True, "reported_at", LABEL)
    )
    return start_stream("outcomes", events, join_batch, checkpoint, interval)
