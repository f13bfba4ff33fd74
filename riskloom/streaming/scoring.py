"""Stateless, shuffle-free streaming queries that score messages and write timestamped predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.release import Registry, Release, score_as_of
from riskloom.operators.messages import REQUIRED_SCORING_FIELDS, clean_messages
from riskloom.schemas import PREDICTIONS_SCHEMA
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.topics import Topic
from riskloom.sources.workspace import cached
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    make_insert_if_absent_handler,
    start_stream,
)

LIVE_PREDICTIONS_SCHEMA = {**PREDICTIONS_SCHEMA, "arrived_at": "timestamp"}

# Name of the observed metric that reports the scored row count in a query's progress updates.
SCORED_METRIC = "scored"


def _read_scorable_messages(
    spark: SparkSession, topic: Topic, fill_bmi: bool
) -> DataFrame:
    required_fields = [
        name for name in REQUIRED_SCORING_FIELDS if not (fill_bmi and name == "bmi")
    ]
    # In a streaming plan, current_timestamp() is fixed per batch and checkpointed, so a retry gets the same value.
    messages = clean_messages(topic.stream(spark), required_fields).withColumn(
        "scored_at", F.current_timestamp()
    )
    return messages.observe(SCORED_METRIC, F.count("*").alias("n_rows"))


def start_scoring(
    spark: SparkSession,
    topic: Topic,
    release: Release,
    table: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    fill_bmi: bool = False,
) -> StreamingQuery:
    """Score every message that has age, glucose, BMI and both flags, and append it to a Parquet or database table.

    With ``fill_bmi``, a missing BMI is imputed with the release's mean, as in batch scoring, so the message is kept.
    """
    predictions = release.score(_read_scorable_messages(spark, topic, fill_bmi)).select(
        *LIVE_PREDICTIONS_SCHEMA
    )
    return start_stream(
        "scoring",
        predictions,
        make_insert_if_absent_handler(table, "message_id", "predictions"),
        checkpoint,
        interval,
    )


def start_scoring_across_releases(
    spark: SparkSession,
    topic: Topic,
    registry: Registry,
    table: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    fill_bmi: bool = False,
) -> StreamingQuery:
    """Score each message with the release that was live when it arrived, so that replays are deterministic.

    The registry is checked on every micro-batch, so a new release takes effect without a restart or a new checkpoint.
    """
    write_predictions = make_insert_if_absent_handler(
        table, "message_id", "predictions"
    )

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            bounds = batch_df.agg(
                F.min("arrived_at").alias("start"), F.max("arrived_at").alias("end")
            )
            [time_range] = bounds.toArrow().to_pylist()
            if time_range["start"] is not None:
                write_predictions(
                    score_as_of(
                        batch_df,
                        registry.live_between(**time_range),
                        F.col("arrived_at"),
                    ),
                    batch,
                )

    return start_stream(
        "scoring_across_releases",
        _read_scorable_messages(spark, topic, fill_bmi),
        score_batch,
        checkpoint,
        interval,
    )
