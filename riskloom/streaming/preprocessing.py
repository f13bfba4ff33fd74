"""Streaming queries that preprocess and validate messages without scoring them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.preprocessing import Preprocessing
from riskloom.operators.messages import clean_messages, parse_payloads, unusable_reason
from riskloom.schemas import MESSAGE_FIELDS, NUMERIC_INPUTS, TOPIC_MESSAGES_SCHEMA
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.topics import Topic
from riskloom.sources.workspace import cached
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    make_append_handler,
    start_stream,
)

TYPED_MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "clinic_id": "bigint",
    "arrived_at": "timestamp",
    **MESSAGE_FIELDS,
}

INTERMEDIATE_COLUMNS = {
    "smoking_status_idx": "double",
    "smoking_status_enc": "array<double>",
    "gender_idx": "double",
    "gender_enc": "array<double>",
    "num_features": "array<double>",
    "scaled_num_features": "array<double>",
}

PREPROCESSED_SCHEMA = {**TYPED_MESSAGES_SCHEMA, **INTERMEDIATE_COLUMNS}

QUARANTINE_SCHEMA = {**TOPIC_MESSAGES_SCHEMA, "reason": "string"}


def start_preprocessing(
    spark: SparkSession,
    topic: Topic,
    preprocessing: Preprocessing,
    table: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each message that has age, glucose and BMI, with category indices, one-hot encodings and scaled features.

    These steps do not use the binary flags, so a message with a missing flag is kept even though it cannot be scored.
    """
    preprocessed = clean_messages(topic.stream(spark), NUMERIC_INPUTS).withColumns(
        preprocessing.intermediate_columns()
    )
    write_batch = make_append_handler(table, "preprocessed messages")
    return start_stream(
        "preprocessing",
        preprocessed.select(*PREPROCESSED_SCHEMA),
        write_batch,
        checkpoint,
        interval,
    )


def start_message_validation(
    spark: SparkSession,
    topic: Topic,
    valid_sink: AppendSink,
    quarantine_sink: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write scorable messages as typed rows, and quarantine the rest unmodified with a rejection reason.

    The quarantine table retains the topic's columns, so corrected records can be replayed from it.
    """
    write_valid = make_append_handler(valid_sink, "typed messages")
    write_invalid = make_append_handler(quarantine_sink, "unusable messages")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            write_valid(batch_df.filter(F.col("reason").isNull()), batch)
            write_invalid(batch_df.filter(F.col("reason").isNotNull()), batch)

    validated = parse_payloads(topic.stream(spark)).withColumn(
        "reason", unusable_reason()
    )
    pruned = validated.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    return start_stream("triage", pruned, write_batch, checkpoint, interval)
