import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.plans.inputs import open_archived_topic, replay_topic, open_batched_topic
from riskloom.schemas import TOPIC_MESSAGES_SCHEMA
from riskloom.sources.feeds import create_batched_feed
from riskloom.sources.tables import BatchTable
from riskloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from riskloom.sources.workspace import create_small_dataframe
from riskloom.streaming.progress import BATCH_PROGRESS_SCHEMA, record_progress
from riskloom.streaming.runner import AVAILABLE_NOW, start_stream
from riskloom.streaming.scoring import LIVE_PREDICTIONS_SCHEMA, start_scoring
from tests.builders import RELEASE, START_TIME, make_timestamp, payload, collect_rows
from tests.fake_kafka import FakeKafka


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    ssl_topic = KafkaTopic(
        "a:1,b:2", "live", options={"kafka.security.protocol": "SSL"}
    )
    assert open_topic("kafka://a:1,b:2/live?kafka.security.protocol=SSL") == ssl_topic
    assert open_topic("hdfs://store/live") == FolderTopic("hdfs://store/live")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:1")


@pytest.mark.parametrize(
    ("key", "clinic_id"), [(b"17", 17), (b"north", None), (None, None)]
)
def test_message_round_trips_through_kafka_record_schema(spark, key, clinic_id):
    message_cols = {
        "sent_at": F.unix_micros(F.lit(make_timestamp(seconds=-1))),
        "payload": F.lit(payload()),
    }
    messages_df = spark.range(1).withColumns(message_cols)
    broker_cols = {
        "partition": F.lit(3),
        "offset": F.lit(2**35),
        "timestamp": F.lit(START_TIME),
    }
    kafka_records_df = to_kafka_records(messages_df).withColumns(
        broker_cols | {"key": F.lit(key).cast("binary")}
    )

    received_df = from_kafka_records(kafka_records_df)
    assert dict(received_df.dtypes) == TOPIC_MESSAGES_SCHEMA
    [row] = collect_rows(received_df)
    assert list(row.values()) == [
        3 * 2**40 + 2**35,
        3,
        2**35,
        clinic_id,
        make_timestamp(seconds=-1),
        START_TIME,
        payload(),
    ]


@pytest.mark.parametrize("as_text", [json.dumps, str])
def test_kafka_backlog_sums_offset_lag_across_partitions(as_text):
    latest_offsets = {"live": {"0": 10, "1": 5, "2": 1}}
    end_offsets = {"live": {"0": 4, "1": 5}}
    source_progress = SimpleNamespace(
        latestOffset=as_text(latest_offsets), endOffset=as_text(end_offsets)
    )
    assert KafkaTopic("a:1", "live").backlog(source_progress) == 7


def test_messages_are_published_and_scored_through_kafka_connector(
    spark, checkpoint, tmp_path, monkeypatch
):
    spark.dataSource.register(FakeKafka)
    monkeypatch.setattr("riskloom.sources.topics._CONNECTOR", FakeKafka.name())
    topic = KafkaTopic(str(tmp_path), "live")
    messages = [{"payload": payload(age=age)} for age in (70, None, 20)]
    topic.publish(
        create_small_dataframe(spark, messages, {"payload": "binary"}).coalesce(1)
    )

    table = BatchTable(f"{tmp_path}/predictions", LIVE_PREDICTIONS_SCHEMA)
    progress_table = BatchTable(f"{tmp_path}/progress", BATCH_PROGRESS_SCHEMA)
    record_progress(
        spark,
        start_scoring(spark, topic, RELEASE, table, checkpoint, AVAILABLE_NOW),
        topic,
        progress_table,
    )
    assert sorted(table.read(spark).select("message_id", "prediction").collect()) == [
        (0, 1.0),
        (2, 0.0),
    ]
    assert progress_table.read(spark).select(
        "n_in", "n_scored", "n_backlog"
    ).collect() == [(3, 2, 0)]


def test_replay_delivers_all_rows_in_multiple_ordered_batches(
    spark, awkward_dir, checkpoint
):
    def collect_sort_keys(messages_df):
        return sorted(
            messages_df.select(F.unix_micros("arrived_at"), "message_id").collect()
        )

    batches = []
    for topic in replay_topic(spark, awkward_dir):
        stream = topic.stream(spark)
        query = start_stream(
            "replay",
            stream,
            lambda batch_df, _: batches.append(collect_sort_keys(batch_df)),
            checkpoint,
            AVAILABLE_NOW,
        )
        query.awaitTermination()
    assert len(batches) >= 3
    assert [sort_key for batch in batches for sort_key in batch] == collect_sort_keys(
        open_archived_topic(awkward_dir).read(spark)
    )


def test_single_file_table_is_split_into_batches_and_multi_file_table_is_streamed_in_place(
    spark, small_dir, checkpoint
):
    batch_sizes = []
    topic = open_batched_topic(spark, small_dir)
    query = start_stream(
        "batches",
        topic.stream(spark),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        checkpoint,
        AVAILABLE_NOW,
    )
    query.awaitTermination()
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == open_archived_topic(small_dir).read(spark).count()
    assert create_batched_feed(spark, FolderTopic(topic.path)) == topic
