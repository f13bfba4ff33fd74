"""Tests for the scoring stream: release switching, retraining and progress logging."""

import dataclasses
from datetime import timedelta
from itertools import accumulate

import pytest

from riskloom.models.forest import Forest
from riskloom.models.release import Registry
from riskloom.operators.messages import clean_messages
from riskloom.plans import streams
from riskloom.schemas import OUTCOME_REPORTS_SCHEMA, TOPIC_MESSAGES_SCHEMA
from riskloom.sources.dataset import read_table
from riskloom.sources.feeds import Feed
from riskloom.sources.tables import Batch, BatchTable
from riskloom.sources.workspace import create_small_dataframe
from riskloom.streaming.progress import BATCH_PROGRESS_SCHEMA, record_progress
from riskloom.streaming.retraining import Retrainer
from riskloom.streaming.runner import AVAILABLE_NOW
from riskloom.streaming.scoring import (
    LIVE_PREDICTIONS_SCHEMA,
    start_scoring,
    start_scoring_across_releases,
)
from tests.builders import (
    PREPROCESSING,
    RELEASE,
    make_timestamp,
    column,
    make_leaf,
    make_message,
    payload,
    prediction,
    make_outcome_report,
    collect_rows,
    append_to_feed,
)


@pytest.fixture
def table(tmp_path):
    return BatchTable(f"{tmp_path}/predictions", LIVE_PREDICTIONS_SCHEMA)


@pytest.fixture
def registry(spark, tmp_path):
    """Return a registry with a single release that predicts a constant risk."""
    model_registry = Registry(spark, f"{tmp_path}/releases")
    model_registry.publish(PREPROCESSING, Forest([[make_leaf(0.1)]]), make_timestamp())
    return model_registry


def test_stream_switches_to_new_release_without_restart(
    spark, topic, table, registry, checkpoint
):
    query = start_scoring_across_releases(
        spark, topic, registry, table, checkpoint, timedelta(milliseconds=100)
    )
    try:
        append_to_feed(
            spark, topic, make_message(1, make_timestamp(hours=-1)), make_message(2)
        )
        query.processAllAvailable()
        registry.publish(
            dataclasses.replace(PREPROCESSING, gender_labels=[]),
            Forest([[make_leaf(0.9)]]),
            make_timestamp(hours=2),
        )
        append_to_feed(
            spark,
            topic,
            make_message(3, make_timestamp(hours=1)),
            make_message(4, make_timestamp(hours=2)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    scores = (
        table.read(spark)
        .orderBy("message_id")
        .select("release_id", "probability", "prediction")
        .collect()
    )
    assert scores == [(None, None, None), (1, 0.1, 0), (1, 0.1, 0), (2, 0.9, 1)]


@pytest.mark.parametrize(("fill_bmi", "scored"), [(False, []), (True, [1])])
def test_message_with_missing_bmi_is_dropped_unless_imputed(
    spark, topic, table, checkpoint, fill_bmi, scored
):
    append_to_feed(
        spark,
        topic,
        make_message(1, payload=payload(bmi="N/A")),
        make_message(2, payload=payload(hypertension=None)),
    )
    start_scoring(
        spark, topic, RELEASE, table, checkpoint, AVAILABLE_NOW, fill_bmi
    ).awaitTermination()
    assert column(table.read(spark), "message_id") == scored


def test_progress_logging_resumes_after_restart(
    spark, topic, table, checkpoint, tmp_path
):
    progress_table = BatchTable(f"{tmp_path}/progress", BATCH_PROGRESS_SCHEMA)
    for first_id in (0, 10):
        append_to_feed(
            spark,
            topic,
            make_message(first_id),
            make_message(first_id + 1, payload=None),
        )
        append_to_feed(spark, topic, make_message(first_id + 2, payload=None))
        record_progress(
            spark,
            start_scoring(spark, topic, RELEASE, table, checkpoint, AVAILABLE_NOW),
            topic,
            progress_table,
        )
    batch_metrics = (
        progress_table.read(spark)
        .orderBy("batch_no")
        .select("n_in", "n_dropped", "n_scored", "n_backlog")
        .collect()
    )
    assert batch_metrics == [(2, 1, 1, 1), (1, 1, 0, 0)] * 2


def test_record_progress_raises_when_updates_were_evicted(
    spark, topic, table, checkpoint, tmp_path, configure
):
    configure("spark.sql.streaming.numRecentProgressUpdates", "2")
    for message_id in range(3):
        append_to_feed(spark, topic, make_message(message_id))
    query = start_scoring(spark, topic, RELEASE, table, checkpoint, AVAILABLE_NOW)
    query.awaitTermination()
    with pytest.raises(RuntimeError, match="batches 0 to"):
        record_progress(
            spark,
            query,
            topic,
            BatchTable(f"{tmp_path}/progress", BATCH_PROGRESS_SCHEMA),
        )


def test_progress_counts_reconcile_with_archive(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    batches = collect_rows(
        streams.stream_batch_progress(spark, awkward_dir), "batch_no"
    )
    cumulative_counts = list(accumulate(batch["n_in"] for batch in batches))
    assert cumulative_counts[-1] == messages_df.count()
    assert [batch["n_backlog"] for batch in batches] == [
        cumulative_counts[-1] - n_consumed for n_consumed in cumulative_counts
    ]
    assert (
        sum(batch["n_scored"] for batch in batches)
        == clean_messages(messages_df).count()
    )
    assert all(
        batch["duration_ms"] > 0 and batch["rows_per_second"] > 0 for batch in batches
    )


def test_retrainer_fetches_each_message_once_even_if_report_arrives_first(
    spark, table, registry, tmp_path
):
    reports = Feed(f"{tmp_path}/reports", OUTCOME_REPORTS_SCHEMA)
    retrainer = Retrainer(table, registry, str(tmp_path))
    for batch_id, reported_ids in enumerate([(0, 1), (0,)]):
        table.append(
            create_small_dataframe(
                spark, [prediction(batch_id)], LIVE_PREDICTIONS_SCHEMA
            ),
            Batch("scoring", batch_id),
        )
        append_to_feed(
            spark,
            reports,
            *[make_outcome_report(message_id, 0) for message_id in reported_ids],
        )
        retrainer.start(reports.stream(spark), AVAILABLE_NOW).awaitTermination()
    assert sorted(
        retrainer.inputs.read(spark).select("message_id", "batch_id").collect()
    ) == [(0, 0), (1, 1)]
