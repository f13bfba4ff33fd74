"""Test that every stream recovers from its checkpoint after a stop or crash without losing or duplicating data."""

import dataclasses
import logging
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.forest import Forest
from riskloom.schemas import (
    OUTCOME_REPORTS_SCHEMA,
    PREDICTIONS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from riskloom.sources.feeds import Feed
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import BatchTable
from riskloom.streaming import (
    alerts,
    dashboard,
    deliveries,
    monitor,
    outcomes,
    preprocessing,
    resends,
    scoring,
    sessions,
)
from riskloom.streaming.runner import AVAILABLE_NOW, await_all
from tests.builders import (
    PREPROCESSING,
    RELEASE,
    make_timestamp,
    column,
    list_parquet_files,
    make_leaf,
    make_csv_line,
    make_message,
    payload,
    prediction,
    make_outcome_report,
    collect_rows,
    append_to_feed,
    write_delivery_csv,
)
from tests.faults import INJECTED_FAILURE_MESSAGE, FailingSnapshotTable, FailingSink


def assert_query_fails(query) -> None:
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        query.awaitTermination()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in collect_rows(df.select(*columns), *columns)]


def test_preprocessing_writes_replayed_batch_once_and_is_noop_without_new_data(
    spark, topic, checkpoint, tmp_path
):
    table = BatchTable(f"{tmp_path}/preprocessed", preprocessing.PREPROCESSED_SCHEMA)

    def start_query(sink):
        return preprocessing.start_preprocessing(
            spark, topic, PREPROCESSING, sink, checkpoint, AVAILABLE_NOW
        )

    append_to_feed(spark, topic, make_message(1))
    append_to_feed(spark, topic, make_message(2))
    assert_query_fails(start_query(FailingSink(table, 1, n_stored=1)))
    first_batch_files = {
        path
        for path in list_parquet_files(table.path)
        if path.parent.name == "batch_id=0"
    }
    append_to_feed(spark, topic, make_message(3))
    start_query(table).awaitTermination()
    files_after_recovery = list_parquet_files(table.path)
    start_query(table).awaitTermination()

    assert column(table.read(spark), "message_id") == [1, 2, 3]
    assert (
        set()
        < first_batch_files
        < files_after_recovery
        == list_parquet_files(table.path)
    )


def test_validation_writes_no_duplicates_after_crash_between_sinks(
    spark, topic, checkpoint, tmp_path
):
    valid_table = BatchTable(
        f"{tmp_path}/scorable", preprocessing.TYPED_MESSAGES_SCHEMA
    )
    quarantine_table = BatchTable(
        f"{tmp_path}/quarantine", preprocessing.QUARANTINE_SCHEMA
    )
    # The last two payloads are corrupted on purpose.
    append_to_feed(
        spark,
        topic,
        make_message(1),
        make_message(2, payload=b"\xff{"),
        make_message(3, payload=payload(age="7")),
    )

    assert_query_fails(
        preprocessing.start_message_validation(
            spark,
            topic,
            valid_table,
            FailingSink(quarantine_table, 0, 1),
            checkpoint,
            AVAILABLE_NOW,
        )
    )
    preprocessing.start_message_validation(
        spark, topic, valid_table, quarantine_table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert column(valid_table.read(spark), "message_id") == [1]
    assert collect_sorted_tuples(quarantine_table.read(spark), "reason", "payload") == [
        ("age", payload(age="7")),
        ("not_object", b"\xff{"),
    ]


def test_counting_logs_each_non_empty_batch_once(
    spark, topic, checkpoint, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "riskloom")
    count_log = BatchTable(f"{tmp_path}/counts", monitor.COUNT_LOG_SCHEMA)
    for batch in (
        [make_message(1), make_message(5, payload=None)],
        [],
        [make_message(9)],
    ):
        append_to_feed(spark, topic, *batch)
        monitor.start_counting(
            spark, topic, count_log, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert caplog.messages == [
        "Batch 0: received 2 records",
        "Batch 2: received 1 records",
    ]
    assert monitor.compute_shard_totals(count_log.read(spark)).collect() == [
        (0, 3, 1, 9)
    ]


def test_clinic_status_counts_replayed_batch_once(spark, topic, checkpoint, tmp_path):
    status_table = monitor.clinic_status_table(f"{tmp_path}/status")
    append_to_feed(
        spark,
        topic,
        make_message(1, make_timestamp(hours=5)),
        make_message(2, clinic_id=None),
    )
    assert_query_fails(
        monitor.start_clinic_status(
            spark, topic, FailingSnapshotTable(status_table), checkpoint, AVAILABLE_NOW
        )
    )
    append_to_feed(
        spark,
        topic,
        make_message(
            3, make_timestamp(hours=1), sent_at=make_timestamp(), payload=None
        ),
    )
    monitor.start_clinic_status(
        spark, topic, status_table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert collect_sorted_tuples(status_table.read(spark), *status_table.layout) == [
        (None, 1, 0, 0, 2, make_timestamp()),
        (1, 2, 1, 1, 1, make_timestamp(hours=5)),
    ]


def test_chained_resends_are_deduplicated_across_restarts(
    spark, topic, checkpoint, tmp_path
):
    deduplicated_table, late_table = (
        BatchTable(f"{tmp_path}/{name}", TOPIC_MESSAGES_SCHEMA)
        for name in ("kept", "late")
    )
    duplicates = [
        make_message(n, make_timestamp(hours=hours), sent_at=make_timestamp())
        for n, hours in enumerate([1, 1, 2, 26, 50, 74.1])
    ]
    append_to_feed(spark, topic, *duplicates[:2])
    assert_query_fails(
        resends.start_deduplication(
            spark,
            topic,
            FailingSink(deduplicated_table, 0, n_stored=9),
            late_table,
            checkpoint,
            AVAILABLE_NOW,
        )
    )
    for batch in (duplicates[2:4], duplicates[4:]):
        append_to_feed(spark, topic, *batch)
        resends.start_deduplication(
            spark, topic, deduplicated_table, late_table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert collect_rows(
        deduplicated_table.read(spark).select(*TOPIC_MESSAGES_SCHEMA), "message_id"
    ) == [duplicates[0], duplicates[5]]


def test_deduplication_routes_late_messages_to_late_table_and_excludes_payload_from_state(
    spark, topic, checkpoint, tmp_path
):
    deduplicated_table, late_table = (
        BatchTable(f"{tmp_path}/{name}", TOPIC_MESSAGES_SCHEMA)
        for name in ("kept", "late")
    )
    append_to_feed(spark, topic, make_message(1, make_timestamp(days=5, hours=9)))
    append_to_feed(spark, topic, make_message(2, make_timestamp(days=5, hours=10)))
    append_to_feed(spark, topic, make_message(3), make_message(4, sent_at=None))
    append_to_feed(
        spark,
        topic,
        make_message(5, make_timestamp(days=4, hours=23)),
        make_message(6, make_timestamp(days=5)),
    )
    resends.start_deduplication(
        spark, topic, deduplicated_table, late_table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert (
        column(deduplicated_table.read(spark), "message_id"),
        column(late_table.read(spark), "message_id"),
    ) == ([1, 2, 4, 6], [3, 5])
    assert (
        "payload"
        not in spark.read.format("statestore").load(checkpoint).schema.simpleString()
    )


def test_open_session_extends_after_restart_and_replayed_batch_counts_once(
    spark, topic, checkpoint, tmp_path
):
    table = sessions.get_sessions_table(f"{tmp_path}/sessions")
    for minutes in ([0, 5], [10, 16], [300], [600]):
        append_to_feed(
            spark,
            topic,
            *[
                make_message(minute, make_timestamp(minutes=minute))
                for minute in minutes
            ],
        )
    assert_query_fails(
        sessions.start_sessions_stream(
            spark, topic, FailingSnapshotTable(table), checkpoint, AVAILABLE_NOW
        )
    )
    sessions.start_sessions_stream(
        spark, topic, table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    single_message_sessions = [
        (make_timestamp(minutes=minute), make_timestamp(minutes=minute), 1)
        for minute in (16, 300, 600)
    ]
    assert collect_sorted_tuples(
        table.read(spark), "started_at", "ended_at", "n_messages"
    ) == [(make_timestamp(), make_timestamp(minutes=10), 3), *single_message_sessions]


def test_message_processed_days_late_merges_adjacent_sessions(
    spark, topic, checkpoint, tmp_path
):
    table = sessions.get_sessions_table(f"{tmp_path}/sessions")
    for minutes in ([-4, 6], [9000], [1]):
        append_to_feed(
            spark,
            topic,
            *[
                make_message(minute, make_timestamp(minutes=minute))
                for minute in minutes
            ],
        )
    sessions.start_sessions_stream(
        spark, topic, table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert collect_sorted_tuples(table.read(spark), "started_at", "n_messages") == [
        (make_timestamp(minutes=-4), 3),
        (make_timestamp(minutes=9000), 1),
    ]


def test_open_window_updates_after_restart_and_untimely_messages_are_stored_separately(
    spark, topic, checkpoint, tmp_path
):
    windows_table = dashboard.risk_windows_table(f"{tmp_path}/windows")
    untimely_table = BatchTable(
        f"{tmp_path}/untimely", dashboard.UNTIMELY_PREDICTIONS_SCHEMA
    )
    first_batch = [
        make_message(1),
        make_message(2, sent_at=make_timestamp(days=400)),
        make_message(3, sent_at=None),
    ]
    second_batch = [
        make_message(
            4,
            make_timestamp(minutes=10),
            sent_at=make_timestamp(),
            payload=payload(age=70),
        ),
        make_message(5, make_timestamp(hours=1), sent_at=make_timestamp()),
    ]
    for batch in (first_batch, second_batch):
        append_to_feed(spark, topic, *batch)
        await_all(
            dashboard.start_risk_windows(
                spark,
                topic,
                RELEASE,
                windows_table,
                untimely_table,
                checkpoint,
                AVAILABLE_NOW,
            )
        )
    assert collect_sorted_tuples(windows_table.read(spark), *windows_table.layout) == [
        (make_timestamp(), 2, 50.0, 60.0)
    ]
    assert column(untimely_table.read(spark), "message_id") == [2, 3, 5]


def test_on_time_message_processed_late_is_counted_and_rewrites_only_its_date_partition(
    spark, topic, checkpoint, tmp_path
):
    windows_table = dashboard.risk_windows_table(f"{tmp_path}/windows")
    untimely_table = BatchTable(
        f"{tmp_path}/untimely", dashboard.UNTIMELY_PREDICTIONS_SCHEMA
    )
    files_per_run = []
    for days in ([0, 30, 31], [0]):
        for day in days:
            append_to_feed(spark, topic, make_message(day, make_timestamp(days=day)))
        await_all(
            dashboard.start_risk_windows(
                spark,
                topic,
                RELEASE,
                windows_table,
                untimely_table,
                checkpoint,
                AVAILABLE_NOW,
            )
        )
        files_per_run.append(set(windows_table.read(spark).inputFiles()))
    assert collect_sorted_tuples(
        windows_table.read(spark), "window_start", "n_rows"
    ) == [
        (make_timestamp(), 2),
        (make_timestamp(days=30), 1),
        (make_timestamp(days=31), 1),
    ]
    assert len(files_per_run[0] & files_per_run[1]) == 2


def test_alert_state_persists_across_blocks_batches_and_crash(
    spark, topic, checkpoint, tmp_path
):
    table = alerts.alerts_table(f"{tmp_path}/alerts")
    rule = alerts.AlertRule(window=3, opens_from=2, closes_at=0, block_rows=2)
    risk_flags = "110100011101"
    messages = [
        make_message(n, payload=payload(age=70 if flag == "1" else 20))
        for n, flag in enumerate(risk_flags)
    ]
    for batch in (messages[:2], messages[2:6], messages[6:]):
        append_to_feed(spark, topic, *batch)
    assert_query_fails(
        alerts.start_alerts(
            spark,
            topic,
            RELEASE,
            FailingSnapshotTable(table),
            checkpoint,
            AVAILABLE_NOW,
            rule,
        )
    )
    alerts.start_alerts(
        spark, topic, RELEASE, table, checkpoint, AVAILABLE_NOW, rule
    ).awaitTermination()
    actual = collect_sorted_tuples(
        table.read(spark),
        "alert_no",
        "opened_by",
        "closed_by",
        "n_messages",
        "peak_level",
    )
    assert actual == [(1, 2, 6, 5, 2), (2, 8, None, 4, 3)]


def test_totals_match_table_after_scoring_batch_is_retried_with_new_release(
    spark, topic, checkpoint, tmp_path
):
    table = BatchTable(f"{tmp_path}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA)
    totals_table = SnapshotTable(
        f"{tmp_path}/totals", dashboard.DASHBOARD_TOTALS_SCHEMA
    )

    def refresh_totals() -> list[tuple]:
        predictions_stream = Feed(table.path, PREDICTIONS_SCHEMA).stream(spark)
        dashboard.start_dashboard_totals(
            predictions_stream, totals_table, f"{checkpoint}/totals", AVAILABLE_NOW
        ).awaitTermination()
        return collect_sorted_tuples(totals_table.read(spark), "prediction", "n_rows")

    append_to_feed(spark, topic, make_message(1), make_message(2), make_message(3))
    assert_query_fails(
        scoring.start_scoring(
            spark,
            topic,
            RELEASE,
            FailingSink(table, 0, 2),
            f"{checkpoint}/scoring",
            AVAILABLE_NOW,
        )
    )
    assert refresh_totals() == [(0, 2)]
    always_positive_release = dataclasses.replace(
        RELEASE, release_id=2, forest=Forest([[make_leaf(0.9)]])
    )
    scoring.start_scoring(
        spark,
        topic,
        always_positive_release,
        table,
        f"{checkpoint}/scoring",
        AVAILABLE_NOW,
    ).awaitTermination()
    stored_counts = collect_sorted_tuples(
        table.read(spark).groupBy("prediction").count(), "prediction", "count"
    )
    assert refresh_totals() == stored_counts == [(0, 2), (1, 1)]


def test_totals_track_prediction_table_across_restarts(
    spark, topic, checkpoint, tmp_path
):
    table = BatchTable(f"{tmp_path}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA)
    totals_table = SnapshotTable(
        f"{tmp_path}/totals", dashboard.DASHBOARD_TOTALS_SCHEMA
    )
    for age, expected in ((20, (1, 20.0)), (30, (2, 25.0))):
        append_to_feed(spark, topic, make_message(age, payload=payload(age=age)))
        scoring.start_scoring(
            spark, topic, RELEASE, table, f"{checkpoint}/scoring", AVAILABLE_NOW
        ).awaitTermination()
        predictions_stream = Feed(table.path, PREDICTIONS_SCHEMA).stream(spark)
        dashboard.start_dashboard_totals(
            predictions_stream, totals_table, f"{checkpoint}/totals", AVAILABLE_NOW
        ).awaitTermination()
        assert collect_sorted_tuples(
            totals_table.read(spark), "n_rows", "mean_age"
        ) == [expected]


def test_outcome_join_retains_unmatched_rows_across_restart(
    spark, checkpoint, tmp_path
):
    predictions_feed = Feed(f"{tmp_path}/scored", PREDICTIONS_SCHEMA)
    reports_feed = Feed(f"{tmp_path}/reported", OUTCOME_REPORTS_SCHEMA)
    matches_table = BatchTable(f"{tmp_path}/matches", outcomes.MATCHES_SCHEMA)
    extra_reports = [
        make_outcome_report(1, 0, make_timestamp(minutes=minutes))
        for minutes in range(20)
    ]
    first_batch = [prediction(1)], [make_outcome_report(2, 1, make_timestamp(days=7))]
    second_batch = [prediction(1), prediction(2, prediction=1.0)], [
        make_outcome_report(1, 1, make_timestamp(days=7)),
        make_outcome_report(1, 1, make_timestamp(days=7.1)),
    ]
    for predictions, reports in (first_batch, second_batch):
        append_to_feed(spark, predictions_feed, *predictions)
        append_to_feed(spark, reports_feed, *reports, *extra_reports)
        streams = predictions_feed.stream(spark), reports_feed.stream(spark)
        outcomes.start_outcome_join(
            *streams, matches_table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_tuples(
        matches_table.read(spark), "message_id", "verdict"
    ) == [(1, "fn"), *[(1, "tn")] * 20, (2, "tp")]


def test_rows_processed_months_late_are_joined_exactly_once_after_crash(
    spark, checkpoint, tmp_path
):
    predictions_feed = Feed(f"{tmp_path}/scored", PREDICTIONS_SCHEMA, files_per_batch=1)
    reports_feed = Feed(
        f"{tmp_path}/reported", OUTCOME_REPORTS_SCHEMA, files_per_batch=1
    )
    matches_table = BatchTable(f"{tmp_path}/matches", outcomes.MATCHES_SCHEMA)
    for scored_id, reported_id, day in ((1, 2, 0), (3, 4, 90), (2, 1, 0)):
        append_to_feed(
            spark,
            predictions_feed,
            prediction(scored_id, scored_at=make_timestamp(days=day)),
        )
        append_to_feed(
            spark,
            reports_feed,
            make_outcome_report(reported_id, 1, make_timestamp(days=day + 1)),
        )

    def start_query(sink):
        return outcomes.start_outcome_join(
            predictions_feed.stream(spark),
            reports_feed.stream(spark),
            sink,
            checkpoint,
            AVAILABLE_NOW,
        )

    assert_query_fails(start_query(FailingSink(matches_table, 2, n_stored=1)))
    start_query(matches_table).awaitTermination()
    assert collect_sorted_tuples(
        matches_table.read(spark), "message_id", "verdict"
    ) == [(1, "fn"), (2, "fn")]


def test_delivery_statistics_read_whole_lines_with_special_characters(
    spark, checkpoint, tmp_path
):
    statistics_table = SnapshotTable(
        f"{tmp_path}/statistics", deliveries.DELIVERY_STATISTICS_SCHEMA
    )
    special_chars = "a\uffff\0\tb"
    write_delivery_csv(
        tmp_path / "inbox" / "a.csv",
        make_csv_line(1, age=10, gender=special_chars),
        make_csv_line(2, remark=f"{special_chars},eleventh"),
    )
    deliveries.start_delivery_statistics(
        spark, f"{tmp_path}/inbox", statistics_table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert collect_sorted_tuples(
        statistics_table.read(spark), "feature", "n_values", "mean_value"
    )[0] == ("age", 1, 10)


def test_delivery_statistics_read_only_new_files_after_restart(
    spark, checkpoint, tmp_path
):
    statistics_table = SnapshotTable(
        f"{tmp_path}/statistics", deliveries.DELIVERY_STATISTICS_SCHEMA
    )
    inbox = tmp_path / "inbox"
    write_delivery_csv(inbox / "a.csv", make_csv_line(1, age=10), "junk")
    deliveries.start_delivery_statistics(
        spark, str(inbox), statistics_table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    write_delivery_csv(inbox / "a.csv", make_csv_line(1, age=99))
    write_delivery_csv(
        inbox / "b.csv", make_csv_line(2, age=20), make_csv_line(3, age=30, bmi="N/A")
    )
    deliveries.start_delivery_statistics(
        spark, str(inbox), statistics_table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    age_stats, _, bmi_stats = collect_sorted_tuples(
        statistics_table.read(spark), *statistics_table.layout
    )
    assert (age_stats, bmi_stats) == (
        ("age", 3, 0, 20, 10, 10, 30),
        ("bmi", 2, 1, 25, 0, 25, 25),
    )


def test_await_all_stops_other_streams_and_reports_failed_stream(
    spark, topic, checkpoint, tmp_path
):
    append_to_feed(spark, topic, make_message(1))
    trigger_interval = timedelta(milliseconds=100)
    count_log = BatchTable(f"{tmp_path}/counts", monitor.COUNT_LOG_SCHEMA)
    failing_sink = FailingSink(
        BatchTable(f"{tmp_path}/predictions", scoring.LIVE_PREDICTIONS_SCHEMA),
        0,
        n_stored=1,
    )
    queries = [
        monitor.start_counting(
            spark, topic, count_log, f"{checkpoint}/counting", trigger_interval
        ),
        scoring.start_scoring(
            spark,
            topic,
            RELEASE,
            failing_sink,
            f"{checkpoint}/scoring",
            trigger_interval,
        ),
    ]
    with pytest.raises(RuntimeError, match="stream scoring"):
        await_all(queries)
    assert not spark.streams.active
