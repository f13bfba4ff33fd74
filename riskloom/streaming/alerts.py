"""Alerts for clinics with a high rate of at-risk predictions in recent screenings.

A message's *level* is the rolling count of at-risk predictions over that message and its clinic's preceding ones.
Alerts use hysteresis: a high level opens one, and only a low level closes it. A stateful function keyed by clinic would
process a large clinic in a single task. To avoid that skew, messages are numbered and split into blocks processed in
parallel, with one row per block propagating the state. Between batches, each clinic's state is stored as one table row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.release import Release
from riskloom.operators.keyed import latest_per_key
from riskloom.operators.messages import clean_messages
from riskloom.operators.ordered import with_running_totals
from riskloom.sources.snapshots import HashPartitioning, TimePartitioning, SnapshotTable
from riskloom.sources.tables import Batch
from riskloom.sources.topics import Topic
from riskloom.sources.workspace import materialize, scratch_scope
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    start_stream,
)

_ALERT_BOUNDARY_FIELDS = {
    "opened_by": "bigint",
    "opened_at": "timestamp",
    "closed_by": "bigint",
    "closed_at": "timestamp",
}
ALERTS_SCHEMA = {
    "clinic_id": "bigint",
    "alert_no": "int",
    **_ALERT_BOUNDARY_FIELDS,
    "n_messages": "bigint",
    "peak_level": "int",
}

# A clinic's latest alert, if any, and the recent predictions needed to compute the next level.
_CLINIC_STATE_SCHEMA = {**ALERTS_SCHEMA, "recent": "array<int>"}

_BLOCK_KEYS = ["clinic_id", "block"]


@dataclass(frozen=True)
class AlertRule:
    """The rolling window size, open and close thresholds, and block size, all measured in messages."""

    window: int = 20
    opens_from: int = 10
    closes_at: int = 5
    block_rows: int = 2**16


def alerts_table(path: str) -> SnapshotTable:
    """Return the alerts table, partitioned by the day each alert opened."""
    return SnapshotTable(path, ALERTS_SCHEMA, TimePartitioning("opened_at"))


def start_alerts(
    spark: SparkSession,
    topic: Topic,
    release: Release,
    output_table: SnapshotTable,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    rule: AlertRule = AlertRule(),
) -> StreamingQuery:
    """Start a stream that scores the topic and upserts alerts as they open, update and close.

    Messages are ordered by batch, then by arrival time. Clinic state is stored under the checkpoint and committed
    last, tagged with the batch name, so a replayed batch either writes the same alerts or is skipped.
    """
    state_table = SnapshotTable(
        f"{checkpoint}/clinics", _CLINIC_STATE_SCHEMA, HashPartitioning("clinic_id")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        session = batch_df.sparkSession
        if batch.name in state_table.tags(session):
            return
        with scratch_scope():
            messages_df = materialize(batch_df, "scored-messages")
            clinics_df = messages_df.select("clinic_id").distinct()
            prior_state_df = state_table.read(
                session, state_table.parts_of(clinics_df)
            ).join(clinics_df, "clinic_id", "left_semi")
            sequenced_df = materialize(
                _assign_sequence_numbers(messages_df, prior_state_df),
                "numbered-messages",
            )
            alerts_df = materialize(
                _build_alerts(_compute_risk_levels(sequenced_df, rule), prior_state_df),
                "changed-alerts",
            )
            output_table.upsert(
                alerts_df.exceptAll(prior_state_df.select(*ALERTS_SCHEMA)),
                ["clinic_id", "alert_no"],
            )
            state_table.upsert(
                _build_clinic_states(sequenced_df, alerts_df, rule),
                ["clinic_id"],
                [batch.name],
            )

    clinic_messages_df = clean_messages(
        topic.stream(spark).filter(F.col("clinic_id").isNotNull())
    )
    at_risk = F.col("prediction").cast("int").alias("at_risk")
    scored_df = release.score(clinic_messages_df).select(
        "clinic_id", "arrived_at", "message_id", at_risk
    )
    return start_stream("alerts", scored_df, process_batch, checkpoint, interval)


def _assign_sequence_numbers(
    messages_df: DataFrame, prior_state_df: DataFrame
) -> DataFrame:
    """Number each clinic's stored and new predictions in ``n_before``. Stored ones have no timestamp and sort first."""
    history_df = prior_state_df.select(
        "clinic_id", F.posexplode("recent").alias("message_id", "at_risk")
    )
    combined_df = messages_df.unionByName(
        history_df, allowMissingColumns=True
    ).withColumn("n", F.lit(1))
    return with_running_totals(
        combined_df, ["clinic_id"], ["arrived_at", "message_id"], ["n"]
    )


def _compute_risk_levels(sequenced_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return messages with a full window, adding ``block``, ``level`` and ``calls_for`` (target state, if any)."""
    position = F.col("n_before")
    first_block, last_block = (
        F.floor((position + offset) / rule.block_rows)
        for offset in (0, rule.window - 1)
    )
    rolling_window = (
        Window.partitionBy(_BLOCK_KEYS)
        .orderBy(position)
        .rowsBetween(1 - rule.window, 0)
    )
    level = F.col("level")
    return (
        sequenced_df.withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("level", F.sum("at_risk").over(rolling_window).cast("int"))
        .filter((F.col("block") == first_block) & (position >= rule.window - 1))
        .withColumn(
            "calls_for",
            F.when(level >= rule.opens_from, True).when(level <= rule.closes_at, False),
        )
    )


def _build_alerts(levels_df: DataFrame, prior_state_df: DataFrame) -> DataFrame:
    """Merge per-block alert fragments into each clinic's latest stored alert and any new alerts."""
    latest_alerts_df = prior_state_df.filter(F.col("alert_no").isNotNull()).withColumn(
        "block", F.lit(-1)
    )
    last_signals_df = (
        levels_df.groupBy(_BLOCK_KEYS)
        .agg(
            F.max_by(
                "calls_for", F.when(F.col("calls_for").isNotNull(), F.col("n_before"))
            ).alias("calls_for")
        )
        .unionByName(
            latest_alerts_df.select(
                *_BLOCK_KEYS, F.col("closed_by").isNull().alias("calls_for")
            )
        )
    )
    prior_blocks_window = (
        Window.partitionBy("clinic_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_states_df = last_signals_df.select(
        *_BLOCK_KEYS,
        F.last("calls_for", True).over(prior_blocks_window).alias("open_on_entry"),
    )

    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("n_before")
    prior_signal = F.last("calls_for", True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    was_open = F.col("was_open")
    opens_alert = ~was_open & F.col("calls_for")
    closes_alert = was_open & ~F.col("calls_for")
    boundary_cols = [
        F.when(event, F.col(name))
        for event in (opens_alert, closes_alert)
        for name in ("message_id", "arrived_at")
    ]
    fragments_df = (
        levels_df.join(entry_states_df, _BLOCK_KEYS)
        .withColumn("was_open", F.coalesce(prior_signal, "open_on_entry", F.lit(False)))
        .withColumn("fragment", F.count_if(opens_alert).over(block_window))
        .filter(was_open | opens_alert)
        .groupBy(*_BLOCK_KEYS, "fragment")
        .agg(
            *[
                F.max(value).alias(name)
                for name, value in zip(_ALERT_BOUNDARY_FIELDS, boundary_cols)
            ],
            F.count("*").alias("n_messages"),
            F.max("level").alias("peak_level"),
            F.count_if(opens_alert).alias("n_opened"),
        )
        .unionByName(
            latest_alerts_df.withColumnRenamed("alert_no", "n_opened").drop("recent"),
            allowMissingColumns=True,
        )
    )
    return (
        with_running_totals(
            fragments_df, ["clinic_id"], ["block", "fragment"], ["n_opened"]
        )
        .groupBy(
            "clinic_id",
            (F.col("n_opened_before") + F.col("n_opened"))
            .cast("int")
            .alias("alert_no"),
        )
        .agg(
            *[F.max(name).alias(name) for name in _ALERT_BOUNDARY_FIELDS],
            F.sum("n_messages").alias("n_messages"),
            F.max("peak_level").alias("peak_level"),
        )
    )


def _build_clinic_states(
    sequenced_df: DataFrame, alerts_df: DataFrame, rule: AlertRule
) -> DataFrame:
    recent_df = (
        sequenced_df.filter(F.col("n_total") - F.col("n_before") < rule.window)
        .groupBy("clinic_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_before", "at_risk")))[
                "at_risk"
            ].alias("recent")
        )
    )
    return materialize(
        recent_df.join(
            latest_per_key(alerts_df, "clinic_id", "alert_no"), "clinic_id", "full"
        ),
        "states",
    )
