"""Model retraining triggered by incoming outcome reports.

This stream and ``scoring.start_scoring_across_releases`` share only the prediction table and the registry, so
scoring never blocks on training and picks up an improved model in its next micro-batch.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.challenger import Challenger, compare_model_metrics
from riskloom.models.release import Registry, Release
from riskloom.models.training import ForestSettings
from riskloom.operators.cohort import TrainTestSplit
from riskloom.operators.evaluation import (
    class_count_aggregates,
    get_latest_predictions,
    resolve_outcome_labels,
)
from riskloom.operators.keyed import semi_join
from riskloom.schemas import LABEL, MESSAGE_FIELDS, OUTCOME_REPORTS_SCHEMA
from riskloom.sources.feeds import Feed
from riskloom.sources.tables import AppendSink, Batch, BatchTable
from riskloom.sources.topics import FolderTopic
from riskloom.sources.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    create_small_dataframe,
)
from riskloom.streaming.runner import AVAILABLE_NOW, TriggerInterval, start_stream
from riskloom.streaming.scoring import start_scoring_across_releases

log = logging.getLogger(__name__)

DECISIONS_SCHEMA = {
    "decided_at": "timestamp",
    "decision": "string",
    "n_train": "bigint",
    "n_test": "bigint",
    "old_release_id": "bigint",
    "old_roc_area": "double",
    "new_roc_area": "double",
    "new_release_id": "bigint",
}


def _now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Retrainer:
    """Trains a challenger on all scored messages with a known outcome, and releases it if it beats the live model.

    The train/test split hashes the message ID, so a release created here is never evaluated on a message it was
    trained on. Each attempt is recorded as 'released', 'not_better' or 'too_few_cases'.

    The decision is recorded before the release is registered. A batch retried after a crash keeps its decision if it
    has taken effect and is otherwise reprocessed, so a release is never duplicated or left without a decision record.
    """

    predictions: AppendSink
    registry: Registry
    root: str
    settings: ForestSettings = ForestSettings()
    least_cases_per_class: int = 10
    least_gain: float = 0.0

    @property
    def labels(self) -> BatchTable:
        """The table of outcome labels received so far."""
        return BatchTable(f"{self.root}/labels", {"message_id": "bigint", LABEL: "int"})

    @property
    def inputs(self) -> BatchTable:
        """The table of model inputs for labelled messages, each copied once from the predictions."""
        return BatchTable(
            f"{self.root}/inputs", {"message_id": "bigint", **MESSAGE_FIELDS}
        )

    @property
    def decisions(self) -> BatchTable:
        """The decision log, with one row per retraining attempt."""
        return BatchTable(f"{self.root}/decisions", DECISIONS_SCHEMA)

    def start(
        self,
        reports: DataFrame,
        interval: TriggerInterval = timedelta(hours=1),
        clock: Callable[[], datetime] = _now,
    ) -> StreamingQuery:
        """Attempt retraining once per micro-batch of reports. A release goes live at the time returned by ``clock``."""
        spark = reports.sparkSession

        def process_batch(new_reports: DataFrame, batch: Batch) -> None:
            if (
                batch.may_repeat
                and self._is_decided(batch)
                or not self.labels.append(resolve_outcome_labels(new_reports), batch)
            ):
                return
            with scratch_scope():
                decision, release = self._attempt(self._cases(batch), clock)
            self.decisions.append(
                create_small_dataframe(spark, [decision], DECISIONS_SCHEMA), batch
            )
            if release:
                self.registry.add(release)
            log.info("Batch %d: %s", batch.batch_id, decision)

        return start_stream(
            "retraining", reports, process_batch, f"{self.root}/checkpoint", interval
        )

    def _is_decided(self, batch: Batch) -> bool:
        recorded_decisions = (
            self.decisions.read(self.registry.spark)
            .filter(batch.is_stamped())
            .limit(1)
            .toArrow()
            .to_pylist()
        )
        return any(
            row["decision"] != "released"
            or self.registry.holds(row["new_release_id"], row["decided_at"])
            for row in recorded_decisions
        )

    def _cases(self, batch: Batch) -> DataFrame:
        """Return all labelled messages, copying inputs from the predictions only for those not already stored.

        If a report arrives before its message is scored, the lookup is retried in the next batch.
        """
        spark = self.registry.spark
        labels = resolve_outcome_labels(self.labels.read(spark))
        existing_inputs = self.inputs.read(spark).filter(~batch.is_stamped())
        missing_ids = materialize(
            labels.select("message_id").join(
                existing_inputs, "message_id", "left_anti"
            ),
            "wanted-messages",
        )
        matched_predictions = semi_join(
            self.predictions.read(spark), missing_ids, "message_id", missing_ids.count()
        )
        self.inputs.append(get_latest_predictions(matched_predictions), batch)
        labelled_messages = (
            self.inputs.read(spark)
            .select(*self.inputs.layout)
            .join(labels, "message_id")
        )
        return materialize(labelled_messages, "labelled-messages")

    def _attempt(
        self, labelled_messages: DataFrame, clock: Callable[[], datetime]
    ) -> tuple[dict[str, Any], Release | None]:
        split = TrainTestSplit("message_id")
        class_counts = {
            split_name: counts
            for split_name, *counts in labelled_messages.groupBy(split.side())
            .agg(*class_count_aggregates())
            .take(2)
        }
        train_counts = class_counts.get("train", [0])
        test_counts = class_counts.get("test", [0])
        result = {
            "decided_at": clock(),
            "decision": "too_few_cases",
            "n_train": sum(train_counts),
            "n_test": sum(test_counts),
        }
        if min(*train_counts, *test_counts) < self.least_cases_per_class:
            return result, None

        champion = self.registry.live_at(clock()) or self.registry.latest()
        challenger = Challenger.fit(split.train(labelled_messages), self.settings)
        metrics = compare_model_metrics(
            challenger.score_against(champion, split.test(labelled_messages))
        )
        result |= {
            f"{model}_roc_area": roc_auc
            for model, roc_auc in metrics.select("model", "roc_area").take(2)
        }
        result |= {
            "decided_at": clock(),
            "decision": "not_better",
            "old_release_id": champion.release_id,
        }
        if result["new_roc_area"] <= result["old_roc_area"] + self.least_gain:
            return result, None
        release = Release(
            self.registry.next_id(),
            result["decided_at"],
            challenger.preprocessing,
            challenger.forest,
        )
        return (
            result | {"decision": "released", "new_release_id": release.release_id},
            release,
        )


def backtest(
    retrainer: Retrainer, messages: DataFrame, reports: DataFrame, n_periods: int = 7
) -> None:
    """Replay archived messages and reports through a running scoring stream and the retrainer, period by period.

    The messages' time range is split into equal periods. At the end of each, the retrainer processes the reports made
    up to then, and any new release goes live at that simulated time. The last period includes all remaining records.
    """
    spark = messages.sparkSession
    arrived_at = F.col("arrived_at")
    reported_at = F.col("reported_at")
    last_event_time = F.greatest(
        F.col("last"), reports.select(F.max(reported_at)).scalar()
    )
    bounds = messages.agg(
        F.min(arrived_at).alias("first"), F.max(arrived_at).alias("last")
    )
    [time_range] = bounds.withColumn("end", last_event_time).toArrow().to_pylist()
    if time_range["first"] is None:
        return
    cutoffs = [
        time_range["first"]
        + (time_range["last"] - time_range["first"]) * period_index / n_periods
        for period_index in range(1, n_periods)
    ]

    def get_period_index(timestamp: Column) -> Column:
        return sum(
            (F.when(timestamp >= F.lit(cutoff), 1).otherwise(0) for cutoff in cutoffs),
            F.lit(0),
        )

    scratch_dir = create_scratch_folder(spark, "backtest")
    topic = FolderTopic(f"{scratch_dir}/topic")
    report_feed = Feed(f"{scratch_dir}/reports", OUTCOME_REPORTS_SCHEMA)
    scoring_query = start_scoring_across_releases(
        spark,
        topic,
        retrainer.registry,
        retrainer.predictions,
        f"{scratch_dir}/checkpoint",
        timedelta(milliseconds=200),
    )
    try:
        for period_index, period_end in enumerate([*cutoffs, time_range["end"]]):
            topic.append(messages.filter(get_period_index(arrived_at) == period_index))
            # Wait twice: the first call may return after a directory listing that began before the files were written.
            scoring_query.processAllAvailable()
            scoring_query.processAllAvailable()
            report_feed.append(
                reports.filter(get_period_index(reported_at) == period_index)
            )
            retrainer.start(
                report_feed.stream(spark),
                AVAILABLE_NOW,
                clock=lambda now=period_end: now,
            ).awaitTermination()
    finally:
        scoring_query.stop()
