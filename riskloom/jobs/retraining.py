"""Create releases from newer data by retraining on live messages or refreshing the deployed forest's node risks."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import to_micros, micros_between
from riskloom.jobs.reporting import Report
from riskloom.models.challenger import Challenger, compare_model_metrics
from riskloom.models.forest import Forest
from riskloom.models.release import Registry
from riskloom.models.training import ForestSettings
from riskloom.operators.cohort import (
    CLASSES,
    EmptyClassError,
    filter_labelled,
    filter_complete,
)
from riskloom.operators.evaluation import resolve_outcome_labels
from riskloom.operators.messages import clean_messages
from riskloom.schemas import LABEL, MODEL_INPUTS
from riskloom.sources.workspace import materialize, create_small_dataframe, write_table

NODE_RISKS_SCHEMA = {
    "tree_no": "int",
    "node_pos": "int",
    "n_rows": "bigint",
    "n_strokes": "bigint",
    "old_risk": "double",
    "new_risk": "double",
}


def retrain(
    messages: DataFrame,
    outcome_reports: DataFrame,
    registry: Registry,
    output: str,
    test_span: timedelta = timedelta(hours=48),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on older labelled messages, evaluate on those in the last ``test_span`` and publish a new release.

    The split is time-based to estimate how the model will perform on future messages. Returns the test
    messages with probabilities from both the deployed and the new model.
    """
    deployed = registry.latest()
    last_arrival = messages.select(F.max("arrived_at")).scalar()
    is_test = (
        micros_between(F.col("arrived_at"), last_arrival) < to_micros(test_span)
    ).alias("is_test")
    labelled_df = (
        clean_messages(messages)
        .select("message_id", *MODEL_INPUTS, is_test)
        .join(resolve_outcome_labels(outcome_reports), "message_id")
    )
    examples = materialize(labelled_df, "labelled-messages")

    challenger = Challenger.fit(examples.filter(~F.col("is_test")), settings)
    scores = write_table(
        challenger.score_against(deployed, examples.filter("is_test")),
        f"{output}/test_scores",
    )
    report = Report(messages.sparkSession)
    report.add_summaries({"Test metrics": compare_model_metrics(scores)})
    release = registry.publish(
        challenger.preprocessing, challenger.forest, datetime.now(UTC)
    )
    report.add("Releases", [{"old": deployed.release_id, "new": release.release_id}])
    report.save(output)
    return scores


def refresh_risks(screenings: DataFrame, registry: Registry) -> DataFrame:
    """Re-estimate the latest release's node risks on all labelled screenings and publish the result.

    The splits and preprocessing are unchanged, so this costs one scan instead of a refit. Both classes have equal total
    weight, and a node that no screening reaches keeps its risk. Returns one ``NODE_RISKS_SCHEMA`` row per node.
    """
    deployed = registry.latest()
    counts = deployed.forest.node_counts(
        deployed.preprocessing.transform(filter_labelled(filter_complete(screenings)))
    )
    total_rows, total_strokes = counts[0][0].tolist()
    for label, class_count in zip(CLASSES, (total_rows - total_strokes, total_strokes)):
        if not class_count:
            raise EmptyClassError(f"class {LABEL} = {label} has no rows")

    trees, rows = [[] for _ in counts], []
    for tree_no, tree in enumerate(deployed.forest.trees):
        for node_pos, (node, (n_rows, n_strokes)) in enumerate(
            zip(tree, counts[tree_no].tolist())
        ):
            positive_weight = n_strokes / total_strokes
            negative_weight = (n_rows - n_strokes) / (total_rows - total_strokes)
            risk = (
                positive_weight / (positive_weight + negative_weight)
                if n_rows
                else node.risk
            )
            trees[tree_no].append(node._replace(risk=risk))
            rows.append(
                dict(
                    zip(
                        NODE_RISKS_SCHEMA,
                        (tree_no, node_pos, n_rows, n_strokes, node.risk, risk),
                    )
                )
            )
    registry.publish(deployed.preprocessing, Forest(trees), datetime.now(UTC))
    return create_small_dataframe(screenings.sparkSession, rows, NODE_RISKS_SCHEMA)
