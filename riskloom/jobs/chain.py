"""End-to-end pipeline from CSV deliveries to the dashboard. Each stage reads only persisted upstream outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.cleaning import CleanFolder, clean_lines
from riskloom.jobs.dashboard import refresh_dashboard
from riskloom.jobs.intake import parse_deliveries
from riskloom.jobs.publishing import publish_lines
from riskloom.jobs.releasing import release_model
from riskloom.jobs.training import evaluate_model, train_model
from riskloom.models.release import Registry
from riskloom.models.training import ForestSettings
from riskloom.operators.cohort import TrainTestSplit
from riskloom.operators.dashboard import headline_figures
from riskloom.sources import files
from riskloom.sources.tables import BatchTable
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.runner import AVAILABLE_NOW
from riskloom.streaming.scoring import LIVE_PREDICTIONS_SCHEMA, start_scoring


def run_pipeline(
    spark: SparkSession,
    deliveries_path: str,
    work_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Clean, train, evaluate, release, publish, score the topic and refresh the dashboard under ``work_dir``.

    Returns the dashboard metrics by gender and smoking status, with the holdout recall and specificity.
    """
    clean_folder = CleanFolder(f"{work_dir}/clean")
    model_path = f"{work_dir}/model"
    topic = FolderTopic(f"{work_dir}/topic")
    if files.exists(spark, topic.path):
        raise FileExistsError(
            f"{work_dir} holds an earlier run, whose messages would be sent twice; use a new folder"
        )

    lines = parse_deliveries(spark, deliveries_path)
    clean_lines(lines, clean_folder.root)
    train_model(
        spark,
        clean_folder.table,
        model_path,
        TrainTestSplit("line_id", seed=settings.seed),
        settings,
    )
    holdout_metrics = evaluate_model(spark, clean_folder.table, model_path)
    registry = Registry(spark, f"{work_dir}/releases")
    release_model(clean_folder.root, model_path, registry)

    publish_lines(lines, topic)
    predictions = BatchTable(f"{work_dir}/predictions", LIVE_PREDICTIONS_SCHEMA)
    start_scoring(
        spark,
        topic,
        registry.latest(),
        predictions,
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()

    dashboard_df = refresh_dashboard(spark, predictions, f"{work_dir}/dashboard").rows
    n_at_risk = F.count_if(F.col("prediction") == 1).alias("n_at_risk")
    summary_df = dashboard_df.groupBy("gender", "smoking_status").agg(
        *headline_figures(), n_at_risk
    )
    metric_cols = [
        holdout_metrics.filter(F.col("metric") == name)
        .select("score")
        .scalar()
        .alias(name)
        for name in ("recall", "specificity")
    ]
    return summary_df.select(
        "gender",
        "smoking_status",
        "n_rows",
        "mean_age",
        "n_at_risk",
        "risk_pct",
        *metric_cols,
    )
