"""Run the counting, preprocessing and scoring streams concurrently on one topic and reconcile their outputs."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import total
from riskloom.models.release import Release
from riskloom.sources.tables import BatchTable
from riskloom.sources.topics import Topic
from riskloom.streaming.monitor import (
    COUNT_LOG_SCHEMA,
    start_counting,
    with_arrival_hour,
)
from riskloom.streaming.preprocessing import PREPROCESSED_SCHEMA, start_preprocessing
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    await_all,
)
from riskloom.streaming.scoring import LIVE_PREDICTIONS_SCHEMA, start_scoring


@dataclass(frozen=True)
class Consumers:
    """The three consumers, with their tables and checkpoints under one root folder."""

    root: str

    @property
    def count_log(self) -> BatchTable:
        """The output table of the counting stream."""
        return BatchTable(f"{self.root}/count_log", COUNT_LOG_SCHEMA)

    @property
    def preprocessed(self) -> BatchTable:
        """The output table of the preprocessing stream."""
        return BatchTable(f"{self.root}/preprocessed", PREPROCESSED_SCHEMA)

    @property
    def predictions(self) -> BatchTable:
        """The output table of the scoring stream."""
        return BatchTable(f"{self.root}/predictions", LIVE_PREDICTIONS_SCHEMA)

    def run(
        self,
        spark: SparkSession,
        topic: Topic,
        release: Release,
        interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    ) -> None:
        """Run all three streams until they finish or one fails. Separate checkpoints let them run independently."""
        start_functions = {
            "counting": partial(start_counting, spark, topic, self.count_log),
            "preprocessing": partial(
                start_preprocessing,
                spark,
                topic,
                release.preprocessing,
                self.preprocessed,
            ),
            "scoring": partial(start_scoring, spark, topic, release, self.predictions),
        }
        with ExitStack() as stack:
            queries = []
            for name, start_query in start_functions.items():
                queries.append(start_query(f"{self.root}/checkpoints/{name}", interval))
                stack.callback(queries[-1].stop)
            await_all(queries)

    def reconcile(self, spark: SparkSession) -> DataFrame:
        """Count received, preprocessed, scored and at-risk messages per arrival hour to show drop-off by stage."""
        stage_dfs = [
            self.count_log.read(spark).select(
                "hour_start", F.col("n_messages").alias("n_received")
            ),
            with_arrival_hour(self.preprocessed.read(spark)).select(
                "hour_start", F.lit(1).alias("n_preprocessed")
            ),
            with_arrival_hour(self.predictions.read(spark)).select(
                "hour_start",
                F.lit(1).alias("n_scored"),
                F.col("prediction").cast("int").alias("n_at_risk"),
            ),
        ]
        funnel_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs
        )
        return funnel_df.groupBy("hour_start").agg(
            *[total(F.col(name)).alias(name) for name in funnel_df.columns[1:]]
        )
