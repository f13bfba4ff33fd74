"""Dashboard jobs that write small tables any front end can render without querying the predictions."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import dashboard
from riskloom.operators.dashboard import DAILY_SUMMARY_KEYS, DashboardFilter
from riskloom.schemas import MESSAGE_FIELDS, PREDICTIONS_SCHEMA
from riskloom.session import run_in_parallel
from riskloom.sources import files
from riskloom.sources.snapshots import TimePartitioning, SnapshotTable
from riskloom.sources.tables import AppendSink, BatchTable
from riskloom.sources.workspace import materialize, scratch_scope, write_table

log = logging.getLogger(__name__)

DAILY_COUNT_FIELDS = {
    "n_rows": "bigint",
    "n_hypertension": "bigint",
    "n_heart_disease": "bigint",
}
DAILY_SUMMARY_SCHEMA = {
    "scored_on": "date",
    **{name: PREDICTIONS_SCHEMA[name] for name in DAILY_SUMMARY_KEYS[1:]},
    **DAILY_COUNT_FIELDS,
}


@dataclass(frozen=True)
class Dashboard:
    """Result of a dashboard refresh: the headline text, the filtered rows and the tables derived from them."""

    headline: str
    rows: DataFrame
    panels: DataFrame
    series: DataFrame
    latest: DataFrame

    @property
    def points(self) -> DataFrame:
        """Data points for the age and glucose chart."""
        return dashboard.points(self.rows)


def refresh_dashboard(
    spark: SparkSession,
    table: AppendSink,
    output: str,
    row_filter: DashboardFilter = DashboardFilter(),
) -> Dashboard:
    """Compute all panels from a Parquet or database table, filtered by age range and class.

    All panels and points reflect one consistent snapshot, even while the scoring stream appends. A Parquet table's
    files are listed once and are immutable, so only the small panels are written. A database offers no such guarantee
    across connections, so its filtered rows are copied first.
    """
    filtered_df = row_filter.apply(table.read(spark)).select(
        "message_id", *MESSAGE_FIELDS, "prediction", "scored_at"
    )
    snapshot_df = (
        filtered_df
        if isinstance(table, BatchTable)
        else write_table(filtered_df, f"{output}/rows")
    )
    panels, series, latest = run_in_parallel(
        spark,
        lambda: write_table(dashboard.panels(snapshot_df), f"{output}/panels"),
        lambda: write_table(dashboard.risk_series(snapshot_df), f"{output}/series"),
        lambda: write_table(dashboard.latest_rows(snapshot_df), f"{output}/latest"),
    )

    totals = panels.filter(F.col("panel") == "total").first()
    headline = "No predictions to show"
    if totals["n_rows"]:
        headline = "{n_rows} predictions, mean risk {risk_pct:.2f}%, mean age {mean_age:.1f}".format(
            **totals.asDict()
        )
    log.info("%s", headline)
    return Dashboard(
        headline,
        snapshot_df,
        panels,
        series.orderBy("bucket_start"),
        latest.orderBy("place"),
    )


def merge_increment(
    increment: DataFrame, increment_id: str, summary_path: str
) -> DataFrame:
    """Merge new predictions into the stored daily summary and return the summary.

    Rows count towards their scoring date, however late they arrive, and only those date partitions are rewritten.
    The merge is idempotent: the summary is committed atomically with the id of its latest increment, and the next
    merge first writes a marker file for that id, so a redelivered increment is skipped.
    """
    spark = increment.sparkSession
    summary = SnapshotTable(
        summary_path, DAILY_SUMMARY_SCHEMA, TimePartitioning("scored_on")
    )

    def get_marker_path(merged_id: str) -> str:
        return f"{summary_path}/receipts/{hashlib.sha256(merged_id.encode()).hexdigest()}.json"

    for merged_id in summary.tags(spark):
        files.write_json(spark, get_marker_path(merged_id), merged_id)
    if files.exists(spark, get_marker_path(increment_id)):
        log.info("Increment %s is already in %s", increment_id, summary_path)
        return summary.read(spark)
    with scratch_scope():
        increment_summary = materialize(
            dashboard.daily_summary(DashboardFilter().apply(increment)), "increment"
        )
        affected_days = summary.parts_of(increment_summary)
        combined_df = summary.read(spark, affected_days).unionByName(increment_summary)
        merged_df = combined_df.groupBy(*DAILY_SUMMARY_KEYS).agg(
            *[F.sum(name).alias(name) for name in DAILY_COUNT_FIELDS]
        )
        summary.replace(merged_df, [increment_id], parts=affected_days)
    return summary.read(spark)
