"""Dashboard queries over the stored predictions, using the default filters."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.draws import assign_random_bucket
from riskloom.jobs.dashboard import refresh_dashboard
from riskloom.operators import dashboard
from riskloom.operators.dashboard import DashboardFilter
from riskloom.plans import shared_sql as sql
from riskloom.schemas import (
    CATEGORICAL_INPUTS,
    MESSAGE_FIELDS,
    NUMERIC_INPUTS,
    PREDICTIONS_SCHEMA,
)
from riskloom.sources.database import Database, DatabaseTable, embedded_database
from riskloom.sources.dataset import read_table, table_path
from riskloom.sources.tables import Batch, BatchTable
from riskloom.sources.workspace import create_run_folder

DATABASE_URL_SETTING = "spark.riskloom.database.url"

_DASHBOARD_ROWS_CTE = f"""{sql.PREDICTIONS_CTE},
shown AS (SELECT * REPLACE (if(isfinite(bmi), bmi, NULL) AS bmi) FROM predictions WHERE {sql.DASHBOARD_FILTER})"""


def _read_dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return DashboardFilter().apply(read_table(spark, data_dir, "stored_predictions"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return the KPIs and the rows of its five breakdown panels."""
    table = BatchTable(table_path(data_dir, "stored_predictions"), PREDICTIONS_SCHEMA)
    return refresh_dashboard(spark, table, create_run_folder(spark, "dashboard")).panels


DASHBOARD_REFRESH_SQL = f"WITH {_DASHBOARD_ROWS_CTE}\n" + " UNION ALL ".join(
    f"""
    SELECT '{panel}' AS panel, {item_expr} AS item, count(*) AS n_rows, count(*) FILTER (prediction = 0) AS n_no_risk,
        count(*) FILTER (prediction = 1) AS n_at_risk,
        100 * count(*) / (SELECT nullif(count(*), 0) FROM shown) AS share_pct,
        100 * avg(prediction) AS risk_pct, avg(age) AS mean_age
    FROM shown {"" if panel == "total" else "GROUP BY 2"}
    """
    for panel, item_expr in {
        "total": "'all'",
        "prediction": "prediction::INT::TEXT",
        "gender": "gender",
        "smoking_status": "smoking_status",
        "hypertension": "hypertension::TEXT",
        "heart_disease": "heart_disease::TEXT",
    }.items()
)


def dashboard_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three KPIs for every combination of age range and class filter."""
    return dashboard.figures_for_every_filter(
        read_table(spark, data_dir, "stored_predictions")
    )


DASHBOARD_FILTER_KPIS_SQL = """
WITH settings AS (
    SELECT a.age::INT AS age_from, b.age::INT AS age_to, unnest(['0', '1', '0,1']) AS classes
    FROM range(101) AS a(age) JOIN range(101) AS b(age) ON a.age <= b.age
),
cells AS (SELECT age, prediction, count(*) AS n FROM stored_predictions WHERE prediction IN (0, 1) GROUP BY ALL)
SELECT age_from, age_to, classes, coalesce(sum(n), 0)::BIGINT AS n_rows,
    100 * sum(n * prediction) / sum(n) AS risk_pct, sum(n * age) / sum(n) AS mean_age
FROM settings LEFT JOIN cells ON age BETWEEN age_from AND age_to AND contains(classes, prediction::INT::TEXT)
GROUP BY age_from, age_to, classes
"""


def risk_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted risk and mean age per five-minute window of scoring time, in time order."""
    return dashboard.risk_series(_read_dashboard_rows(spark, data_dir))


RISK_OVER_TIME_SQL = f"""
WITH {_DASHBOARD_ROWS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTES, scored_at) AS bucket_start, count(*) AS n_rows,
    100 * avg(prediction) AS risk_pct, avg(age) AS mean_age
FROM shown GROUP BY ALL ORDER BY bucket_start
"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent predictions."""
    return dashboard.latest_rows(_read_dashboard_rows(spark, data_dir))


LATEST_PREDICTIONS_SQL = f"""
WITH {_DASHBOARD_ROWS_CTE}
SELECT row_number() OVER (ORDER BY scored_at DESC, message_id DESC)::INT AS place, message_id, {sql.INPUT_COLUMNS},
    prediction, scored_at
FROM shown QUALIFY place <= 10
"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of the age vs. glucose scatter plot."""
    return dashboard.points(_read_dashboard_rows(spark, data_dir))


SCATTER_POINTS_SQL = f"WITH {_DASHBOARD_ROWS_CTE} SELECT age, avg_glucose_level, prediction, bmi, smoking_status, gender FROM shown"


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the age vs. glucose scatter plot into bins of 5 years by 10 mg/dL."""
    return dashboard.point_density(_read_dashboard_rows(spark, data_dir))


SCATTER_DENSITY_SQL = f"""
WITH {_DASHBOARD_ROWS_CTE}
SELECT age // 5 * 5 AS age_from, floor(avg_glucose_level / 10) * 10 AS glucose_from, count(*) AS n_rows,
    count(*) FILTER (prediction = 1) AS n_at_risk, 100 * avg(prediction) AS risk_pct, avg(bmi) AS mean_bmi
FROM shown WHERE isfinite(avg_glucose_level) GROUP BY ALL
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 1,000 messages per predicted class for the age vs. glucose plot."""
    sampled = dashboard.point_sample(read_table(spark, data_dir, "stored_predictions"))
    return sampled.select(
        "prediction",
        "draw_no",
        "message_id",
        *NUMERIC_INPUTS,
        *CATEGORICAL_INPUTS,
        "scored_at",
    )


def database_append_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all predictions into a new database table in several appends, then read the dashboard rows back.

    Connects to ``spark.riskloom.database.url``. If that is unset, falls back to an embedded database,
    which only works with a local session.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        database = Database.signed_in_from(os.environ, url)
    else:
        database = embedded_database(spark, create_run_folder(spark, "embedded"))
    schema = {
        name: PREDICTIONS_SCHEMA[name]
        for name in ("message_id", *MESSAGE_FIELDS, "prediction", "scored_at")
    }
    table = DatabaseTable(
        database, f"predictions_{uuid.uuid4().hex}", schema, indexed=False
    )

    predictions = read_table(spark, data_dir, "stored_predictions")
    n_appends = 3
    for batch_id in range(1, n_appends + 1):
        batch_df = predictions.filter(
            assign_random_bucket(F.col("message_id"), n_appends, "append") == batch_id
        )
        table.append(batch_df, Batch("load", batch_id, may_repeat=False))
    table.create_indexes(spark)
    return DashboardFilter().apply(table.read(spark)).select(*schema)


DATABASE_APPEND_AND_READ_SQL = f"""
WITH {_DASHBOARD_ROWS_CTE}
SELECT message_id, {sql.INPUT_COLUMNS}, prediction, scored_at
FROM (SELECT * REPLACE (if(isfinite(avg_glucose_level), avg_glucose_level, NULL) AS avg_glucose_level) FROM shown)
"""
