"""Queries over the archived lines of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs import intake
from riskloom.operators import csv_lines
from riskloom.plans import shared_sql as sql
from riskloom.plans.inputs import read_repartitioned_table
from riskloom.schemas import DELIVERY_FIELDS
from riskloom.sources.dataset import read_table, table_path
from riskloom.sources.workspace import create_run_folder


def csv_read_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered line's validation status and, for accepted lines, its typed fields."""
    output_dir = create_run_folder(spark, "validated")
    accepted, quarantine = intake.validate_deliveries(
        spark, table_path(data_dir, "screening_lines"), output_dir
    )
    valid = accepted.select(
        "line_id", F.lit(csv_lines.STATUS_OK).alias("status"), *DELIVERY_FIELDS
    )
    return valid.unionByName(
        quarantine.select("line_id", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


CSV_READ_VALIDATE_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE}
SELECT line_id, status, accepted.* EXCLUDE (line_id) FROM checked LEFT JOIN accepted USING (line_id)
"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and check their compatibility with the declared schema."""
    return csv_lines.infer_types(
        read_repartitioned_table(spark, data_dir, "screening_lines")
    )


CSV_INFER_TYPES_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE},
cells AS (
    SELECT file_name, unnest(f) AS cell, unnest({list(DELIVERY_FIELDS)}) AS column_name,
        unnest({list(DELIVERY_FIELDS.values())}) AS declared
    FROM split WHERE len(f) = 10
),
inferred AS (
    SELECT file_name, column_name, declared, count(cell) AS n_values, CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({sql.parse_integer("cell", "INT")}) THEN 'int'
        WHEN count({sql.parse_integer("cell", "BIGINT")}) THEN 'bigint'
        WHEN count({sql.parse_decimal("cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
        ['int', 'bigint', 'double', 'string'] AS widening
    FROM cells GROUP BY file_name, column_name, declared
)
SELECT file_name, column_name, n_values, inferred_type,
    n_values = 0 OR list_position(widening, inferred_type) <= list_position(widening, declared) AS fits_schema
FROM inferred
"""


def merge_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the existing screenings and return the latest record for each patient."""
    run_dir = create_run_folder(spark, "cohort")
    intake.initialise_cohort(
        read_table(spark, data_dir, "screenings"), f"{run_dir}/cohort"
    )
    lines = read_repartitioned_table(spark, data_dir, "screening_lines")
    return intake.merge_deliveries(
        lines, f"{run_dir}/cohort", f"{run_dir}/quarantine"
    ).drop("line_id")


MERGE_CSV_DELIVERY_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE},
versions AS (SELECT * FROM screenings UNION ALL BY NAME SELECT * FROM accepted)
SELECT patient_id,
    CASE WHEN line_id IS NULL THEN 'kept'
        WHEN count(record_id) OVER (PARTITION BY patient_id) > 0 THEN 'replaced' ELSE 'added' END AS origin,
    gender, age, hypertension, heart_disease, avg_glucose_level, bmi, smoking_status, stroke
FROM versions WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY line_id DESC NULLS LAST, record_id DESC) = 1
"""
