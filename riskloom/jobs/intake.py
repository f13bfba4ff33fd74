"""CSV ingestion: validate deliveries and merge them into the cohort of current patient records."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import csv_lines
from riskloom.operators.keyed import latest_per_key
from riskloom.schemas import DELIVERY_FIELDS
from riskloom.session import run_in_parallel
from riskloom.sources import files
from riskloom.sources.deliveries import (
    is_archive,
    assign_line_numbers,
    read_deliveries,
    scan_lines,
)
from riskloom.sources.snapshots import HashPartitioning, SnapshotTable
from riskloom.sources.workspace import materialize, write_table

log = logging.getLogger(__name__)

PATIENT_FIELDS = {
    name: dtype
    for name, dtype in DELIVERY_FIELDS.items()
    if name not in ("patient_id", "remark")
}

# ``line_id`` identifies the line that last updated the patient. It is null until the initial record is replaced.
COHORT_SCHEMA = {
    "patient_id": "bigint",
    "origin": "string",
    **PATIENT_FIELDS,
    "line_id": "bigint",
}


def parse_deliveries(
    spark: SparkSession, deliveries_path: str, record_id: Column | None = None
) -> DataFrame:
    """Return every delivered line, including headers, with its number, status and the typed fields that models use.

    Lines are parsed during the scan and materialized once, without the raw text of accepted lines; cleaning and
    publishing both read that copy. CSV lines are renumbered on every run. If senders assign their own record ids,
    pass ``record_id``, an expression that derives the id from the ten fields, to use it as a stable ``line_id``.
    """

    def parse_lines(lines: DataFrame) -> DataFrame:
        source_record_id = (F.lit(None) if record_id is None else record_id).try_cast(
            "bigint"
        )
        validated_df = csv_lines.validate_records(lines).withColumn(
            "own_id", source_record_id
        )
        return csv_lines.nullify_accepted_text(validated_df).drop(
            "patient_id", "remark"
        )

    if is_archive(deliveries_path):
        parsed_df = materialize(
            parse_lines(read_deliveries(spark, deliveries_path)), "typed-lines"
        )
    else:
        parsed_df = assign_line_numbers(
            parse_lines(scan_lines(spark.read, deliveries_path))
        )
    return parsed_df.withColumn("line_id", F.coalesce("own_id", "line_id")).drop(
        "own_id"
    )


def validate_deliveries(
    spark: SparkSession, deliveries_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into the ``accepted`` and ``quarantine`` tables under ``output`` and return both.

    Files whose header differs from the declared columns are listed in ``header_mismatches``.
    """
    lines = read_deliveries(spark, deliveries_path)
    validated_df = csv_lines.validate_lines(lines)
    accepted_df, quarantine_df, mismatches = run_in_parallel(
        spark,
        lambda: write_table(
            csv_lines.get_accepted_records(validated_df), f"{output}/accepted"
        ),
        lambda: write_table(
            csv_lines.get_rejected_lines(validated_df), f"{output}/quarantine"
        ),
        lambda: write_table(
            csv_lines.find_header_mismatches(lines), f"{output}/header_mismatches"
        ),
    )
    if n_files := mismatches.count():
        log.warning(
            "%d files do not have the declared header; see %s/header_mismatches",
            n_files,
            output,
        )
    return accepted_df, quarantine_df


def get_cohort_table(path: str) -> SnapshotTable:
    """Return the table of current patient records, hash-partitioned by ``patient_id``."""
    return SnapshotTable(path, COHORT_SCHEMA, HashPartitioning("patient_id"))


def initialise_cohort(screenings: DataFrame, cohort_path: str) -> None:
    """Overwrite the cohort with the latest screening for each non-null ``patient_id``."""
    identified_df = screenings.filter(F.col("patient_id").isNotNull())
    latest_df = latest_per_key(identified_df, "patient_id", "record_id")
    lineage_cols = {"origin": F.lit("kept"), "line_id": F.lit(None).cast("bigint")}
    get_cohort_table(cohort_path).replace(latest_df.withColumns(lineage_cols))


def merge_deliveries(
    lines: DataFrame, cohort_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert accepted lines into the cohort, keeping the highest ``line_id`` per patient, and return the cohort.

    The cohort stores that ``line_id``, so merges are idempotent and deliveries may arrive in any order.
    ``origin`` indicates whether a patient's record was kept, replaced or added since the cohort was initialised. Only
    buckets with changed patients are rewritten. Rejected lines are appended to the quarantine unless already there.
    """
    spark = lines.sparkSession
    cohort = get_cohort_table(cohort_path)
    validated_df = csv_lines.validate_lines(lines)
    identified_df = csv_lines.get_accepted_records(validated_df).filter(
        F.col("patient_id").isNotNull()
    )
    incoming_df = latest_per_key(identified_df, "patient_id", "line_id")
    existing_df = cohort.read(spark).select(
        "patient_id", "origin", F.col("line_id").alias("stored_line_id")
    )
    is_newer = F.col("stored_line_id").isNull() | (
        F.col("line_id") > F.col("stored_line_id")
    )
    origin = F.when(F.col("origin").isin("kept", "replaced"), "replaced").otherwise(
        "added"
    )
    upserts = (
        incoming_df.join(existing_df, "patient_id", "left")
        .filter(is_newer)
        .withColumn("origin", origin)
    )

    changes, _ = run_in_parallel(
        spark,
        lambda: materialize(upserts.select(*COHORT_SCHEMA), "cohort-changes"),
        lambda: _add_to_quarantine(
            csv_lines.get_rejected_lines(validated_df), quarantine_path
        ),
    )
    n_changes = changes.count()
    if n_changes:
        cohort.upsert(changes, ["patient_id"])
    log.info("Merged %d patient records into %s", n_changes, cohort_path)
    return cohort.read(spark)


def _add_to_quarantine(rejected_df: DataFrame, path: str) -> None:
    spark = rejected_df.sparkSession
    new_df = rejected_df
    if files.exists(spark, path):
        new_df = rejected_df.join(
            spark.read.schema(rejected_df.schema).parquet(path),
            ["file_name", "line_no"],
            "left_anti",
        )
    new_df.select(*rejected_df.columns).write.parquet(path, mode="append")
