"""Versioned score history per patient across the cohort and later deliveries, with changes in risk class."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.release import Release
from riskloom.operators import csv_lines
from riskloom.operators.cohort import filter_complete
from riskloom.operators.keyed import semi_join
from riskloom.operators.ordered import with_running_totals
from riskloom.schemas import DELIVERY_FIELDS, MODEL_INPUTS
from riskloom.sources.snapshots import HashPartitioning, SnapshotTable
from riskloom.sources.workspace import materialize, scratch_scope

# A patient's records are sorted by source table, in this order, and then by source id.
SOURCE_TABLES = ["screenings", "screening_lines"]

# Skew threshold: the most records to sort in one task. Only placeholder ids shared by many records exceed it.
MAX_RECORDS_IN_TASK = 100_000

_SOURCE_FIELDS = {"source_table": "string", "source_id": "bigint"}
_SCORE_FIELDS = {"probability": "double", "prediction": "double"}
_INPUT_FIELDS = {name: DELIVERY_FIELDS[name] for name in MODEL_INPUTS} | {
    "bmi": "double"
}
_ORDER_COLUMNS = ["source_no", "source_id"]

SCORED_RECORDS_SCHEMA = {
    "patient_id": "bigint",
    **_SOURCE_FIELDS,
    **_INPUT_FIELDS,
    **_SCORE_FIELDS,
}
VERSIONS_SCHEMA = {
    "patient_id": "bigint",
    "version_no": "int",
    **_SOURCE_FIELDS,
    "n_records": "bigint",
    **_SCORE_FIELDS,
    "risk_change": "string",
    "is_current": "boolean",
}


def versions(records: DataFrame) -> DataFrame:
    """Collapse each run of a patient's consecutive records with equal inputs into one ``VERSIONS_SCHEMA`` row.

    Records are first counted per patient. Only skewed keys take the slower distributed path; the rest need one shuffle.
    """
    records = records.withColumn(
        "source_no", F.array_position(F.lit(SOURCE_TABLES), F.col("source_table"))
    )
    counts = records.groupBy("patient_id").count()
    skewed_keys = materialize(
        counts.filter(F.col("count") > MAX_RECORDS_IN_TASK).select("patient_id"),
        "crowded-patients",
    )
    if skewed_keys.isEmpty():
        return _build_versions_windowed(records)
    regular_df, skewed_df = (
        records.join(F.broadcast(skewed_keys), "patient_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _build_versions_windowed(regular_df).unionByName(
        _build_versions_distributed(skewed_df)
    )


def _risk_change(previous_prediction: Column) -> Column:
    delta = F.col("prediction") - previous_prediction
    return (
        F.when(delta > 0, "rose")
        .when(delta < 0, "fell")
        .when(delta == 0, "same")
        .otherwise("first")
    )


def _build_versions_windowed(records: DataFrame) -> DataFrame:
    """Build versions by shuffling each patient's records to a single task, which evaluates both windows."""
    record_window = Window.partitionBy("patient_id").orderBy(*_ORDER_COLUMNS)
    unbounded_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    inputs = F.struct(*_INPUT_FIELDS)
    version_starts = records.withColumns(
        {
            "records_before": F.row_number().over(record_window) - 1,
            "records_total": F.count("*").over(unbounded_window),
            "risk_change": _risk_change(F.lag("prediction").over(record_window)),
            "opens": ~inputs.eqNullSafe(F.lag(inputs).over(record_window)),
        }
    ).filter("opens")

    version_window = Window.partitionBy("patient_id").orderBy("records_before")
    end = F.lead("records_before").over(version_window)
    return _to_versions(
        version_starts.withColumns(
            {"version_no": F.row_number().over(version_window), "end": end}
        )
    )


def _build_versions_distributed(records: DataFrame) -> DataFrame:
    """Build versions with distributed row numbering and self-joins, so no task sorts all of a patient's records."""
    numbered_df = with_running_totals(
        records.withColumn("records", F.lit(1)),
        ["patient_id"],
        _ORDER_COLUMNS,
        ["records"],
    )
    numbered_df = materialize(
        numbered_df.withColumn("inputs", F.struct(*_INPUT_FIELDS)), "numbered-records"
    )
    previous_df = numbered_df.select(
        "patient_id",
        (F.col("records_before") + 1).alias("records_before"),
        F.struct("inputs", "prediction").alias("last"),
    )
    version_starts = numbered_df.join(
        previous_df, ["patient_id", "records_before"], "left"
    ).filter(~F.col("inputs").eqNullSafe(F.col("last.inputs")))
    version_starts = version_starts.withColumn(
        "risk_change", _risk_change(F.col("last.prediction"))
    ).drop(*_INPUT_FIELDS, "inputs", "last")

    numbered_starts = with_running_totals(
        version_starts.withColumn("runs", F.lit(1)),
        ["patient_id"],
        ["records_before"],
        ["runs"],
    )
    version_ends = numbered_starts.select(
        "patient_id",
        F.col("runs_before").alias("version_no"),
        F.col("records_before").alias("end"),
    )
    numbered_starts = numbered_starts.withColumn("version_no", F.col("runs_before") + 1)
    return _to_versions(
        numbered_starts.join(version_ends, ["patient_id", "version_no"], "left")
    )


def _to_versions(version_starts: DataFrame) -> DataFrame:
    """Build version rows from their first records. ``end`` is the next version's ``records_before``, or null."""
    return version_starts.withColumns(
        {
            "version_no": F.col("version_no").cast("int"),
            "n_records": F.coalesce("end", "records_total") - F.col("records_before"),
            "is_current": F.col("end").isNull(),
        }
    ).select(*VERSIONS_SCHEMA)


@dataclass(frozen=True)
class PatientHistory:
    """The ``records`` and ``versions`` tables under ``root``, hash-partitioned by ``patient_id``.

    Only complete records with a patient id are included. All of them are retained, so loads are idempotent and may
    run in any order. Versions are written before their records, so an interrupted load can safely be rerun.
    """

    root: str
    release: Release

    def add_screenings(self, screenings: DataFrame) -> DataFrame:
        """Add typed screenings and return all versions."""
        return self._add(screenings, SOURCE_TABLES[0], "record_id")

    def add_deliveries(self, lines: DataFrame) -> DataFrame:
        """Validate numbered lines, add the accepted records and return all versions."""
        return self._add(
            csv_lines.get_accepted_records(csv_lines.validate_lines(lines)),
            SOURCE_TABLES[1],
            "line_id",
        )

    def _add(self, df: DataFrame, source_table: str, id_column: str) -> DataFrame:
        spark = df.sparkSession
        records_table = SnapshotTable(
            f"{self.root}/records",
            SCORED_RECORDS_SCHEMA,
            HashPartitioning("patient_id"),
        )
        versions_table = SnapshotTable(
            f"{self.root}/versions", VERSIONS_SCHEMA, HashPartitioning("patient_id")
        )
        source_cols = {
            "source_table": F.lit(source_table),
            "source_id": F.col(id_column),
        }
        incoming_df = (
            filter_complete(df)
            .filter(F.col("patient_id").isNotNull())
            .withColumns(source_cols)
        )
        with scratch_scope():
            unseen_df = incoming_df.join(
                records_table.read(spark), list(_SOURCE_FIELDS), "left_anti"
            )
            new_df = materialize(
                self.release.score(unseen_df).select(*SCORED_RECORDS_SCHEMA),
                "new-records",
            )
            if n_new := new_df.count():
                existing_df = semi_join(
                    records_table.read(spark, records_table.parts_of(new_df)),
                    new_df,
                    "patient_id",
                    n_new,
                )
                buckets = versions_table.parts_of(new_df)
                affected_patients = new_df.select("patient_id").distinct()
                unchanged_df = versions_table.read(spark, buckets).join(
                    affected_patients, "patient_id", "left_anti"
                )
                versions_table.replace(
                    unchanged_df.unionByName(versions(existing_df.unionByName(new_df))),
                    parts=buckets,
                )
                records_table.append(new_df)
        return versions_table.read(spark)
