"""Streams over a CSV landing folder that archive raw lines and maintain running numeric statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import csv_lines
from riskloom.operators.cohort import with_numeric_bmi
from riskloom.operators.profile import compute_numeric_statistics
from riskloom.schemas import NUMERIC_INPUTS
from riskloom.sources.deliveries import assign_line_numbers, scan_lines
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import AppendSink, Batch
from riskloom.sources.workspace import scratch_scope, create_small_dataframe
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    make_append_handler,
    make_overwrite_handler,
    start_stream,
)

DELIVERY_STATISTICS_SCHEMA = {
    "feature": "string",
    "n_values": "bigint",
    "n_missing": "bigint",
    **dict.fromkeys(["mean_value", "std_value", "min_value", "max_value"], "double"),
}

# A carriage return terminates a line, so using it as the delimiter keeps each line in one column.
_NO_SEPARATOR = "\r"

# An archived line's id holds the batch id in the high bits and its position within the batch in the low bits.
_IDS_PER_BATCH = 2**40


def start_archiving(
    spark: SparkSession,
    folder: str,
    archive_sink: AppendSink,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Archive each file's numbered lines once. Later files get higher ids, so they take precedence in patient merges."""
    append_lines = make_append_handler(archive_sink, "lines")

    def archive_batch(lines_df: DataFrame, batch: Batch) -> None:
        id_columns = {
            "line_id": F.col("line_id") + batch.batch_id * _IDS_PER_BATCH,
            "line_no": F.col("line_no").cast("int"),
        }
        with scratch_scope():
            append_lines(assign_line_numbers(lines_df).withColumns(id_columns), batch)

    return start_stream(
        "archiving",
        scan_lines(spark.readStream, folder),
        archive_batch,
        checkpoint,
        interval,
    )


def read_delivery_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the accepted records from existing and new CSV files under a folder. Each file must have a header.

    The CSV reader only skips headers and emits whole lines, so the schema is applied by the same code as in the
    batch pipeline.
    """
    raw_line_options = {"sep": _NO_SEPARATOR, "quote": ""}
    reader = spark.readStream.schema("line_text string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    lines_df = reader.csv(
        folder, header=True, recursiveFileLookup=True, **raw_line_options
    )
    return csv_lines.get_accepted_records(csv_lines.validate_records(lines_df))


def start_delivery_statistics(
    spark: SparkSession,
    folder: str,
    stats_table: SnapshotTable,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Publish counts, mean, standard deviation and range of age, glucose and BMI after each batch of new files.

    The checkpoint stores the running moments and the processed file names, so no file is read twice.
    """
    if not stats_table.exists(spark):
        stats_table.replace(
            compute_numeric_statistics(
                create_small_dataframe(
                    spark, [], dict.fromkeys(NUMERIC_INPUTS, "double")
                )
            )
        )
    stats_df = compute_numeric_statistics(
        with_numeric_bmi(read_delivery_stream(spark, folder, files_per_batch))
    )
    return start_stream(
        "deliveries",
        stats_df,
        make_overwrite_handler(stats_table),
        checkpoint,
        interval,
        "complete",
    )
