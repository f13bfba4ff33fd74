"""Read CSV deliveries as numbered lines.

Spark's CSV reader skips blank lines and does not track line numbers, but a rejected line must be reported with its
file, line number and text. Files are therefore read as text here and split into fields by ``operators.csv_lines``.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.operators.ordered import with_running_totals
from riskloom.schemas import DELIVERY_LINES_SCHEMA
from riskloom.sources.parquet import read_parquet, repartition_small_input
from riskloom.sources.workspace import materialize

_BLOCK_KEYS = ["file_name", "block_start"]


def is_archive(path: str) -> bool:
    """Return whether the path refers to a Parquet archive of numbered lines rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivery lines from CSV files or from a ``.parquet`` archive of previously ingested lines."""
    if is_archive(path):
        return repartition_small_input(read_parquet(spark, path, DELIVERY_LINES_SCHEMA))
    return read_csv_lines(spark, path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number the lines of all files under a path."""
    return assign_line_numbers(scan_lines(spark.read, path))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under a path, each with its file name and block start offset."""
    return reader.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def assign_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Number freshly scanned lines, returning line_id, file_name, line_no (1-based) and other columns such as line_text.

    ``line_id`` is ordered by file path, then line. Large files are read in blocks by many tasks. Each line number is
    the position within its block plus the line count of the preceding blocks, so no single task has to read a whole file.
    """
    # Blocks and positions can differ between scans, so materialize one scan for both uses below.
    lines_df = materialize(
        scanned_df.withColumn("position", F.monotonically_increasing_id()),
        "landed-lines",
    )
    position_in_block = F.col("position") - F.col("first_position") + 1
    return lines_df.join(_compute_block_offsets(lines_df), _BLOCK_KEYS).select(
        (F.col("n_before") + position_in_block).alias("line_id"),
        "file_name",
        (F.col("n_before_in_file") + position_in_block).alias("line_no"),
        *scanned_df.drop(*_BLOCK_KEYS).columns,
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Count the lines preceding each block. The result has at most one row per input split.

    Materializing it gives Spark a known size, so it can be broadcast when small enough, avoiding a shuffle of the lines.
    """
    block_sizes_df = lines_df.groupBy(_BLOCK_KEYS).agg(
        F.count("*").alias("n_lines"), F.min("position").alias("first_position")
    )
    running_totals_df = with_running_totals(
        block_sizes_df, [], _BLOCK_KEYS, ["n_lines"]
    ).withColumnRenamed("n_lines_before", "n_before")
    offset_in_file = F.col("n_before") - F.min("n_before").over(
        Window.partitionBy("file_name")
    )
    offsets_df = running_totals_df.select(
        *_BLOCK_KEYS,
        "first_position",
        "n_before",
        offset_in_file.alias("n_before_in_file"),
    )
    return materialize(offsets_df, "blocks")
