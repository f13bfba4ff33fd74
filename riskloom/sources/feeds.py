"""Streaming Parquet sources: a directory that receives new files, or a replay of a stored table."""

import dataclasses
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import Schema, to_ddl
from riskloom.sources import files
from riskloom.sources.parquet import (
    MIN_PARTITION_BYTES,
    read_parquet,
    repartition_small_input,
)
from riskloom.sources.workspace import create_scratch_folder

# Input bytes per core per micro-batch. Bounds batch size, and thus its state and hot keys, regardless of backlog.
BYTES_PER_TASK = 128 * 2**20


@dataclasses.dataclass(frozen=True)
class Feed:
    """A source of Parquet files consumed in modification time order."""

    path: str
    layout: Schema
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all rows, starting from the earliest file. Without ``files_per_batch``, batches are limited by size."""
        reader = spark.readStream.schema(to_ddl(self.layout)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                BYTES_PER_TASK * spark.sparkContext.defaultParallelism,
            )
        if files.is_file(spark, self.path):
            # A streaming source must be a directory or a glob, so use a glob that matches only this file.
            parent, separator, name = self.path.rpartition("/")
            return repartition_small_input(
                reader.parquet(f"{parent}{separator}{{{name}}}").select(*self.layout),
                [self.path],
            )
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        return reader.parquet(self.path).select(*self.layout)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents as a batch DataFrame."""
        return read_parquet(spark, self.path, self.layout)

    def append(self, df: DataFrame) -> None:
        """Append the rows as new files."""
        df.select(*self.layout).write.parquet(self.path, mode="append")


def create_batched_feed(spark: SparkSession, table: Feed, min_batches: int = 3) -> Feed:
    """Create a feed that streams a stored table in several unordered micro-batches, without a shuffle.

    Batches consist of whole files, so a table with fewer files than ``min_batches`` is first split into more files.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_files = (
        1
        if files.is_file(spark, table.path)
        else files.count_data_files(spark, table.path)
    )
    if n_files < min_batches:
        df = table.read(spark)
        n_files = _target_file_count(spark, table, min_batches)
        output_dir = f"{create_scratch_folder(spark, 'batches')}/rows"
        df.write.option(
            "maxRecordsPerFile", max(1, math.ceil(df.count() / n_files))
        ).parquet(output_dir)
        table = dataclasses.replace(table, path=output_dir)
    return dataclasses.replace(
        table, files_per_batch=min(n_cores, n_files // min_batches)
    )


def replay_table(
    spark: SparkSession, table: Feed, order_by: Sequence[str], min_batches: int = 3
) -> Iterator[Feed]:
    """Replay a stored table ordered by ``order_by``, yielding the same feed after each range is added.

    The caller must drain the feed before advancing, so file modification times do not affect the order. Ties are broken
    by row index within the file, so that even duplicate rows are distributed across tasks.
    """
    n_files = _target_file_count(spark, table, min_batches)
    files_per_range = min(spark.sparkContext.defaultParallelism, n_files // min_batches)
    scratch_dir = create_scratch_folder(spark, "replay")
    partitioned_df = table.read(spark).repartitionByRange(
        n_files, *order_by, "_metadata.row_index"
    )
    range_no = F.format_string(
        "%09d", F.floor(F.spark_partition_id() / files_per_range)
    )
    partitioned_df.withColumn("range", range_no).write.parquet(
        f"{scratch_dir}/waiting", partitionBy="range"
    )

    feed = dataclasses.replace(
        table, path=f"{scratch_dir}/played", files_per_batch=files_per_range
    )
    files.make_folder(spark, feed.path)
    for staged_path in files.glob_paths(spark, f"{scratch_dir}/waiting/range=*"):
        files.rename(
            spark, staged_path, f"{feed.path}/{staged_path.rpartition('/')[2]}"
        )
        yield feed


def _target_file_count(spark: SparkSession, table: Feed, min_batches: int) -> int:
    """Return a file count that keeps the cores busy in every batch while avoiding tiny or oversized files."""
    n_bytes = files.get_size_bytes(spark, table.path)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        1 + n_bytes // (min_batches * MIN_PARTITION_BYTES),
    )
    return max(min_batches * parallelism, math.ceil(n_bytes / BYTES_PER_TASK))
