"""Read Parquet tables with explicit schemas."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import Schema, to_ddl
from riskloom.sources import files

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 2**20

# Minimum compressed input size that justifies a separate task when every row is parsed or scored.
MIN_PARTITION_BYTES = 2**17


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files with the given schema, dropping partition columns that are not in it."""
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def repartition_small_input(
    df: DataFrame, paths: Sequence[str] | None = None
) -> DataFrame:
    """Repartition input from a few small files by its first column to parallelize expensive per-row work.

    Larger inputs already split into enough tasks and are returned unchanged. Streaming inputs require ``paths``.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = paths or [unquote(uri) for uri in df.inputFiles()]
    if len(paths) >= n_cores:
        return df
    n_bytes = sum(files.get_size_bytes(spark, path) for path in paths)
    n_tasks = min(n_cores, n_bytes // MIN_PARTITION_BYTES)
    return (
        df.repartition(n_tasks, df.columns[0])
        if n_tasks > len(paths) + n_bytes // _MIN_SPLIT_BYTES
        else df
    )
