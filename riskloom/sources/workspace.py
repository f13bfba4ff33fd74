"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schemas import Schema, to_ddl
from riskloom.session import is_local
from riskloom.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_run_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for one run's tables, models and checkpoints. It persists after the application exits."""
    return ManagedFolder(spark, get_shared_folder(spark), purpose).path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for intermediate data, deleted when the active ``scratch_scope`` (or the application) exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), purpose)
    if scope := _active_scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit, so long-running streams do not accumulate temporary data."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as a Parquet table, overwriting any existing one, and read it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch storage to truncate lineage. Unlike a cache, the result survives executor loss."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], layout: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters. Arrow avoids starting a Python worker."""
    schema = StructType.fromDDL(to_ddl(layout))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema)), schema
    )
