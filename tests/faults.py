"""Fault injection helpers for testing the state that jobs leave behind after a failure."""

from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import AppendSink, Batch

INJECTED_FAILURE_MESSAGE = "made-up failure"


@dataclass(frozen=True)
class FailingSink:
    """Forwards batches to a table, but fails batch ``batch_id`` after writing only its first ``n_stored`` rows."""

    table: AppendSink
    batch_id: int
    n_stored: int

    def append(self, df: DataFrame, batch: Batch) -> int:
        if batch.batch_id != self.batch_id:
            return self.table.append(df, batch)
        self.table.append(df.limit(self.n_stored), batch)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class FailingSnapshotTable(SnapshotTable):
    """Raises after each write is committed, so the stream never records the write as successful."""

    def __init__(self, table: SnapshotTable) -> None:
        super().__init__(table.path, table.layout, table.parted)

    def replace(self, *args, **options) -> None:
        super().replace(*args, **options)
        raise OSError(INJECTED_FAILURE_MESSAGE)


def fail_first_task_attempts(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Pass rows through, failing each task's first attempt after its last row. Each failure writes a marker file."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / f"died-{task_context.taskAttemptId()}").touch()
            raise OSError(INJECTED_FAILURE_MESSAGE)

    return df.mapInArrow(fail_first_attempt, df.schema)
