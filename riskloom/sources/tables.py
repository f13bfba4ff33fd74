"""Append-only tables with idempotent writes that tolerate retries and partial failures."""

import logging
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import Schema
from riskloom.sources import files
from riskloom.sources.parquet import read_parquet
from riskloom.sources.workspace import (
    materialize,
    scratch_scope,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

BATCH_COLUMNS = {"writer_id": "string", "batch_id": "bigint"}


class Batch(NamedTuple):
    """Identifies one append. ``may_repeat`` is false when the writer knows this is the first attempt."""

    writer_id: str
    batch_id: int
    may_repeat: bool = True

    @property
    def name(self) -> str:
        """The batch identifier, which is stable across retries."""
        return f"{self.writer_id}/{self.batch_id}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this batch's ``writer_id`` and ``batch_id`` as columns."""
        return df.withColumns(
            {
                "writer_id": F.lit(self.writer_id),
                "batch_id": F.lit(self.batch_id).cast("bigint"),
            }
        )

    def is_stamped(self) -> Column:
        """Return a predicate that matches the rows written by this batch."""
        return (F.col("writer_id") == self.writer_id) & (
            F.col("batch_id") == self.batch_id
        )


class AppendSink(Protocol):
    """An idempotent sink that stores each batch once, regardless of retries."""

    def append(self, df: DataFrame, batch: Batch) -> int:
        """Write the batch, replacing any previous attempt, and return its row count."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including their ``writer_id`` and ``batch_id``."""


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one partition per batch.

    A retried batch appends only the rows missing from previous attempts. Files are therefore immutable once visible,
    and a stream reading the folder sees every row exactly once. A retry overwrites its partition only if it lacks a
    row that was already written. An empty batch writes no partition. Batch ids restart with a new checkpoint, so the
    writer id is part of the partition key to prevent overwriting older rows.
    """

    path: str
    layout: Schema

    def append(self, df: DataFrame, batch: Batch) -> int:
        """Write a batch and return its row count."""
        spark = df.sparkSession
        df = df.select(*self.layout)
        partition_path = (
            f"{self.path}/writer_id={batch.writer_id}/batch_id={batch.batch_id}"
        )
        if not (batch.may_repeat and files.exists(spark, partition_path)):
            return self._write(df, batch, "overwrite")
        with scratch_scope():
            incoming_df = materialize(df, "repeated-batch")
            existing_df = read_parquet(spark, partition_path, self.layout)
            if not existing_df.exceptAll(incoming_df).isEmpty():
                log.warning(
                    "%s differs from its earlier attempt, which readers of %s may have seen",
                    batch,
                    self.path,
                )
                return self._write(incoming_df, batch, "overwrite")
            self._write(incoming_df.exceptAll(existing_df), batch, "append")
            return incoming_df.count()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame if no batch has been written."""
        schema = {**self.layout, **BATCH_COLUMNS}
        if not files.exists(spark, self.path):
            return create_small_dataframe(spark, [], schema)
        return read_parquet(spark, self.path, schema)

    def _write(self, df: DataFrame, batch: Batch, mode: str) -> int:
        observation = Observation()
        writer = batch.stamp(
            df.observe(observation, F.count("*").alias("n_rows"))
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, partitionBy=list(BATCH_COLUMNS)
        )
        return observation.get["n_rows"]
