"""Mutable Parquet tables with atomic merges that rewrite only the affected partitions."""

import math
from collections import deque
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import floor_time
from riskloom.schemas import Schema, to_ddl
from riskloom.sources import files
from riskloom.sources.workspace import create_small_dataframe

_MIN_BUCKETS = 8


@dataclass(frozen=True)
class TimePartitioning:
    """Partition by fixed intervals of a timestamp or date. The partition id is the interval start in epoch seconds."""

    column: str
    span: timedelta = timedelta(days=1)


@dataclass(frozen=True)
class HashPartitioning:
    """Partition by the hash of a key. The bucket count grows when the average bucket size exceeds ``max_bytes``."""

    column: str
    max_bytes: int = 2**29


@dataclass(frozen=True)
class _Manifest:
    """Snapshot metadata. ``pieces`` lists the data directories, ``<commit>/rows/part=<n>``, one or more per partition."""

    version: int = 0
    pieces: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    n_buckets: int = _MIN_BUCKETS


def _parse_partition_id(data_dir: str) -> int:
    return int(data_dir.rpartition("=")[2])


class SnapshotTable:
    """A table of versioned snapshots, for merges that need to read the table they modify.

    Each write goes to a new folder and is committed with a versioned manifest, which lists the new data directories
    and the unchanged ones from earlier commits. Readers never see a partial merge, and a failed merge has no effect.
    Assumes a single writer. The writer deletes its own data directories once none of the last ``states_kept``
    snapshots, which slow readers may still be using, references them. ``superseded`` lists those left by earlier runs.
    """

    def __init__(
        self,
        path: str,
        schema: Schema,
        partitioning: TimePartitioning | HashPartitioning | None = None,
        states_kept: int = 12,
    ) -> None:
        self.path = path
        self.layout = schema
        self.parted = partitioning
        self._recent: deque[set[str]] = deque(maxlen=states_kept)
        self._own_pieces: dict[files.ManagedFolder, set[str]] = {}

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any snapshot has been committed."""
        return self._state(spark).version > 0

    def read(
        self, spark: SparkSession, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions. Empty before the first commit."""
        data_dirs = [
            data_dir
            for data_dir in self._state(spark).pieces
            if parts is None or _parse_partition_id(data_dir) in parts
        ]
        if not data_dirs:
            return create_small_dataframe(spark, [], self.layout)
        return spark.read.schema(to_ddl(self.layout)).parquet(
            *[f"{self.path}/{data_dir}" for data_dir in data_dirs]
        )

    def tags(self, spark: SparkSession) -> list[str]:
        """Return the current snapshot's tags, such as the name of the change that produced it."""
        return self._state(spark).tags

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the ids of the partitions that the rows belong to."""
        partition_ids_df = df.select(
            self._part(self._state(df.sparkSession).n_buckets)
        ).distinct()
        return set(partition_ids_df.toArrow()[0].to_pylist())

    def replace(
        self,
        df: DataFrame,
        tags: Iterable[str] = (),
        parts: Collection[int] | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically drop the given partitions (all by default), add the rows and set the tags.

        ``regroup`` rebalances by partition to avoid small files. Disable it for input read partition by partition.
        """
        spark = df.sparkSession
        n_buckets = self._state(spark).n_buckets
        avg_partition_bytes = self._write(df, sorted(tags), parts, n_buckets, regroup)
        if (
            isinstance(self.parted, HashPartitioning)
            and avg_partition_bytes > self.parted.max_bytes
        ):
            n_buckets *= 4 * math.ceil(avg_partition_bytes / self.parted.max_bytes)
            self._write(
                self.read(spark), self.tags(spark), None, n_buckets, regroup=True
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self.replace(df, parts=())

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], tags: Iterable[str] = ()
    ) -> None:
        """Update or insert one row per key, using null-safe matching. A row's key must determine its partition.

        ``updates_df`` is evaluated more than once, so it should be materialized or cached.
        """
        if partition_ids := self.parts_of(updates_df):
            target_df = self.read(updates_df.sparkSession, partition_ids)
            unchanged_df = target_df.join(
                updates_df,
                [target_df[key].eqNullSafe(updates_df[key]) for key in keys],
                "left_anti",
            )
            self.replace(
                unchanged_df.unionByName(updates_df.select(*self.layout)),
                tags,
                partition_ids,
            )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the committed data directories that no retained snapshot references, for manual cleanup."""
        manifest_paths = self._markers(spark)
        referenced_dirs = {
            data_dir
            for path in manifest_paths[-self._recent.maxlen :]
            for data_dir in files.read_json(spark, path)["pieces"]
        }
        committed_dirs = (
            data_dir
            for path in manifest_paths
            for data_dir in self._pieces_in(spark, path.split("/")[-2])
        )
        return [
            f"{self.path}/{data_dir}"
            for data_dir in committed_dirs
            if data_dir not in referenced_dirs
        ]

    def _part(self, n_buckets: int) -> Column:
        if self.parted is None:
            return F.lit(0)
        partition_col = F.col(self.parted.column)
        if isinstance(self.parted, HashPartitioning):
            return F.pmod(F.xxhash64(partition_col), F.lit(n_buckets))
        if self.layout[self.parted.column] == "date":
            partition_col = F.timestamp_seconds(
                F.unix_date(partition_col) * timedelta(days=1).total_seconds()
            )
        return F.coalesce(
            F.unix_seconds(floor_time(partition_col, self.parted.span)), F.lit(0)
        )

    def _write(
        self,
        df: DataFrame,
        tags: list[str],
        parts: Collection[int] | None,
        n_buckets: int,
        regroup: bool,
    ) -> float:
        """Commit a new snapshot and return the average size in bytes of the data directories written."""
        spark = df.sparkSession
        manifest = self._state(spark)
        folder = files.ManagedFolder(
            spark, self.path, f"state-{manifest.version + 1:012d}"
        )
        output_df = df.select(*self.layout, self._part(n_buckets).alias("part"))
        output_df = (
            output_df.hint("rebalance", "part")
            if regroup and self.parted
            else output_df
        )
        output_df.write.parquet(f"{folder.path}/rows", partitionBy="part")

        new_dirs = self._pieces_in(spark, folder.name)
        retained_dirs = (
            []
            if parts is None
            else [
                data_dir
                for data_dir in manifest.pieces
                if _parse_partition_id(data_dir) not in parts
            ]
        )
        temp_path = f"{folder.path}/marker.draft"
        files.write_json(
            spark,
            temp_path,
            asdict(
                _Manifest(
                    manifest.version + 1, retained_dirs + new_dirs, tags, n_buckets
                )
            ),
        )
        files.rename(spark, temp_path, f"{folder.path}/marker.json")

        self._own_pieces[folder] = set(new_dirs)
        self._recent.append({folder.name, *retained_dirs, *new_dirs})
        self._remove_own_superseded()
        return files.get_size_bytes(spark, f"{folder.path}/rows") / max(
            len(new_dirs), 1
        )

    def _remove_own_superseded(self) -> None:
        referenced_dirs = set().union(*self._recent)
        for folder, data_dirs in list(self._own_pieces.items()):
            for data_dir in data_dirs - referenced_dirs:
                folder.remove_child(data_dir.partition("/")[2])
            data_dirs &= referenced_dirs
            if not data_dirs and folder.name not in referenced_dirs:
                folder.remove()
                del self._own_pieces[folder]

    def _pieces_in(self, spark: SparkSession, commit_dir: str) -> list[str]:
        partition_paths = files.glob_paths(
            spark, f"{self.path}/{commit_dir}/rows/part=*"
        )
        return [
            f"{commit_dir}/rows/{path.rpartition('/')[2]}" for path in partition_paths
        ]

    def _markers(self, spark: SparkSession) -> list[str]:
        return files.glob_paths(spark, f"{self.path}/state-*/marker.json")

    def _state(self, spark: SparkSession) -> _Manifest:
        manifest_paths = self._markers(spark)
        return (
            _Manifest(**files.read_json(spark, manifest_paths[-1]))
            if manifest_paths
            else _Manifest()
        )
