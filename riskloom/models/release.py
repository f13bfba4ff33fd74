"""Model releases: fitted preprocessing and the forest trained on it, stored together as one row of a Parquet table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.metrics import predicted_class
from riskloom.functions.trees import mean_risk_by_key
from riskloom.models.forest import Forest
from riskloom.models.preprocessing import Preprocessing
from riskloom.schemas import RELEASES_SCHEMA
from riskloom.sources import files
from riskloom.sources.parquet import read_parquet
from riskloom.sources.workspace import create_small_dataframe

# Releases are serialised with each task. At about 200 kB per release, this limit keeps the task size manageable.
MAX_LOADED_RELEASES = 256


@dataclass(frozen=True)
class Release:
    """A model version: everything needed for scoring, plus the time it went live."""

    release_id: int
    saved_at: datetime
    preprocessing: Preprocessing
    forest: Forest

    def probability(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the predicted risk from the seven input columns, replacing any inputs given in ``overrides``."""
        return self.forest.probability(self.preprocessing.features(overrides))

    def score(
        self, records: DataFrame, overrides: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add ``release_id``, ``probability`` and ``prediction``. Scoring is row-wise, so it also works on streams."""
        release_id = F.lit(self.release_id).cast("bigint")
        return with_prediction(
            records.withColumn("release_id", release_id), self.probability(overrides)
        )


def with_prediction(records: DataFrame, probability: Column) -> DataFrame:
    """Add the ``probability`` column and the ``prediction`` derived from it."""
    scored = records.withColumn("probability", probability)
    return scored.withColumn("prediction", predicted_class(F.col("probability")))


def score_as_of(
    records: DataFrame, releases: Sequence[Release], timestamp: Column
) -> DataFrame:
    """Score each record with the release that was live at its timestamp. Scores are null before the first release."""
    newest_first = sorted(
        releases,
        key=lambda release: (release.saved_at, release.release_id),
        reverse=True,
    )
    candidate_ids = [
        F.when(timestamp >= F.lit(release.saved_at), release.release_id)
        for release in newest_first
    ]
    feature_vectors = [
        F.when(
            F.col("release_id") == release.release_id, release.preprocessing.features()
        )
        for release in releases
    ]
    probability = mean_risk_by_key(
        {release.release_id: release.forest.plain_trees for release in releases},
        F.col("release_id"),
        F.coalesce(*feature_vectors, F.lit(None).cast("array<double>")),
    )
    return with_prediction(
        records.withColumn(
            "release_id", F.coalesce(*candidate_ids, F.lit(None).cast("bigint"))
        ),
        probability,
    )


@dataclass(frozen=True)
class Registry:
    """A Parquet-backed model registry. A higher ``release_id`` is newer; ``saved_at`` is when the release went live."""

    spark: SparkSession
    path: str

    def latest(self) -> Release:
        """Return the release with the highest id."""
        return self._first_by(F.desc("release_id"))

    def earliest(self) -> Release:
        """Return the release with the lowest id."""
        return self._first_by(F.asc("release_id"))

    def all(self) -> list[Release]:
        """Return all releases, oldest first."""
        return self._load(self._table())

    def live_between(self, start: datetime, end: datetime) -> list[Release]:
        """Return the releases that were live at any time from ``start`` to ``end``, oldest first."""
        table = self._table()
        saved_at = F.col("saved_at")
        first_live_since = (
            table.filter(saved_at <= F.lit(start)).select(F.max(saved_at)).scalar()
        )
        return self._load(
            table.filter(
                saved_at.between(F.coalesce(first_live_since, F.lit(start)), F.lit(end))
            )
        )

    def live_at(self, timestamp: datetime) -> Release | None:
        """Return the release that was live at ``timestamp``, or None if it precedes the first release."""
        return next(reversed(self.live_between(timestamp, timestamp)), None)

    def next_id(self) -> int:
        """Return the id to assign to the next release."""
        last_id = (
            self._table().agg(F.max("release_id")).first()[0]
            if files.exists(self.spark, self.path)
            else None
        )
        return (last_id or 0) + 1

    def holds(self, release_id: int, saved_at: datetime) -> bool:
        """Return whether the registry contains a release with this ``release_id`` and ``saved_at``."""
        is_match = (F.col("release_id") == release_id) & (
            F.col("saved_at") == F.lit(saved_at)
        )
        return not self._table().filter(is_match).isEmpty()

    def publish(
        self, preprocessing: Preprocessing, forest: Forest, saved_at: datetime
    ) -> Release:
        """Add a release with the next id and return it. Assumes there are no concurrent writers."""
        release = Release(self.next_id(), saved_at, preprocessing, forest)
        self.add(release)
        return release

    def add(self, release: Release) -> None:
        """Append a release without modifying existing ones. The table path must be a directory."""
        trees = [[node._asdict() for node in tree] for tree in release.forest.trees]
        row = {
            "release_id": release.release_id,
            "saved_at": release.saved_at,
            **asdict(release.preprocessing),
        }
        create_small_dataframe(
            self.spark, [row | {"trees": trees}], RELEASES_SCHEMA
        ).write.parquet(self.path, mode="append")

    def copy_to(self, path: str) -> "Registry":
        """Create a writable copy at a new path, for testing releases without modifying the live table."""
        self._table().write.parquet(path)
        return Registry(self.spark, path)

    def _table(self) -> DataFrame:
        return read_parquet(self.spark, self.path, RELEASES_SCHEMA)

    def _first_by(self, sort_order: Column) -> Release:
        releases = self._load(self._table().orderBy(sort_order).limit(1))
        if not releases:
            raise LookupError(f"{self.path} holds no release")
        return releases[0]

    def _load(self, releases_df: DataFrame) -> list[Release]:
        rows = (
            releases_df.limit(MAX_LOADED_RELEASES + 1)
            .toArrow()
            .sort_by("release_id")
            .to_pylist()
        )
        if len(rows) > MAX_LOADED_RELEASES:
            raise ValueError(
                f"more than {MAX_LOADED_RELEASES} releases of {self.path} are needed at once"
            )
        return [
            Release(
                row["release_id"],
                row["saved_at"],
                Preprocessing.from_row(row),
                Forest.from_rows(row["trees"]),
            )
            for row in rows
        ]
