"""Shared CLI option definitions. Each option has the same meaning in every command that accepts it."""

import inspect
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from riskloom.models.training import ForestSettings
from riskloom.operators.cohort import CLASSES
from riskloom.operators.dashboard import DashboardFilter
from riskloom.plans.catalog import get_named_queries
from riskloom.sources.database import Database, DatabaseTable
from riskloom.sources.tables import AppendSink, BatchTable
from riskloom.sources.topics import open_topic
from riskloom.streaming.resends import DEFAULT_SHARD_LAG
from riskloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    AVAILABLE_NOW,
    TriggerInterval,
)
from riskloom.streaming.scoring import LIVE_PREDICTIONS_SCHEMA

Settings = Sequence[tuple[str, str]]


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def interval(text: str) -> TriggerInterval:
    """Parse a trigger interval in seconds, or 'drain' for the available-now trigger."""
    return AVAILABLE_NOW if text == "drain" else seconds(text)


def setting(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


def resolve_prediction_table(
    table: str, database_url: str | None, database_options: Settings
) -> AppendSink:
    """Return the prediction table: a JDBC table if a database URL is given, otherwise a Parquet table."""
    if database_url is None:
        return BatchTable(table, LIVE_PREDICTIONS_SCHEMA)
    database = Database.signed_in_from(
        os.environ, database_url, **dict(database_options)
    )
    return DatabaseTable(database, table, LIVE_PREDICTIONS_SCHEMA)


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _required_option(text: str) -> dict:
    return {"required": True, "help": text}


def _key_value_option(text: str) -> dict:
    return {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": text,
    }


OPTIONS = {
    "conf": _key_value_option("a Spark setting"),
    # Inputs
    "deliveries": _required_option(
        "CSV files with header, or a .parquet archive of their lines"
    ),
    "folder": _required_option("folder in which CSV files with header land"),
    "archive": _required_option(
        "archive of delivered lines, a Parquet folder whose name ends in .parquet"
    ),
    "screenings": _required_option("Parquet table of typed screenings"),
    "start_from": {"help": "start from this Parquet table of typed screenings"},
    "predictions": _required_option("Parquet table of predictions"),
    "reports": _required_option("Parquet table of outcome reports"),
    "messages": _required_option("Parquet table of topic messages"),
    "quarantine": _required_option("quarantine table of the triage command"),
    "snapshots": _required_option(
        "folder of a table that merges keep, such as the cohort or the history"
    ),
    "topic": {
        "type": open_topic,
        **_required_option("kafka://host:port/name, or a folder of message files"),
    },
    "data": _required_option("data folder with the six Parquet tables"),
    # Models
    "clean": _required_option("output folder of the clean command"),
    "model": _required_option("folder of the trained forest"),
    "registry": _required_option("Parquet table of releases"),
    "smoking_indexer": _required_option("saved StringIndexerModel of smoking_status"),
    "gender_indexer": _required_option("saved StringIndexerModel of gender"),
    "scaler": _required_option("saved StandardScalerModel of age, glucose and bmi"),
    "forest": _required_option("saved RandomForestClassificationModel"),
    "trees": {
        "type": int,
        "default": ForestSettings.n_trees,
        "help": "number of trees (default %(default)s)",
    },
    "depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "greatest tree depth (default %(default)s)",
    },
    "seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "seed of split and forest (default %(default)s)",
    },
    "sizes": {
        "type": int,
        "nargs": "+",
        "default": (20, 100),
        "help": "numbers of trees to try (default 20 100)",
    },
    "depths": {
        "type": int,
        "nargs": "+",
        "default": (5, 8),
        "help": "depths to try (default 5 8)",
    },
    # Outputs
    "output": _required_option("folder to write to"),
    "work": _required_option("new folder for the outputs of all stages"),
    "save_to": {"help": "new folder for the whole result as Parquet"},
    "points": {
        "help": "new folder for every point of the age and glucose chart as Parquet"
    },
    "table": _required_option(
        "prediction table: a Parquet folder, or a table name with --database-url"
    ),
    "database_url": {
        "help": "JDBC address; RISKLOOM_DB_USER and RISKLOOM_DB_PASSWORD sign in"
    },
    "database_option": _key_value_option("an option of Spark's JDBC source"),
    "increment_id": _required_option(
        "name under which this increment is remembered, so that it counts once"
    ),
    # Streams
    "checkpoint": _required_option("folder in which the stream records its progress"),
    "interval": {
        "type": interval,
        "default": DEFAULT_TRIGGER_INTERVAL,
        "help": "seconds between batches (default 5), or 'drain' to stop once caught up",
    },
    "every": {
        "type": interval,
        "default": timedelta(hours=1),
        "help": "seconds between attempts (default 3600), or 'drain' to stop once caught up",
    },
    "shard_lag": {
        "type": seconds,
        "default": DEFAULT_SHARD_LAG,
        "help": "seconds by which the reading of one shard may trail the others (default 3600)",
    },
    "follow_releases": {
        "action": "store_true",
        "help": "use the release that was live when each message arrived",
    },
    "fill_bmi": {
        "action": "store_true",
        "help": "score messages without a bmi with the mean instead of dropping them",
    },
    "progress_log": {
        "help": "folder for each batch's rows, duration, throughput and backlog"
    },
    # Reports
    "ages": {
        "type": int,
        "nargs": 2,
        "default": (DashboardFilter.age_from, DashboardFilter.age_to),
        "metavar": ("FROM", "TO"),
        "help": "age range, both ends included (default 0 100)",
    },
    "classes": {
        "type": int,
        "nargs": "+",
        "choices": CLASSES,
        "default": CLASSES,
        "help": "predicted classes to show",
    },
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        **_required_option("one of those that the queries command lists"),
    },
}
