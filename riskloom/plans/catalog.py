"""Catalog of named queries for the command line."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    cohort,
    dashboard,
    deliveries,
    evaluation,
    quality,
    scoring,
    streams,
    topic,
    training,
)

NamedQuery = Callable[[SparkSession, str], DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, NamedQuery]:
    """Return all public functions of the query modules, keyed by name."""
    return get_public_functions(
        deliveries,
        cohort,
        training,
        scoring,
        evaluation,
        quality,
        dashboard,
        topic,
        streams,
    )
