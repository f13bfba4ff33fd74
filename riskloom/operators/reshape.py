"""Unpivoting and binning helpers that let one aggregation cover many columns or values."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_values(
    values: Mapping[Any, Column], name_column: str, value_column: str
) -> Column:
    """Return a generator expression for ``select`` that emits one (name, value) row per entry."""
    entries = [
        F.struct(F.lit(name).alias(name_column), value.alias(value_column))
        for name, value in values.items()
    ]
    return F.inline(F.array(*entries))


def unpivot_columns(
    columns: Sequence[str], name_column: str, value_column: str
) -> Column:
    """Unpivot existing columns with ``unpivot_values``, using the column names as entry names."""
    return unpivot_values(
        {name: F.col(name) for name in columns}, name_column, value_column
    )


def pushdown_barrier(expression: Column) -> Column:
    """Wrap the expression in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by copying the projected expression into every predicate, which
    would parse a payload once per tested field. It does not push filters through a generator.
    """
    return F.explode(F.array(expression))


def with_bin(
    df: DataFrame, output_column: str, value: Column, edges: Sequence[float]
) -> DataFrame:
    """Add the bin index as ``output_column``: the number of ``edges`` strictly below the value.

    ``edges`` must be finite and increasing.
    """
    if not edges:
        return df.withColumn(output_column, F.lit(0))
    # Bucketizer assigns a value equal to a split to the upper bin, so each split is the next double after its edge.
    splits = [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="unbinned", outputCol=output_column)
    binned = bucketizer.transform(df.withColumn("unbinned", value))
    return binned.withColumn(output_column, F.col(output_column).cast("int")).drop(
        "unbinned"
    )
