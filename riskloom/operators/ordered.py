"""Order-dependent calculations over groups of any size.

``sum() over (partition by group order by value)`` sorts a whole group in one task, and groups here (a release, a
feature) hold a large share of a table. These operators split the rows into balanced range partitions (slices), process
each independently, and exchange only one summary row per slice and group. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import materialize

SLICE_COLUMN = "slice_no"


def partition_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into slices of similar size, adding a ``slice_no`` that is non-decreasing in ``order_by``.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], ties: Sequence[str | Column] = ()
) -> DataFrame:
    """Add a global 1-based ``row_no``, ordered by ``order_by`` and then ``ties``. The rows are shuffled once.

    Only ``order_by`` sets the range boundaries, so values too large to sample, such as full texts, belong in ``ties``.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by, *ties)
    id_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(id_columns), "numbered-slices")

    per_slice = partitioned.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("n_rows"), F.max("row_no").alias("last")
    )
    offset = F.sum("n_rows").over(Window.orderBy(SLICE_COLUMN)) - F.col("last")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = F.broadcast(per_slice.select(SLICE_COLUMN, offset.alias("shift")))
    return partitioned.join(offsets, SLICE_COLUMN).select(
        *df.columns, (F.col("row_no") + F.col("shift")).alias("row_no")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group's sum.

    ``order_by`` must be unique within a group. Aggregate ties first, which also avoids skew from frequent values.
    """
    partitioned = partition_by_range(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    per_slice = partitioned.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    carry_values = per_slice.select(
        *keys,
        SLICE_COLUMN,
        *[
            F.coalesce(F.sum(name).over(preceding_slices), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in sum_columns
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in sum_columns
        ],
    )
    return _join_carry_values(partitioned, carry_values, keys).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
            for name in sum_columns
        }
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], column: str
) -> DataFrame:
    """Fill each null in ``column`` with the last preceding non-null value in its group, ordered by ``order_by``."""
    partitioned = partition_by_range(df, [*keys, *order_by])
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    non_null_sort_key = F.when(F.col(column).isNotNull(), F.struct(*order_by))
    per_slice = partitioned.groupBy(*keys, SLICE_COLUMN).agg(
        F.max_by(column, non_null_sort_key).alias("last_value")
    )
    carry_values = per_slice.select(
        *keys,
        SLICE_COLUMN,
        F.last("last_value", True).over(preceding_slices).alias("carried"),
    )
    filled = F.coalesce(F.last(column, True).over(running_window), "carried")
    return (
        _join_carry_values(partitioned, carry_values, keys)
        .withColumn(column, filled)
        .select(*df.columns)
    )


def _join_carry_values(
    partitioned: DataFrame, carry_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # The downstream window needs the same shuffle, so a sort-merge join adds no cost and scales to any number of groups.
    return partitioned.join(carry_values.hint("merge"), [*keys, SLICE_COLUMN])
