"""Per-key row selection that limits skew by reducing hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import create_small_dataframe

_MAX_UNSALTED_TOP_N = 100
_N_SALT_BUCKETS = 256

# A broadcast hash table with this many 64-bit keys takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def latest_per_key(
    df: DataFrame, key: str, order_by: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any extra aggregates over all rows of that key.

    ``order_by`` must not be null, and rows that tie on it must be duplicates. This uses an aggregation rather than a
    window, so each task shuffles only one row per key and unused columns are pruned from the scan.
    """
    latest_values = [
        F.max_by(name, order_by).alias(name)
        for name in df.columns
        if name not in (key, order_by)
    ]
    latest = df.groupBy(key).agg(
        F.max(order_by).alias(order_by), *latest_values, *aggregates
    )
    return latest.select(*df.columns, *latest.columns[len(df.columns) :])


def top_n_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based rank in ``place``.

    Spark limits each group to ``n`` rows per task before the shuffle. With many tasks and a large ``n``, that can
    still overload a single task, so an intermediate top-N is first taken within a few hundred salt buckets.
    """

    def take_top_n(input_df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(F.col("place") <= n)

    if n > _MAX_UNSALTED_TOP_N:
        df = take_top_n(
            df.withColumn("heat", F.spark_partition_id() % _N_SALT_BUCKETS),
            group_key,
            "heat",
        ).drop("heat")
    return take_top_n(df, group_key)


def semi_join(
    df: DataFrame, lookup_df: DataFrame, key: str, n_lookup_rows: int
) -> DataFrame:
    """Return the rows whose integer ``key`` appears in ``lookup_df``, which has ``n_lookup_rows`` rows.

    A small key set is broadcast, so rows are filtered during the scan. Only a very large one shuffles both sides.
    """
    keys = lookup_df.select(key).distinct()
    return df.join(
        F.broadcast(keys) if n_lookup_rows <= MAX_BROADCAST_KEYS else keys,
        key,
        "left_semi",
    )


def fill_missing_keys(
    results: DataFrame,
    key: str,
    key_values: Sequence,
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Return results with a row for each of ``key_values``, filling ``count_columns`` with 0 for missing keys."""
    schema = {key: results.schema[key].dataType.simpleString()}
    all_keys = create_small_dataframe(
        results.sparkSession, [{key: value} for value in key_values], schema
    )
    return all_keys.join(results, key, "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in count_columns}
    )
