"""DataFrame helpers for avoiding column name collisions, evaluating expressions once, and salting skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import SHUFFLE_PARTITIONS

_INPUT_PREFIX = "own__"
_SALTS_PER_PARTITION = 2


def prefix_input_columns(df: DataFrame) -> DataFrame:
    """Prefix all input column names to avoid collisions with intermediate columns."""
    return df.toDF(*map(own_name, df.columns))


def own_name(name: str) -> str:
    """Return the prefixed name of an input column."""
    return _INPUT_PREFIX + name


def input_col(name: str) -> Column:
    """Reference a prefixed input column by its original name."""
    return F.col("`{}`".format(own_name(name).replace("`", "``")))


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the input columns under their original names, then ``result_cols``, which replace same-named inputs."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    return df.select(
        *[
            input_col(name).alias(name)
            for name in names
            if name.lower() not in result_cols
        ],
        *result_cols
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter and lambda that references it. It does not inline
    generator output, so the columns are added through a single-row generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def salt(spark: SparkSession, *id_cols: Column | str) -> Column:
    """Return a deterministic salt that spreads a hot key's rows across all shuffle partitions.

    The number of salt values is limited to a small multiple of the partition count.
    """
    return F.pmod(
        F.xxhash64(*id_cols),
        F.lit(_SALTS_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS))),
    )
