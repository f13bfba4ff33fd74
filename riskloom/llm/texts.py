"""What a word is, and how Python code gets to see texts."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.rows import input_col, own_name

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def as_text(column: Column | str) -> Column:
    """The column as strings. One that holds nothing but nulls is often stored under another type."""
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(as_text(text), F.lit(""))


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """The number of ``words``."""
    return F.size(words(text)).cast("bigint")


def with_edited_text(rows: DataFrame, edited: Column) -> DataFrame:
    """Replace the caller's ``text`` that is set aside, and its ``n_chars`` if there is one. Null is no edit."""
    changes = {own_name("text"): F.coalesce("edited", input_col("text"))}
    if kind := dict(rows.dtypes).get(own_name("n_chars")):
        changes[own_name("n_chars")] = F.coalesce(
            F.length("edited").cast(kind), input_col("n_chars")
        )
    return rows.withColumn("edited", edited).withColumns(changes).drop("edited")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have texts reach Python ``BATCH_BYTES`` at a time, each still whole, unless the session has chosen a size.

    The executor and its worker hold a batch several times over, all outside the heap. Spark reads the size only when
    a job runs, so it stays set for the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of a batch's texts, copied one at a time. Null is empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def make_text_udf(
    function: Callable[[bytes], Any], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function that applies ``function`` to the bytes of every text, which arrive in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) for text in iter_utf8(texts)], arrow_type)

    apply.__name__ = function.__name__
    limit_arrow_batch_size(SparkSession.active())
    return lambda text: F.arrow_udf(apply, result_type)(as_text(text))
