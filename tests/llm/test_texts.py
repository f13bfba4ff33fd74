"""Test Arrow batching of texts passed to Python UDFs. All texts are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    make_text_udf,
    limit_arrow_batch_size,
)
from tests.builders import column


def test_arrow_batch_size_is_limited(spark):
    @F.arrow_udf("bigint")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    limit_arrow_batch_size(spark)
    text = F.rpad(F.col("id").cast("string"), BATCH_BYTES // 4, "x")
    batch_sizes_df = spark.range(20, numPartitions=1).select(
        count_batch_rows(text).alias("n")
    )
    assert max(column(batch_sizes_df, "n")) <= 5


def test_text_exceeding_batch_limit_is_not_truncated(spark):
    text = F.rpad(F.col("id").cast("string"), 2 * BATCH_BYTES, "x")
    lengths_df = spark.range(2, numPartitions=1).select(
        make_text_udf(len, "bigint")(text).alias("n")
    )
    assert column(lengths_df, "n") == [2 * BATCH_BYTES] * 2


def test_explicit_session_batch_size_is_not_overridden(spark, configure):
    limit_arrow_batch_size(spark)
    configure(BATCH_BYTES_SETTING, "1m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1m"
