"""Resolve WARC revisit records to their original payloads, so that every archived page can be read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import (
    input_col,
    own_name,
    restore_input_columns,
    salt,
    prefix_input_columns,
)
from riskloom.sources.workspace import materialize


def with_revisited_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from the record it refers to, given the output of ``read_archives``.

    Revisits whose original is missing from the input keep a null payload. Other records, duplicate rows and extra
    columns are preserved, payloads are not truncated, and empty input returns an empty result.

    Only referenced payloads are replicated, once per salt, so a heavily revisited page does not skew the join. The
    input is scanned several times: persist it first if decoding is expensive.
    """
    is_revisit = input_col("record_type").eqNullSafe("revisit")
    prefixed = prefix_input_columns(records)
    revisits = prefixed.filter(is_revisit).withColumns(
        {
            "original": input_col("fields")["warc-refers-to"],
            "salt": salt(
                records.sparkSession, input_col("archive"), input_col("offset")
            ),
        }
    )
    # Materialize so Spark knows its size: unreferenced payloads are shuffled only if it is too large to broadcast.
    referenced_ids = materialize(
        revisits.groupBy("original").agg(F.collect_set("salt").alias("salts")),
        "revisited",
    )
    salted_payloads = (
        prefixed.filter(~is_revisit)
        .join(referenced_ids, input_col("record_id") == F.col("original"))
        .groupBy("original", "salts")
        .agg(F.max(input_col("payload")).alias("copy"))
        .select("original", F.explode("salts").alias("salt"), "copy")
    )
    resolved = revisits.join(salted_payloads, ["original", "salt"], "left").withColumn(
        own_name("payload"), F.col("copy")
    )
    return restore_input_columns(prefixed.filter(~is_revisit)).union(
        restore_input_columns(resolved)
    )
