"""Read Parquet tables from a corpus directory, where each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.dataset import table_path
from riskloom.sources.parquet import repartition_small_input

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning small inputs to use all available cores."""
    return repartition_small_input(
        spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])
    )
