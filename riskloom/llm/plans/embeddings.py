"""Nearest-neighbour search over corpus embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import read_table
from riskloom.llm.neighbours import build_index

QUERY_ID_MODULUS = 20
N_NEIGHBOURS = 20


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose ID is divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), N_NEIGHBOURS
    )
