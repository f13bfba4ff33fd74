"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import random_sort_key
from riskloom.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``label``) for each node in an edge list (``left``, ``right``).

    The label is a representative node of the component. Each iteration picks a new random ordering and maps every
    node to the minimum of itself and its neighbours. This shrinks any graph by a constant factor in expectation, so
    even long chains converge in a few iterations. Each iteration is materialized, which tolerates executor loss and
    keeps both sides of each join as plain scans, so Spark can split skewed partitions.
    """
    edges = materialize(edges.filter(F.col("left") != F.col("right")), "links")
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_select_min_neighbours(edges, seed=len(mappings)), "labels")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "links")

    labels = (
        mappings.pop()
        if mappings
        else edges.select(F.col("left").alias("node"), F.col("right").alias("label"))
    )
    for mapping in reversed(mappings):
        joined_df = mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined_df.select("node", F.coalesce("later", "label").alias("label"))
    return labels


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return random_sort_key(F.col(column), "contraction", seed)

    min_endpoint = F.when(
        sort_key("left") < sort_key("right"), F.col("left")
    ).otherwise(F.col("right"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = edges.join(labels.toDF("left", "one"), "left").join(
        labels.toDF("right", "other"), "right"
    )
    return (
        labelled_edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )
