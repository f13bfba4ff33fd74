"""Find past screenings similar to a live message, to show the outcomes of comparable patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import label_index
from riskloom.models.release import Release
from riskloom.operators.cohort import filter_labelled, filter_complete
from riskloom.operators.messages import clean_messages
from riskloom.operators.nearest import find_nearest_neighbours
from riskloom.schemas import FLAG_INPUTS, LABEL, NUMERIC_INPUTS
from riskloom.sources.workspace import materialize


def find_similar_cases(
    messages: DataFrame, screenings: DataFrame, release: Release, n_cases: int = 5
) -> DataFrame:
    """Return the nearest labelled screenings and their outcomes for each message the release predicts as at risk.

    Candidates must match the message's flags and category indices exactly. ``distance`` is Euclidean over the
    scaled age, glucose and bmi. Messages with no candidates are omitted.
    """
    category_indices = [
        label_index(F.col(name), labels)
        for name, labels in release.preprocessing.labels.items()
    ]
    exact_match_cols = [*map(F.col, FLAG_INPUTS), *category_indices]
    numeric_features = F.slice(release.preprocessing.features(), 1, len(NUMERIC_INPUTS))
    point = F.concat(
        F.array(*[column.cast("double") for column in exact_match_cols]),
        numeric_features,
    ).alias("point")

    at_risk_df = release.score(clean_messages(messages)).filter(
        F.col("prediction") == 1
    )
    queries = materialize(at_risk_df.select("message_id", point), "messages-at-risk")
    candidates = filter_labelled(filter_complete(screenings)).select(
        point, F.struct("record_id", LABEL).alias("case")
    )
    neighbours = materialize(
        find_nearest_neighbours(queries, candidates, len(exact_match_cols), n_cases),
        "similar-cases",
    )
    return queries.join(neighbours, "point").select(
        "message_id", "place", "case.*", "distance"
    )
