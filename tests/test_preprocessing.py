import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array

from riskloom.cli import main
from riskloom.models import preprocessing as preprocessing_module
from riskloom.models.preprocessing import Preprocessing
from riskloom.models.release import Registry
from riskloom.operators.cohort import filter_labelled, filter_complete
from riskloom.schemas import (
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    NUMERIC_INPUTS,
    SCREENINGS_SCHEMA,
)
from riskloom.sources.dataset import read_table
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import PREPROCESSING, collect_rows, make_screening


def make_usable_screenings_df(spark, *row_overrides: dict):
    return filter_complete(
        create_small_dataframe(
            spark,
            [
                make_screening(n, **overrides)
                for n, overrides in enumerate(row_overrides)
            ],
            SCREENINGS_SCHEMA,
        )
    )


def collect_values_by_record(df, value_col) -> np.ndarray:
    return np.array(
        [
            row["v"]
            for row in collect_rows(
                df.select("record_id", value_col.alias("v")), "record_id"
            )
        ]
    )


@pytest.fixture(scope="module")
def cohort(spark, small_dir):
    """Load complete, labelled screenings. Empty categories get a placeholder because Spark ML's encoder rejects them."""
    return filter_labelled(
        filter_complete(read_table(spark, small_dir, "screenings"))
    ).replace("", "(empty)")


@pytest.fixture(scope="module")
def stock_pipeline(cohort):
    """Fit a reference pipeline with the same features and a random forest, using only built-in Spark ML stages."""
    index_cols = [f"{name}_no" for name in CATEGORICAL_INPUTS]
    one_hot_cols = [f"{name}_slots" for name in CATEGORICAL_INPUTS]
    stages = [
        *[
            StringIndexer(inputCol=name, outputCol=f"{name}_no", handleInvalid="keep")
            for name in CATEGORICAL_INPUTS
        ],
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        Imputer(inputCol="bmi", outputCol="filled"),
        VectorAssembler(inputCols=[*NUMERIC_INPUTS[:2], "filled"], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(
            inputCols=["scaled", *FLAG_INPUTS, *one_hot_cols], outputCol="features"
        ),
        RandomForestClassifier(labelCol="stroke", numTrees=10, seed=1),
    ]
    # Copying drops the training summary, which references the session and cannot always be serialized to executors.
    return Pipeline(stages=stages).fit(cohort).copy()


def test_features_match_spark_ml_pipeline(cohort, stock_pipeline):
    expected = collect_values_by_record(
        stock_pipeline.transform(cohort), vector_to_array("features")
    )
    np.testing.assert_allclose(
        collect_values_by_record(cohort, Preprocessing.fit(cohort).features()),
        expected,
        atol=1e-9,
    )


def test_imported_spark_ml_models_produce_same_scores(
    spark, cohort, stock_pipeline, tmp_path
):
    smoking_indexer, gender_indexer, _, _, _, scaler, _, forest = stock_pipeline.stages
    args = ["adopt", f"--registry={tmp_path}/releases"]
    stages_by_name = {
        "smoking-indexer": smoking_indexer,
        "gender-indexer": gender_indexer,
        "scaler": scaler,
        "forest": forest,
    }
    for name, stage in stages_by_name.items():
        stage.save(f"{tmp_path}/{name}")
        args.append(f"--{name}={tmp_path}/{name}")
    main(args, spark)

    expected = collect_values_by_record(
        stock_pipeline.transform(cohort), vector_to_array("probability")[1]
    )
    imported_release = Registry(spark, f"{tmp_path}/releases").latest()
    np.testing.assert_allclose(
        collect_values_by_record(cohort, imported_release.probability()),
        expected,
        atol=1e-9,
    )


def test_categories_are_ordered_by_frequency_then_code_point(spark):
    genders = ["b", "b", "a", "B", "", None, None, None]
    fitted = Preprocessing.fit(
        make_usable_screenings_df(
            spark, *[{"gender": gender, "smoking_status": None} for gender in genders]
        )
    )
    assert fitted.labels == {"smoking_status": [], "gender": ["b", "", "B", "a"]}


def test_rare_categories_can_be_excluded_from_encoding(spark):
    screenings_df = make_usable_screenings_df(
        spark, *[{"gender": gender} for gender in "aaaaaaabbc"]
    )
    assert Preprocessing.fit(screenings_df, least_share=0.2).gender_labels == ["a", "b"]


def test_fit_raises_on_too_many_categories_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(preprocessing_module, "MAX_SLOTS", 3)
    with pytest.raises(ValueError, match="least_share"):
        Preprocessing.fit(
            make_usable_screenings_df(spark, *[{"gender": gender} for gender in "abc"])
        )


@pytest.mark.parametrize("n_records", [1, 3])
def test_zero_variance_features_scale_to_zero(spark, n_records):
    screenings_df = make_usable_screenings_df(spark, *[{"age": 0.1}] * n_records)
    assert (
        collect_values_by_record(
            screenings_df, Preprocessing.fit(screenings_df).features()
        ).tolist()
        == [[0, 0, 0, 0, 0, 1, 1]] * n_records
    )


@pytest.mark.parametrize(
    "changes", [[], [{"bmi": "N/A"}], [{"bmi": "N/A"}, {"age": None}]]
)
def test_fit_raises_without_bmi_values(spark, changes):
    with pytest.raises(ValueError, match="bmi"):
        Preprocessing.fit(make_usable_screenings_df(spark, *changes))


def test_save_overwrites_and_load_round_trips(spark, tmp_path):
    Preprocessing([], [], *[1.0] * 6).save(spark, str(tmp_path))
    PREPROCESSING.save(spark, str(tmp_path))
    assert Preprocessing.load(spark, str(tmp_path)) == PREPROCESSING
