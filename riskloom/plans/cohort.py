"""Queries that clean, encode and profile the cohort of labelled screenings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.encoding import round_for_display
from riskloom.jobs.cleaning import CleanFolder, fit_features
from riskloom.operators import cohort, profile
from riskloom.plans import shared_sql as sql
from riskloom.schemas import LABEL
from riskloom.sources.dataset import read_table
from riskloom.sources.workspace import create_run_folder


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 raw screenings with their cleaned BMI and a flag for whether cleaning keeps them."""
    screenings = read_table(spark, data_dir, "screenings")
    mean_bmi = cohort.filter_complete(screenings).select(F.avg("bmi")).scalar()
    preview = profile.preview_records(screenings, "record_id")
    flagged = preview.withColumns(
        {"bmi_text": F.col("bmi"), "kept": cohort.is_complete()}
    )
    return cohort.with_numeric_bmi(flagged).withColumn(
        "bmi", F.when(F.col("kept"), F.coalesce("bmi", mean_bmi))
    )


CLEANING_PREVIEW_SQL = f"""
WITH {sql.USABLE_SCREENINGS_CTE}
SELECT record_id, s.age, s.hypertension, s.heart_disease, s.avg_glucose_level,
    CASE WHEN u.age IS NOT NULL THEN coalesce(u.bmi, (SELECT avg(bmi) FROM usable)) END AS bmi,
    s.smoking_status, s.gender, s.bmi AS bmi_text, u.age IS NOT NULL AS kept
FROM screenings AS s LEFT JOIN usable AS u USING (record_id) ORDER BY record_id LIMIT 20
"""


def impute_bmi_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each screening's BMI as a number and impute missing values with the table-wide mean."""
    imputed = cohort.impute_bmi(read_table(spark, data_dir, "screenings"))
    return imputed.select("record_id", "bmi_text", "bmi", "imputed")


IMPUTE_BMI_MEAN_SQL = f"""
WITH numbers AS (SELECT record_id, bmi AS bmi_text, {sql.parse_decimal("bmi")} AS number FROM screenings)
SELECT record_id, bmi_text, coalesce(number, avg(number) OVER ()) AS bmi, number IS NULL AS imputed FROM numbers
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, index and one-hot encoding of each smoking status and gender."""
    return profile.vocabulary(read_table(spark, data_dir, "screenings"))


CATEGORY_VOCABULARY_SQL = """
WITH counts AS (
    SELECT 'smoking_status' AS column_name, smoking_status AS category, count(*) AS n_rows FROM screenings GROUP BY 2
    UNION ALL SELECT 'gender', gender, count(*) FROM screenings GROUP BY 2
),
ranked AS (
    SELECT *, count(category) OVER (PARTITION BY column_name) AS n_labels,
        row_number() OVER (PARTITION BY column_name ORDER BY category IS NULL, n_rows DESC, category)::INT - 1 AS idx
    FROM counts
)
SELECT column_name, category, n_rows, idx, list_transform(range(n_labels), lambda i: (i = idx)::DOUBLE) AS encoded
FROM ranked
"""


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations used to scale age, glucose and imputed BMI."""
    return profile.compute_scaler_statistics(
        cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    )


SCALER_STATISTICS_SQL = f"WITH {sql.USABLE_SCREENINGS_CTE}\n" + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_rows, count(*) - count({name}) AS n_filled,
        avg(filled) AS mean_value, stddev_samp(filled) AS std_value
    FROM (SELECT {name}, coalesce({name}, avg({name}) OVER ()) AS filled FROM usable)
    """ for name in ("age", "avg_glucose_level", "bmi"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the preprocessing, then return each complete screening's feature vector."""
    features = fit_features(
        read_table(spark, data_dir, "screenings"),
        CleanFolder(create_run_folder(spark, "features")),
    )
    return features.select(
        "record_id", LABEL, round_for_display(F.col("features")).alias("features")
    )


FEATURE_VECTORS_SQL = f"WITH {sql.USABLE_SCREENINGS_CTE}, {sql.FITTED_FEATURES_CTE} SELECT record_id, stroke, features FROM featured"


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned cohort in one row: size, numeric statistics, hypertension and heart disease prevalence."""
    return profile.summarize_records(
        cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    )


COHORT_PROFILE_SQL = f"""
WITH {sql.USABLE_SCREENINGS_CTE}, filled AS (SELECT * REPLACE (coalesce(bmi, avg(bmi) OVER ()) AS bmi) FROM usable)
SELECT count(*) AS n_rows, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age, stddev_samp(age) AS std_age,
    avg(avg_glucose_level) AS avg_glucose, min(avg_glucose_level) AS min_glucose, max(avg_glucose_level) AS max_glucose,
    avg(bmi) AS avg_bmi, min(bmi) AS min_bmi, max(bmi) AS max_bmi,
    count(*) FILTER (hypertension = 1) AS n_hypertension, 100 * avg((hypertension = 1)::INT) AS hypertension_pct,
    count(*) FILTER (heart_disease = 1) AS n_heart_disease, 100 * avg((heart_disease = 1)::INT) AS heart_disease_pct
FROM filled
"""


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before and after cleaning."""
    return profile.count_missing_values(read_table(spark, data_dir, "screenings"))


MISSING_VALUE_REPORT_SQL = f"""
WITH {sql.USABLE_SCREENINGS_CTE},
clean AS (SELECT * REPLACE (coalesce(bmi, avg(bmi) OVER ()) AS bmi) FROM usable),
raw AS (
    SELECT * REPLACE ({sql.parse_decimal("bmi")} AS bmi, if(isfinite(age), age, NULL) AS age,
        if(isfinite(avg_glucose_level), avg_glucose_level, NULL) AS avg_glucose_level)
    FROM screenings
)""" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
        100 * avg(({name} IS NULL)::INT) AS missing_pct
    FROM {stage}
    """
    for stage in ("raw", "clean")
    for name in (*sql.INPUT_COLUMNS.split(", "), "stroke")
)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights."""
    return cohort.compute_class_balance(read_table(spark, data_dir, "screenings"))


CLASS_WEIGHTS_SQL = """
SELECT stroke, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM screenings WHERE stroke IN (0, 1) GROUP BY stroke
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete, labelled screening to 'train' (80%) or 'test' (20%), using the split all jobs share."""
    records = cohort.filter_labelled(
        cohort.filter_complete(read_table(spark, data_dir, "screenings"))
    )
    return records.select(
        "record_id", LABEL, cohort.TrainTestSplit("record_id").side().alias("side")
    )


def stroke_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed stroke rate and relative risk by age band, gender, smoking status and each condition."""
    return profile.compute_label_rate_by_factor(
        read_table(spark, data_dir, "screenings")
    )


STROKE_RATE_BY_FACTOR_SQL = f"""
WITH items AS (
    SELECT stroke, unnest(['age_band', 'gender', 'smoking_status', 'hypertension', 'heart_disease']) AS factor,
        unnest([({sql.AGE_BAND})::TEXT, gender, smoking_status, hypertension::TEXT, heart_disease::TEXT]) AS item
    FROM screenings WHERE stroke IN (0, 1)
),
counts AS (SELECT factor, item, count(*) AS n_rows, count(*) FILTER (stroke = 1) AS n_strokes FROM items GROUP BY ALL)
SELECT *, 100 * n_strokes / n_rows AS rate_pct,
    n_strokes / n_rows * (sum(n_rows) OVER whole - n_rows) / nullif(sum(n_strokes) OVER whole - n_strokes, 0)
        AS relative_risk
FROM counts WINDOW whole AS (PARTITION BY factor)
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric features, the binary features and the label."""
    return profile.compute_correlations(read_table(spark, data_dir, "screenings"))


FEATURE_CORRELATIONS_SQL = f"""
WITH names AS (
    SELECT unnest(['age', 'avg_glucose_level', 'bmi', 'hypertension', 'heart_disease', 'stroke']) AS name,
        unnest(range(1, 7)) AS i
),
valid AS (
    SELECT list_transform([age, avg_glucose_level, {sql.parse_decimal("bmi")}], lambda x: if(isfinite(x), x, NULL))
        || list_transform([hypertension, heart_disease, stroke], lambda x: if(x IN (0, 1), x::DOUBLE, NULL)) AS v
    FROM screenings
)
SELECT a.name AS column_a, b.name AS column_b, count(v) AS n_rows,
    CASE WHEN min(v[a.i]) < max(v[a.i]) AND min(v[b.i]) < max(v[b.i]) THEN corr(v[a.i], v[b.i]) END AS correlation
FROM names AS a JOIN names AS b ON a.i < b.i LEFT JOIN valid ON v[a.i] + v[b.i] IS NOT NULL
GROUP BY a.name, b.name
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of age, glucose and BMI per label, which mean, min and max do not show."""
    return profile.compute_quantiles_by_label(read_table(spark, data_dir, "screenings"))


# The values whose quantiles approx_feature_quantiles estimates.
FEATURE_VALUES_BY_LABEL_SQL = f"""
SELECT stroke, feature, list(number) AS numbers FROM (
    SELECT stroke, unnest(['age', 'avg_glucose_level', 'bmi']) AS feature,
        unnest([age, avg_glucose_level, {sql.parse_decimal("bmi")}]) AS number
    FROM screenings WHERE stroke IN (0, 1)
)
WHERE isfinite(number) GROUP BY ALL
"""
