"""Common table expressions shared by the ``*_SQL`` statements, in the DuckDB dialect.

They are reference implementations that favour simplicity over scalability and share no code with the Spark jobs.
"""


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if it is invalid."""
    number = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({number}) THEN {number} END"


def parse_integer(expr: str, data_type: str) -> str:
    """Return SQL that parses a string as an integer of the given type, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}, ' ') AS {data_type}) END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts(predicted: str) -> str:
    """Return SQL for the confusion matrix counts of a prediction condition against the label."""
    return f"""
        count(*) FILTER (({predicted}) AND stroke = 1) AS tp, count(*) FILTER (({predicted}) AND stroke = 0) AS fp,
        count(*) FILTER (NOT ({predicted}) AND stroke = 1) AS fn,
        count(*) FILTER (NOT ({predicted}) AND stroke = 0) AS tn
    """


def scaled(value: str, prefix: str) -> str:
    """Return SQL that standardises a value using the ``<prefix>_mean`` and ``<prefix>_std`` columns."""
    return f"coalesce(({value} - {prefix}_mean) / nullif({prefix}_std, 0), 0)"


RATES = f"""
    {safe_divide("tp", "tp + fp")} AS precision_score, {safe_divide("tp", "tp + fn")} AS recall,
    {safe_divide("tn", "tn + fp")} AS specificity
"""

IS_COMPLETE = "isfinite(age) AND isfinite(avg_glucose_level) AND hypertension IS NOT NULL AND heart_disease IS NOT NULL"
DASHBOARD_FILTER = "age BETWEEN 0 AND 100 AND prediction IN (0, 1)"
AGE_BAND = "CASE WHEN age BETWEEN 0 AND 100 THEN (10 * floor(age / 10))::INT END"
INPUT_COLUMNS = (
    "age, hypertension, heart_disease, avg_glucose_level, bmi, smoking_status, gender"
)
LATEST_RELEASE_ID = "(SELECT max(release_id) FROM saved_models)"

DEPLOYED_RELEASE_CTE = f"deployed AS (SELECT * EXCLUDE (trees) FROM saved_models WHERE release_id = {LATEST_RELEASE_ID})"

USABLE_SCREENINGS_CTE = f"usable AS (SELECT * REPLACE ({parse_decimal('bmi')} AS bmi) FROM screenings WHERE {IS_COMPLETE})"

PREDICTIONS_CTE = """
predictions AS (SELECT * REPLACE (make_timestamp(epoch_us(scored_at)) AS scored_at) FROM stored_predictions)"""

LATEST_PREDICTIONS_CTE = f"""{PREDICTIONS_CTE},
latest AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY scored_at DESC) = 1)"""

CASES_CTE = f"""{LATEST_PREDICTIONS_CTE},
outcomes AS (SELECT message_id, max(stroke) AS stroke FROM outcome_reports WHERE stroke IN (0, 1) GROUP BY ALL),
cases AS (SELECT * FROM latest JOIN outcomes USING (message_id))"""

MESSAGES_CTE = """
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at, make_timestamp(epoch_us(arrived_at)) AS arrived_at)
    FROM topic_messages
)"""


def _json_int(name: str) -> str:
    is_integer = f"json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(body ->> '$.{name}' AS INT) END"


PARSED_MESSAGES_CTE = f"""{MESSAGES_CTE},
texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS content FROM messages),
documents AS MATERIALIZED (SELECT *, CASE WHEN json_valid(content) THEN content END AS body FROM texts),
parsed AS MATERIALIZED (
    SELECT message_id, clinic_id, sent_at, arrived_at, payload,
        coalesce(json_type(body) = 'OBJECT', false) AS is_object,
        {_json_int("age")} AS age,
        {_json_int("hypertension")} AS hypertension,
        {_json_int("heart_disease")} AS heart_disease,
        CASE WHEN json_type(body, '$.avg_glucose_level') <> 'VARCHAR'
            THEN {parse_decimal("(body ->> '$.avg_glucose_level')")} END AS avg_glucose_level,
        {parse_decimal("(body ->> '$.bmi')")} AS bmi,
        body ->> '$.smoking_status' AS smoking_status,
        body ->> '$.gender' AS gender
    FROM documents
),
measured AS (
    SELECT * REPLACE (coalesce(smoking_status, 'unknown') AS smoking_status) FROM parsed
    WHERE age IS NOT NULL AND avg_glucose_level IS NOT NULL AND bmi IS NOT NULL
),
scorable AS (SELECT * FROM measured WHERE hypertension IS NOT NULL AND heart_disease IS NOT NULL)"""

UNUSABLE_MESSAGES_CTE = """
unusable AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN NOT is_object THEN 'not_object'
        WHEN age IS NULL THEN 'age'
        WHEN avg_glucose_level IS NULL THEN 'avg_glucose_level'
        WHEN bmi IS NULL THEN 'bmi'
        WHEN hypertension IS NULL THEN 'hypertension'
        ELSE 'heart_disease' END AS reason
    FROM parsed ANTI JOIN scorable USING (message_id)
)"""

_QUOTE = "'\"'"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'

VALIDATED_LINES_CTE = f"""
split AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda x: nullif(if(x[1] = {_QUOTE}, replace(x[2:-2], repeat({_QUOTE}, 2), {_QUOTE}), x), '')
    ) AS f
    FROM screening_lines WHERE line_no <> 1
),
typed AS (
    SELECT *, {parse_integer("f[1]", "BIGINT")} AS patient_id, f[2] AS gender, {parse_decimal("f[3]")} AS age,
        {parse_integer("f[4]", "INT")} AS hypertension, {parse_integer("f[5]", "INT")} AS heart_disease,
        {parse_decimal("f[6]")} AS avg_glucose_level, f[7] AS bmi, f[8] AS smoking_status,
        {parse_integer("f[9]", "INT")} AS stroke, f[10] AS remark
    FROM split
),
checked AS (
    SELECT * EXCLUDE (f), CASE
        WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN len(f) <> 10 THEN 'field_count'
        WHEN list_count([f[1], f[3], f[4], f[5], f[6], f[9]])
            > list_count([patient_id, age, hypertension, heart_disease, avg_glucose_level, stroke]) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM typed
),
accepted AS (SELECT * EXCLUDE (status, line_text, file_name, line_no) FROM checked WHERE status = 'ok')"""

FEATURE_VECTOR = f"""
    [{scaled("age", "age")}, {scaled("avg_glucose_level", "glucose")}, {scaled("coalesce(bmi, bmi_mean)", "bmi")},
        hypertension, heart_disease]
    || list_transform(smoking_labels, lambda x: (x IS NOT DISTINCT FROM smoking_status)::DOUBLE)
    || list_transform(gender_labels, lambda x: (x IS NOT DISTINCT FROM gender)::DOUBLE)
"""


def _category_labels(column: str) -> str:
    counts = f"SELECT {column} AS x, count(*) AS n FROM usable WHERE {column} IS NOT NULL GROUP BY ALL"
    return f"(SELECT coalesce(list(x ORDER BY n DESC, x), []) FROM ({counts}))"


# Requires ``usable``. Fits preprocessing on its rows and adds their feature vectors, rounded for display.
FITTED_FEATURES_CTE = f"""
fit AS (
    SELECT avg(age) AS age_mean, stddev_samp(age) AS age_std,
        avg(avg_glucose_level) AS glucose_mean, stddev_samp(avg_glucose_level) AS glucose_std,
        avg(bmi) AS bmi_mean, stddev_samp(coalesce(bmi, (SELECT avg(bmi) FROM usable))) AS bmi_std,
        {_category_labels("smoking_status")} AS smoking_labels, {_category_labels("gender")} AS gender_labels
    FROM usable
),
featured AS (SELECT *, list_transform({FEATURE_VECTOR}, lambda v: round(v, 6)) AS features FROM usable, fit)"""

# Requires ``inputs`` with a release_id and the seven model inputs. Produces the visited tree nodes and the scored rows.
SCORED_CTE = f"""
forests AS (SELECT release_id, unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_no FROM saved_models),
nodes AS MATERIALIZED (
    SELECT release_id, tree_no, generate_subscripts(tree, 1) - 1 AS pos, unnest(tree, recursive := true) FROM forests
),
vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, inputs.*, {FEATURE_VECTOR} AS features
    FROM inputs JOIN saved_models USING (release_id)
),
visits AS (
    WITH RECURSIVE walk AS (
        SELECT row_no, nodes.*, NULL::INT AS tested, 0::DOUBLE AS gain
        FROM vectors JOIN nodes USING (release_id) WHERE pos = 0
        UNION ALL
        SELECT step.row_no, child.*, step.feature, child.risk - step.risk
        FROM (
            SELECT walk.*, if(features[feature + 1] <= threshold, left_pos, right_pos) AS next_pos
            FROM walk JOIN vectors USING (row_no) WHERE feature IS NOT NULL
        ) AS step
        JOIN nodes AS child
            ON child.release_id = step.release_id AND child.tree_no = step.tree_no AND child.pos = step.next_pos
    )
    SELECT * FROM walk
),
scored AS (
    SELECT *, (probability > 0.5)::DOUBLE AS prediction
    FROM vectors JOIN (SELECT row_no, avg(risk::DECIMAL(38, 24))::DOUBLE AS probability
        FROM visits WHERE feature IS NULL GROUP BY ALL) USING (row_no)
)"""

SCORED_MESSAGES_CTE = f"{PARSED_MESSAGES_CTE}, inputs AS (SELECT *, {LATEST_RELEASE_ID} AS release_id FROM scorable), {SCORED_CTE}"
