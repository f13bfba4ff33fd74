"""Column roles and explicit schemas for all input tables.

A schema is an ordered mapping from column name to Spark SQL type. Schemas are never inferred: inference costs a pass
over the data and can give the batch and streaming paths different types.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

LABEL = "stroke"
NUMERIC_INPUTS = ("age", "avg_glucose_level", "bmi")
FLAG_INPUTS = ("hypertension", "heart_disease")
CATEGORICAL_INPUTS = ("smoking_status", "gender")

# The seven model inputs, in feature vector order.
MODEL_INPUTS = NUMERIC_INPUTS + FLAG_INPUTS + CATEGORICAL_INPUTS

# Sentinel values that producers send for an unknown category and an unmeasured bmi.
UNKNOWN_CATEGORY = "unknown"
BMI_NOT_MEASURED = "N/A"

DELIVERY_FIELDS = {
    "patient_id": "bigint",
    "gender": "string",
    "age": "double",
    "hypertension": "int",
    "heart_disease": "int",
    "avg_glucose_level": "double",
    "bmi": "string",
    "smoking_status": "string",
    "stroke": "int",
    "remark": "string",
}

PAYLOAD_FIELDS = {
    "age": "int",
    "hypertension": "int",
    "heart_disease": "int",
    "avg_glucose_level": "double",
    "bmi": "string",
    "smoking_status": "string",
    "gender": "string",
}

# Parsed payload fields: bmi is sent as a string and is numeric downstream.
MESSAGE_FIELDS = {**PAYLOAD_FIELDS, "bmi": "double"}

SCREENINGS_SCHEMA = {"record_id": "bigint", **DELIVERY_FIELDS}

DELIVERY_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

TOPIC_MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "shard_no": "int",
    "shard_offset": "bigint",
    "clinic_id": "bigint",
    "sent_at": "timestamp",
    "arrived_at": "timestamp",
    "payload": "binary",
}

PREDICTIONS_SCHEMA = {
    "message_id": "bigint",
    "clinic_id": "bigint",
    **MESSAGE_FIELDS,
    "prediction": "double",
    "probability": "double",
    "release_id": "bigint",
    "scored_at": "timestamp",
}

OUTCOME_REPORTS_SCHEMA = {
    "message_id": "bigint",
    "stroke": "int",
    "reported_at": "timestamp",
}

PREPROCESSING_PARAMS_SCHEMA = {
    "smoking_labels": "array<string>",
    "gender_labels": "array<string>",
    "age_mean": "double",
    "age_std": "double",
    "glucose_mean": "double",
    "glucose_std": "double",
    "bmi_mean": "double",
    "bmi_std": "double",
}

RELEASES_SCHEMA = {
    "release_id": "bigint",
    "saved_at": "timestamp",
    **PREPROCESSING_PARAMS_SCHEMA,
    "trees": "array<array<struct<feature: int, threshold: double, left_pos: int, right_pos: int, risk: double>>>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers and parsers accept."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
