"""Access to the data directory: six Parquet tables, each a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    "screenings": schemas.SCREENINGS_SCHEMA,
    "screening_lines": schemas.DELIVERY_LINES_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "stored_predictions": schemas.PREDICTIONS_SCHEMA,
    "outcome_reports": schemas.OUTCOME_REPORTS_SCHEMA,
    "saved_models": schemas.RELEASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
