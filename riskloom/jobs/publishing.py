"""Publish CSV deliveries to the topic in parallel from all executors."""

import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.intake import parse_deliveries
from riskloom.operators import csv_lines
from riskloom.operators.messages import SENDER_DEFAULTS, encode_payload
from riskloom.sources.topics import Topic

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """Counts of lines published and lines that failed validation."""

    n_sent: int
    n_rejected: int


def publish_deliveries(
    spark: SparkSession,
    deliveries_path: str,
    topic: Topic,
    defaults: Mapping[str, Any] = SENDER_DEFAULTS,
    record_id: Column | None = None,
) -> PublishResult:
    """Read CSV deliveries with ``parse_deliveries`` and publish them with ``publish_lines``."""
    return publish_lines(
        parse_deliveries(spark, deliveries_path, record_id), topic, defaults
    )


def publish_lines(
    lines: DataFrame, topic: Topic, defaults: Mapping[str, Any] = SENDER_DEFAULTS
) -> PublishResult:
    """Send one JSON message per accepted line, with headers identifying the line. ``defaults={}`` preserves nulls."""
    observation = Observation()
    is_accepted = F.col("status") == csv_lines.STATUS_OK
    records = csv_lines.drop_headers(lines).observe(
        observation,
        F.count_if(is_accepted).alias("n_sent"),
        F.count_if(~is_accepted).alias("n_rejected"),
    )
    payload = encode_payload(defaults).alias("payload")
    topic.publish(
        csv_lines.get_accepted_records(records).select(
            "line_id", "file_name", "line_no", payload
        )
    )
    result = PublishResult(
        *(observation.get.get(name, 0) for name in PublishResult._fields)
    )
    log.info("Sent %d lines and rejected %d", *result)
    return result
