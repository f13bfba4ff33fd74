"""A fake of Spark's Kafka connector that mimics its options, columns and offsets without a broker.

The bootstrap server is a directory, and each topic is a single partition stored there as a Parquet file.
"""

import sys
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafka(DataSource):
    def schema(self):
        headers = "headers array<struct<key: string, value: binary>>"
        return f"key binary, value binary, partition int, offset bigint, timestamp timestamp, {headers}"

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def streamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        assert self.options["includeHeaders"] == "true"
        return FakeKafkaStreamReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class FakeKafkaWriter(DataSourceArrowWriter):
    def __init__(self, log_path: Path):
        self.log = log_path

    def write(self, batches):
        pq.write_table(pa.Table.from_batches(batches), self.log)
        return WriterCommitMessage()


class FakeKafkaStreamReader(DataSourceStreamReader):
    def __init__(self, log_path: Path):
        self.log = log_path

    def initialOffset(self):
        return {self.log.name: {"0": 0}}

    def latestOffset(self):
        return {self.log.name: {"0": pq.read_metadata(self.log).num_rows}}

    def partitions(self, start, end):
        return [
            InputPartition(range(start[self.log.name]["0"], end[self.log.name]["0"]))
        ]

    def read(self, partition):
        records = pq.read_table(self.log).to_pylist()
        for offset in partition.value:
            yield None, records[offset]["value"], 0, offset, datetime.now(UTC), records[
                offset
            ]["headers"]
