"""Topics that live jobs read from and append to: archives on shared storage, or Kafka.

A job takes its topics as arguments, so the same one runs against either.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.sources.logs import read_kafka_stream, read_log_stream
from keyline.sources.sinks import BATCH_COL, write_batch, write_kafka

#: What a job appends. The last three say where a record came from, for jobs that write one for each input record.
APPENDED = "key binary, value binary, timestamp timestamp, source_partition int, source_offset bigint"


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic from its earliest record on, in the record frame."""

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of records with the columns of ``APPENDED``."""


@dataclass(frozen=True)
class ArchiveTopic:
    """A folder of Parquet files; ``files`` picks those of one topic. A micro-batch that runs again replaces its records."""

    folder: str
    files: str = "*.parquet"
    max_files: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_log_stream(spark, self.folder, self.files, self.max_files)

    def append(self, records: DataFrame, batch_id: int) -> None:
        write_batch(records, self.folder, batch_id)

    def appended(self, spark: SparkSession) -> DataFrame:
        """All records that jobs appended, with their ``batch_id``."""
        return spark.read.schema(f"{APPENDED}, {BATCH_COL} bigint").parquet(self.folder)

    def standing(self, spark: SparkSession) -> DataFrame:
        """The last record of each key, as a consumer that reads the topic as a table finds it."""
        order = F.struct(BATCH_COL, "timestamp", "source_partition", "source_offset")
        return self.appended(spark).groupBy("key").agg(F.max_by("value", order).alias("value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A live topic. Needs Spark's Kafka connector; a micro-batch that runs again is written again."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_kafka_stream(spark, self.servers, self.name, **self.options)

    def append(self, records: DataFrame, batch_id: int) -> None:
        write_kafka(records, self.servers, self.name)
