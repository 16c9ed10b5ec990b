"""Writing keyed records and versioned tables.

Keyed records are written in the record frame's key/value shape (binary key and
value) so any log consumer, or :func:`keyline.sources.logs.read_log`, can read
them back. Streaming jobs write each micro-batch under ``batch_id=N``: a replayed
batch overwrites its own folder, so output is exactly once even after a failure
between writing and committing a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_records(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Append or replace a record log (Parquet) at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    write_records(df, path, "overwrite", partition_by)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch: replaces ``path/batch_id=N`` only."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Publish ``key``/``value`` records to a topic (needs Spark's Kafka connector).

    Null values are written as null, which a compacted topic treats as a delete.
    Kafka writes are at least once; consumers of aggregate updates converge
    because every record carries an absolute value, not an increment.
    """
    writer = (
        df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
