"""Shared pieces of the streaming jobs.

Sources are streaming DataFrames in the record frame (a Parquet folder read by
:func:`keyline.sources.logs.read_log_stream`, or Kafka). Sinks either use
Spark's file sink (append, exactly once through its own commit log) or a
``foreachBatch`` writer that replaces ``batch_id=N`` folders, so a batch that
is replayed after a failure overwrites its own output instead of adding to it.

Jobs that keep state get each record once: replayed copies are dropped before them
by record id, never by position, so a record that arrives late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyline.operators.tables import latest_per_key
from keyline.sources.sinks import BATCH_COL, write_batch


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "append",
    path: str | None = None,
    batch_writer=None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query writing Parquet files (``path``) or through ``batch_writer(df, batch_id)``."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if batch_writer is not None:
        return w.foreachBatch(batch_writer).start()
    return w.format("parquet").start(path)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def versioned_writer(path: str, prepare=None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(prepare(df) if prepare else df, path, batch_id)

    return write


def read_versioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written by :func:`versioned_writer`, with a ``batch_id`` column."""
    full = f"{schema}, {BATCH_COL} bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_versions(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The last emitted row per key of a versioned update output."""
    versions = read_versioned(spark, path, schema)
    columns = [c for c in versions.columns if c not in keys and c != BATCH_COL]
    return latest_per_key(versions, keys, [BATCH_COL], columns)
