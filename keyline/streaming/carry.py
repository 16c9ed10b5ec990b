"""What earlier micro-batches add up to, for scans that go on from batch to batch.

A history needs each key's state before the batch: its count so far, say, or its last value. Every micro-batch writes
rows for the keys it changed. After every ``MERGE_EVERY`` batches these rows are merged into one table, so a batch never
reads more folders than that. A batch that is replayed after a failure replaces its own rows and builds on the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from keyline.sources.sinks import BATCH_COL, write_batch

MERGE_EVERY = 50


class Carried:
    """One row per key below ``path``: ``keys`` and the columns of ``merge``, which says how rows of a key combine."""

    def __init__(self, path: str, schema: str, keys: list[str], merge: Callable[[], dict[str, Column]]):
        self.path, self.schema, self.keys, self.merge = path, schema, keys, merge

    def _read(self, spark: SparkSession, merged: int, parts: range) -> DataFrame:
        """The table merged before batch ``merged``, with the rows of the batches ``parts``."""
        folders = [f"{self.path}/parts/{BATCH_COL}={n}" for n in parts]
        if merged:
            folders.append(f"{self.path}/merged/{BATCH_COL}={merged}")
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*folders)
        return rows.groupBy(*self.keys).agg(*(c.alias(name) for name, c in self.merge().items()))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Each key's state before a batch."""
        merged = batch_id - batch_id % MERGE_EVERY
        if batch_id and batch_id == merged:
            write_batch(self._read(spark, merged - MERGE_EVERY, range(merged - MERGE_EVERY, merged)), f"{self.path}/merged", merged)
        return self._read(spark, merged, range(merged, batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Keep what a batch adds: one row per key, or several that ``merge`` combines."""
        write_batch(rows, f"{self.path}/parts", batch_id)
