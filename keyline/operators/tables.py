"""Changelog tables: a record replaces the previous one with its key.

The latest row per key is computed with an aggregate (``max`` of a struct that
sorts in log order) rather than a ``row_number`` window: the aggregate is
combined map-side, so a hot key contributes one row per map task to the
shuffle instead of all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """The last row per key in ``order`` (order columns must identify a row within a key)."""
    cols = columns if columns is not None else [c for c in df.columns if c not in keys]
    carried = [c for c in cols if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("_kl_last")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_kl_last.{c}").alias(c) for c in cols])


def live_rows(table: DataFrame, value: str = "value") -> DataFrame:
    """Drop keys whose last record is a delete (a null value)."""
    return table.where(F.col(value).isNotNull())


def changelog_table(df: DataFrame, key: str, value: str, order: list[str], extra: list[str] | None = None) -> DataFrame:
    """Read a changelog as a table: last record per key wins, deletes remove the key."""
    cols = [value, *order, *(extra or [])]
    return live_rows(latest_per_key(df.where(F.col(key).isNotNull()), [key], order, cols), value)
