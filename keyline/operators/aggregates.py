"""Keyed aggregates: counts, folds, reductions and resumable partial state.

All are ``groupBy(key).agg`` with partial aggregation, so a hot key contributes
one partial row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str = "key", value: str | None = "value", name: str = "count") -> DataFrame:
    """Records per key; null keys (and null values, when ``value`` is given) are skipped."""
    present = F.col(key).isNotNull()
    if value is not None:
        present = present & F.col(value).isNotNull()
    return df.where(present).groupBy(key).agg(F.count(F.lit(1)).alias(name))


_REDUCERS = {
    "sum": lambda v, o: F.sum(v),
    "min": lambda v, o: F.min(v),
    "max": lambda v, o: F.max(v),
    "first": lambda v, o: F.min_by(v, o),
    "last": lambda v, o: F.max_by(v, o),
}


def reduce_by_key(
    df: DataFrame, key: str, value: str, how: str = "sum", order: list[str] | None = None, name: str | None = None
) -> DataFrame:
    """Combine the values of each key: ``sum``, ``min``, ``max``, or the ``first`` /
    ``last`` value in ``order`` (a seedless reduction: the first value is the seed)."""
    if how in ("first", "last") and not order:
        raise ValueError(f"'{how}' needs an order")
    ordering = F.struct(*[F.col(c) for c in order]) if order else None
    reducer = _REDUCERS[how](F.col(value), ordering)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(reducer.alias(name or value))


def aggregate_by_key(df: DataFrame, key: str, aggregates: dict[str, Column]) -> DataFrame:
    """Fold records per key into named aggregate columns (``{name: aggregate expression}``)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[expr.alias(n) for n, expr in aggregates.items()])


def resume_aggregates(stored: DataFrame, partial: DataFrame, key: str, merge: dict[str, Column]) -> DataFrame:
    """Apply partial aggregates of new records to stored ones without rereading history.

    ``merge`` maps each column to how two partial values combine (for example
    ``F.sum("count")`` or ``F.max("time")``).
    """
    cols = [key, *merge]
    both = stored.select(*cols).unionByName(partial.select(*cols))
    return both.groupBy(key).agg(*[expr.alias(n) for n, expr in merge.items()])
