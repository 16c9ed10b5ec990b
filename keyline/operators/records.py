"""Stateless record operators: filter, re-key, re-value, one-to-many, branch.

They work unchanged on batch and streaming frames. Arguments are ``Column``
expressions (built-ins, or a caller's ``pandas_udf``), so Catalyst keeps them in
whole-stage codegen and can push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records for which ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def map_values(df: DataFrame, value: Column, value_col: str = "value") -> DataFrame:
    """Replace the value, keep the key."""
    return df.withColumn(value_col, value)


def select_key(df: DataFrame, key: Column, key_col: str = "key") -> DataFrame:
    """Derive a new key from the record."""
    return df.withColumn(key_col, key)


def map_records(df: DataFrame, key: Column, value: Column, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Replace key and value together, both computed from the old record."""
    return df.withColumns({key_col: key, value_col: value})


def flat_map_values(
    df: DataFrame, values: Column, value_col: str = "value", pos_col: str = "pos"
) -> DataFrame:
    """One record to zero or more: one row per array element, with its position.

    The position extends the record's order, so ``(order..., pos)`` orders the output.
    """
    others = [c for c in df.columns if c != value_col]
    return df.select(*others, F.posexplode(values).alias(pos_col, value_col))


def branch(df: DataFrame, predicates: list[tuple[str, Column]], default: str, label_col: str = "branch") -> DataFrame:
    """Label each record with the first branch whose predicate it matches."""
    expr = None
    for name, pred in predicates:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return df.withColumn(label_col, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def branches(df: DataFrame, names: list[str], label_col: str = "branch") -> dict[str, DataFrame]:
    """One frame per branch label (each a filter over the same labelled input)."""
    return {n: df.where(F.col(label_col) == n).drop(label_col) for n in names}
