"""Stream-to-table joins: lookup into a replicated table, and as-of a changelog.

A lookup join enriches each stream record by a key expression from a table with
one row per key. Keys that hold a good share of the stream are found first; there
can only be a few. Their records stay where they are and the table rows of those
keys go to every task. All other records and rows meet in a join that Spark plans
by its size statistics, where no key is hot any more.

An as-of join gives each stream record the table row in force at its position:
both inputs are merged in one order (table changes first on ties) and each
stream record takes the latest earlier change of its key, through the two-level
ordered scan of :mod:`keyline.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.ordered import TimeSlices, last_seen

#: Keys with this share of a stream's records are joined apart. At most 1 / HOT_SHARE keys can have it.
HOT_SHARE = 0.002


def hot_keys(stream: DataFrame, key: Column, share: float = HOT_SHARE) -> list:
    """Every key that holds at least ``share`` of the records, in one pass; a few others may be among them.

    The list never has more than ``1 / share`` keys, whatever the stream's size.
    """
    found = stream.select(key.alias("key")).where(F.col("key").isNotNull()).freqItems(["key"], share).first()
    return list(found[0] or [])


def lookup_join(
    stream: DataFrame, table: DataFrame, stream_key: Column, table_key: str = "key", how: str = "left", share: float = HOT_SHARE
) -> DataFrame:
    """Join each stream record to the table row of ``stream_key`` (``how`` is inner or left).

    Records whose lookup key is null find no row. The table has one row per key; its
    columns are added under their own names, except its key. Which keys count as hot
    decides where records are joined, never the result.
    """
    hot = hot_keys(stream, stream_key, share)
    rows, row_key = table.withColumnRenamed(table_key, "_kl_table_key"), F.col("_kl_table_key")
    # Records without a key would all be shuffled to one task too.
    stays = F.coalesce(stream_key.isin(hot), F.lit(True))
    apart = stream.where(stays).join(F.broadcast(rows.where(row_key.isin(hot))), stream_key == row_key, how)
    rest = stream.where(~stays).join(rows.where(~row_key.isin(hot)), stream_key == row_key, how)
    return apart.unionByName(rest).drop("_kl_table_key")


def asof_join(
    stream: DataFrame,
    changes: DataFrame,
    key: str,
    order: list[str],
    bucket: Column | TimeSlices | None,
    value: str = "value",
    name: str = "in_force",
) -> DataFrame:
    """Each stream row with the latest change of its key at or before its position.

    ``stream`` and ``changes`` share ``key`` and the ``order`` columns; changes
    sort before stream rows on equal positions. ``name`` is a struct whose ``v``
    field is the change's value: the struct is null when no change came before,
    and ``v`` is null when the latest change was a delete.
    """
    side_change = changes.select(
        key, *order, F.lit(0).alias("_kl_side"), F.struct(F.col(value).alias("v")).alias("_kl_change")
    )
    payload = [c for c in stream.columns if c not in (key, *order)]
    side_stream = stream.select(key, *order, *payload).withColumns(
        {"_kl_side": F.lit(1), "_kl_change": F.lit(None).cast(side_change.schema["_kl_change"].dataType)}
    )
    merged = side_change.unionByName(side_stream, allowMissingColumns=True)
    merge_order = [order[0], "_kl_side", *order[1:]]
    seen = last_seen(merged, [key], merge_order, bucket, F.col("_kl_change"), name)
    return seen.where(F.col("_kl_side") == 1).drop("_kl_side", "_kl_change")
