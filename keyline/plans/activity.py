"""Account activity shapes: sessions of transactions and hourly volume.

``transaction_sessions`` splits each account's accepted transactions, in log
order, into sessions: a new session starts at the account's first transaction
and whenever the record time is more than ``gap_minutes`` after the previous
transaction. The previous transaction and the running session number come
from the two-level ordered scans, so a hot account is spread over many tasks.

``hourly_transaction_volume`` counts and totals accepted transactions per
account and UTC hour of the transaction (event) time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, neighbour, running, slice_rows, time_bucket
from keyline.plans.balances import TRANSACTIONS_CTE_SQL, TXNS, accepted_transactions, parsed_once, transaction_records
from keyline.sources.logs import LOG_ORDER, read_table_log


def sessions(accepted: DataFrame, gap_minutes: int = 30, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    """Sessions per account: a gap of more than ``gap_minutes`` starts a new one.

    Both ordered scans (previous timestamp, then the running session number) see
    the same rows in the same order, so the slices are computed once for both.
    """
    sliced = slice_rows(accepted, ["key"], LOG_ORDER, time_bucket("timestamp", bucket_ms), "_kl_session_slice")
    bucket = F.col("_kl_session_slice")
    prev = neighbour(sliced, ["key"], LOG_ORDER, bucket, {"timestamp": F.col("timestamp")})
    gap_ms = F.unix_millis("timestamp") - F.unix_millis("prev_timestamp")
    starts = F.when(F.col("prev_timestamp").isNull() | (gap_ms > gap_minutes * 60_000), 1).otherwise(0)
    numbered = running(
        prev.withColumn("_starts", starts.cast("bigint")),
        ["key"], LOG_ORDER, bucket, {"session": ("sum", F.col("_starts"))},
    )
    first = F.min(F.struct(*LOG_ORDER)).alias("first")
    return numbered.groupBy("key", "session").agg(
        first,
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount"),
    ).select(
        "key", "session", F.col("first.timestamp").alias("start_time"), "end_time", "transactions", "amount",
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
    )


def transaction_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per account, runs of transactions with gaps of at most ``gap_minutes`` of record time."""
    return sessions(parsed_once(spark, tables_dir), gap_minutes)


def hourly_transaction_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions and their total per account and UTC hour of transaction time."""
    acc = accepted_transactions(transaction_records(read_table_log(spark, tables_dir, TXNS)))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600)
    return acc.groupBy("key", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")
    )


# ------------------------------------------------------ reference SQL (DuckDB)

TRANSACTION_SESSIONS_SQL = TRANSACTIONS_CTE_SQL + """
, marked AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                   OR epoch_ms(timestamp) - epoch_ms(lag(timestamp) OVER w) > 30 * 60000 THEN 1 ELSE 0 END AS starts
  FROM acc WINDOW w AS (PARTITION BY key ORDER BY timestamp, partition, "offset")),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset"
                              ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT key, session::BIGINT AS session, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*)::BIGINT AS transactions, sum(amount)::BIGINT AS amount,
       arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM numbered GROUP BY key, session"""

HOURLY_TRANSACTION_VOLUME_SQL = TRANSACTIONS_CTE_SQL + """
SELECT key, to_timestamp(floor(epoch_ms(time) / 3600000) * 3600)::TIMESTAMP AS hour,
       count(*)::BIGINT AS transactions, sum(amount)::BIGINT AS amount
FROM acc GROUP BY ALL"""
