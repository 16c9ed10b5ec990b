"""Daily account statements, carried on from the balances stored before the log begins.

The running balance comes from the two-level ordered scan, so a hot account is spread over many
tasks; stored balances are joined to the few rows per account and day that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.instants import utc_date
from keyline.operators.ordered import running, time_bucket
from keyline.operators.tables import latest_per_key
from keyline.plans.balances import STORED_BALANCES, TRANSACTIONS_CTE_SQL, parsed_once
from keyline.plans.sqltext import distinct, utf8
from keyline.sources.logs import LOG_ORDER, decoded, distinct_records, read_table_log


def opening_balances(log: DataFrame) -> DataFrame:
    """Per key the last stored balance; records without a key or an integer balance are passed over."""
    recs = decoded(distinct_records(log.select("key", "value", "partition", "offset", "timestamp")))
    recs = recs.withColumn("stored", F.from_json("value", "balance bigint").getField("balance"))
    return latest_per_key(recs.where("key is not null and stored is not null"), ["key"], LOG_ORDER, ["stored"])


def statements(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per account and UTC day with a transaction, from opening to closing balance."""
    after = running(accepted, ["key"], LOG_ORDER, time_bucket("timestamp"), {"balance": ("sum", F.col("amount"))})
    days = after.groupBy("key", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.greatest("amount", F.lit(0))).alias("credits"),
        F.sum(F.least("amount", F.lit(0))).alias("debits"),
        F.max_by("balance", F.struct(*LOG_ORDER)).alias("balance"),
        F.min("balance").alias("lowest"),
    )
    before = F.coalesce("stored", F.lit(0))
    closing = before + F.col("balance")
    return days.join(stored, "key", "left").select(
        "key", "day", (closing - F.col("credits") - F.col("debits")).alias("opening"), "transactions", "credits", "debits",
        closing.alias("closing"), (before + F.col("lowest")).alias("lowest"),
    )


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's daily statements, opening with its stored balance."""
    return statements(parsed_once(spark, tables_dir), opening_balances(read_table_log(spark, tables_dir, STORED_BALANCES)))


# ------------------------------------------------------ reference SQL (DuckDB)

ACCOUNT_STATEMENTS_SQL = TRANSACTIONS_CTE_SQL + f"""
, stored AS (
  SELECT {utf8('key')} AS key, arg_max(json_extract(decode(value), '$.balance')::BIGINT, (timestamp, partition, "offset")) AS stored
  FROM {distinct('balance_log')}
  WHERE key IS NOT NULL AND json_type(decode(value), '$.balance') IN ('BIGINT', 'UBIGINT') GROUP BY ALL),
after AS (
  SELECT acc.*, coalesce(stored, 0) + sum(amount) OVER (
      PARTITION BY key ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS balance
  FROM acc LEFT JOIN stored USING (key))
SELECT key, timestamp::DATE AS day, arg_min(balance - amount, (timestamp, partition, "offset"))::BIGINT AS opening,
       count(*)::BIGINT AS transactions, sum(greatest(amount, 0))::BIGINT AS credits, sum(least(amount, 0))::BIGINT AS debits,
       arg_max(balance, (timestamp, partition, "offset"))::BIGINT AS closing, min(balance)::BIGINT AS lowest
FROM after GROUP BY ALL"""
