"""Account activity: next-day forecasts and per-transaction anomaly scores.

Both read the accepted transactions of :mod:`keyline.plans.balances`.

Forecast: per account, an exponentially weighted mean of its daily transaction
count and amount total, over the UTC days of the record time from the
account's first active day to the log's last day, days without transactions
counting as zero. The weights ``(1 - alpha) ** age`` form a geometric series,
so the mean is one aggregate per account, with no per-day rows to fill in:

    forecast = alpha * sum(w_d * x_d) / (1 - (1 - alpha) ** n_days)

Anomaly score: per transaction, compared with the same account's earlier
accepted transactions in log order. ``amount_z`` is the amount's z-score
against the earlier amounts (at least two needed); ``timing_score`` is the
absolute log-ratio of the gap since the previous transaction to the account's
mean earlier gap. ``score`` adds the two magnitudes (a missing part counts 0).
The earlier statistics come from the two-level ordered scan, so a hot account
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.instants import utc_date
from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, running, time_bucket
from keyline.plans.balances import accepted_transactions, parsed_once, transaction_records
from keyline.sources.logs import LOG_ORDER, read_table_log

TXNS = "txn_log"


def daily_activity(accepted: DataFrame) -> DataFrame:
    """Per account and UTC day of record time: transactions and amount total."""
    return accepted.groupBy("key", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )


def ewma_forecast(daily: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next-day forecast per account from its daily series (see module docs)."""
    last_day = daily.select(F.max("day")).scalar()
    age = F.date_diff(last_day, F.col("day"))
    w = F.pow(F.lit(1.0 - alpha), age)
    agg = daily.groupBy("key").agg(
        F.sum(w * F.col("n")).alias("wn"),
        F.sum(w * F.col("amount")).alias("wa"),
        F.min("day").alias("first_day"),
        F.count(F.lit(1)).alias("active_days"),
    )
    n_days = F.date_diff(last_day, F.col("first_day")) + 1
    norm = F.lit(alpha) / (F.lit(1.0) - F.pow(F.lit(1.0 - alpha), n_days))
    return agg.select(
        "key",
        F.date_add(last_day, 1).alias("forecast_day"),
        (F.col("wn") * norm).alias("forecast_count"),
        (F.col("wa") * norm).alias("forecast_amount"),
        n_days.cast("int").alias("history_days"),
        "active_days",
    )


def account_activity_forecast(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    acc = accepted_transactions(transaction_records(read_table_log(spark, tables_dir, TXNS)))
    return ewma_forecast(daily_activity(acc), alpha)


def anomaly_scores(accepted: DataFrame, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    # Amounts count from the account's first one, so that squares of large amounts do not swallow their differences.
    first = accepted.groupBy("key").agg(F.min_by("amount", F.struct(*LOG_ORDER)).alias("first_amount"))
    amount = F.col("amount").cast("double") - F.col("first_amount").cast("double")
    ms = F.unix_millis("timestamp")
    prior = running(
        accepted.join(first, "key"),
        keys=["key"],
        order=LOG_ORDER,
        bucket=time_bucket("timestamp", bucket_ms),
        measures={
            "prior_count": ("sum", F.lit(1).cast("bigint")),
            "prior_sum": ("sum", amount),
            "prior_sumsq": ("sum", amount * amount),
            "first_ms": ("min", ms),
            "prev_ms": ("max", ms),
        },
        exclusive=True,
    )
    n = F.col("prior_count")
    mean = F.try_divide(F.col("prior_sum"), n)
    var = F.try_divide(F.col("prior_sumsq") - n * mean * mean, n - 1)
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    amount_z = F.when((n >= 2) & (std > 0), F.try_divide(amount - mean, std))
    gap = ms - F.col("prev_ms")
    mean_gap = F.try_divide(F.col("prev_ms") - F.col("first_ms"), n - 1)
    timing = F.when(n >= 2, F.abs(F.log(F.try_divide(gap + 1.0, mean_gap + 1.0))))
    out = prior.select(
        "key", "partition", "offset", "timestamp", "amount", "prior_count",
        amount_z.alias("amount_z"), F.when(n >= 1, gap).alias("gap_ms"), timing.alias("timing_score"),
    )
    return out.withColumn("score", F.coalesce(F.abs("amount_z"), F.lit(0.0)) + F.coalesce("timing_score", F.lit(0.0)))


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    return anomaly_scores(parsed_once(spark, tables_dir), bucket_ms)
