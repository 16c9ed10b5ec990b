"""Bank balances: JSON transactions folded into per-account count, total and time.

A transaction is accepted when key and value are present, the value is a JSON
object with an ``amount`` field, and its ``time`` is a valid ISO-8601 instant
(see :mod:`keyline.functions.transactions`). Grouping is by record key; the
JSON ``name`` is not used. Balances are 64-bit; ``time`` is the greatest
transaction time truncated to milliseconds and never before the epoch, so a
late transaction counts in full without moving time backwards.

Per-account totals are plain aggregates (combined map-side, so a hot account
adds one partial row per task). Running balances use the two-level ordered
scan of :mod:`keyline.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.instants import format_instant, parse_instant
from keyline.functions.transactions import with_parsed_transaction
from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, running, time_bucket
from keyline.operators.records import branch
from keyline.operators.tables import latest_per_key
from keyline.plans.sqltext import distinct, utc, utf8
from keyline.session import StepTables
from keyline.sources.logs import LOG_ORDER, decoded, distinct_records, read_log, read_table_log
from keyline.sources.sinks import write_records, write_table

TXNS = "txn_log"
STORED_BALANCES = "balance_log"

# Percentiles reported by approx_balance_percentiles.
BALANCE_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def epoch() -> F.Column:
    return F.timestamp_millis(F.lit(0))


def transaction_records(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct transaction records, decoded and parsed.

    Columns: partition, offset, timestamp, key, value, reason (null when
    accepted), name, amount, time. ``dedupe=False`` leaves replayed copies to
    the caller (a keyed streaming state that skips positions already applied).
    """
    recs = log.select("key", "value", "partition", "offset", "timestamp")
    recs = decoded(distinct_records(recs) if dedupe else recs)
    parsed = with_parsed_transaction(recs)
    return parsed.select("partition", "offset", "timestamp", "key", "value", "reason", "name", "amount", "time")


def strict(recs: DataFrame) -> DataFrame:
    """Fail the job on the first unusable record instead of setting it aside."""
    failure = F.raise_error(F.concat(F.lit("unusable transaction at partition "), F.col("partition").cast("string"),
                                     F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))
    return recs.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))


def accepted_transactions(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", "key", "name", "amount", "time"
    )


def rejected_transactions(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def fold_balances(accepted: DataFrame) -> DataFrame:
    """Per key: count, balance and latest time (never before the epoch)."""
    return accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        F.greatest(F.max("time"), epoch()).alias("time"),
    )


def merge_balances(stored: DataFrame, partial: DataFrame) -> DataFrame:
    """Add partial aggregates to stored ones (both ``key, count, balance, time``)."""
    both = stored.select("key", "count", "balance", "time").unionByName(partial.select("key", "count", "balance", "time"))
    return both.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.sum("balance").alias("balance"),
        F.greatest(F.max("time"), epoch()).alias("time"),
    )


def balance_json(count: F.Column, balance: F.Column, time: F.Column) -> F.Column:
    """``{"count":C,"balance":B,"time":T}`` with a millisecond UTC instant."""
    return F.to_json(F.struct(count.alias("count"), balance.alias("balance"), format_instant(time).alias("time")))


def running_balances(accepted: DataFrame, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    """Each accepted transaction with its account's count, balance and time after it."""
    out = running(
        accepted,
        keys=["key"],
        order=LOG_ORDER,
        bucket=time_bucket("timestamp", bucket_ms),
        measures={
            "count": ("sum", F.lit(1).cast("bigint")),
            "balance": ("sum", F.col("amount")),
            "max_time": ("max", F.col("time")),
        },
    )
    return out.withColumn("time_after", F.greatest(F.col("max_time"), epoch())).drop("max_time")


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_records(read_table_log(spark, tables_dir, TXNS))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_transactions(_txns(spark, tables_dir))


def parsed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted transactions for jobs that read them several times.

    Parsing costs more than all else in such a job, so its result is stored first. Rejected
    records are only left out after that: a filter on a parsed field would parse once more.
    """
    parsed = _txns(spark, tables_dir).drop("value")
    return accepted_transactions(StepTables(spark, "transactions").write(parsed, "parsed"))


# ---------------------------------------------------------------- queries


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions as typed rows."""
    return _accepted(spark, tables_dir)


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable transaction with the first reason it fails."""
    return rejected_transactions(_txns(spark, tables_dir))


def bank_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_balances(_accepted(spark, tables_dir))


def balance_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2024-03-15T00:00:00Z") -> DataFrame:
    """Balances over the records logged before ``cutoff`` (the filter reaches the scan)."""
    log = read_table_log(spark, tables_dir, TXNS).where(F.col("timestamp") < F.to_timestamp(F.lit(cutoff)))
    return fold_balances(accepted_transactions(transaction_records(log)))


def bank_balance_history(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    hist = running_balances(parsed_once(spark, tables_dir), bucket_ms)
    return hist.select("key", "partition", "offset", "count", "balance", F.col("time_after").alias("time"))


def negative_balance_accounts(
    spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS
) -> DataFrame:
    """Accounts whose running balance fell below zero: where first, and how low."""
    hist = running_balances(parsed_once(spark, tables_dir), bucket_ms)
    below = hist.where(F.col("balance") < 0)
    first = F.min(F.struct(*LOG_ORDER, "balance")).alias("first")
    return below.groupBy("key").agg(first, F.min("balance").alias("min_balance")).select(
        "key",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        F.col("first.balance").alias("first_negative"),
        "min_balance",
    )


def late_transactions(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    """Transactions older than one already seen for the same account."""
    prior = running(
        parsed_once(spark, tables_dir),
        keys=["key"],
        order=LOG_ORDER,
        bucket=time_bucket("timestamp", bucket_ms),
        measures={"prior_max_time": ("max", F.col("time"))},
        exclusive=True,
    )
    late = prior.where(F.col("time") < F.col("prior_max_time"))
    return late.select(
        "key", "partition", "offset", "time", "prior_max_time",
        (F.unix_millis("prior_max_time") - F.unix_millis("time")).alias("lateness_ms"),
    )


def transaction_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: smallest, largest, first and last amount (aggregates only)."""
    acc = _accepted(spark, tables_dir)
    pos = [F.col(c) for c in LOG_ORDER]
    return acc.groupBy("key").agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min(F.struct(*pos, "amount")).getField("amount").alias("first_amount"),
        F.max(F.struct(*pos, "amount")).getField("amount").alias("last_amount"),
    )


# Branches of the transaction router, in the order they are tested.
ROUTES = ("rejected", "refund", "large", "regular")


def with_route(recs: DataFrame) -> DataFrame:
    """First matching branch: rejected, refund (< 0), large (>= 1000), regular."""
    return branch(
        recs,
        [("rejected", F.col("reason").isNotNull()), ("refund", F.col("amount") < 0), ("large", F.col("amount") >= 1000)],
        default="regular",
        label_col="route",
    )


def route_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_route(_txns(spark, tables_dir)).select("partition", "offset", "route")


def run_route_transactions(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: write each branch to its own folder ``route=<name>``."""
    routed = with_route(transaction_records(read_log(spark, input_path)))
    write_records(routed.select("partition", "offset", "timestamp", "key", "value", "amount", "route"),
                  output_path, partition_by=["route"])


def transaction_json(acc: DataFrame) -> DataFrame:
    """Accepted transactions as clean ``{"name","amount","time"}`` JSON records."""
    value = F.to_json(F.struct(F.col("key").alias("name"), F.col("amount"), format_instant(F.col("time")).alias("time")))
    return acc.select("partition", "offset", "key", value.alias("value"))


def publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_json(_accepted(spark, tables_dir))


def run_publish_transactions(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: write accepted transactions as keyed UTF-8 JSON records."""
    recs = transaction_json(accepted_transactions(transaction_records(read_log(spark, input_path))))
    write_table(recs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            "partition", "offset"), output_path)


def run_parse_transactions(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: write typed rows to ``typed`` and unusable records to ``rejects``."""
    recs = transaction_records(read_log(spark, input_path))
    write_table(accepted_transactions(recs), f"{output_path}/typed")
    write_table(rejected_transactions(recs), f"{output_path}/rejects")


def encode_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances as keyed JSON records, the way the balance job emits them."""
    b = bank_balance(spark, tables_dir)
    return b.select("key", balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"))


def stored_balances(log: DataFrame) -> DataFrame:
    """Each account's last written state in a balance log (log order)."""
    recs = decoded(distinct_records(log.select("key", "value", "partition", "offset", "timestamp")))
    last = latest_per_key(recs.where(F.col("key").isNotNull()), ["key"], LOG_ORDER, ["value"])
    parsed = F.from_json(F.col("value"), "count bigint, balance bigint, time string")
    return last.select(
        "key",
        parsed.getField("count").alias("count"),
        parsed.getField("balance").alias("balance"),
        parse_instant(parsed.getField("time")).alias("time"),
    )


def current_balances_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_balances(read_table_log(spark, tables_dir, STORED_BALANCES))


def bank_balance_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored balances plus the transactions, without rereading earlier history."""
    stored = current_balances_from_log(spark, tables_dir)
    return merge_balances(stored, bank_balance(spark, tables_dir))


def run_bank_balance_resume(
    spark: SparkSession, txn_path: str, stored_path: str, output_path: str
) -> None:
    """Job entry point: upsert new balances into the stored table.

    ``stored_path`` is a balance log; the merged table goes to
    ``output_path/balances`` and rejected transactions to ``output_path/rejects``.
    """
    recs = transaction_records(read_log(spark, txn_path))
    write_table(rejected_transactions(recs), f"{output_path}/rejects")
    merged = merge_balances(stored_balances(read_log(spark, stored_path)), fold_balances(accepted_transactions(recs)))
    write_table(merged, f"{output_path}/balances")


def run_bank_balance(spark: SparkSession, input_path: str, output_path: str, fail_on_reject: bool = False) -> None:
    """Job entry point: write ``balances``, their keyed JSON ``records`` and ``rejects``.

    With ``fail_on_reject`` an unusable record stops the job instead.
    """
    recs = transaction_records(read_log(spark, input_path))
    if fail_on_reject:
        recs = strict(recs)
    write_table(rejected_transactions(recs), f"{output_path}/rejects")
    write_table(fold_balances(accepted_transactions(recs)), f"{output_path}/balances")
    table = spark.read.parquet(f"{output_path}/balances")
    records = table.select(
        F.col("key").cast("binary").alias("key"),
        balance_json(F.col("count"), F.col("balance"), F.col("time")).cast("binary").alias("value"),
    )
    write_table(records, f"{output_path}/records")


def resent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical key and payload sent more than once at different offsets."""
    recs = distinct_records(read_table_log(spark, tables_dir, TXNS).select("key", "value", "partition", "offset", "timestamp"))
    present = recs.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    groups = present.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return decoded(groups.where(F.col("copies") > 1)).select("key", "value", "copies", "first_timestamp", "last_timestamp")


def approx_balance_percentiles(
    spark: SparkSession, tables_dir: str, percentiles=BALANCE_PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Percentiles of final balances from a mergeable quantile sketch (rank error ~1/accuracy)."""
    ps = list(percentiles)
    b = bank_balance(spark, tables_dir)
    sketch = b.agg(F.percentile_approx("balance", ps, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("balance"))
    return sketch.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("balance").cast("bigint"))


def deduplicate_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction archive with each record exactly once."""
    return distinct_records(read_table_log(spark, tables_dir, TXNS))


def run_deduplicate_log_archive(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: rewrite an archive once per record, partitioned by topic partition."""
    clean = distinct_records(read_log(spark, input_path))
    write_records(clean, output_path, partition_by=["partition"])


# ------------------------------------------------------ reference SQL (DuckDB)

TRANSACTIONS_CTE_SQL = f"""
WITH recs AS (
  SELECT partition, "offset", {utc('timestamp')} AS timestamp, {utf8('key')} AS key, {utf8('value')} AS value
  FROM {distinct('txn_log')}),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM recs),
f AS (
  SELECT *, json_type(doc, '$.amount') AS atype, json_extract_string(doc, '$.amount') AS atext,
         CASE WHEN json_type(doc, '$.time') = 'VARCHAR' THEN json_extract_string(doc, '$.time') END AS ttext,
         CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name
  FROM j),
g AS (
  SELECT *,
    CASE WHEN regexp_full_match(ttext, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z')
         THEN timezone('UTC', try_cast(regexp_replace(ttext, '(\\.\\d{{1,3}})\\d*Z$', '\\1Z') AS TIMESTAMPTZ)) END AS time,
    CASE WHEN atype = 'BOOLEAN' THEN CASE WHEN atext = 'true' THEN 1 ELSE 0 END
         WHEN atype IS NULL OR atype = 'NULL' THEN 0
         ELSE coalesce(trunc(try_cast(atext AS DOUBLE))::BIGINT, 0) END AS amount
  FROM f),
t AS (
  SELECT *, CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
                 WHEN doc IS NULL THEN 'malformed_json' WHEN atype IS NULL THEN 'missing_amount'
                 WHEN time IS NULL THEN 'bad_time' END AS reason
  FROM g),
acc AS (SELECT partition, "offset", timestamp, key, name, amount, time FROM t WHERE reason IS NULL)
"""

PARSE_TRANSACTIONS_SQL = TRANSACTIONS_CTE_SQL + "SELECT * FROM acc"

TRANSACTION_REJECTS_SQL = TRANSACTIONS_CTE_SQL + "SELECT partition, \"offset\", key, value, reason FROM t WHERE reason IS NOT NULL"

BANK_BALANCE_SQL = TRANSACTIONS_CTE_SQL + """
SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance,
       greatest(max(time), TIMESTAMP '1970-01-01') AS time
FROM acc GROUP BY key"""

BANK_BALANCE_HISTORY_SQL = TRANSACTIONS_CTE_SQL + """
SELECT key, partition, "offset",
  count(*) OVER w::BIGINT AS count, sum(amount) OVER w::BIGINT AS balance,
  greatest(max(time) OVER w, TIMESTAMP '1970-01-01') AS time
FROM acc
WINDOW w AS (PARTITION BY key ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING)"""

LATE_TRANSACTIONS_SQL = TRANSACTIONS_CTE_SQL + """
SELECT key, partition, "offset", time, prior_max_time,
       (epoch_ms(prior_max_time) - epoch_ms(time))::BIGINT AS lateness_ms
FROM (SELECT *, max(time) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time FROM acc)
WHERE time < prior_max_time"""

TRANSACTION_EXTREMES_SQL = TRANSACTIONS_CTE_SQL + """
SELECT key, min(amount)::BIGINT AS min_amount, max(amount)::BIGINT AS max_amount,
       arg_min(amount, (timestamp, partition, "offset"))::BIGINT AS first_amount,
       arg_max(amount, (timestamp, partition, "offset"))::BIGINT AS last_amount
FROM acc GROUP BY key"""

ROUTE_TRANSACTIONS_SQL = TRANSACTIONS_CTE_SQL + """
SELECT partition, "offset", CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN amount < 0 THEN 'refund'
                                 WHEN amount >= 1000 THEN 'large' ELSE 'regular' END AS route
FROM t"""

NEGATIVE_BALANCE_ACCOUNTS_SQL = TRANSACTIONS_CTE_SQL + """
, h AS (SELECT key, timestamp, partition, "offset",
          sum(amount) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS balance
        FROM acc)
SELECT key, arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset,
       arg_min(balance, (timestamp, partition, "offset"))::BIGINT AS first_negative,
       min(balance)::BIGINT AS min_balance
FROM h WHERE balance < 0 GROUP BY key"""

CURRENT_BALANCES_FROM_LOG_SQL = f"""
SELECT key, json_extract(value, '$.count')::BIGINT AS count, json_extract(value, '$.balance')::BIGINT AS balance,
       timezone('UTC', json_extract_string(value, '$.time')::TIMESTAMPTZ) AS time
FROM (SELECT {utf8('key')} AS key, {utf8('value')} AS value,
             row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
      FROM {distinct('balance_log')} WHERE key IS NOT NULL)
WHERE rn = 1"""

BANK_BALANCE_RESUME_SQL = f"""
WITH stored AS ({CURRENT_BALANCES_FROM_LOG_SQL}),
fresh AS ({BANK_BALANCE_SQL}),
both_ AS (SELECT * FROM stored UNION ALL SELECT * FROM fresh)
SELECT key, sum(count)::BIGINT AS count, sum(balance)::BIGINT AS balance,
       greatest(max(time), TIMESTAMP '1970-01-01') AS time
FROM both_ GROUP BY key"""

RESENT_TRANSACTIONS_SQL = f"""
SELECT {utf8('key')} AS key, {utf8('value')} AS value, count(*)::BIGINT AS copies,
       {utc('min(timestamp)')} AS first_timestamp, {utc('max(timestamp)')} AS last_timestamp
FROM {distinct('txn_log')} WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1"""

DEDUPLICATE_LOG_ARCHIVE_SQL = f"""
SELECT key, value, topic, partition, "offset", {utc('timestamp')} AS timestamp, timestamp_type
FROM {distinct('txn_log')}"""

BALANCE_AS_OF_SQL = BANK_BALANCE_SQL.replace(
    "FROM acc GROUP BY key", "FROM acc WHERE timestamp < TIMESTAMP '2024-03-15 00:00:00' GROUP BY key"
)


def _instant_sql(col: str) -> str:
    ms = f"(epoch_ms({col}) % 1000)"
    return (f"strftime({col}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN {ms} = 0 THEN '' "
            f"ELSE '.' || lpad({ms}::VARCHAR, 3, '0') END || 'Z'")


ENCODE_BALANCES_SQL = f"""
SELECT key, '{{"count":' || count || ',"balance":' || balance || ',"time":"' || {_instant_sql('time')} || '"}}' AS value
FROM ({BANK_BALANCE_SQL})"""

PUBLISH_TRANSACTIONS_SQL = TRANSACTIONS_CTE_SQL + f"""
SELECT partition, "offset", key,
       '{{"name":' || to_json(key) || ',"amount":' || amount || ',"time":"' || {_instant_sql('time')} || '"}}' AS value
FROM acc"""
