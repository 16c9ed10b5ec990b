"""Archive audits across all topic logs: replays, gaps, disorder and key skew.

Per-partition checks order records by offset. A topic partition is one
"key" holding a large share of its log, so ordered scans over it slice the
offsets into fixed-width runs (see :mod:`keyline.operators.ordered`) and
never sort a whole partition in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.ordered import DEFAULT_OFFSET_BUCKET, neighbour, offset_bucket, running
from keyline.plans.sqltext import utc, utf8
from keyline.sources.logs import distinct_records, read_table_log, utf8_text

# The topic archives a folder of logs holds.
ALL_LOGS = ("txn_log", "line_log", "vote_log", "profile_log", "purchase_log", "balance_log")
# Keyed logs (the text log's key is ignored by its consumers).
KEYED_LOGS = ("txn_log", "vote_log", "profile_log", "purchase_log", "balance_log")

TOPIC_ID = ["topic", "partition", "offset"]


def union_logs(spark: SparkSession, tables_dir: str, names=ALL_LOGS) -> DataFrame:
    logs = [read_table_log(spark, tables_dir, n) for n in names]
    return reduce(DataFrame.unionByName, logs)


def distinct_topic_records(logs: DataFrame) -> DataFrame:
    return distinct_records(logs, TOPIC_ID)


def disorder(recs: DataFrame, bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Records whose timestamp is below the greatest timestamp of a lower offset."""
    prior = running(
        recs.select(*TOPIC_ID, "timestamp"),
        keys=["topic", "partition"],
        order=["offset"],
        bucket=offset_bucket("offset", bucket),
        measures={"prior_max_timestamp": ("max", F.col("timestamp"))},
        exclusive=True,
    )
    return prior.where(F.col("timestamp") < F.col("prior_max_timestamp"))


# ---------------------------------------------------------------- queries


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = union_logs(spark, tables_dir).select(*TOPIC_ID)
    counts = logs.groupBy(*TOPIC_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def out_of_order_records(spark: SparkSession, tables_dir: str, bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    recs = distinct_topic_records(union_logs(spark, tables_dir).select(*TOPIC_ID, "timestamp"))
    return disorder(recs, bucket).select(*TOPIC_ID, "timestamp", "prior_max_timestamp")


def offset_gaps(spark: SparkSession, tables_dir: str, bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Runs of missing offsets strictly inside each topic partition."""
    recs = distinct_topic_records(union_logs(spark, tables_dir).select(*TOPIC_ID))
    nxt = neighbour(
        recs, ["topic", "partition"], ["offset"], offset_bucket("offset", bucket),
        {"offset": F.col("offset")}, direction="next", prefix="next_",
    )
    gaps = nxt.where(F.col("next_offset") - F.col("offset") > 1)
    return gaps.select(
        "topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("next_offset") - 1).alias("gap_end")
    )


def log_partition_stats(spark: SparkSession, tables_dir: str, bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: records, offset range, gaps, repeats, nulls, time range, disorder."""
    logs = union_logs(spark, tables_dir).select(*TOPIC_ID, "timestamp", F.col("key").isNull().alias("nk"),
                                                F.col("value").isNull().alias("nv"))
    raw = logs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    recs = distinct_topic_records(logs)
    stats = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("nk"), F.lit(1))).alias("null_keys"),
        F.count(F.when(F.col("nv"), F.lit(1))).alias("null_values"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    back = disorder(recs, bucket).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("backward_steps"))
    out = stats.join(raw, ["topic", "partition"]).join(back, ["topic", "partition"], "left")
    return out.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("rows") - F.col("records")).alias("repeat_rows"),
        "null_keys", "null_values", "min_timestamp", "max_timestamp",
        F.coalesce("backward_steps", F.lit(0)).alias("backward_steps"),
    )


def key_skew_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Per keyed log, the keys holding at least ``min_share`` of its keyed records."""
    recs = distinct_topic_records(union_logs(spark, tables_dir, KEYED_LOGS).select(*TOPIC_ID, "key"))
    keyed = recs.where(F.col("key").isNotNull()).select("topic", utf8_text("key").alias("key"))
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    # One row per topic: a size bound that does not grow with the data.
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("total"))
    j = per_key.join(F.broadcast(totals), "topic")
    return j.where(F.col("records") >= F.lit(min_share) * F.col("total")).select(
        "topic", "key", "records", (F.col("records") / F.col("total")).alias("share")
    )


# ------------------------------------------------------ reference SQL (DuckDB)

_UNION_SQL = " UNION ALL ".join(
    f'SELECT key, value, topic, partition, "offset", timestamp FROM {t}' for t in ALL_LOGS
)
_KEYED_SQL = " UNION ALL ".join(
    f'SELECT key, value, topic, partition, "offset", timestamp FROM {t}' for t in KEYED_LOGS
)

REPLAYED_RECORDS_SQL = f"""
SELECT topic, partition, "offset", count(*)::BIGINT AS copies FROM ({_UNION_SQL})
GROUP BY topic, partition, "offset" HAVING count(*) > 1"""

_DISTINCT_SQL = f"""
WITH raw AS ({_UNION_SQL}),
recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM raw),
prior AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM recs)
"""

OUT_OF_ORDER_RECORDS_SQL = _DISTINCT_SQL + f"""
SELECT topic, partition, "offset", {utc('timestamp')} AS timestamp, {utc('prior_max')} AS prior_max_timestamp
FROM prior WHERE timestamp < prior_max"""

OFFSET_GAPS_SQL = _DISTINCT_SQL + """
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end
FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM recs)
WHERE nxt - "offset" > 1"""

LOG_PARTITION_STATS_SQL = _DISTINCT_SQL + f"""
SELECT p.topic, p.partition, count(*)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       (any_value(r.n) - count(*))::BIGINT AS repeat_rows,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       {utc('min(timestamp)')} AS min_timestamp, {utc('max(timestamp)')} AS max_timestamp,
       count(*) FILTER (WHERE timestamp < prior_max)::BIGINT AS backward_steps
FROM prior p JOIN (SELECT topic, partition, count(*) AS n FROM raw GROUP BY ALL) r USING (topic, partition)
GROUP BY p.topic, p.partition"""

KEY_SKEW_REPORT_SQL = f"""
WITH recs AS (SELECT DISTINCT ON (topic, partition, "offset") topic, {utf8('key')} AS key FROM ({_KEYED_SQL})
              WHERE key IS NOT NULL),
per_key AS (SELECT topic, key, count(*) AS records FROM recs GROUP BY ALL),
totals AS (SELECT topic, sum(records) AS total FROM per_key GROUP BY ALL)
SELECT topic, key, records::BIGINT AS records, records / total AS share
FROM per_key JOIN totals USING (topic) WHERE records >= 0.01 * total"""
