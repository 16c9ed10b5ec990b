"""User profiles: a changelog where a null value deletes the user.

The current table keeps, per key, the last record in log order; a delete
removes the key, an empty profile is a live user. History views (versions,
deletes, summaries) and exports are built from the same distinct records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.text import email_domain, profile_email
from keyline.operators.components import bipartite_components
from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, neighbour, time_bucket
from keyline.operators.tables import changelog_table, latest_per_key
from keyline.plans.sqltext import distinct, utc, utf8
from keyline.sources.logs import LOG_ORDER, decoded, distinct_records, read_log, read_table_log
from keyline.session import new_run_dir
from keyline.sources.sinks import write_records, write_table

PROFILES = "profile_log"


def profile_records(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct records with a key, decoded: partition, offset, timestamp, key, value."""
    recs = log.select("key", "value", "partition", "offset", "timestamp")
    recs = distinct_records(recs) if dedupe else recs
    return decoded(recs.where(F.col("key").isNotNull()))


def current_table(recs: DataFrame) -> DataFrame:
    """Live users: key, value and the partition, offset and timestamp of their last record."""
    return changelog_table(recs, "key", "value", LOG_ORDER).select("key", "value", "partition", "offset", "timestamp")


def last_records(recs: DataFrame) -> DataFrame:
    """Last record per key in log order, deletes included (value null)."""
    return latest_per_key(recs, ["key"], LOG_ORDER, ["value", *LOG_ORDER])


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_records(read_table_log(spark, tables_dir, PROFILES))


# ---------------------------------------------------------------- queries


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_table(_profiles(spark, tables_dir))


def profile_versions(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    """Each version with the time it started and the start of the key's next version."""
    recs = _profiles(spark, tables_dir)
    nxt = neighbour(
        recs, ["key"], LOG_ORDER, time_bucket("timestamp", bucket_ms),
        {"timestamp": F.col("timestamp")}, direction="next", prefix="next_",
    )
    return nxt.select(
        "key", "value", F.col("timestamp").alias("valid_from"), F.col("next_timestamp").alias("valid_to"),
        "partition", "offset",
    )


def deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose last record is a delete, when it happened and the profile before it."""
    recs = _profiles(spark, tables_dir)
    pos = [F.col(c) for c in LOG_ORDER]
    agg = recs.groupBy("key").agg(
        F.max(F.struct(*pos, "value")).alias("last"),
        F.max(F.when(F.col("value").isNotNull(), F.struct(*pos, "value"))).alias("last_live"),
    )
    return agg.where(F.col("last.value").isNull()).select(
        "key", F.col("last.timestamp").alias("deleted_at"), F.col("last_live.value").alias("last_profile")
    )


def profile_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _profiles(spark, tables_dir)
    pos = [F.col(c) for c in LOG_ORDER]
    agg = recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("deletes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max(F.struct(*pos, "value")).alias("last"),
    )
    return agg.select("key", "changes", "deletes", "first_seen", "last_seen",
                      F.col("last.value").isNotNull().alias("live"))


def profiles_per_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live users per email domain; domains seen in any profile but now unused get 0."""
    recs = _profiles(spark, tables_dir)
    seen = (
        recs.where(F.col("value").isNotNull())
        .select(email_domain(profile_email(F.col("value"))).alias("domain"))
        .where(F.col("domain").isNotNull())
        .distinct()
    )
    live = current_table(recs).select(email_domain(profile_email(F.col("value"))).alias("domain"))
    counts = live.where(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("users"))
    return seen.join(counts, "domain", "left").select("domain", F.coalesce("users", F.lit(0)).alias("users"))


def publish_profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key ever seen with its live profile, or null when deleted."""
    return last_records(_profiles(spark, tables_dir)).select("key", "value")


def run_publish_profile_snapshot(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: write the snapshot as keyed UTF-8 records, deletes as null values."""
    snap = last_records(profile_records(read_log(spark, input_path)))
    write_table(snap.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")),
                output_path)


def compacted(log: DataFrame, purge_deletes: bool = False) -> DataFrame:
    """Keep the highest offset per (partition, key bytes); null keys are dropped.

    Delete records (null values) are kept, so readers of the compacted log still
    see the key removed; ``purge_deletes`` drops them once no reader needs them.
    """
    recs = distinct_records(log).where(F.col("key").isNotNull())
    out = latest_per_key(recs, ["partition", "key"], ["offset"], ["value", "offset", "timestamp", "topic", "timestamp_type"])
    return out.where(F.col("value").isNotNull()) if purge_deletes else out


def compact_profile_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compacted(read_table_log(spark, tables_dir, PROFILES)).select("key", "value", "partition", "offset", "timestamp")


def run_compact_log(spark: SparkSession, input_path: str, output_path: str, purge_deletes: bool = False) -> None:
    """Job entry point: rewrite a changelog compacted, in the record frame."""
    out = compacted(read_log(spark, input_path), purge_deletes)
    write_records(out.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"), output_path)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changelog records to a stored ``key, value`` table.

    Per key the last change (log order) replaces the row, or removes it when it is
    a delete. Applying the same changes twice gives the same table.
    """
    last = latest_per_key(changes, ["key"], LOG_ORDER, ["value"])
    kept = stored.select("key", "value").join(last.select("key"), "key", "left_anti")
    return kept.unionByName(last.where(F.col("value").isNotNull()).select("key", "value"))


def upsert_profile_table(spark: SparkSession, tables_dir: str, cutoff: str = "2024-03-16T00:00:00Z") -> DataFrame:
    """Store the table of records before ``cutoff``, then merge the later changes into it."""
    store = new_run_dir(spark, "profile-table")
    run_upsert_profile_table(spark, read_table_log(spark, tables_dir, PROFILES), store, cutoff)
    return spark.read.parquet(f"{store}/merged")


def run_upsert_profile_table(spark: SparkSession, log: DataFrame, store: str, cutoff: str) -> None:
    """Build ``store/initial`` from records before ``cutoff``; write the merged table to ``store/merged``."""
    cut = F.to_timestamp(F.lit(cutoff))
    recs = profile_records(log)
    write_table(current_table(recs.where(F.col("timestamp") < cut)).select("key", "value"), f"{store}/initial")
    stored = spark.read.parquet(f"{store}/initial")
    write_table(merge_changes(stored, recs.where(F.col("timestamp") >= cut)), f"{store}/merged")


def linked_users_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of users connected through emails shared at any time in their history."""
    recs = _profiles(spark, tables_dir).where(F.col("value").isNotNull())
    edges = recs.select(F.col("key").alias("member"), F.lower(profile_email(F.col("value"))).alias("item"))
    edges = edges.where(F.col("item").isNotNull() & (F.col("item") != ""))
    comp = bipartite_components(edges)
    return comp.select(F.col("member").alias("key"), F.col("component").alias("cluster"), "size")


# ------------------------------------------------------ reference SQL (DuckDB)

_PROFILES_SQL = f"""
WITH recs AS (
  SELECT partition, "offset", {utc('timestamp')} AS timestamp, {utf8('key')} AS key, {utf8('value')} AS value
  FROM {distinct('profile_log')} WHERE key IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM recs),
last AS (SELECT * FROM ranked WHERE rn = 1)
"""

CURRENT_PROFILES_SQL = _PROFILES_SQL + """
SELECT key, value, partition, "offset", timestamp FROM last WHERE value IS NOT NULL"""

PROFILE_RECORDS_SQL = _PROFILES_SQL + "SELECT * FROM recs"

PUBLISH_PROFILE_SNAPSHOT_SQL = _PROFILES_SQL + "SELECT key, value FROM last"

PROFILE_VERSIONS_SQL = _PROFILES_SQL + """
SELECT key, value, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset") AS valid_to,
       partition, "offset"
FROM recs"""

DELETED_USERS_SQL = _PROFILES_SQL + """
SELECT l.key, l.timestamp AS deleted_at,
       (SELECT arg_max(r.value, (r.timestamp, r.partition, r."offset")) FROM recs r
        WHERE r.key = l.key AND r.value IS NOT NULL) AS last_profile
FROM last l WHERE l.value IS NULL"""

PROFILE_CHANGE_SUMMARY_SQL = _PROFILES_SQL + """
SELECT r.key, count(*)::BIGINT AS changes, count(*) FILTER (WHERE r.value IS NULL)::BIGINT AS deletes,
       min(r.timestamp) AS first_seen, max(r.timestamp) AS last_seen,
       bool_or(l.value IS NOT NULL) AS live
FROM recs r JOIN last l USING (key) GROUP BY r.key"""

_EMAIL = ("CASE WHEN starts_with(list_filter(string_split(value, ','), lambda f: f = 'Email' OR starts_with(f, 'Email='))[1], 'Email=') "
          "THEN substr(list_filter(string_split(value, ','), lambda f: f = 'Email' OR starts_with(f, 'Email='))[1], 7) END")

PROFILES_PER_EMAIL_DOMAIN_SQL = _PROFILES_SQL + f"""
, dom AS (SELECT key, value, CASE WHEN contains(e, '@') THEN lower(string_split(e, '@')[-1]) END AS domain
          FROM (SELECT key, value, {_EMAIL} AS e FROM recs WHERE value IS NOT NULL)),
live AS (SELECT CASE WHEN contains(e, '@') THEN lower(string_split(e, '@')[-1]) END AS domain
         FROM (SELECT {_EMAIL} AS e FROM last WHERE value IS NOT NULL))
SELECT d.domain, (SELECT count(*) FROM live WHERE live.domain = d.domain)::BIGINT AS users
FROM (SELECT DISTINCT domain FROM dom WHERE domain IS NOT NULL) d"""

COMPACT_PROFILE_LOG_SQL = f"""
SELECT key, value, partition, "offset", {utc('timestamp')} AS timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
      FROM {distinct('profile_log')} WHERE key IS NOT NULL)
WHERE rn = 1"""

UPSERT_PROFILE_TABLE_SQL = _PROFILES_SQL + "SELECT key, value FROM last WHERE value IS NOT NULL"
