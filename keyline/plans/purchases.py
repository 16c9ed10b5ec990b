"""Purchases enriched with the buyer's profile.

Two deterministic forms of the stream-to-table join:

- *lookup*: every purchase sees the final profile table, as a job started after
  all profile changes would. The table is materialised whole first; purchases of
  hot buyers are joined where they are, the others by a shuffle.
- *as-of*: every purchase sees the profile as it stood when it arrived. Both
  logs are merged in the order ``(timestamp, profile first, partition,
  offset)`` and each purchase takes the latest earlier profile record of its
  key, through the two-level ordered scan (no task holds a whole hot key).

Purchases with a null key or value are dropped from both outputs. The text is
``Purchase=<p>,UserInfo=[<profile>]`` when matched, ``Purchase=<p>,UserInfo=null``
otherwise; the inner output is the matched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.instants import utc_date
from keyline.operators import joins
from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, time_bucket
from keyline.plans.profiles import PROFILES, current_table, profile_records
from keyline.plans.sqltext import distinct, utc, utf8
from keyline.session import ensure_rdd_checkpoint_dir
from keyline.sources.logs import LOG_ORDER, decoded, distinct_records, read_log, read_table_log
from keyline.sources.sinks import write_table

PURCHASES = "purchase_log"


def purchase_records(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct purchases with key and value: partition, offset, timestamp, key, value."""
    recs = log.select("key", "value", "partition", "offset", "timestamp")
    recs = decoded(distinct_records(recs) if dedupe else recs)
    return recs.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def enriched_text(purchase: F.Column, profile: F.Column, matched: F.Column) -> F.Column:
    return F.when(matched, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))).otherwise(
        F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null"))
    )


def lookup_join(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join to the final profile table: key, partition, offset, profile, matched, text."""
    ensure_rdd_checkpoint_dir(profiles.sparkSession)
    return table_join(purchases, current_table(profiles).select("key", "value").checkpoint())


def table_join(purchases: DataFrame, table: DataFrame) -> DataFrame:
    """Left join to a table of live profiles (``key, value``): same columns as :func:`lookup_join`."""
    j = joins.lookup_join(purchases, table.select("key", F.col("value").alias("profile")), F.col("key"))
    matched = F.col("profile").isNotNull()
    return j.select(
        "key", "partition", "offset", "profile", matched.alias("matched"),
        enriched_text(F.col("value"), F.col("profile"), matched).alias("text"),
    )


def asof_join(purchases: DataFrame, profiles: DataFrame, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    """Left join to the profile in force at each purchase: same columns as :func:`lookup_join`."""
    stream = purchases.select("key", "timestamp", "partition", "offset", F.col("value").alias("purchase"))
    changes = profiles.select("key", "timestamp", "partition", "offset", "value")
    seen = joins.asof_join(stream, changes, "key", LOG_ORDER, time_bucket("timestamp", bucket_ms))
    profile = F.col("in_force.v")
    matched = profile.isNotNull()
    return seen.select(
        "key", "partition", "offset", profile.alias("profile"), matched.alias("matched"),
        enriched_text(F.col("purchase"), profile, matched).alias("text"),
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    purchases = purchase_records(read_table_log(spark, tables_dir, PURCHASES))
    profiles = profile_records(read_table_log(spark, tables_dir, PROFILES))
    return purchases, profiles


# ---------------------------------------------------------------- queries


def enrich_purchases_asof(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    return asof_join(*_inputs(spark, tables_dir), bucket_ms=bucket_ms).drop("profile")


def enrich_purchases_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_join(*_inputs(spark, tables_dir)).drop("profile")


def enrichment_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose as-of profile differs from the buyer's final profile."""
    purchases, profiles = _inputs(spark, tables_dir)
    asof = asof_join(purchases, profiles).select("partition", "offset", "key", F.col("profile").alias("asof_profile"))
    final = lookup_join(purchases, profiles).select("partition", "offset", F.col("profile").alias("final_profile"))
    j = asof.join(final, ["partition", "offset"])
    return j.where(~F.col("asof_profile").eqNullSafe(F.col("final_profile"))).select(
        "key", "partition", "offset", "asof_profile", "final_profile"
    )


def run_enrich_purchases(
    spark: SparkSession, purchases_path: str, profiles_path: str, output_path: str, form: str = "asof"
) -> None:
    """Job entry point: write ``left`` and ``inner`` output logs keyed by user."""
    purchases = purchase_records(read_log(spark, purchases_path))
    profiles = profile_records(read_log(spark, profiles_path))
    joined = asof_join(purchases, profiles) if form == "asof" else lookup_join(purchases, profiles)
    records = joined.select(
        F.col("key").cast("binary").alias("key"), F.col("text").cast("binary").alias("value"),
        "partition", "offset", "matched",
    )
    write_table(records.drop("matched"), f"{output_path}/left")
    write_table(records.where("matched").drop("matched"), f"{output_path}/inner")


def purchases_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = purchase_records(read_table_log(spark, tables_dir, PURCHASES))
    return purchases.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))


def purchases_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers for whom the profile log never held a non-null profile."""
    purchases, profiles = _inputs(spark, tables_dir)
    ever = profiles.where(F.col("value").isNotNull()).select("key").distinct()
    counts = purchases.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))
    return counts.join(ever, "key", "left_anti")


def approx_distinct_buyers_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per UTC day of the record time."""
    purchases = purchase_records(read_table_log(spark, tables_dir, PURCHASES))
    return purchases.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("buyers")
    )


# ------------------------------------------------------ reference SQL (DuckDB)

_INPUTS_SQL = f"""
WITH pur AS (
  SELECT partition, "offset", {utc('timestamp')} AS timestamp, {utf8('key')} AS key, {utf8('value')} AS value
  FROM {distinct('purchase_log')} WHERE key IS NOT NULL AND value IS NOT NULL),
pro AS (
  SELECT partition, "offset", {utc('timestamp')} AS timestamp, {utf8('key')} AS key, {utf8('value')} AS value
  FROM {distinct('profile_log')} WHERE key IS NOT NULL),
final AS (
  SELECT key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn FROM pro)
  WHERE rn = 1 AND value IS NOT NULL),
asof_ AS (
  SELECT p.key, p.partition, p."offset", p.value AS purchase,
    (SELECT arg_max(struct_pack(v := r.value), (r.timestamp, r.partition, r."offset")) FROM pro r
     WHERE r.key = p.key AND r.timestamp <= p.timestamp).v AS profile
  FROM pur p),
lookup AS (SELECT p.key, p.partition, p."offset", p.value AS purchase, f.value AS profile FROM pur p LEFT JOIN final f USING (key))
"""

_TEXT = ("CASE WHEN profile IS NOT NULL THEN 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' "
         "ELSE 'Purchase=' || purchase || ',UserInfo=null' END")

ENRICH_PURCHASES_ASOF_SQL = _INPUTS_SQL + f"""
SELECT key, partition, "offset", profile IS NOT NULL AS matched, {_TEXT} AS text FROM asof_"""

ENRICH_PURCHASES_LOOKUP_SQL = _INPUTS_SQL + f"""
SELECT key, partition, "offset", profile IS NOT NULL AS matched, {_TEXT} AS text FROM lookup"""

ENRICHMENT_MISMATCH_SQL = _INPUTS_SQL + """
SELECT a.key, a.partition, a."offset", a.profile AS asof_profile, l.profile AS final_profile
FROM asof_ a JOIN lookup l USING (partition, "offset")
WHERE a.profile IS DISTINCT FROM l.profile"""

PURCHASES_PER_USER_SQL = _INPUTS_SQL + "SELECT key, count(*)::BIGINT AS purchases FROM pur GROUP BY key"

PURCHASES_WITHOUT_PROFILE_SQL = _INPUTS_SQL + """
SELECT key, count(*)::BIGINT AS purchases FROM pur
WHERE key NOT IN (SELECT key FROM pro WHERE value IS NOT NULL) GROUP BY key"""
