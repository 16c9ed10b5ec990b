"""Jobs that rewrite whole logs in the record frame: erasing deleted users and changing the partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.ordered import slice_rows, time_bucket
from keyline.plans.balances import STORED_BALANCES, TXNS
from keyline.plans.colours import VOTES
from keyline.plans.profiles import PROFILES
from keyline.plans.purchases import PURCHASES
from keyline.plans.sqltext import distinct
from keyline.plans.words import LINES
from keyline.session import StepTables
from keyline.sources.logs import LOG_ORDER, RECORD_COLUMNS, distinct_records, read_log, read_table_log
from keyline.sources.sinks import write_records

TOPIC_RECORD_ID = ["topic", "partition", "offset"]
ALL_LOGS = (TXNS, LINES, VOTES, PROFILES, PURCHASES, STORED_BALANCES)
#: Records of a new partition that one task numbers at once, so that sorting them fits its memory.
SLICE_ROWS = 250_000


def without_deleted_users(profiles: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both logs without the profiles and purchases of users whose last profile record is a delete.

    The deletes themselves stay, so later readers still learn of them; so do records without a key.
    """
    profiles, purchases = (distinct_records(log.select(*RECORD_COLUMNS), TOPIC_RECORD_ID) for log in (profiles, purchases))
    last = F.max(F.struct(*LOG_ORDER, F.col("value").isNull().alias("gone")))
    deleted = profiles.where("key is not null").groupBy(F.col("key").alias("user")).agg(last.alias("last")).where("last.gone").select("user")
    is_deleted = F.col("key") == F.col("user")
    return (profiles.join(deleted, is_deleted & F.col("value").isNotNull(), "left_anti"),
            purchases.join(deleted, is_deleted, "left_anti"))


def repartitioned(log: DataFrame, partitions: int) -> DataFrame:
    """Every record with its old and its new position; a key has the same partition in every topic.

    Records without a key are spread by their old position. New offsets run from 0 without gaps in log order.
    Each record is shuffled once, to its slice of its new partition, so a partition with a hot key is many tasks' work.
    Copies meet there too and are left out. The slices are stored with their own numbering; a slice's offsets then start
    after the records of those before it.
    """
    recs = log.select(*RECORD_COLUMNS).withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
    spread = F.when(F.col("key").isNull(), F.xxhash64("old_partition", "old_offset")).otherwise(F.xxhash64("key"))
    recs = recs.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int"))
    order, place = ["timestamp", "old_partition", "old_offset"], ["topic", "partition", "slice"]
    sliced = slice_rows(recs, place[:2], order, time_bucket("timestamp", max_rows=SLICE_ROWS))
    within, position = Window.partitionBy(*place).orderBy(*order), F.struct(*order)
    numbers = {"offset": F.dense_rank().over(within).cast("bigint") - 1, "copy": F.lag(position).over(within).eqNullSafe(position)}
    stored = StepTables(log.sparkSession, "repartition").write(sliced.withColumns(numbers).where("NOT copy").drop("copy"), "slices")
    earlier = Window.partitionBy("topic", "partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy(*place).count().select(*place, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), place).withColumn("offset", F.col("offset") + F.col("start")).drop("slice", "start")


# ---------------------------------------------------------------- queries


def erase_deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile and purchase logs without the personal data of deleted users."""
    kept = without_deleted_users(*(read_table_log(spark, tables_dir, name) for name in (PROFILES, PURCHASES)))
    return kept[0].unionByName(kept[1])


def repartition_topics(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """All logs moved to ``partitions`` partitions, so that topics can be joined partition by partition."""
    logs = reduce(DataFrame.unionByName, [read_table_log(spark, tables_dir, name) for name in ALL_LOGS])
    return repartitioned(logs, partitions).select(
        "topic", "old_partition", "old_offset", "key", "value", "timestamp", "timestamp_type", "partition", "offset")


def run_erase_deleted_users(spark: SparkSession, profiles_path: str, purchases_path: str, output_path: str) -> None:
    """Job entry point: write both cleaned logs below a new location."""
    profiles, purchases = without_deleted_users(read_log(spark, profiles_path), read_log(spark, purchases_path))
    write_records(profiles, f"{output_path}/profiles", mode="error")
    write_records(purchases, f"{output_path}/purchases", mode="error")


def run_repartition_logs(spark: SparkSession, input_paths: list[str], output_path: str, partitions: int = 12) -> None:
    """Job entry point: write the logs in the record frame, one folder ``topic=<name>`` each."""
    logs = reduce(DataFrame.unionByName, [read_log(spark, path) for path in input_paths])
    write_records(repartitioned(logs, partitions).select(*RECORD_COLUMNS), output_path, mode="error", partition_by=["topic"])


# ------------------------------------------------------ reference SQL (DuckDB)

ERASE_DELETED_USERS_SQL = f"""
WITH pro AS {distinct('profile_log')},
deleted AS (
  SELECT key FROM pro WHERE key IS NOT NULL
  GROUP BY key HAVING arg_max(value IS NULL, (timestamp, partition, "offset")))
SELECT * FROM pro WHERE value IS NULL OR key IS NULL OR key NOT IN (SELECT key FROM deleted)
UNION ALL
SELECT * FROM {distinct('purchase_log')} WHERE key IS NULL OR key NOT IN (SELECT key FROM deleted)"""
