"""Streaming profile table and purchase enrichment.

- ``start_profile_table_stream``: latest profile per user in the state store;
  changed users are emitted per micro-batch, deletes as null values.
- ``start_enrich_asof_stream``: purchases and profile changes come as one stream;
  each micro-batch is joined like a batch log, on top of each user's current
  profile, so each purchase is enriched with the profile in force when it
  arrived; a later profile change never revises earlier output.
- ``start_profile_follower``: a stored profile table that takes up new records of
  the profile log alone, one version for each micro-batch that has any.
- ``start_enrich_lookup_stream``: purchases joined per micro-batch to the newest
  version of that table. The version is noted before it is used, so a micro-batch
  that runs again after a failure gives the same output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.versions import Spec, VersionedTable
from keyline.plans.profiles import PROFILES, profile_records
from keyline.plans.purchases import PURCHASES, asof_join, purchase_records, table_join
from keyline.session import new_run_dir
from keyline.sources.logs import LOG_ORDER, archive_glob, read_log_stream
from keyline.sources.sinks import write_batch
from keyline.streaming.carry import Carried
from keyline.streaming.common import (
    latest_versions,
    read_versioned,
    run,
    start,
    versioned_writer,
)

ENRICHED_SCHEMA = "key string, partition int, offset bigint, matched boolean, text string"
_VERSION = "struct<timestamp: timestamp, partition: int, offset: bigint, value: string>"


def start_profile_table_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    recs = profile_records(source, dedupe=False)  # a replayed copy cannot change a maximum
    last = recs.groupBy("key").agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("last"))
    table = last.select("key", F.col("last.value").alias("value"))
    return start(table, checkpoint, output_mode="update", batch_writer=versioned_writer(output_path),
                 available_now=available_now)


def read_profile_table(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_versions(spark, output_path, "key string, value string", ["key"])


def _needed(versions: Column, bought: Column) -> Column:
    """What later purchases of a user may meet: the version in force at the newest purchase so far, and all after it."""
    in_force = F.array_max(F.filter(versions, lambda v: v["timestamp"] <= bought))
    return F.when(in_force.isNull(), versions).otherwise(F.filter(versions, lambda v: v >= in_force))


def _two_outputs(output_path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(df, f"{output_path}/left", batch_id)
            write_batch(df.where("matched"), f"{output_path}/inner", batch_id)
        finally:
            df.unpersist()

    return write


def merged_stream(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Live purchases, each once, and the live profile changelog in one stream, told apart by ``is_purchase``."""
    columns = ["key", "value", *LOG_ORDER]
    pur = purchase_records(purchases).select(*columns, F.lit(True).alias("is_purchase"))
    return pur.unionByName(profile_records(profiles, dedupe=False).select(*columns, F.lit(False).alias("is_purchase")))


def enriching_writer(checkpoint: str, write: Callable[[DataFrame, int], None]):
    """Hands on each micro-batch's purchases with the text that the profile in force gives them, one row for each.

    Purchases and profiles come in log order, the profiles never behind the purchases; how either is cut into
    micro-batches is free, so the profile log may run ahead by any number of them.
    """
    known = Carried(
        f"{checkpoint}/profiles", f"key string, versions array<{_VERSION}>, bought timestamp", ["key"],
        # In this order, as the versions are picked by the times before they are merged.
        lambda: {"versions": _needed(F.array_distinct(F.flatten(F.collect_list("versions"))), F.max("bought")), "bought": F.max("bought")},
    )

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = batch.where("NOT is_purchase").drop("is_purchase")
        changes = known.before(batch.sparkSession, batch_id).select("key", F.inline("versions")).unionByName(new).persist()
        try:
            write(asof_join(batch.where("is_purchase"), changes).drop("profile"), batch_id)
            bought = batch.where("is_purchase").groupBy("key").agg(F.max("timestamp").alias("bought"))
            versions = new.select("key", F.array(F.struct(*LOG_ORDER, "value")).alias("versions"))
            known.write(versions.unionByName(bought, allowMissingColumns=True), batch_id)
        finally:
            changes.unpersist()
            batch.unpersist()

    return enrich


def start_enrich_asof_stream(
    purchases: DataFrame, profiles: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
):
    """Enrich live purchases from the live profile changelog; see :func:`enriching_writer`."""
    writer = enriching_writer(checkpoint, _two_outputs(output_path))
    return start(merged_stream(purchases, profiles), checkpoint, batch_writer=writer, available_now=available_now)


def followed_table(spark: SparkSession, folder: str) -> VersionedTable:
    """The last record of every user; deletes stay, so that an older record that arrives later cannot bring a user back."""
    return VersionedTable(spark, folder, Spec(
        "key", "key string, last struct<timestamp: timestamp, partition: int, offset: bigint, value: string>",
        lambda log: profile_records(log, dedupe=False).groupBy("key").agg(F.max(F.struct(*LOG_ORDER, "value")).alias("last")),
        {"last": F.greatest},
    ))


def start_profile_follower(log: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Keep the stored table below ``folder`` up to date with the profile log, read as a stream."""

    def load(df: DataFrame, batch_id: int) -> None:
        followed_table(df.sparkSession, folder).load(f"{batch_id:012d}", df)

    return start(log, checkpoint, batch_writer=load, available_now=available_now)


def start_enrich_lookup_stream(
    purchases: DataFrame, profiles: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
):
    """Enrich live purchases from a profile table that is brought up to date before each micro-batch.

    Both inputs are streams. Old versions of the table below ``output_path/profiles`` may be deleted once the
    micro-batches that used them are done.
    """
    folder, used = f"{output_path}/profiles", f"{output_path}/profiles_used"

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        table, noted = followed_table(spark, folder), read_versioned(spark, used, "version string")
        if noted.where(F.col("batch_id") == batch_id).isEmpty():
            run(start_profile_follower(profiles, folder, f"{checkpoint}-profiles"))
            newest = next(reversed(table.versions()), None)
            write_batch(spark.createDataFrame([(newest,)], "version string"), used, batch_id)
            noted = read_versioned(spark, used, "version string")
        version = noted.where(F.col("batch_id") == batch_id).first()["version"]
        live = table.read(version).select("key", "last.value") if version else spark.createDataFrame([], "key string, value string")
        df.persist()
        try:
            _two_outputs(output_path)(table_join(df, live.where("value IS NOT NULL")).drop("profile"), batch_id)
        finally:
            df.unpersist()

    return start(purchase_records(purchases), checkpoint, batch_writer=write, available_now=available_now)


def read_enriched(spark: SparkSession, output_path: str, which: str = "left") -> DataFrame:
    return read_versioned(spark, f"{output_path}/{which}", ENRICHED_SCHEMA).drop("batch_id")


def profile_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "profile-table-stream")
    source = read_log_stream(spark, archive_glob(tables_dir, PROFILES))
    run(start_profile_table_stream(source, f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_profile_table(spark, f"{run_dir}/out")


def enrich_purchases_stream_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "enrich-purchases-stream-asof")
    purchases = read_log_stream(spark, archive_glob(tables_dir, PURCHASES))
    profiles = read_log_stream(spark, archive_glob(tables_dir, PROFILES))
    run(start_enrich_asof_stream(purchases, profiles, f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_enriched(spark, f"{run_dir}/out")


def enrich_purchases_stream_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "enrich-purchases-stream-lookup")
    purchases = read_log_stream(spark, archive_glob(tables_dir, PURCHASES))
    profiles = read_log_stream(spark, archive_glob(tables_dir, PROFILES))
    run(start_enrich_lookup_stream(purchases, profiles, f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_enriched(spark, f"{run_dir}/out")
