"""Streaming transaction jobs: balances, per-transaction updates, parsing, routing.

- ``start_bank_balance_stream``: per-account count, balance and time in Spark's
  state store; each micro-batch's changed accounts are written as JSON balance
  records under ``balances/batch_id=N``. A batch replayed after a failure
  replaces its own folder, so no account update is lost or doubled; rejected
  records go to an append-only quarantine with its own checkpoint.
- ``start_balance_updates_stream``: one balance row per transaction, in log
  order: each micro-batch is scanned like a batch log, on top of the balances
  that earlier ones add up to. A transaction that arrives late counts on arrival.
- ``start_parse_transactions_stream`` / ``start_route_transactions_stream``:
  stateless parsing after a record-id dedupe, written per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans.balances import (
    ROUTES,
    TXNS,
    accepted_transactions,
    balance_json,
    fold_balances,
    rejected_transactions,
    running_balances,
    transaction_records,
    with_route,
)
from keyline.session import new_run_dir
from keyline.sources.logs import archive_glob, read_log_stream
from keyline.sources.sinks import BATCH_COL, write_batch
from keyline.streaming.carry import Carried
from keyline.streaming.common import latest_versions, read_versioned, run, start, versioned_writer
from keyline.streaming.records import new_records

BALANCE_SCHEMA = "key string, count bigint, balance bigint, time timestamp, value string"
UPDATE_SCHEMA = "key string, partition int, offset bigint, count bigint, balance bigint, time timestamp"
TYPED_SCHEMA = "partition int, offset bigint, timestamp timestamp, key string, name string, amount bigint, time timestamp"
REJECT_SCHEMA = "partition int, offset bigint, key string, value string, reason string"


def parsed_stream(source: DataFrame, choose) -> DataFrame:
    """What ``choose`` takes from the parsed records of a live log, each record once."""
    return new_records(choose(transaction_records(source, dedupe=False)))


def start_bank_balance_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Start the balance query and the quarantine query; returns both."""
    balances = fold_balances(parsed_stream(source, accepted_transactions).select("key", "amount", "time"))
    as_records = versioned_writer(
        f"{output_path}/balances",
        lambda df: df.select("key", "count", "balance", "time",
                             balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value")),
    )
    q1 = start(balances, f"{checkpoint}/balances", output_mode="update", batch_writer=as_records,
               available_now=available_now)
    rejects = parsed_stream(source, rejected_transactions)
    q2 = start(rejects, f"{checkpoint}/rejects", path=f"{output_path}/rejects", available_now=available_now)
    return [q1, q2]


def balance_writer(checkpoint: str, balances: Callable[[DataFrame, int], None], rejects: Callable[[DataFrame, int], None]):
    """Hands on, for each micro-batch of parsed transactions, its accounts' new balances and the records it can't use."""
    known = Carried(
        f"{checkpoint}/totals", "key string, count bigint, balance bigint, time timestamp", ["key"],
        lambda: {"count": F.sum("count"), "balance": F.sum("balance"), "time": F.max("time")},
    )

    def write(parsed: DataFrame, batch_id: int) -> None:
        parsed.persist()
        added = fold_balances(accepted_transactions(parsed)).persist()
        try:
            known.write(added, batch_id)
            balances(known.before(parsed.sparkSession, batch_id + 1).join(added.select("key"), "key", "left_semi"), batch_id)
            rejects(rejected_transactions(parsed), batch_id)
        finally:
            added.unpersist()
            parsed.unpersist()

    return write


def read_balances(spark: SparkSession, output_path: str) -> DataFrame:
    """Latest emitted balance per account."""
    latest = latest_versions(spark, f"{output_path}/balances", BALANCE_SCHEMA, ["key"])
    return latest.select("key", "count", "balance", "time")


def start_balance_updates_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """One row per accepted transaction with the account's balance after it (source in log order)."""
    carried = Carried(
        f"{checkpoint}/balances", "key string, n bigint, total bigint, latest timestamp", ["key"],
        lambda: {"n": F.sum("n"), "total": F.sum("total"), "latest": F.max("latest")},
    )

    def write(accepted: DataFrame, batch_id: int) -> None:
        accepted.persist()
        try:
            rows = running_balances(accepted).join(carried.before(accepted.sparkSession, batch_id), "key", "left")
            write_batch(rows.select(
                "key", "partition", "offset",
                (F.col("count") + F.coalesce("n", F.lit(0))).alias("count"),
                (F.col("balance") + F.coalesce("total", F.lit(0))).alias("balance"),
                F.greatest("time_after", "latest").alias("time"),
            ), output_path, batch_id)
            carried.write(fold_balances(accepted).toDF("key", "n", "total", "latest"), batch_id)
        finally:
            accepted.unpersist()

    return start(parsed_stream(source, accepted_transactions), checkpoint, batch_writer=write, available_now=available_now)


def read_balance_updates(spark: SparkSession, output_path: str) -> DataFrame:
    return read_versioned(spark, output_path, UPDATE_SCHEMA).drop(BATCH_COL)


def start_parse_transactions_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Typed rows to ``typed/``, unreadable records with a reason to ``rejects/`` (per batch)."""
    recs = parsed_stream(source, lambda recs: recs)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(accepted_transactions(df), f"{output_path}/typed", batch_id)
            write_batch(rejected_transactions(df), f"{output_path}/rejects", batch_id)
        finally:
            df.unpersist()

    return start(recs, checkpoint, batch_writer=write, available_now=available_now)


def start_route_transactions_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Each record to ``<route>/`` for the first branch it matches (per batch)."""
    routed = parsed_stream(source, with_route)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for route in ROUTES:
                part = df.where(F.col("route") == route).select("partition", "offset", "timestamp", "key", "value", "amount")
                write_batch(part, f"{output_path}/{route}", batch_id)
        finally:
            df.unpersist()

    return start(routed, checkpoint, batch_writer=write, available_now=available_now)


def read_routes(spark: SparkSession, output_path: str) -> DataFrame:
    schema = "partition int, offset bigint, timestamp timestamp, key string, value string, amount bigint"
    parts = [read_versioned(spark, f"{output_path}/{r}", schema).select("partition", "offset", F.lit(r).alias("route"))
             for r in ROUTES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stream_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_stream(spark, archive_glob(tables_dir, TXNS))


def bank_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "bank-balance-stream")
    for q in start_bank_balance_stream(_stream_txns(spark, tables_dir), f"{run_dir}/out", f"{run_dir}/checkpoint"):
        run(q)
    return read_balances(spark, f"{run_dir}/out")


def balance_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "balance-updates-stream")
    run(start_balance_updates_stream(_stream_txns(spark, tables_dir), f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_balance_updates(spark, f"{run_dir}/out")


def parse_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "parse-transactions-stream")
    run(start_parse_transactions_stream(_stream_txns(spark, tables_dir), f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_versioned(spark, f"{run_dir}/out/typed", TYPED_SCHEMA).drop("batch_id")


def route_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "route-transactions-stream")
    run(start_route_transactions_stream(_stream_txns(spark, tables_dir), f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_routes(spark, f"{run_dir}/out")
