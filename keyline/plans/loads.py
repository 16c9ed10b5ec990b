"""Stored word, voter, account and profile tables, advanced day by day.

A day's run reads the stored tables and that day's records, never earlier ones, which may be deleted by then. The
tables always equal what the full jobs (``word_count``, ``favourite_colour``'s voters, ``bank_balance``,
``current_profiles``) would find in all records up to the end of that day.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.instants import utc_date
from keyline.operators.versions import Spec, VersionedTable, added, newest
from keyline.plans import balances, colours, profiles, words
from keyline.session import new_run_dir
from keyline.sources.logs import RECORD_ID, distinct_records, read_log, read_table_log


def _distinct_transactions(log: DataFrame) -> DataFrame:
    """Accepted transactions, once per record; parsed first, as their fields take less room in the shuffle than the text."""
    accepted = balances.accepted_transactions(balances.transaction_records(log, dedupe=False))
    return distinct_records(accepted.select("partition", "offset", "key", "amount", "time"))


def specs() -> dict[str, tuple[str, Spec]]:
    """Each stored table's log and how it takes up new records.

    A day's record is later than all stored ones. Copies of a record do not change which record is a key's last, so
    only counts and sums leave them out first.
    """
    return {
        "words": (words.LINES, Spec(
            "word", "word string, count bigint", lambda log: words.count_words(words.tokens(words.line_records(log))),
            {"count": added})),
        "voters": (colours.VOTES, Spec(
            "person", "person string, colour string",
            lambda log: colours.current_colours(colours.accepted_votes(colours.vote_records(log, dedupe=False))).select("person", "colour"),
            {"colour": newest})),
        "accounts": (balances.TXNS, Spec(
            "key", "key string, count bigint, balance bigint, time timestamp",
            lambda log: balances.fold_balances(_distinct_transactions(log)),
            {"count": added, "balance": added, "time": F.greatest})),
        "profiles": (profiles.PROFILES, Spec(
            "key", "key string, value string",
            lambda log: profiles.last_records(profiles.profile_records(log, dedupe=False)).select("key", "value"),
            {"value": newest}, F.col("value").isNotNull())),
    }


def load_day(spark: SparkSession, name: str, day: str, log: DataFrame, store: str) -> dict:
    """Advance the stored table ``store/name`` by the records of one day; report what changed.

    Running a day again changes nothing and reports the same, as long as that day's version is kept.
    """
    table = VersionedTable(spark, f"{store}/{name}", specs()[name][1])
    table.load(day, log)
    return {"table_name": name, "day": day} | table.report(day)


def by_day(log: DataFrame) -> DataFrame:
    """A log once per record, with the UTC ``day`` of its record time, in up to 16 slices a day.

    Copies of a record share its slice, so one shuffle serves both to find them and to bring each day's records together.
    """
    days = log.withColumns({"day": utc_date(F.col("timestamp")), "slice": F.pmod("offset", F.lit(16))})
    return distinct_records(days.repartition("day", "slice"), ["day", "slice", *RECORD_ID]).drop("slice")


def split_by_day(log: DataFrame, path: str) -> None:
    """Write a log once per record, with a folder for each UTC day of its record times."""
    by_day(log).write.partitionBy("day").parquet(path)


def daily_table_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day of the archives changed in the four stored tables.

    The tables are independent, so their chains of daily runs go side by side.
    """
    run_dir = new_run_dir(spark, "daily-table-loads")

    def advance(name: str) -> list[dict]:
        path = f"{run_dir}/logs/{name}"
        split_by_day(read_table_log(spark, tables_dir, specs()[name][0]), path)
        days = sorted(str(r.day) for r in spark.read.parquet(path).select("day").distinct().collect())
        return [load_day(spark, name, day, read_log(spark, f"{path}/day={day}"), f"{run_dir}/tables") for day in days]

    with ThreadPoolExecutor(len(specs())) as pool:
        rows = [row for found in pool.map(inheritable_thread_target(spark)(advance), specs()) for row in found]
    columns = ["table_name", "day", "inserted", "updated", "deleted", "total"]
    found = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], "table_name string, day string, inserted bigint, updated bigint, deleted bigint, total bigint")
    return found.withColumn("day", F.to_date("day"))


# ------------------------------------------------------ reference SQL (DuckDB)

# Each key's state at the end of every day on which it had a usable record. Counts and balances move with every record.
DAILY_TABLE_LOADS_SQL = f"""
WITH states AS (
  SELECT 'words' AS table_name, word AS key, timestamp::DATE AS day, (timestamp::DATE)::VARCHAR AS state
  FROM ({words.TOKENS_SQL} SELECT DISTINCT word, timestamp::DATE AS timestamp FROM toks)
  UNION ALL
  SELECT DISTINCT 'accounts', key, timestamp::DATE, (timestamp::DATE)::VARCHAR FROM ({balances.PARSE_TRANSACTIONS_SQL})
  UNION ALL
  SELECT 'voters', person, timestamp::DATE, arg_max(colour, (timestamp, partition, "offset"))
  FROM ({colours.PARSE_VOTES_SQL}) GROUP BY ALL
  UNION ALL
  SELECT 'profiles', key, day, value FROM (
    SELECT key, timestamp::DATE AS day, value,
           row_number() OVER (PARTITION BY key, timestamp::DATE ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM ({profiles.PROFILE_RECORDS_SQL})) WHERE rn = 1),
before AS (SELECT *, lag(state) OVER (PARTITION BY table_name, key ORDER BY day) AS was FROM states),
days AS (
  SELECT DISTINCT 'words' AS table_name, timestamp::DATE AS day FROM line_log
  UNION SELECT 'voters', timestamp::DATE FROM vote_log
  UNION SELECT 'accounts', timestamp::DATE FROM txn_log
  UNION SELECT 'profiles', timestamp::DATE FROM profile_log),
counted AS (
  SELECT d.table_name, d.day, count(*) FILTER (WHERE was IS NULL AND state IS NOT NULL) AS inserted,
         count(*) FILTER (WHERE was != state) AS updated,
         count(*) FILTER (WHERE was IS NOT NULL AND state IS NULL) AS deleted
  FROM days d LEFT JOIN before b USING (table_name, day) GROUP BY ALL)
SELECT table_name, day, inserted::BIGINT AS inserted, updated::BIGINT AS updated, deleted::BIGINT AS deleted,
       sum(inserted - deleted) OVER (PARTITION BY table_name ORDER BY day)::BIGINT AS total
FROM counted"""
