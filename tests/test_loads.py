"""Stored tables advanced day by day."""

import datetime
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keyline.operators.versions import Spec, VersionedTable, added, newest
from keyline.plans import balances, colours, loads, profiles, words
from keyline.sources.logs import RECORD_SCHEMA, read_log, read_table_log
from tests.oracle import assert_matches_sql

FULL = {
    "words": words.word_count,
    "accounts": balances.bank_balance,
    "voters": lambda spark, d: colours.current_colours(colours.parse_votes(spark, d)).select("person", "colour"),
    "profiles": lambda spark, d: profiles.current_profiles(spark, d).select("key", "value"),
}


@pytest.fixture(scope="module")
def first_days(spark, sf001, tmp_path_factory):
    """The archives up to 4 March: each day costs a run for every table."""
    folder, end = tmp_path_factory.mktemp("days"), pa.scalar(datetime.datetime(2024, 3, 5), pa.timestamp("us", "UTC"))
    for log, _ in loads.specs().values():
        table = pq.read_table(f"{sf001}/{log}.parquet")
        pq.write_table(table.filter(pc.less(table["timestamp"].cast(end.type), end)), folder / f"{log}.parquet")
    return str(folder)


def test_report_matches_sql(spark, first_days):
    assert_matches_sql(loads.daily_table_loads(spark, first_days), first_days, loads.DAILY_TABLE_LOADS_SQL)


def test_splitting_a_log_shuffles_its_records_once(spark, first_days):
    log = read_table_log(spark, first_days, balances.TXNS)
    days = loads.by_day(log.unionByName(log))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert days.count() == log.select("partition", "offset").distinct().count()


def test_missing_keys_and_values_are_merged_like_others(spark, scratch):
    spec = Spec("k", "k string, n bigint, v string", lambda log: log, {"n": added, "v": newest})
    table = VersionedTable(spark, scratch, spec)
    table.load("1", spark.createDataFrame([(None, 1, "a"), ("x", None, "b"), ("y", 3, None)], spec.schema))
    table.load("2", spark.createDataFrame([(None, 2, None), ("x", 5, "b"), ("z", None, None)], spec.schema))
    assert set(table.read().collect()) == {(None, 3, None), ("x", 5, "b"), ("y", 3, None), ("z", None, None)}
    assert table.report("2") == {"inserted": 1, "updated": 2, "deleted": 0, "total": 4}


@pytest.mark.parametrize("name", sorted(FULL))
def test_tables_equal_the_full_jobs_though_earlier_records_are_gone(spark, first_days, scratch, name):
    log, spec = loads.specs()[name]
    loads.split_by_day(read_table_log(spark, first_days, log), f"{scratch}/days")
    days = sorted(d.split("=")[1] for d in os.listdir(f"{scratch}/days") if d.startswith("day="))
    for day in days:
        first = loads.load_day(spark, name, day, read_log(spark, f"{scratch}/days/day={day}"), f"{scratch}/store")
        if day in days[:2]:
            again = loads.load_day(spark, name, day, read_log(spark, f"{scratch}/days/day={day}"), f"{scratch}/store")
            assert again == first
        shutil.rmtree(f"{scratch}/days/day={day}")
    found = VersionedTable(spark, f"{scratch}/store/{name}", spec).read()
    assert sorted(found.collect()) == sorted(FULL[name](spark, first_days).select(*found.columns).collect())


def test_changes_within_a_day_and_failed_loads(spark, scratch):
    """Made-up profiles: one comes and goes within a day, one is deleted and comes back unchanged."""

    def day(n: int, *changes):
        rows = [(k.encode(), None if v is None else v.encode(), "t", 0, 100 * n + i, datetime.datetime(2024, 3, n, 0, i), 0) for i, (k, v) in enumerate(changes)]
        return spark.createDataFrame(rows, RECORD_SCHEMA)

    def load(n: int, log) -> tuple:
        return tuple(loads.load_day(spark, "profiles", f"2024-03-{n:02}", log, scratch).values())[2:]

    assert load(1, day(1, ("a", "1"), ("b", "1"), ("c", "1"), ("c", None))) == (2, 0, 0, 2)
    second = day(2, ("a", None), ("a", "1"), ("b", ""), ("d", "2"), ("e", None))
    assert load(2, second) == (1, 1, 0, 3)
    os.remove(f"{scratch}/profiles/2024-03-02/_SUCCESS")  # as if the load had stopped before its end
    table = VersionedTable(spark, f"{scratch}/profiles", loads.specs()["profiles"][1])
    assert table.versions() == ["2024-03-01"] and table.read().count() == 2
    assert load(2, second) == (1, 1, 0, 3)
    assert load(3, day(3, ("a", None), ("b", ""))) == (0, 0, 1, 2)
    assert load(4, day(4)) == (0, 0, 0, 2)
    with pytest.raises(ValueError, match="too late"):
        loads.load_day(spark, "profiles", "2024-02-01", second, scratch)
