import json

import pytest
from pyspark.sql import functions as F

from keyline.plans import balances
from tests.oracle import assert_matches_sql, rows_of_spark, rows_of_sql

ORACLES = [
    ("parse_transactions", balances.PARSE_TRANSACTIONS_SQL),
    ("transaction_rejects", balances.TRANSACTION_REJECTS_SQL),
    ("bank_balance", balances.BANK_BALANCE_SQL),
    ("bank_balance_history", balances.BANK_BALANCE_HISTORY_SQL),
    ("late_transactions", balances.LATE_TRANSACTIONS_SQL),
    ("transaction_extremes", balances.TRANSACTION_EXTREMES_SQL),
    ("route_transactions", balances.ROUTE_TRANSACTIONS_SQL),
    ("negative_balance_accounts", balances.NEGATIVE_BALANCE_ACCOUNTS_SQL),
    ("current_balances_from_log", balances.CURRENT_BALANCES_FROM_LOG_SQL),
    ("bank_balance_resume", balances.BANK_BALANCE_RESUME_SQL),
    ("resent_transactions", balances.RESENT_TRANSACTIONS_SQL),
    ("deduplicate_log_archive", balances.DEDUPLICATE_LOG_ARCHIVE_SQL),
    ("balance_as_of", balances.BALANCE_AS_OF_SQL),
    ("encode_balances", balances.ENCODE_BALANCES_SQL),
    ("publish_transactions", balances.PUBLISH_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_balance_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(balances, name)(spark, sf001), sf001, sql)


def test_history_small_buckets(spark, sf001):
    df = balances.bank_balance_history(spark, sf001, bucket_ms=5_000)
    assert_matches_sql(df, sf001, balances.BANK_BALANCE_HISTORY_SQL)


def _txn_log(spark, rows, path):
    """Write made-up transactions (key, json text or None, record ms) as a record log."""
    data = [(k.encode() if k is not None else None, v.encode() if v is not None else None, "bank-transaction", 0, i, ms, 0)
            for i, (k, v, ms) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, ms long, timestamp_type int")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type").write.parquet(path)


def test_time_edges(spark, scratch):
    rows = [
        ("a", '{"amount":10,"time":"2024-01-01T00:00:05Z"}', 1000),
        ("a", '{"amount":5,"time":"2024-01-01T00:00:01Z"}', 2000),
        ("a", '{"amount":-20,"time":"2024-01-01T00:00:06.123999Z"}', 3000),
        ("b", '{"amount":7,"time":"1969-12-31T23:59:59Z"}', 4000),
    ]
    _txn_log(spark, rows, f"{scratch}/txn_log.parquet")
    hist = balances.bank_balance_history(spark, scratch).orderBy("offset").collect()
    assert [(r.key, r["count"], r.balance) for r in hist] == [("a", 1, 10), ("a", 2, 15), ("a", 3, -5), ("b", 1, 7)]
    enc = {r.key: r.value for r in balances.encode_balances(spark, scratch).collect()}
    assert enc["a"] == '{"count":3,"balance":-5,"time":"2024-01-01T00:00:06.123Z"}'
    assert enc["b"] == '{"count":1,"balance":7,"time":"1970-01-01T00:00:00Z"}'
    late = balances.late_transactions(spark, scratch).collect()
    assert [(r.offset, r.lateness_ms) for r in late] == [(2, 4000)]


def test_amount_coercion_and_rejects(spark, scratch):
    rows = [
        ("k", '{"amount":"12","time":"2024-01-01T00:00:00Z"}', 1),
        ("k", '{"amount":12.9,"time":"2024-01-01T00:00:00Z"}', 2),
        ("k", '{"amount":true,"time":"2024-01-01T00:00:00Z"}', 3),
        ("k", '{"amount":null,"time":"2024-01-01T00:00:00Z"}', 4),
        ("k", '{"amount":"x","time":"2024-01-01T00:00:00Z"}', 5),
        ("k", '{"amount":"-12.9","time":"2024-01-01T00:00:00Z"}', 6),
        ("k", '{"time":"2024-01-01T00:00:00Z"}', 7),
        ("k", '{"amount":1,"time":"2024-03-05"}', 8),
        ("k", '{"amount":1,"time":"2024-13-01T00:00:00Z"}', 9),
        ("k", '{"amount":1', 10),
        ("k", None, 11),
        (None, '{"amount":1,"time":"2024-01-01T00:00:00Z"}', 12),
        ("k", "[1]", 13),
        ("k", '{"amount":1}', 14),
    ]
    _txn_log(spark, rows, f"{scratch}/txn_log.parquet")
    acc = {r.offset: r.amount for r in balances.parse_transactions(spark, scratch).collect()}
    assert acc == {1: 12, 2: 12, 3: 1, 4: 0, 5: 0, 6: -12}
    rej = {r.offset: r.reason for r in balances.transaction_rejects(spark, scratch).collect()}
    assert rej == {7: "missing_amount", 8: "bad_time", 9: "bad_time", 10: "malformed_json", 11: "null_value",
                   12: "null_key", 13: "malformed_json", 14: "bad_time"}


def test_resume_adds_to_stored_state(spark, scratch):
    # A stored balance of count 20 and balance 2000 plus one transaction of 1000.
    stored = spark.createDataFrame([("x", 20, 2000, None)], "key string, count long, balance long, time timestamp")
    fresh = spark.createDataFrame([("x", 1, 1000, None)], "key string, count long, balance long, time timestamp")
    out = balances.merge_balances(stored, fresh).collect()[0]
    assert (out["count"], out.balance) == (21, 3000)


def test_publish_transactions_json(spark, sf001):
    got = balances.publish_transactions(spark, sf001)
    acc = {(r.partition, r.offset): r for r in balances.parse_transactions(spark, sf001).collect()}
    for r in got.collect():
        a = acc[(r.partition, r.offset)]
        doc = json.loads(r.value)
        assert list(doc) == ["name", "amount", "time"] and doc["name"] == a.key and doc["amount"] == a.amount
        assert " " not in r.value.replace(a.key, "")
        if '"' not in a.key and "\\" not in a.key:
            assert f'"name":"{a.key}"' in r.value  # non-ASCII kept, not escaped


def test_percentiles_within_rank_error(spark, sf001):
    exact = sorted(r.balance for r in balances.bank_balance(spark, sf001).collect())
    n = len(exact)
    for r in balances.approx_balance_percentiles(spark, sf001).collect():
        import math

        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, b in enumerate(exact) if b == r.balance]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_run_bank_balance_outputs(spark, sf001, scratch):
    balances.run_bank_balance(spark, f"{sf001}/txn_log.parquet", scratch)
    assert_matches_sql(spark.read.parquet(f"{scratch}/balances"), sf001, balances.BANK_BALANCE_SQL)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/rejects").select("partition", "offset", "key", "value", "reason")) == \
        rows_of_sql(sf001, balances.TRANSACTION_REJECTS_SQL)


def test_strict_mode_fails_on_reject(spark, scratch):
    import pytest as _pytest

    rows = [("k", '{"amount":1,"time":"2024-01-01T00:00:00Z"}', 1), ("k", '{"amount":1', 2)]
    _txn_log(spark, rows, f"{scratch}/txn_log.parquet")
    with _pytest.raises(Exception, match="unusable transaction at partition 0 offset 2: malformed_json"):
        balances.run_bank_balance(spark, f"{scratch}/txn_log.parquet", f"{scratch}/out", fail_on_reject=True)
    balances.run_bank_balance(spark, f"{scratch}/txn_log.parquet", f"{scratch}/out2")
    assert spark.read.parquet(f"{scratch}/out2/rejects").count() == 1


def test_run_parse_and_publish_transactions(spark, sf001, scratch):
    balances.run_parse_transactions(spark, f"{sf001}/txn_log.parquet", f"{scratch}/parsed")
    assert_matches_sql(spark.read.parquet(f"{scratch}/parsed/typed"), sf001, balances.PARSE_TRANSACTIONS_SQL)
    assert_matches_sql(spark.read.parquet(f"{scratch}/parsed/rejects"), sf001, balances.TRANSACTION_REJECTS_SQL)
    balances.run_publish_transactions(spark, f"{sf001}/txn_log.parquet", f"{scratch}/published")
    back = spark.read.parquet(f"{scratch}/published").select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    assert_matches_sql(back, sf001, balances.PUBLISH_TRANSACTIONS_SQL)


def test_only_whole_json_objects_and_plain_numbers_count(spark):
    # deliberately damaged values, made up for this test
    from keyline.functions.transactions import with_parsed_transaction

    good = '{"name":"Ada","amount":%s,"time":"2024-03-01T00:00:00Z"}'
    amounts = {'12': 12, '"12d"': 0, '"12f"': 0, '"9007199254740993.5"': 9007199254740993, '-3.9': -3, '" 7 "': 7, '"1e3"': 1000, '"."': 0, "true": 1}
    broken = [good % 1 + " garbage", good % 1 + '{"x":1}', good % 1 + "," + good % 1, (good % 1).replace('"', "'"), good % "NaN", "[1]", good % 1 + '],"end":1}']
    rows = [("k", good % a) for a in amounts] + [("k", b) for b in broken]
    found = {r.value: r for r in with_parsed_transaction(spark.createDataFrame(rows, "key string, value string")).collect()}
    assert [found[good % a].amount for a in amounts] == list(amounts.values())
    assert {found[b].reason for b in broken} == {"malformed_json"}
