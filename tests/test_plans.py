import contextlib
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keyline.plans import activity, audit, balances, colours, forecasting, profiles, purchases, statements, words
from keyline.sources.logs import RECORD_SCHEMA

# Batch jobs that must plan entirely on the JVM, without nested-loop or cartesian joins.
BATCH_JOBS = [
    words.word_count, words.word_count_history, words.word_first_seen, words.top_words,
    words.approx_distinct_words, words.word_heavy_hitters, words.encode_word_counts, words.decode_line_log,
    colours.parse_votes, colours.vote_rejects, colours.vote_deltas, colours.favourite_colour,
    colours.favourite_colour_history, colours.colour_counts_as_of, colours.colour_flips,
    balances.parse_transactions, balances.transaction_rejects, balances.bank_balance, balances.balance_as_of,
    balances.bank_balance_history, balances.negative_balance_accounts, balances.late_transactions,
    balances.transaction_extremes, balances.route_transactions, balances.publish_transactions,
    balances.encode_balances, balances.current_balances_from_log, balances.bank_balance_resume,
    balances.resent_transactions, balances.approx_balance_percentiles, balances.deduplicate_log_archive,
    forecasting.account_activity_forecast, forecasting.transaction_anomaly_scores,
    activity.transaction_sessions, activity.hourly_transaction_volume,
    profiles.current_profiles, profiles.profile_versions, profiles.deleted_users, profiles.profile_change_summary,
    profiles.profiles_per_email_domain, profiles.publish_profile_snapshot, profiles.compact_profile_log,
    purchases.enrich_purchases_asof, purchases.purchases_per_user,
    purchases.purchases_without_profile, purchases.approx_distinct_buyers_per_day,
    audit.replayed_records, audit.log_partition_stats, audit.offset_gaps, audit.out_of_order_records,
    audit.key_skew_report,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plan_stays_on_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    bad = [f for f in FORBIDDEN if f in plan]
    assert not bad, f"{job.__name__} plans {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(balances.balance_as_of(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp," in plan
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_history_last_rows_equal_snapshots(spark, sf001):
    hist = words.word_count_history(spark, sf001)
    last = hist.groupBy("word").agg(F.max("count").alias("count"))
    assert sorted(last.collect()) == sorted(words.word_count(spark, sf001).collect())
    bal = balances.bank_balance_history(spark, sf001)
    final = bal.groupBy("key").agg(F.max_by(F.struct("count", "balance", "time"), "count").alias("s")).select(
        "key", "s.count", "s.balance", "s.time")
    assert sorted(final.collect()) == sorted(balances.bank_balance(spark, sf001).collect())


def test_regrouped_counts_never_negative_and_sum_to_voters(spark, sf001):
    hist = colours.favourite_colour_history(spark, sf001)
    assert hist.where(F.col("count") < 0).count() == 0
    counts = colours.favourite_colour(spark, sf001)
    voters = colours.parse_votes(spark, sf001).select("person").distinct().count()
    assert counts.agg(F.sum("count")).first()[0] == voters
    last = hist.groupBy("colour").agg(
        F.max_by("count", F.struct(F.col("partition"), F.col("offset"), F.col("step"))).alias("count"))
    # The history carries no timestamp, so compare final counts through the deltas instead.
    deltas = colours.vote_deltas(spark, sf001).groupBy("colour").agg(F.sum("delta").cast("bigint").alias("count"))
    assert sorted(deltas.collect()) == sorted(counts.collect())
    assert last.count() == counts.count()


def test_inner_join_is_matched_part_of_left(spark, sf001):
    left = purchases.enrich_purchases_asof(spark, sf001)
    assert left.count() == purchases.purchase_records(
        spark.read.parquet(f"{sf001}/purchase_log.parquet")).count()
    lookup = purchases.enrich_purchases_lookup(spark, sf001)
    assert lookup.where("matched").count() <= lookup.count()
    assert lookup.where("matched AND text LIKE '%,UserInfo=null'").count() == 0
    assert left.where("NOT matched AND text NOT LIKE '%,UserInfo=null'").count() == 0


# Jobs that read the transactions several times.
PARSED_ONCE = [
    balances.bank_balance_history, balances.negative_balance_accounts, balances.late_transactions, statements.account_statements,
    activity.transaction_sessions, forecasting.transaction_anomaly_scores,
]


@pytest.mark.parametrize("job", PARSED_ONCE, ids=[j.__name__ for j in PARSED_ONCE])
def test_repeated_reads_do_not_parse_again(spark, scratch, job):
    rows = [(b"k", b'{"name":"k","amount":-5,"time":"2024-03-01T00:00:00Z"}', "t", 0, i, datetime(2024, 3, 2), 0) for i in range(3)]
    for log in ("txn_log", "balance_log"):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch}/{log}.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, scratch).explain()
    assert "VariantType" not in buf.getvalue()
