import datetime
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyline.plans import colours, rewrites, sales, statements, words
from keyline.sources.logs import RECORD_SCHEMA
from tests.oracle import assert_matches_sql

ORACLES = [
    (sales.item_sales, sales.ITEM_SALES_SQL),
    (sales.buyer_retention, sales.BUYER_RETENTION_SQL),
    (statements.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
    (rewrites.erase_deleted_users, rewrites.ERASE_DELETED_USERS_SQL),
    (words.trending_words, words.TRENDING_WORDS_SQL),
    (colours.colour_vote_latency, colours.COLOUR_VOTE_LATENCY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_purchase_texts_are_read_at_the_first_place_that_fits(spark):
    texts = ["Oranges (3)", "Tea (x) (2) (5)", " (4)", "  (4)", "Jam(2)", "Nuts (1234567890)", "A\nB (7) later", None]
    when = datetime.datetime(2024, 3, 1)
    rows = [(b"u", t and t.encode(), "t", 0, i, when, 0) for i, t in enumerate(texts)]
    read = sales.item_records(spark.createDataFrame(rows, RECORD_SCHEMA)).orderBy("offset").collect()
    assert [(r["item"], r["units"]) for r in read] == [
        ("Oranges", 3), ("Tea (x)", 2), (None, None), (" ", 4), (None, None), (None, None), ("A\nB", 7), (None, None)]


def test_segments_hold_alike_buyers(spark, sf001):
    rows = sales.buyer_segments(spark, sf001).collect()
    at = np.array([(r["recency_days"], np.log(r["purchases"]), np.log(r["units"] + 1)) for r in rows])
    at = (at - at.mean(axis=0)) / at.std(axis=0)
    of = np.array([r["segment"] for r in rows])
    assert set(of) == set(range(5))
    means = np.array([at[of == s].mean(axis=0) for s in range(5)])
    far = ((at[:, None] - means) ** 2).sum(axis=2)
    own = far[np.arange(len(of)), of]
    assert (own <= far.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= (at**2).sum() / 3


def test_segments_of_no_buyers(spark):
    assert sales.segments(sales.item_records(spark.createDataFrame([], RECORD_SCHEMA))).collect() == []


def test_repartitioned_logs_keep_keys_together_and_order(spark, sf0001):
    rows = rewrites.repartition_topics(spark, sf0001, 5).drop("value").collect()
    places, runs = defaultdict(set), defaultdict(list)
    for r in rows:
        if r["key"] is not None:
            places[bytes(r["key"])].add(r["partition"])
        runs[r["topic"], r["partition"]].append((r["offset"], (r["timestamp"], r["old_partition"], r["old_offset"])))
    assert all(len(p) == 1 for p in places.values())
    for run in runs.values():
        run.sort()
        assert [offset for offset, _ in run] == list(range(len(run)))
        assert [old for _, old in run] == sorted(old for _, old in run)
    logs = [spark.read.parquet(f"{sf0001}/{name}.parquet").select("topic", "partition", "offset") for name in rewrites.ALL_LOGS]
    assert len(rows) == sum(log.distinct().count() for log in logs)


def test_repartitioned_records_are_shuffled_once_and_numbered_across_slices(spark, monkeypatch):
    """Many records of one key, each archived twice, and some at the same time."""
    monkeypatch.setattr(rewrites, "SLICE_ROWS", 50)
    start = datetime.datetime(2024, 3, 1)
    rows = [(b"u", b"%d" % i, "t", i % 3, i // 3, start + datetime.timedelta(seconds=i // 2 * 7), 0) for i in range(600)]
    found = rewrites.repartitioned(spark.createDataFrame(rows * 2, RECORD_SCHEMA), 4)
    in_order = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    assert [r["value"] for r in found.orderBy("offset").collect()] == [r[1] for r in in_order]
    assert {r["offset"] for r in found.collect()} == set(range(600))
    assert "old_offset" not in "".join(line for line in found._jdf.queryExecution().toString().splitlines() if "Exchange hash" in line)


def test_erasing_again_removes_nothing_more(spark, sf0001, scratch):
    rewrites.run_erase_deleted_users(spark, f"{sf0001}/profile_log.parquet", f"{sf0001}/purchase_log.parquet", f"{scratch}/clean")
    cleaned = [spark.read.parquet(f"{scratch}/clean/{name}") for name in ("profiles", "purchases")]
    again = rewrites.without_deleted_users(*cleaned)
    assert [log.count() for log in again] == [log.count() for log in cleaned]
    assert cleaned[0].where(F.col("value").isNull()).count() > 0
