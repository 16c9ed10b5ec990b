import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyline.operators import aggregates, joins, records
from keyline.operators.ordered import TimeSlices, last_seen, neighbour, running
from keyline.plans import words


def test_record_operators(spark):
    df = spark.createDataFrame([(1, None, "A b"), (2, "k", "c"), (3, "k", None)], "seq long, key string, value string")
    out = records.map_values(df, F.lower("value"))
    out = records.flat_map_values(out, F.split("value", " "))
    out = records.select_key(out, F.col("value"))
    got = [(r.seq, r.pos, r.key) for r in out.orderBy("seq", "pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")]
    kept = records.filter_records(df, F.col("value").contains("b")).collect()
    assert [r.seq for r in kept] == [1]
    both = records.map_records(df, F.col("value"), F.col("key")).orderBy("seq").collect()
    assert (both[1].key, both[1].value) == ("c", "k")


def test_branch_takes_first_match(spark):
    df = spark.createDataFrame([(-5,), (5,), (5000,), (None,)], "amount long")
    labelled = records.branch(df, [("refund", F.col("amount") < 0), ("large", F.col("amount") >= 1000)], "regular")
    got = {r.amount: r.branch for r in labelled.collect()}
    assert got == {-5: "refund", 5: "regular", 5000: "large", None: "regular"}
    parts = records.branches(labelled, ["refund", "large", "regular"])
    assert sum(p.count() for p in parts.values()) == 4


def test_reductions(spark):
    df = spark.createDataFrame(
        [("a", 1, 3), ("a", 2, 1), ("a", 3, 2), ("b", 1, 7), (None, 1, 9)], "key string, seq long, v long"
    )
    assert {r.key: r.v for r in aggregates.reduce_by_key(df, "key", "v", "sum").collect()} == {"a": 6, "b": 7}
    assert {r.key: r.v for r in aggregates.reduce_by_key(df, "key", "v", "first", ["seq"]).collect()} == {"a": 3, "b": 7}
    assert {r.key: r.v for r in aggregates.reduce_by_key(df, "key", "v", "last", ["seq"]).collect()} == {"a": 2, "b": 7}
    assert {r.key: r["count"] for r in aggregates.count_by_key(df, "key", "v").collect()} == {"a": 3, "b": 1}
    stored = spark.createDataFrame([("a", 20, 2000)], "key string, count long, balance long")
    fresh = spark.createDataFrame([("a", 1, 1000), ("c", 1, 5)], "key string, count long, balance long")
    merged = aggregates.resume_aggregates(stored, fresh, "key", {"count": F.sum("count"), "balance": F.sum("balance")})
    assert {r.key: (r["count"], r.balance) for r in merged.collect()} == {"a": (21, 3000), "c": (1, 5)}


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up ordered events: one hot key with most rows, ties on time, nulls in values."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(40)}"
        value = None if rnd.random() < 0.1 else rnd.randrange(-50, 100)
        rows.append((key, rnd.randrange(0, 200), i, value))
    return pd.DataFrame(rows, columns=["key", "t", "seq", "v"])


_SLICINGS = {
    "width 1": 1,
    "width 7": 7,
    "width 1000": 1000,
    # one-row bound: every slice with two or more rows is cut at each millisecond
    "time, all hot": TimeSlices("ts", 50, 1),
    "time, hot key only": TimeSlices("ts", 50, 40),
    "time, none hot": TimeSlices("ts", 50, 10_000),
}


@pytest.mark.parametrize("slicing", list(_SLICINGS))
def test_ordered_scans_match_brute_force(spark, skewed, slicing):
    df = spark.createDataFrame(skewed).withColumn("ts", F.timestamp_millis("t"))
    bucket = _SLICINGS[slicing]
    if isinstance(bucket, int):
        bucket = F.floor(F.col("t") / bucket)
    order = ["t", "seq"]
    got = running(df, ["key"], order, bucket, {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}).toPandas()
    excl = running(df, ["key"], order, bucket, {"p": ("max", F.col("v"))}, exclusive=True).toPandas()
    prev = neighbour(df, ["key"], order, bucket, {"v": F.col("v"), "seq": F.col("seq")}).toPandas()
    nxt = neighbour(df, ["key"], order, bucket, {"seq": F.col("seq")}, direction="next", prefix="next_").toPandas()
    seen = last_seen(df, ["key"], order, bucket, F.col("v"), "lastv", exclusive=True).toPandas()

    want = skewed.sort_values(["key", "t", "seq"]).copy()
    g = want.groupby("key")
    want["s"] = g["v"].transform(lambda s: s.fillna(0).cumsum())
    want["m"] = g["v"].transform(lambda s: s.cummax().ffill())
    want["p"] = g["v"].transform(lambda s: s.cummax().ffill().shift(1))
    want["prev_seq"] = g["seq"].shift(1)
    want["next_seq"] = g["seq"].shift(-1)
    want["lastv"] = g["v"].transform(lambda s: s.ffill().shift(1))
    want = want.set_index("seq")

    def check(frame, col, wcol=None):
        f = frame.set_index("seq")[col].sort_index()
        w = want[wcol or col].reindex(f.index)
        assert ((f.isna() & w.isna()) | (f == w)).all(), col

    check(got, "s")
    check(got, "m")
    check(excl, "p")
    check(prev, "prev_seq")
    check(nxt, "next_seq")
    check(seen, "lastv")


def _line_log(spark, values, path):
    """Write made-up text lines as a record log, one second apart."""
    rows = [(None, v.encode() if v is not None else None, "word-count-input", 0, i, i * 1000, 0)
            for i, v in enumerate(values, start=1)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, ms long, timestamp_type int")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type").write.parquet(path)


def test_word_count_updates_carry_over(spark, scratch):
    _line_log(spark, ["Testing Kafka applications", "Testing kafka again"], f"{scratch}/line_log.parquet")
    hist = words.word_count_history(spark, scratch).orderBy("offset", "pos").collect()
    assert [(r.word, r["count"]) for r in hist] == [
        ("testing", 1), ("kafka", 1), ("applications", 1), ("testing", 2), ("kafka", 2), ("again", 1)]


def test_words_become_lower_case(spark, scratch):
    _line_log(spark, ["Kafka KAFKA kafKa", None, "  "], f"{scratch}/line_log.parquet")
    hist = words.word_count_history(spark, scratch).orderBy("offset", "pos").collect()
    assert [(r.word, r["count"]) for r in hist] == [("kafka", 1), ("kafka", 2), ("kafka", 3)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_and_missing_lookup_keys_are_joined_where_they_are(spark, how):
    """Half of the records have one key and a quarter none; no task gets much more than its share of either."""
    stream = spark.range(0, 40_000, 1, 16).select("id", F.expr("CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN 'k' || id % 3001 END").alias("k"))
    table = spark.range(0, 2_000).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("x")).union(spark.createDataFrame([("hot", -1)], "key string, x long"))
    known = {r["key"]: r["x"] for r in table.collect()}
    # So few rows would otherwise be broadcast or put into one task.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        joined = joins.lookup_join(stream, table, F.col("k"), "key", how).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = [(r["id"], r["k"], known.get(r["k"])) for r in stream.collect() if how == "left" or r["k"] in known]
    assert sorted((r["id"], r["k"], r["x"]) for r in joined) == sorted(want)
    assert max(Counter(r["task"] for r in joined).values()) < len(joined) / 5


def test_lookup_in_empty_tables(spark):
    stream, table = spark.createDataFrame([("a",), (None,)], "k string"), spark.createDataFrame([], "key string, x long")
    assert sorted(joins.lookup_join(stream, table, F.col("k")).collect(), key=repr) == [("a", None), (None, None)]
    assert joins.lookup_join(stream.limit(0), table, F.col("k")).collect() == []


def test_range_slices_match_brute_force(spark, skewed):
    df = spark.createDataFrame(skewed)
    order = ["t", "seq"]
    got = running(df, ["key"], order, None, {"s": ("sum", F.col("v"))}).toPandas().set_index("seq")["s"].sort_index()
    prev = neighbour(df, ["key"], order, None, {"seq": F.col("seq")}).toPandas().set_index("seq")["prev_seq"]
    want = skewed.sort_values(["key", "t", "seq"]).copy()
    want["s"] = want.groupby("key")["v"].transform(lambda s: s.fillna(0).cumsum())
    want["prev_seq"] = want.groupby("key")["seq"].shift(1)
    want = want.set_index("seq")
    assert len(got) == len(skewed) and (got == want["s"].reindex(got.index)).all()
    w = want["prev_seq"].reindex(prev.index)
    assert ((prev.isna() & w.isna()) | (prev == w)).all()


def test_time_sliced_scans_shuffle_their_rows_once(spark):
    """What the slices add goes to every task, however large the rows are."""
    df = spark.range(100).select((F.col("id") % 3).alias("key"), F.timestamp_millis("id").alias("ts"), F.col("id").alias("seq"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = running(df, ["key"], ["ts", "seq"], TimeSlices("ts", 50, 10), {"n": ("sum", F.lit(1))})
        assert "SortMergeJoin" not in counted._jdf.queryExecution().executedPlan().toString()
        assert counted.agg(F.sum("n")).first()[0] == sum(range(1, 35)) + 2 * sum(range(1, 34))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
