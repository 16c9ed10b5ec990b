import pytest
from pyspark.sql import functions as F

from keyline.functions.text import vote_colour, vote_person, vote_reject_reason
from keyline.plans import colours
from tests.oracle import assert_matches_sql

ORACLES = [
    ("parse_votes", colours.PARSE_VOTES_SQL),
    ("vote_rejects", colours.VOTE_REJECTS_SQL),
    ("vote_deltas", colours.VOTE_DELTAS_SQL),
    ("favourite_colour", colours.FAVOURITE_COLOUR_SQL),
    ("favourite_colour_history", colours.FAVOURITE_COLOUR_HISTORY_SQL),
    ("colour_flips", colours.COLOUR_FLIPS_SQL),
    ("favourite_colour_choices", colours.FAVOURITE_COLOUR_CHOICES_SQL),
    ("colour_counts_as_of", colours.COLOUR_COUNTS_AS_OF_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_colour_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(colours, name)(spark, sf001), sf001, sql)


def test_history_with_small_buckets(spark, sf001):
    df = colours.favourite_colour_history(spark, sf001, bucket_ms=1000)
    assert_matches_sql(df, sf001, colours.FAVOURITE_COLOUR_HISTORY_SQL)


PARSE_CASES = [
    ("A,BLACK", None, "a", "black"),
    ("a,black,x", None, "a", "black"),
    (",black", None, "", "black"),
    ("a, black", "bad_colour", None, None),
    ("a,,black", "bad_colour", None, None),
    ("a,", "missing_field", None, None),
    ("a,,", "missing_field", None, None),
    (",", "missing_field", None, None),
    ("Test1 black", "no_comma", None, None),
    ("Test1,pink", "bad_colour", None, None),
    ("a,black,", None, "a", "black"),
    (None, "null_value", None, None),
]


def test_vote_parsing_edges(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PARSE_CASES)], "i int, v string")
    v = F.col("v")
    got = {r.i: r for r in df.select("i", vote_reject_reason(v).alias("reason"), vote_person(v).alias("p"),
                                     vote_colour(v).alias("c")).collect()}
    for i, (_, reason, person, colour) in enumerate(PARSE_CASES):
        assert got[i].reason == reason, PARSE_CASES[i]
        if reason is None:
            assert (got[i].p, got[i].c) == (person, colour)


def _vote_log(spark, values, path):
    rows = [(None, v.encode() if v is not None else None, "favourite-colour-input", 0, i, i * 1000, 0)
            for i, v in enumerate(values, start=1)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, ms long, timestamp_type int")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type").write.parquet(path)


def test_retract_then_add_including_zero(spark, scratch):
    _vote_log(spark, ["Test1,yellow", "Test1,black", "Test1,yellow"], f"{scratch}/vote_log.parquet")
    hist = colours.favourite_colour_history(spark, scratch).orderBy("offset", "step").collect()
    assert [(r.colour, r["count"]) for r in hist] == [("yellow", 1), ("yellow", 0), ("black", 1), ("black", 0), ("yellow", 1)]
    final = {r.colour: r["count"] for r in colours.favourite_colour(spark, scratch).collect()}
    assert final == {"yellow": 1, "black": 0}


def test_history_neither_parses_nor_looks_back_again(spark, scratch):
    """Its last scan reads stored changes, however often it refers to them."""
    _vote_log(spark, ["Test1,yellow", "Test1,black"], f"{scratch}/vote_log.parquet")
    plan = colours.favourite_colour_history(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "split_part" not in plan and "lag(" not in plan.replace("lag(_kl_piece", "")


def test_history_of_odd_votes(spark, scratch):
    """Missing values, unknown colours and replayed records leave no trace; a person may have no name."""
    values = ["a,white", None, ",black", "a,pink", "A,WHITE", "", ",yellow"]
    _vote_log(spark, values, f"{scratch}/once/vote_log.parquet")
    log = spark.read.parquet(f"{scratch}/once/vote_log.parquet")
    log.union(log.where("offset != 3")).write.parquet(f"{scratch}/twice/vote_log.parquet")
    want = [(1, 1, "white", 1), (3, 1, "black", 1), (5, 0, "white", 0), (5, 1, "white", 1), (7, 0, "black", 0), (7, 1, "yellow", 1)]
    for folder in ("once", "twice"):
        hist = colours.favourite_colour_history(spark, f"{scratch}/{folder}").orderBy("offset", "step").collect()
        assert [(r.offset, r.step, r.colour, r["count"]) for r in hist] == want
    log.limit(0).write.parquet(f"{scratch}/none/vote_log.parquet")
    assert colours.favourite_colour_history(spark, f"{scratch}/none").collect() == []


def test_rejected_vote_changes_nothing(spark, scratch):
    _vote_log(spark, ["Test1,black", "Test1,pink", "Test1 black"], f"{scratch}/vote_log.parquet")
    final = {r.colour: r["count"] for r in colours.favourite_colour(spark, scratch).collect()}
    assert final == {"black": 1}
    rejects = {r.reason for r in colours.vote_rejects(spark, scratch).collect()}
    assert rejects == {"bad_colour", "no_comma"}


def test_run_favourite_colour(spark, sf001, scratch):
    colours.run_favourite_colour(spark, f"{sf001}/vote_log.parquet", scratch)
    assert_matches_sql(spark.read.parquet(f"{scratch}/counts"), sf001, colours.FAVOURITE_COLOUR_SQL)
