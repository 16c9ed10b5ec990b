import pytest
from pyspark.sql import functions as F

from keyline.functions.codecs import bytes_to_long
from keyline.functions.text import word_tokens
from keyline.plans import words
from tests.oracle import assert_matches_sql

ORACLES = [
    ("word_count", words.WORD_COUNT_SQL),
    ("word_count_history", words.WORD_COUNT_HISTORY_SQL),
    ("word_first_seen", words.WORD_FIRST_SEEN_SQL),
    ("top_words", words.TOP_WORDS_SQL),
    ("word_heavy_hitters", words.WORD_HEAVY_HITTERS_SQL),
    ("decode_line_log", words.DECODE_LINE_LOG_SQL),
    ("word_count_resume", words.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_word_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(words, name)(spark, sf001), sf001, sql)


def test_word_count_history_small_buckets(spark, sf001):
    # One-second slices force many carries between slices of the same word.
    df = words.word_count_history(spark, sf001, bucket_ms=1000)
    assert_matches_sql(df, sf001, words.WORD_COUNT_HISTORY_SQL)


TOKEN_CASES = [
    ("a b ", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("", [""]),
    ("  ", []),
    ("a\nb", ["a\nb"]),
    ("a\tb ", ["a\tb"]),
    ("Kafka KAFKA kafKa", ["kafka", "kafka", "kafka"]),
    ("İx", ["i̇x"]),
]


def test_token_edges(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", word_tokens(F.col("v")).alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_encoded_counts_decode_back(spark, sf001):
    enc = words.encode_word_counts(spark, sf001)
    assert enc.where(F.length("value") != 8).count() == 0
    back = enc.select(F.col("key").cast("string").alias("word"), bytes_to_long(F.col("value")).alias("count"))
    assert_matches_sql(back, sf001, words.WORD_COUNT_SQL)


def test_approx_distinct_words_within_error(spark, sf001):
    exact = words.word_count(spark, sf001).count()
    est = words.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_run_word_count_writes_counts_and_rejects(spark, sf001, scratch):
    words.run_word_count(spark, f"{sf001}/line_log.parquet", scratch)
    counts = spark.read.parquet(f"{scratch}/counts")
    assert_matches_sql(counts, sf001, words.WORD_COUNT_SQL)
    records = spark.read.parquet(f"{scratch}/records")
    back = records.select(F.col("key").cast("string").alias("word"), bytes_to_long(F.col("value")).alias("count"))
    assert_matches_sql(back, sf001, words.WORD_COUNT_SQL)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert set(r.reason for r in rejects.collect()) <= {"null_value"}
