"""Word counting over a log of text lines.

A line is lower-cased and split on the space character (see
:func:`keyline.functions.text.word_tokens`); the record key is ignored and
null lines are set aside as rejected records. Counts are a map-side combined
aggregate, so very frequent words cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.codecs import long_to_bytes
from keyline.functions.instants import utc_date
from keyline.functions.text import word_tokens
from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, running, time_bucket
from keyline.sources.logs import LOG_ORDER, decoded, distinct_records, read_log, read_table_log
from keyline.plans.sqltext import distinct, utc, utf8
from keyline.plans.sqltext import lower as sql_lower
from keyline.plans.sqltext import tokens as sql_tokens
from keyline.session import new_run_dir
from keyline.sources.sinks import write_table

LINES = "line_log"


def line_records(log: DataFrame) -> DataFrame:
    """One row per distinct record: partition, offset, timestamp, key, value (text)."""
    recs = distinct_records(log.select("key", "value", "partition", "offset", "timestamp"))
    return decoded(recs)


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: partition, offset, timestamp, pos, word."""
    return lines.where(F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", F.posexplode(word_tokens(F.col("value"))).alias("pos", "word")
    )


def count_words(toks: DataFrame) -> DataFrame:
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def null_line_rejects(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("value").isNull()).select(
        "partition", "offset", "timestamp", "key", F.lit("null_value").alias("reason")
    )


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_records(read_table_log(spark, tables_dir, LINES))


# ---------------------------------------------------------------- queries


def decode_line_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text log as string records, once per record, from its earliest offset."""
    return _lines(spark, tables_dir).select("partition", "offset", "timestamp", "key", "value")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every lower-cased, space-separated token."""
    return count_words(tokens(_lines(spark, tables_dir)))


def word_count_history(
    spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS
) -> DataFrame:
    """For every token occurrence in log order, its word's count so far."""
    toks = tokens(_lines(spark, tables_dir))
    out = running(
        toks,
        keys=["word"],
        order=[*LOG_ORDER, "pos"],
        bucket=time_bucket("timestamp", bucket_ms),
        measures={"count": ("sum", F.lit(1).cast("bigint"))},
    )
    return out.select("partition", "offset", "pos", "word", "count")


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each word first appeared (an aggregate, not a window)."""
    toks = tokens(_lines(spark, tables_dir))
    first = F.min(F.struct("timestamp", "partition", "offset", "pos")).alias("f")
    return toks.groupBy("word").agg(first).select(
        "word",
        F.col("f.partition").alias("first_partition"),
        F.col("f.offset").alias("first_offset"),
        F.col("f.timestamp").alias("first_timestamp"),
    )


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words; ties by word in code point order."""
    counts = word_count(spark, tables_dir)
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)  # planned as a per-partition top-n, then a merge
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int"), "word", "count"
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    toks = tokens(_lines(spark, tables_dir))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def word_heavy_hitters(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens.

    Counts come from the distributed word count, so they are exact; the token
    total is a scalar subquery evaluated once and shipped to every task.
    """
    counts = word_count(spark, tables_dir)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(support) * total).select(
        "word", F.col("count").cast("double").alias("est_count")
    )


def encode_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts as keyed records: UTF-8 word, 8-byte big-endian count."""
    return encoded_counts(word_count(spark, tables_dir))


def word_count_resume(spark: SparkSession, tables_dir: str, cutoff: str = "2024-03-16T00:00:00Z") -> DataFrame:
    """Stored counts of lines before ``cutoff``, updated with the later lines only."""
    store = new_run_dir(spark, "word-count-state")
    log = read_table_log(spark, tables_dir, LINES)
    run_word_count_resume(spark, log, store, cutoff)
    return spark.read.parquet(f"{store}/current")


def run_word_count_resume(spark: SparkSession, log: DataFrame, store: str, cutoff: str) -> None:
    """Build the state table from records before ``cutoff``, then apply the rest.

    ``store/initial`` holds the counts of the earlier records; ``store/current``
    is the updated table. The update reads the stored table and the new records
    only, never the earlier records again.
    """
    cut = F.to_timestamp(F.lit(cutoff))
    before = count_words(tokens(line_records(log.where(F.col("timestamp") < cut))))
    write_table(before, f"{store}/initial")
    stored = spark.read.parquet(f"{store}/initial")
    fresh = count_words(tokens(line_records(log.where(F.col("timestamp") >= cut))))
    updated = stored.unionByName(fresh).groupBy("word").agg(F.sum("count").alias("count"))
    write_table(updated, f"{store}/current")


def encoded_counts(counts: DataFrame) -> DataFrame:
    """Count records: UTF-8 word as key, 8-byte big-endian count as value."""
    return counts.select(F.col("word").cast("binary").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: read a text log; write the ``counts`` table, the same counts as
    keyed ``records`` (8-byte values), and ``rejects`` (null lines)."""
    lines = line_records(read_log(spark, input_path))
    write_table(null_line_rejects(lines), f"{output_path}/rejects")
    write_table(count_words(tokens(lines)), f"{output_path}/counts")
    write_table(encoded_counts(spark.read.parquet(f"{output_path}/counts")), f"{output_path}/records")


def trending_words(spark: SparkSession, tables_dir: str, days: int = 7, top: int = 10) -> DataFrame:
    """Per day the words used far more than on the `days` days before.

    A word's score is its count over 1 + its mean daily count before, as a fraction of whole numbers, so that
    equal scores are equal doubles. Each daily count is also dealt to the days it is compared with.
    """
    toks = tokens(_lines(spark, tables_dir))
    daily = toks.groupBy(utc_date(F.col("timestamp")).alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    dealt = daily.select("day", "word", "n", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later"))
    counts = dealt.groupBy(F.date_add("day", F.col("later")).alias("day"), "word").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n"))).alias("count"),
        F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("before"),
    )
    first = daily.agg(F.min("day")).scalar()
    counts = counts.where(F.col("count").isNotNull() & (F.col("day") >= F.date_add(first, days)))
    scored = counts.withColumn("score", days * F.col("count") / (days + F.col("before")))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "day", "rank", "word", "count", "score")


# ------------------------------------------------------ reference SQL (DuckDB)

TOKENS_SQL = f"""
WITH lines AS (
  SELECT partition, "offset", {utc('timestamp')} AS timestamp, {sql_lower(utf8('value'))} AS v
  FROM {distinct('line_log')} WHERE value IS NOT NULL),
split AS (SELECT partition, "offset", timestamp, {sql_tokens('v')} AS t FROM lines),
toks AS (
  SELECT partition, "offset", timestamp, unnest(t) AS word, generate_subscripts(t, 1) - 1 AS pos
  FROM split)
"""

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*)::BIGINT AS count FROM toks GROUP BY word"

WORD_COUNT_HISTORY_SQL = TOKENS_SQL + """
SELECT partition, "offset", pos::INT AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", pos
                      ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM toks"""

WORD_FIRST_SEEN_SQL = TOKENS_SQL + """
SELECT word, partition AS first_partition, "offset" AS first_offset, timestamp AS first_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", pos) AS rn
      FROM toks)
WHERE rn = 1"""

TOP_WORDS_SQL = f"""
SELECT rank::INT AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM ({WORD_COUNT_SQL}))
WHERE rank <= 100"""

WORD_HEAVY_HITTERS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT word, count::DOUBLE AS est_count FROM wc
WHERE count >= 0.001 * (SELECT sum(count) FROM wc)"""

DECODE_LINE_LOG_SQL = f"""
SELECT partition, "offset", {utc('timestamp')} AS timestamp, {utf8('key')} AS key, {utf8('value')} AS value
FROM {distinct('line_log')}"""

TRENDING_WORDS_SQL = TOKENS_SQL + """
, daily AS (SELECT timestamp::DATE AS day, word, count(*) AS n FROM toks GROUP BY ALL),
scored AS (
  SELECT d.day, d.word, d.n, 7 * d.n / (7 + coalesce(sum(p.n), 0))::DOUBLE AS score
  FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day BETWEEN d.day - 7 AND d.day - 1
  WHERE d.day >= (SELECT min(day) FROM daily) + 7 GROUP BY d.day, d.word, d.n)
SELECT day, rank::INT AS rank, word, n::BIGINT AS count, score
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS rank FROM scored)
WHERE rank <= 10"""
