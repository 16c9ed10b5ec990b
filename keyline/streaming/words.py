"""Streaming word counts over a live text log.

``start_word_count_stream`` keeps a count per word (Spark's state store) and
emits changed counts every micro-batch as keyed records with 8-byte
big-endian values. ``start_word_count_history_stream`` emits one running
count per token occurrence, in log order: each micro-batch is scanned like a
batch log, on top of the counts that earlier ones add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.codecs import bytes_to_long, long_to_bytes
from keyline.operators.ordered import running, time_bucket
from keyline.plans.words import LINES, count_words, tokens
from keyline.session import new_run_dir
from keyline.sources.logs import LOG_ORDER, archive_glob, decoded, read_log_stream
from keyline.sources.sinks import BATCH_COL, write_batch
from keyline.streaming.carry import Carried
from keyline.streaming.common import latest_versions, read_versioned, run, start, versioned_writer
from keyline.streaming.records import new_records

HISTORY_SCHEMA = "partition int, offset bigint, pos int, word string, count bigint"


def line_stream(source: DataFrame) -> DataFrame:
    """The lines of a live text log, each once."""
    lines = new_records(source.where("value IS NOT NULL").select("value", "partition", "offset", "timestamp"))
    return decoded(lines.withColumn("key", F.lit(None).cast("binary")))


def start_word_count_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Counts per word, updated per micro-batch; replayed archive rows are dropped by record id."""
    encode = versioned_writer(output_path, count_records)
    return start(count_words(tokens(line_stream(source))), checkpoint, output_mode="update", batch_writer=encode, available_now=available_now)


def count_records(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("word").cast("binary").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def read_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Latest emitted count per word, decoded from the output log."""
    latest = latest_versions(spark, output_path, "key binary, value binary", ["key"])
    return latest.select(F.col("key").cast("string").alias("word"), bytes_to_long(F.col("value")).alias("count"))


def start_word_count_history_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """One row per token occurrence with its word's running count (source in log order)."""
    carried = Carried(f"{checkpoint}/counts", "word string, earlier bigint", ["word"], lambda: {"earlier": F.sum("earlier")})

    def write(lines: DataFrame, batch_id: int) -> None:
        lines.persist()
        try:
            toks, earlier = tokens(lines), carried.before(lines.sparkSession, batch_id)
            inside = running(toks, ["word"], [*LOG_ORDER, "pos"], time_bucket(), {"inside": ("sum", F.lit(1).cast("bigint"))})
            count = F.col("inside") + F.coalesce("earlier", F.lit(0))
            write_batch(inside.join(earlier, "word", "left").select("partition", "offset", "pos", "word", count.alias("count")), output_path, batch_id)
            carried.write(count_words(toks).withColumnRenamed("count", "earlier"), batch_id)
        finally:
            lines.unpersist()

    return start(line_stream(source), checkpoint, batch_writer=write, available_now=available_now)


def read_word_history(spark: SparkSession, output_path: str) -> DataFrame:
    return read_versioned(spark, output_path, HISTORY_SCHEMA).drop(BATCH_COL)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the word-count stream over the text log and return the latest count per word."""
    run_dir = new_run_dir(spark, "word-count-stream")
    source = read_log_stream(spark, archive_glob(tables_dir, LINES))
    run(start_word_count_stream(source, f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_word_counts(spark, f"{run_dir}/out")


def word_count_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "word-count-history-stream")
    source = read_log_stream(spark, archive_glob(tables_dir, LINES))
    run(start_word_count_history_stream(source, f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_word_history(spark, f"{run_dir}/out")
