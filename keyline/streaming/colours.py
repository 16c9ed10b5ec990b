"""Streaming favourite colour: a person table whose changes retract and add.

Each micro-batch of votes is scanned like a batch log, on top of the colours that people chose before and the counts
that earlier batches add up to. A vote retracts the person's old colour (step 0), then adds the new one (step 1), so
counts fall as well as rise, and a colour that lost all voters keeps its zero.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.ordered import running, time_bucket
from keyline.operators.tables import latest_per_key
from keyline.plans.colours import VOTES, accepted_votes, read_choices, signed_changes, vote_records
from keyline.session import new_run_dir
from keyline.sources.logs import LOG_ORDER, archive_glob, read_log_stream, utf8_text
from keyline.sources.sinks import BATCH_COL
from keyline.streaming.carry import Carried
from keyline.streaming.common import latest_versions, read_versioned, run, start, versioned_writer
from keyline.streaming.records import new_records

HISTORY_SCHEMA = "partition int, offset bigint, step int, colour string, count bigint"
CHOICE_LOG_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"


BatchWriter = Callable[[DataFrame, int], None]


def vote_stream(source: DataFrame, choose=accepted_votes) -> DataFrame:
    """What ``choose`` takes from the parsed votes of a live log (default: the accepted ones), each once."""
    return new_records(choose(vote_records(source, dedupe=False)))


def colour_writer(
    checkpoint: str, counts: BatchWriter | None = None, history: BatchWriter | None = None, choices: BatchWriter | None = None, rejects: BatchWriter | None = None
):
    """Hands on, for each micro-batch of votes, the colours' new counts, every count on the way there, or the votes.

    With ``rejects``, the votes come with their ``reason``, and those that have one are handed on there.
    """
    # By batch, not by time: a vote that arrives late has replaced the person's colour in the counts.
    people = Carried(f"{checkpoint}/people", "person string, stood string, batch bigint", ["person"],
                     lambda: {"stood": F.max_by("stood", "batch"), "batch": F.max("batch")})
    totals = Carried(f"{checkpoint}/totals", "colour string, before bigint", ["colour"], lambda: {"before": F.sum("before")})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            votes = accepted_votes(batch) if rejects else batch
            changes = signed_changes(votes, earlier=people.before(spark, batch_id).select("person", "stood"))
            added = changes.groupBy("colour").agg(F.sum("delta").alias("before"))
            if history:
                inside = running(changes, ["colour"], [*LOG_ORDER, "step"], time_bucket(), {"inside": ("sum", F.col("delta"))})
                count = F.col("inside") + F.coalesce("before", F.lit(0))
                rows = inside.join(totals.before(spark, batch_id), "colour", "left")
                history(rows.select("partition", "offset", "step", "colour", count.alias("count")), batch_id)
            totals.write(added, batch_id)
            last = latest_per_key(votes, ["person"], LOG_ORDER, ["colour"]).withColumnRenamed("colour", "stood")
            people.write(last.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)
            if counts:
                changed = totals.before(spark, batch_id + 1).join(added.select("colour"), "colour", "left_semi")
                counts(changed.withColumnRenamed("before", "count"), batch_id)
            if choices:
                choices(votes, batch_id)
            if rejects:
                rejects(batch.where("reason IS NOT NULL"), batch_id)
        finally:
            batch.unpersist()

    return write


def start_favourite_colour_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Current voters per colour, written per micro-batch for the colours that changed."""
    return start(vote_stream(source), checkpoint, batch_writer=colour_writer(checkpoint, counts=versioned_writer(output_path)), available_now=available_now)


def read_colour_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_versions(spark, output_path, "colour string, count bigint", ["colour"])


def start_colour_history_stream(source: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Every successive count per colour, from a vote stream in log order."""
    return start(vote_stream(source), checkpoint, batch_writer=colour_writer(checkpoint, history=versioned_writer(output_path)), available_now=available_now)


def read_colour_history(spark: SparkSession, output_path: str) -> DataFrame:
    return read_versioned(spark, output_path, HISTORY_SCHEMA).drop(BATCH_COL)


def start_choices_stream(source: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Accepted person-to-colour records appended to an intermediate keyed log."""
    log = vote_stream(source).select(F.col("person").cast("binary").alias("key"), F.col("colour").cast("binary").alias("value"),
                     "partition", "offset", "timestamp")
    return start(log, checkpoint, path=log_path, available_now=available_now)


def start_person_table_stream(choices: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """The person table read from the intermediate log: last colour per person."""
    recs = choices.select(utf8_text("key").alias("person"), utf8_text("value").alias("colour"),
                          "partition", "offset", "timestamp")
    last = recs.groupBy("person").agg(F.max(F.struct("timestamp", "partition", "offset", "colour")).alias("last"))
    table = last.select("person", F.col("last.colour").alias("colour"))
    return start(table, checkpoint, output_mode="update", batch_writer=versioned_writer(table_path),
                 available_now=available_now)


def read_person_table(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_versions(spark, table_path, "person string, colour string", ["person"])


def _votes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_stream(spark, archive_glob(tables_dir, VOTES))


def favourite_colour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "favourite-colour-stream")
    run(start_favourite_colour_stream(_votes_stream(spark, tables_dir), f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_colour_counts(spark, f"{run_dir}/out")


def favourite_colour_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "favourite-colour-history-stream")
    run(start_colour_history_stream(_votes_stream(spark, tables_dir), f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return read_colour_history(spark, f"{run_dir}/out")


def favourite_colour_choices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "favourite-colour-choices-stream")
    log_path = f"{run_dir}/choices"
    run(start_choices_stream(_votes_stream(spark, tables_dir), log_path, f"{run_dir}/checkpoint-choices"))
    choices = spark.readStream.schema(CHOICE_LOG_SCHEMA).parquet(log_path)
    run(start_person_table_stream(choices, f"{run_dir}/people", f"{run_dir}/checkpoint-people"))
    return read_choices(spark, log_path)
