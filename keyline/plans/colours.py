"""Favourite colour: votes re-keyed by person, a person table, counts per colour.

A vote line ``person,colour`` is accepted when its second field lower-cases to
an accepted colour; rejected lines change nothing. A person's newer accepted
vote replaces the older one, so counts per colour can fall: each vote retracts
the person's previous colour (step 0) before adding its own (step 1). A colour
that loses all voters keeps a row with count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.text import ACCEPTED_COLOURS, vote_colour, vote_person, vote_reject_reason
from keyline.operators.ordered import DEFAULT_TIME_BUCKET_MS, neighbour, running, time_bucket
from keyline.operators.tables import latest_per_key
from keyline.plans.sqltext import distinct, utc, utf8
from keyline.plans.sqltext import lower as sql_lower
from keyline.sources.logs import LOG_ORDER, distinct_records, read_log, read_table_log, utf8_text
from keyline.session import StepTables, new_run_dir
from keyline.sources.sinks import write_table

VOTES = "vote_log"


def vote_records(log: DataFrame, colours=ACCEPTED_COLOURS, dedupe: bool = True) -> DataFrame:
    """Distinct vote records with ``reason`` (null when accepted), person and colour."""
    recs = log.select("value", "partition", "offset", "timestamp")
    recs = distinct_records(recs) if dedupe else recs
    text = utf8_text("value")
    return recs.select(
        "partition",
        "offset",
        "timestamp",
        text.alias("value"),
        vote_reject_reason(text, colours).alias("reason"),
        vote_person(text).alias("person"),
        vote_colour(text).alias("colour"),
    )


def accepted_votes(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNull()).select("partition", "offset", "timestamp", "person", "colour")


def signed_changes(
    accepted: DataFrame, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS, earlier: DataFrame | None = None
) -> DataFrame:
    """Retract the person's previous colour (step 0, -1), then add the new one (step 1, +1).

    ``earlier(person, stood)`` holds colours from before the first vote of ``accepted``.
    """
    with_prev = neighbour(
        accepted,
        keys=["person"],
        order=LOG_ORDER,
        bucket=time_bucket("timestamp", bucket_ms),
        payload={"colour": F.col("colour")},
    )
    if earlier is not None:
        with_prev = with_prev.join(earlier, "person", "left").withColumn("prev_colour", F.coalesce("prev_colour", "stood"))
    change = F.array(
        F.struct(F.lit(0).alias("step"), F.col("prev_colour").alias("colour"), F.lit(-1).alias("delta")),
        F.struct(F.lit(1).alias("step"), F.col("colour").alias("colour"), F.lit(1).alias("delta")),
    )
    rows = with_prev.select("partition", "offset", "timestamp", "person", F.inline(change))
    return rows.where(F.col("colour").isNotNull())


def current_colours(accepted: DataFrame) -> DataFrame:
    """The person table: each person's last accepted colour in log order."""
    return latest_per_key(accepted, ["person"], LOG_ORDER, ["colour"])


def count_colours(accepted: DataFrame) -> DataFrame:
    """Current voters per colour, for every colour that ever had an accepted vote."""
    counts = current_colours(accepted).groupBy("colour").agg(F.count(F.lit(1)).alias("count"))
    ever = accepted.select("colour").distinct()
    return ever.join(counts, "colour", "left").select("colour", F.coalesce("count", F.lit(0)).alias("count"))


def _votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_records(read_table_log(spark, tables_dir, VOTES))


# ---------------------------------------------------------------- queries


def parse_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted votes as lower-cased person and colour records."""
    return accepted_votes(_votes(spark, tables_dir))


def vote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote that is not accepted, with the first reason it fails."""
    return _votes(spark, tables_dir).where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def vote_deltas(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    changes = signed_changes(parse_votes(spark, tables_dir), bucket_ms)
    return changes.select("partition", "offset", F.col("step").cast("int"), "person", "colour", F.col("delta").cast("int"))


def favourite_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_colours(parse_votes(spark, tables_dir))


def colour_counts_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2024-03-15T00:00:00Z") -> DataFrame:
    """Colour counts over the records logged before ``cutoff`` (pushed to the scan)."""
    log = read_table_log(spark, tables_dir, VOTES).where(F.col("timestamp") < F.to_timestamp(F.lit(cutoff)))
    return count_colours(accepted_votes(vote_records(log)))


def favourite_colour_history(
    spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS
) -> DataFrame:
    """Every successive count of a colour, decrements and zeros included.

    Both scans read their input several times, and the second would repeat the first each time, so the
    accepted votes and the changes they make are stored first.
    """
    steps = StepTables(spark, "favourite-colour-history")
    votes = steps.write(parse_votes(spark, tables_dir), "votes")
    changes = steps.write(signed_changes(votes, bucket_ms).drop("person"), "changes")
    steps.remove("votes")
    out = running(
        changes,
        keys=["colour"],
        order=[*LOG_ORDER, "step"],
        bucket=time_bucket("timestamp", bucket_ms),
        measures={"count": ("sum", F.col("delta").cast("bigint"))},
    )
    return out.select("partition", "offset", F.col("step").cast("int"), "colour", "count")


def colour_flips(spark: SparkSession, tables_dir: str, bucket_ms: int | None = DEFAULT_TIME_BUCKET_MS) -> DataFrame:
    """Per person: accepted votes, colour changes and the current colour."""
    accepted = parse_votes(spark, tables_dir)
    with_prev = neighbour(
        accepted, ["person"], LOG_ORDER, time_bucket("timestamp", bucket_ms), {"colour": F.col("colour")}
    )
    changed = (F.col("prev_colour").isNotNull() & (F.col("prev_colour") != F.col("colour"))).cast("bigint")
    return with_prev.groupBy("person").agg(
        F.count(F.lit(1)).alias("votes"),
        F.sum(changed).alias("changes"),
        F.max(F.struct(*LOG_ORDER, "colour")).getField("colour").alias("colour"),
    )


def favourite_colour_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted person-to-colour records, written to an intermediate log and read back."""
    path = new_run_dir(spark, "intermediate-favourite-colour")
    write_choices(parse_votes(spark, tables_dir), path)
    return read_choices(spark, path)


def write_choices(accepted: DataFrame, path: str) -> None:
    """Write accepted votes as a keyed log (key person, value colour), carrying source order."""
    log = accepted.select(
        F.col("person").cast("binary").alias("key"),
        F.col("colour").cast("binary").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )
    write_table(log, path)


def read_choices(spark: SparkSession, path: str) -> DataFrame:
    log = spark.read.parquet(path)
    return log.select(
        "partition", "offset", "timestamp", utf8_text("key").alias("person"), utf8_text("value").alias("colour")
    )


def run_favourite_colour(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: validate and re-key votes, keep the person table, write counts.

    Writes ``choices`` (the intermediate keyed log), ``people`` (current colour
    per person, read back from that log), ``counts`` (zeros included) and
    ``rejects``.
    """
    recs = vote_records(read_log(spark, input_path))
    write_table(recs.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"),
                f"{output_path}/rejects")
    write_choices(accepted_votes(recs), f"{output_path}/choices")
    choices = read_choices(spark, f"{output_path}/choices")
    write_table(current_colours(choices), f"{output_path}/people")
    write_table(count_colours(choices), f"{output_path}/counts")


def colour_vote_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person the seconds between accepted votes, to size how often current counts change.

    The exact median keeps one counter per different gap; gaps of whole milliseconds that add up to the
    length of the log have few different values, even for a person with most of the votes.
    """
    votes = accepted_votes(vote_records(read_table_log(spark, tables_dir, VOTES)))
    seen = neighbour(votes, ["person"], LOG_ORDER, time_bucket("timestamp"), {"timestamp": F.col("timestamp")})
    gaps = seen.select("person", (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")).alias("gap"))
    second = F.lit(1_000_000)
    return gaps.groupBy("person").agg(
        F.count(F.lit(1)).alias("votes"),
        (F.min("gap") / second).alias("min_gap"),
        (F.median("gap") / second).alias("median_gap"),
        (F.sum("gap") / F.count("gap") / second).alias("mean_gap"),
        (F.max("gap") / second).alias("max_gap"),
    )


# ------------------------------------------------------ reference SQL (DuckDB)

_COLOURS = ", ".join(f"'{c}'" for c in ACCEPTED_COLOURS)

_VOTES_SQL = f"""
WITH recs AS (
  SELECT partition, "offset", {utc('timestamp')} AS timestamp, {utf8('value')} AS v
  FROM {distinct('vote_log')}),
classified AS (
  SELECT *, CASE
      WHEN v IS NULL THEN 'null_value'
      WHEN NOT contains(v, ',') THEN 'no_comma'
      WHEN NOT contains(regexp_replace(v, ',+$', ''), ',') THEN 'missing_field'
      WHEN {sql_lower("split_part(v, ',', 2)")} NOT IN ({_COLOURS}) THEN 'bad_colour'
    END AS reason,
    {sql_lower("split_part(v, ',', 1)")} AS person, {sql_lower("split_part(v, ',', 2)")} AS colour
  FROM recs),
accepted AS (SELECT partition, "offset", timestamp, person, colour FROM classified WHERE reason IS NULL),
prev AS (
  SELECT *, lag(colour) OVER (PARTITION BY person ORDER BY timestamp, partition, "offset") AS prev_colour
  FROM accepted),
changes AS (
  SELECT partition, "offset", timestamp, 0 AS step, person, prev_colour AS colour, -1 AS delta
  FROM prev WHERE prev_colour IS NOT NULL
  UNION ALL
  SELECT partition, "offset", timestamp, 1 AS step, person, colour, 1 AS delta FROM prev)
"""

PARSE_VOTES_SQL = _VOTES_SQL + "SELECT partition, \"offset\", timestamp, person, colour FROM accepted"

VOTE_REJECTS_SQL = _VOTES_SQL + "SELECT partition, \"offset\", v AS value, reason FROM classified WHERE reason IS NOT NULL"

VOTE_DELTAS_SQL = _VOTES_SQL + "SELECT partition, \"offset\", step::INT, person, colour, delta::INT FROM changes"

FAVOURITE_COLOUR_SQL = _VOTES_SQL + """
SELECT colour, sum(delta)::BIGINT AS count FROM changes GROUP BY colour"""

FAVOURITE_COLOUR_HISTORY_SQL = _VOTES_SQL + """
SELECT partition, "offset", step::INT AS step, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY timestamp, partition, "offset", step
                        ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM changes"""

COLOUR_FLIPS_SQL = _VOTES_SQL + """
SELECT person, count(*)::BIGINT AS votes,
       sum(CASE WHEN prev_colour IS NOT NULL AND prev_colour <> colour THEN 1 ELSE 0 END)::BIGINT AS changes,
       arg_max(colour, (timestamp, partition, "offset")) AS colour
FROM prev GROUP BY person"""

FAVOURITE_COLOUR_CHOICES_SQL = PARSE_VOTES_SQL

COLOUR_COUNTS_AS_OF_SQL = _VOTES_SQL.replace(
    "FROM {distinct}".format(distinct=distinct("vote_log")),
    "FROM {distinct} WHERE timestamp < TIMESTAMP '2024-03-15 00:00:00'".format(distinct=distinct("vote_log")),
) + "SELECT colour, sum(delta)::BIGINT AS count FROM changes GROUP BY colour"

COLOUR_VOTE_LATENCY_SQL = _VOTES_SQL + """
, gaps AS (
  SELECT person, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY person ORDER BY timestamp, partition, "offset")) AS gap
  FROM accepted)
SELECT person, count(*)::BIGINT AS votes, min(gap) / 1e6 AS min_gap, median(gap) / 1e6 AS median_gap,
       avg(gap) / 1e6 AS mean_gap, max(gap) / 1e6 AS max_gap
FROM gaps GROUP BY person"""
