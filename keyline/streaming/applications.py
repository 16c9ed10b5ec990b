"""The live applications side by side, from their input topics to their output topics.

Word counts, colour counts, account balances and enriched purchases each run as a query of their own, with their own
checkpoint, and resume from it after a stop. Every update is appended to an output topic. Four of these are tables, in
which a key's last record stands; the two enriched ones hold a record for every purchase. Records that no application can
use go to a topic of rejects, with the reason: votes and transactions from the applications that parse them, so that each is
read and parsed once, and records without a key or value from a small query of their own.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyline.functions.codecs import long_to_bytes
from keyline.plans import balances, colours, profiles, purchases, words
from keyline.session import new_run_dir
from keyline.sources.logs import archive_glob
from keyline.sources.topics import ArchiveTopic, Topic
from keyline.streaming.balances import balance_writer, parsed_stream
from keyline.streaming.colours import colour_writer, vote_stream
from keyline.streaming.common import run, start
from keyline.streaming.profiles import enriching_writer, merged_stream
from keyline.streaming.records import new_records
from keyline.streaming.words import line_stream

INPUTS = {
    "word-count-input": words.LINES, "favourite-colour-input": colours.VOTES, "bank-transaction": balances.TXNS,
    "user-table": profiles.PROFILES, "user-purchases": purchases.PURCHASES,
}
TABLES = ("word-count-output", "intermediate-favourite-colour", "favourite-colour-output", "bank-transactions-output")
ENRICHED = ("user-purchased-enriched-left-join", "user-purchased-enriched-inner-join")
REJECTS = "rejected-records"
APPLICATIONS = ("words", "colours", "balances", "enrichment", "rejects")


def records(rows: DataFrame, key: str, value: Column, timestamp: Column | None = None, has_source: bool = False) -> DataFrame:
    """Rows as records to append; with ``has_source``, each belongs to the input record at its partition and offset."""
    source = [F.col(c) if has_source else F.lit(None) for c in ("partition", "offset")]
    return rows.select(
        F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value"),
        (F.lit(None) if timestamp is None else timestamp).cast("timestamp").alias("timestamp"),
        source[0].cast("int").alias("source_partition"), source[1].cast("bigint").alias("source_offset"),
    )


def rejected(topic: str, rows: DataFrame, reason: Column, key: str | None = "key") -> DataFrame:
    """The records of an input topic that have a ``reason`` not to be used: topic, partition, offset, key, value, reason."""
    found = rows.select(
        F.lit(topic).alias("topic"), "partition", "offset", (F.col(key) if key else F.lit(None)).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), reason.alias("reason"),
    )
    return found.where("reason IS NOT NULL")


def incomplete_records(streams: dict[str, DataFrame]) -> DataFrame:
    """The lines, profiles and purchases that lack a key or value they need, each once."""
    no_key, no_value = F.when(F.col("key").isNull(), "null_key"), F.col("value").isNull()
    reasons = {"word-count-input": F.when(no_value, "null_value"), "user-table": no_key, "user-purchases": no_key.when(no_value, "null_value")}
    rows = reduce(DataFrame.unionByName, (rejected(topic, streams[topic], reason) for topic, reason in reasons.items()))
    return new_records(rows, within=("topic", "partition"))


def with_reason(parsed: DataFrame) -> DataFrame:
    """Parsed records, usable or not; only those that can't be used need their text."""
    return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def timed_with_reason(parsed: DataFrame) -> DataFrame:
    """The same for transactions. Pandas would round all times to floats if an unusable record had none."""
    return with_reason(parsed).withColumn("time", F.coalesce("time", balances.epoch()))


def start_applications(
    spark: SparkSession, topics: dict[str, Topic], checkpoint: str, available_now: bool = True, only: tuple[str, ...] = APPLICATIONS
) -> list[StreamingQuery]:
    """Start the live applications (or ``only`` some of them) between the named ``topics``.

    Logs should arrive in log order, and profiles no later than the purchases that they belong to. ``rejects`` keeps the
    incomplete lines, profiles and purchases; ``colours`` and ``balances`` always keep the votes and transactions they can't use.
    """

    def stream(name: str) -> DataFrame:
        return topics[name].stream(spark)

    def go(name: str, rows: DataFrame, write, mode: str = "append") -> StreamingQuery:
        return start(rows, f"{checkpoint}/{name}", output_mode=mode, batch_writer=write, available_now=available_now)

    def append_words(counts: DataFrame, batch: int) -> None:
        topics["word-count-output"].append(records(counts, "word", long_to_bytes(F.col("count"))), batch)

    def append_colours(counts: DataFrame, batch: int) -> None:
        topics["favourite-colour-output"].append(records(counts, "colour", long_to_bytes(F.col("count"))), batch)

    def append_choices(votes: DataFrame, batch: int) -> None:
        topics["intermediate-favourite-colour"].append(records(votes, "person", F.col("colour"), F.col("timestamp"), True), batch)

    def append_balances(found: DataFrame, batch: int) -> None:
        value = balances.balance_json(F.col("count"), F.col("balance"), F.col("time"))
        topics["bank-transactions-output"].append(records(found, "key", value), batch)

    def append_enriched(rows: DataFrame, batch: int) -> None:
        rows.persist()
        try:
            for topic, some in zip(ENRICHED, (rows, rows.where("matched")), strict=True):
                topics[topic].append(records(some, "key", F.col("text"), has_source=True), batch)
        finally:
            rows.unpersist()

    def append_rejects(application: str, rows: DataFrame, batch: int) -> None:
        value = F.to_json(F.struct("topic", "reason", F.base64("value").alias("value")))
        # Several applications append to this topic, so each has batch numbers of its own there.
        number = batch * len(APPLICATIONS) + APPLICATIONS.index(application)
        topics[REJECTS].append(records(rows, "key", value, has_source=True), number)

    def reject_votes(votes: DataFrame, batch: int) -> None:
        append_rejects("colours", rejected("favourite-colour-input", votes, F.col("reason"), key=None), batch)

    def reject_transactions(found: DataFrame, batch: int) -> None:
        append_rejects("balances", rejected("bank-transaction", found, F.col("reason")), batch)

    starts = {
        "words": lambda: go("words", words.count_words(words.tokens(line_stream(stream("word-count-input")))), append_words, "update"),
        "colours": lambda: go("colours", vote_stream(stream("favourite-colour-input"), with_reason), colour_writer(f"{checkpoint}/colours", counts=append_colours, choices=append_choices, rejects=reject_votes)),
        "balances": lambda: go("balances", parsed_stream(stream("bank-transaction"), timed_with_reason), balance_writer(f"{checkpoint}/balances", append_balances, reject_transactions)),
        "enrichment": lambda: go("enrichment", merged_stream(stream("user-purchases"), stream("user-table")), enriching_writer(f"{checkpoint}/enrichment", append_enriched)),
        "rejects": lambda: go("rejects", incomplete_records({name: stream(name) for name in ("word-count-input", "user-table", "user-purchases")}), partial(append_rejects, "rejects")),
    }
    return [starts[name]() for name in only]


def archive_topics(inputs: dict[str, ArchiveTopic], output_folder: str) -> dict[str, ArchiveTopic]:
    """The given input topics, and every output topic as an archive below ``output_folder``."""
    return inputs | {name: ArchiveTopic(f"{output_folder}/{name}") for name in (*TABLES, *ENRICHED, REJECTS)}


def standing_records(spark: SparkSession, topics: dict[str, ArchiveTopic]) -> DataFrame:
    """What stands in the output topics: the last record of each key of a table, every record of the others."""
    none = [F.lit(None).cast("int").alias("source_partition"), F.lit(None).cast("bigint").alias("source_offset")]
    found = [topics[t].standing(spark).select(F.lit(t).alias("topic"), "key", "value", *none) for t in TABLES]
    found += [topics[t].appended(spark).select(F.lit(t).alias("topic"), "key", "value", "source_partition", "source_offset") for t in ENRICHED]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows


def live_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all applications over the archives until these are consumed; return what then stands in their output topics."""
    run_dir = new_run_dir(spark, "live-topics")
    topics = archive_topics({name: ArchiveTopic(archive_glob(tables_dir, log), "*") for name, log in INPUTS.items()}, f"{run_dir}/topics")
    for query in start_applications(spark, topics, f"{run_dir}/checkpoints"):
        run(query)
    return standing_records(spark, topics)


# ------------------------------------------------------ reference SQL (DuckDB)

LIVE_TOPICS_SQL = f"""
SELECT 'word-count-output' AS topic, encode(word) AS key, unhex(format('{{:016x}}', count)) AS value,
       NULL::INT AS source_partition, NULL::BIGINT AS source_offset FROM ({words.WORD_COUNT_SQL})
UNION ALL
SELECT 'favourite-colour-output', encode(colour), unhex(format('{{:016x}}', count)), NULL, NULL FROM ({colours.FAVOURITE_COLOUR_SQL})
UNION ALL
SELECT 'intermediate-favourite-colour', encode(person), encode(colour), NULL, NULL FROM ({colours.COLOUR_FLIPS_SQL})
UNION ALL
SELECT 'bank-transactions-output', encode(key), encode(value), NULL, NULL FROM ({balances.ENCODE_BALANCES_SQL})
UNION ALL
SELECT 'user-purchased-enriched-left-join', encode(key), encode(text), partition, "offset" FROM ({purchases.ENRICH_PURCHASES_ASOF_SQL})
UNION ALL
SELECT 'user-purchased-enriched-inner-join', encode(key), encode(text), partition, "offset"
FROM ({purchases.ENRICH_PURCHASES_ASOF_SQL}) WHERE matched"""
