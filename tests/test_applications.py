"""The live applications, from archive topics to archive topics."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from keyline.cli import main
from keyline.plans import balances, colours
from keyline.sources.logs import RECORD_SCHEMA
from keyline.sources.topics import ArchiveTopic
from keyline.streaming import applications
from keyline.streaming.colours import favourite_colour_choices_stream
from keyline.streaming.common import run
from tests.oracle import assert_matches_sql, rows_of_sql
from tests.streamkit import publish, split_logs_by_time


def test_output_topics_stand_right_after_a_restart(spark, sf0001, scratch, monkeypatch):
    """Four micro-batches, the applications stopped after two of them; started from the command line."""
    logs = {log: f"{sf0001}/{log}.parquet" for log in applications.INPUTS.values()}
    chunks = split_logs_by_time(logs, scratch, 4)
    topic_of = {log: name for name, log in applications.INPUTS.items()}
    monkeypatch.setattr(spark, "stop", lambda: None)
    for half in (chunks[:2], chunks[2:]):
        for path in (p for chunk in half for p in chunk):
            folder = f"{scratch}/in/{topic_of[os.path.basename(path).rsplit('-', 1)[0]]}"
            os.makedirs(folder, exist_ok=True)
            publish([path], folder)
        main(["live-topics", "--source", f"{scratch}/in", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ckpt", "--max-files", "1", "--once"])
    topics = applications.archive_topics({}, f"{scratch}/out")
    assert_matches_sql(applications.standing_records(spark, topics), sf0001, applications.LIVE_TOPICS_SQL)

    # Every update was appended, not only the last ones, and unusable records are kept with a reason.
    words = topics["word-count-output"].appended(spark)
    assert words.count() > words.select("key").distinct().count()
    rejects = [json.loads(bytes(r.value)) | {"at": (r.source_partition, r.source_offset)} for r in topics[applications.REJECTS].appended(spark).collect()]
    for topic, sql in (("bank-transaction", balances.TRANSACTION_REJECTS_SQL), ("favourite-colour-input", colours.VOTE_REJECTS_SQL)):
        expected = rows_of_sql(sf0001, f'SELECT partition, "offset", reason FROM ({sql})')
        assert sorted((*r["at"], r["reason"]) for r in rejects if r["topic"] == topic) == sorted(expected)
    assert {r["topic"] for r in rejects} <= set(applications.INPUTS)


def test_the_last_record_of_a_key_stands(spark, scratch):
    topic = ArchiveTopic(scratch)
    rows = spark.createDataFrame([("a", "1", 0), ("a", "2", 1), ("b", None, 2)], "key string, text string, offset bigint").withColumn("partition", F.lit(0))
    topic.append(applications.records(rows, "key", F.col("text"), has_source=True), 1)
    topic.append(applications.records(rows.where("offset = 0"), "key", F.col("text"), has_source=True), 0)
    assert {bytes(r.key): r.value and bytes(r.value) for r in topic.standing(spark).collect()} == {b"a": b"2", b"b": None}


def test_archives_may_be_folders_of_several_files(spark, scratch):
    values = {
        "line_log": ["one two", "two"], "vote_log": ["ann,white", "ann,yellow"], "profile_log": ["Ann", "Bo"], "purchase_log": ["a pear", "a plum"],
        "txn_log": ['{"name":"k","amount":5,"time":"2024-03-01T00:00:00Z"}', '{"name":"k","amount":2,"time":"2024-03-02T00:00:00Z"}'],
    }
    for log, texts in values.items():
        rows = [(b"k", text.encode(), log, 0, i, datetime(2024, 3, 1 + i), 0) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, RECORD_SCHEMA).repartition(2, "offset").write.parquet(f"{scratch}/{log}.parquet")
    assert sorted(r.colour for r in favourite_colour_choices_stream(spark, scratch).collect()) == ["white", "yellow"]
    standing = applications.live_topics(spark, scratch).groupBy("topic").count().collect()
    assert {r.topic: r["count"] for r in standing} == {
        "word-count-output": 2, "intermediate-favourite-colour": 1, "favourite-colour-output": 2, "bank-transactions-output": 1,
        "user-purchased-enriched-left-join": 2, "user-purchased-enriched-inner-join": 2,
    }


class CountedTopic(ArchiveTopic):
    """An archive that notes how often it is read as a stream."""

    opened: list[str] = []

    def stream(self, spark):
        self.opened.append(self.folder)
        return super().stream(spark)


def test_votes_and_transactions_are_read_once(spark, scratch):
    """Made-up records: unusable ones are kept with their reason by the application that parses them, copies once.

    The far time stands next to records without one, and must stay exact to the millisecond.
    """
    far = "9999-12-31T23:59:59.999Z"
    values = {
        "line_log": [b"one", None], "vote_log": [b"ann,white", b"ann,pink", b"ann", None], "profile_log": [b"Ann"], "purchase_log": [b"a pear", None],
        "txn_log": [b'{"name":"k","amount":9007199254740993,"time":"%s"}' % far.encode(), b"{", None, b'{"name":"k","amount":1,"time":"never"}'],
    }
    for log, found in values.items():
        rows = [(b"k", value, log, 0, i, datetime(2024, 3, 1 + i), 0) for i, value in enumerate(found)]
        spark.createDataFrame([*rows, *rows], RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{log}")
    nameless = [(None, b"Bo", "profile_log", 0, 9, datetime(2024, 3, 9), 0)]
    spark.createDataFrame(nameless, RECORD_SCHEMA).write.mode("append").parquet(f"{scratch}/in/profile_log")
    CountedTopic.opened.clear()
    inputs = {name: CountedTopic(f"{scratch}/in/{log}") for name, log in applications.INPUTS.items()}
    topics = applications.archive_topics(inputs, f"{scratch}/out")
    for query in applications.start_applications(spark, topics, f"{scratch}/ckpt"):
        run(query)
    read = [os.path.basename(folder) for folder in CountedTopic.opened]
    assert read.count("vote_log") == read.count("txn_log") == 1

    rejects = [json.loads(bytes(r.value)) | {"offset": r.source_offset} for r in topics[applications.REJECTS].appended(spark).collect()]
    assert sorted((r["topic"], r["offset"], r["reason"]) for r in rejects) == [
        ("bank-transaction", 1, "malformed_json"), ("bank-transaction", 2, "null_value"), ("bank-transaction", 3, "bad_time"),
        ("favourite-colour-input", 1, "bad_colour"), ("favourite-colour-input", 2, "no_comma"), ("favourite-colour-input", 3, "null_value"),
        ("user-purchases", 1, "null_value"), ("user-table", 9, "null_key"), ("word-count-input", 1, "null_value"),
    ]
    balance = topics["bank-transactions-output"].standing(spark).first()
    assert json.loads(bytes(balance.value)) == {"count": 1, "balance": 9007199254740993, "time": far}
