"""What streaming jobs remember between micro-batches."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from keyline.sources.logs import RECORD_SCHEMA, read_log_stream
from keyline.streaming import carry
from keyline.streaming.common import read_versioned, run, start, versioned_writer
from keyline.streaming.profiles import ENRICHED_SCHEMA, enriching_writer
from keyline.streaming.records import new_records
from tests.streamkit import publish


def _files(spark, folder: str, batches: list[list[tuple[int, int]]]) -> list[str]:
    """One file per micro-batch, each holding the given (partition, offset) records."""
    import pyarrow.parquet as pq

    os.makedirs(f"{folder}/staged", exist_ok=True)
    paths = []
    for i, records in enumerate(batches):
        rows = [(b"k", f"{p}-{o}".encode(), "t", p, o, datetime.datetime(2024, 3, 1, 0, 0, o % 60), 0) for p, o in records]
        paths.append(f"{folder}/staged/log-{i:04d}.parquet")
        pq.write_table(spark.createDataFrame(rows, RECORD_SCHEMA).toArrow(), paths[-1])
    return paths


def test_state_stays_flat_and_late_and_replayed_records_count_once(spark, scratch):
    """Each batch brings new records, a replay of the whole batch before, and some that were left out long ago."""
    late = {(p, o) for p in range(2) for o in range(0, 3000, 97)}
    batches = [[(p, o) for p in range(2) for o in range(200 * b, 200 * b + 200) if (p, o) not in late] for b in range(15)]
    fed = [batches[b] + (batches[b - 1] if b else []) + [r for r in late if r[1] // 200 == b - 5] for b in range(15)]
    fed.append([*late, *late, *batches[0]])
    publish(_files(spark, scratch, fed), scratch)
    source = read_log_stream(spark, scratch, "log-*.parquet", max_files_per_trigger=1).select("value", "partition", "offset", "timestamp")
    query = start(new_records(source), f"{scratch}/ckpt", batch_writer=versioned_writer(f"{scratch}/out"))
    run(query)
    entries = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["numInputRows"]]
    assert len(entries) == 16 and set(entries) == {16}  # two partitions in eight lanes, after any number of records
    found = read_versioned(spark, f"{scratch}/out", "value binary, partition int, offset bigint, timestamp timestamp")
    rows = [(r.partition, r.offset) for r in found.collect()]
    assert len(rows) == len(set(rows)) == 6000
    assert found.where(F.concat_ws("-", "partition", "offset") != F.col("value").cast("string")).count() == 0
    assert found.where(F.second("timestamp") != F.col("offset") % 60).count() == 0


def test_offsets_far_apart_have_their_own_runs(spark, scratch):
    records = [(0, 0), (0, 1 << 19), (0, 1 << 40), (0, 8), (0, 1 << 19)]
    publish(_files(spark, scratch, [records, records[:2]]), scratch)
    source = read_log_stream(spark, scratch, "log-*.parquet", max_files_per_trigger=1).select("partition", "offset")
    run(start(new_records(source), f"{scratch}/ckpt", batch_writer=versioned_writer(f"{scratch}/out")))
    found = read_versioned(spark, f"{scratch}/out", "partition int, offset bigint")
    assert sorted(r.offset for r in found.collect()) == [0, 8, 1 << 19, 1 << 40]


@pytest.mark.parametrize("merge_every", [2, 3, 50])
def test_carried_totals_survive_replays(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(carry, "MERGE_EVERY", merge_every)
    kept = carry.Carried(scratch, "word string, n bigint", ["word"], lambda: {"n": F.sum("n")})
    for batch in [0, 1, 1, 2, 3, 4, 4, 5, 6]:  # two of them run again after a failure
        before = {r.word: r.n for r in kept.before(spark, batch).collect()}
        assert before == ({"all": batch} | {f"w{i}": 1 for i in range(batch)} if batch else {})
        kept.write(spark.createDataFrame([("all", 1), (f"w{batch}", 1)], "word string, n bigint"), batch)


@pytest.mark.parametrize("merge_every", [1, 50])
def test_purchases_meet_profiles_of_earlier_batches(spark, scratch, monkeypatch, merge_every):
    """Made-up users: profiles come long before the purchases, twice, or are deleted; versions that no purchase can meet go."""
    monkeypatch.setattr(carry, "MERGE_EVERY", merge_every)
    batches = [
        [("ann", "p1", 1, False), ("ann", "p2", 3, False), ("ann", "p2", 3, False), ("ann", "p3", 9, False), ("bo", "b1", 2, False)],
        [("ann", "pear", 2, True), ("bo", "fig", 2, True), ("cy", "nut", 2, True), ("bo", None, 5, False)],
        [("ann", "plum", 4, True), ("bo", "kiwi", 4, True), ("bo", "date", 6, True), ("cy", "c1", 7, False)],
        [("ann", "lime", 9, True), ("bo", "", 9, True), ("cy", "", 9, True)],
        [("ann", "p4", 12, False)],
    ]
    enrich = enriching_writer(f"{scratch}/ckpt", versioned_writer(f"{scratch}/out"))
    for i in (0, 1, 1, 2, 3, 3, 4):  # two of them run again after a failure
        rows = [(k, v, datetime.datetime(2024, 3, at), 0, at, buys) for k, v, at, buys in batches[i]]
        enrich(spark.createDataFrame(rows, "key string, value string, timestamp timestamp, partition int, offset bigint, is_purchase boolean"), i)
    found = read_versioned(spark, f"{scratch}/out", ENRICHED_SCHEMA).orderBy("key", "offset")
    assert [(r.key, r.text, r.matched) for r in found.collect()] == [
        ("ann", "Purchase=pear,UserInfo=[p1]", True), ("ann", "Purchase=plum,UserInfo=[p2]", True), ("ann", "Purchase=lime,UserInfo=[p3]", True),
        ("bo", "Purchase=fig,UserInfo=[b1]", True), ("bo", "Purchase=kiwi,UserInfo=[b1]", True), ("bo", "Purchase=date,UserInfo=null", False),
        ("bo", "Purchase=,UserInfo=null", False), ("cy", "Purchase=nut,UserInfo=null", False), ("cy", "Purchase=,UserInfo=[c1]", True),
    ]
    if merge_every == 1:
        enrich(spark.createDataFrame([], "key string, value string, timestamp timestamp, partition int, offset bigint, is_purchase boolean"), 5)
        kept = spark.read.parquet(f"{scratch}/ckpt/profiles/merged/batch_id=5").select("key", F.inline("versions"))
        assert sorted((r.key, r.value or "deleted") for r in kept.collect()) == [("ann", "p3"), ("ann", "p4"), ("bo", "deleted"), ("cy", "c1")]
