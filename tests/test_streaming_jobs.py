import glob
import os

from pyspark.sql import functions as F

from keyline.plans import balances, colours, profiles, purchases
from keyline.plans.profiles import profile_records
from keyline.sources.logs import read_log_stream
from keyline.streaming import balances as sbal
from keyline.streaming import colours as scol
from keyline.streaming import profiles as sprof
from keyline.streaming.common import read_versioned, run
from tests.oracle import assert_matches_sql
from tests.streamkit import publish, split_log, split_logs_by_time


def _stream(spark, src, name):
    return read_log_stream(spark, src, f"{name}-*.parquet", max_files_per_trigger=1)


def _feed(spark, sf001, scratch, name, runner, parts=6):
    """Feed the archive in ``parts`` chunks, one per micro-batch, restarting after half of them."""
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    chunks = split_log(f"{sf001}/{name}.parquet", scratch, name, parts)
    for batch in (chunks[: parts // 2], chunks[parts // 2:]):
        publish(batch, src)
        runner(_stream(spark, src, name))


def test_bank_balance_stream_exactly_once_after_failure(spark, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    state = {"runs": 0}

    def runner(source):
        for q in sbal.start_bank_balance_stream(source, out, ckpt):
            run(q)
        state["runs"] += 1
        if state["runs"] == 1:
            # Simulate a crash after the last batch was written but before it was committed.
            commits = sorted(glob.glob(f"{ckpt}/balances/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
            last = commits[-1]
            os.remove(last)
            sidecar = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
            if os.path.exists(sidecar):
                os.remove(sidecar)

    _feed(spark, sf001, scratch, "txn_log", runner)
    assert_matches_sql(sbal.read_balances(spark, out), sf001, balances.BANK_BALANCE_SQL)
    assert_matches_sql(spark.read.parquet(f"{out}/rejects"), sf001, balances.TRANSACTION_REJECTS_SQL)


def test_balance_updates_stream_equals_history(spark, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _feed(spark, sf001, scratch, "txn_log", lambda s: run(sbal.start_balance_updates_stream(s, out, ckpt)))
    assert_matches_sql(sbal.read_balance_updates(spark, out), sf001, balances.BANK_BALANCE_HISTORY_SQL)


def test_parse_and_route_streams(spark, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def runner(s):
        run(sbal.start_parse_transactions_stream(s, f"{out}/parse", f"{ckpt}/parse"))
        run(sbal.start_route_transactions_stream(s, f"{out}/route", f"{ckpt}/route"))

    _feed(spark, sf001, scratch, "txn_log", runner)
    typed = read_versioned(spark, f"{out}/parse/typed", sbal.TYPED_SCHEMA).drop("batch_id")
    assert_matches_sql(typed, sf001, balances.PARSE_TRANSACTIONS_SQL)
    rejects = read_versioned(spark, f"{out}/parse/rejects", sbal.REJECT_SCHEMA).drop("batch_id")
    assert_matches_sql(rejects, sf001, balances.TRANSACTION_REJECTS_SQL)
    assert_matches_sql(sbal.read_routes(spark, f"{out}/route"), sf001, balances.ROUTE_TRANSACTIONS_SQL)


def test_favourite_colour_streams(spark, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def runner(s):
        run(scol.start_favourite_colour_stream(s, f"{out}/counts", f"{ckpt}/counts"))
        run(scol.start_colour_history_stream(s, f"{out}/history", f"{ckpt}/history"))
        run(scol.start_choices_stream(s, f"{out}/choices", f"{ckpt}/choices"))
        choices = spark.readStream.schema(scol.CHOICE_LOG_SCHEMA).parquet(f"{out}/choices")
        run(scol.start_person_table_stream(choices, f"{out}/people", f"{ckpt}/people"))

    _feed(spark, sf001, scratch, "vote_log", runner)
    assert_matches_sql(scol.read_colour_counts(spark, f"{out}/counts"), sf001, colours.FAVOURITE_COLOUR_SQL)
    hist = scol.read_colour_history(spark, f"{out}/history")
    assert_matches_sql(hist, sf001, colours.FAVOURITE_COLOUR_HISTORY_SQL)
    assert_matches_sql(colours.read_choices(spark, f"{out}/choices"), sf001, colours.PARSE_VOTES_SQL)
    people = colours.current_colours(colours.parse_votes(spark, sf001))
    assert sorted(scol.read_person_table(spark, f"{out}/people").collect()) == sorted(people.collect())


def test_profile_table_stream(spark, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _feed(spark, sf001, scratch, "profile_log", lambda s: run(sprof.start_profile_table_stream(s, out, ckpt)))
    assert_matches_sql(sprof.read_profile_table(spark, out), sf001, profiles.PUBLISH_PROFILE_SNAPSHOT_SQL)


def test_enrichment_streams(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    chunks = split_logs_by_time({"purchase_log": f"{sf001}/purchase_log.parquet",
                                 "profile_log": f"{sf001}/profile_log.parquet"}, scratch, 6)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for half in (chunks[:3], chunks[3:]):
        publish([p for chunk in half for p in chunk], src)
        run(sprof.start_enrich_asof_stream(_stream(spark, src, "purchase_log"), _stream(spark, src, "profile_log"),
                                           f"{out}/asof", f"{ckpt}/asof"))
    assert_matches_sql(sprof.read_enriched(spark, f"{out}/asof"), sf001, purchases.ENRICH_PURCHASES_ASOF_SQL)
    inner = sprof.read_enriched(spark, f"{out}/asof", "inner")
    assert inner.where("NOT matched").count() == 0
    assert inner.count() == sprof.read_enriched(spark, f"{out}/asof").where("matched").count()
    run(sprof.start_enrich_lookup_stream(_stream(spark, src, "purchase_log"), _stream(spark, src, "profile_log"),
                                         f"{out}/lookup", f"{ckpt}/lookup"))
    assert_matches_sql(sprof.read_enriched(spark, f"{out}/lookup"), sf001, purchases.ENRICH_PURCHASES_LOOKUP_SQL)


def test_enrichment_runs_on_the_jvm(spark, sf001):
    """No user costs a call of Python."""
    logs = [read_log_stream(spark, f"{sf001}/{log}.parque[t]") for log in ("purchase_log", "profile_log")]
    plan = sprof.merged_stream(*logs)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "InPandas" not in plan


def test_profiles_may_run_ahead_of_purchases(spark, sf001, scratch):
    """The profile log comes whole, the purchases in five parts, so profiles are known long before most purchases."""
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    publish(split_log(f"{sf001}/profile_log.parquet", scratch, "profile_log", 1), src)
    buys = split_log(f"{sf001}/purchase_log.parquet", scratch, "purchase_log", 5)
    for half in (buys[:2], buys[2:]):
        publish(half, src)
        run(sprof.start_enrich_asof_stream(_stream(spark, src, "purchase_log"), _stream(spark, src, "profile_log"),
                                           f"{scratch}/out", f"{scratch}/ckpt"))
    assert_matches_sql(sprof.read_enriched(spark, f"{scratch}/out"), sf001, purchases.ENRICH_PURCHASES_ASOF_SQL)


def test_profile_table_follows_its_log(spark, sf001, scratch):
    """Profiles that were read once may vanish from the log, and a micro-batch that runs again sees the profiles it saw."""
    src, kept = f"{scratch}/src", f"{scratch}/kept"
    os.makedirs(src)
    os.makedirs(kept)
    parts = [split_log(f"{sf001}/{log}.parquet", scratch, log, 3) for log in ("profile_log", "purchase_log")]

    def enrich():
        run(sprof.start_enrich_lookup_stream(_stream(spark, src, "purchase_log"), _stream(spark, src, "profile_log"), f"{scratch}/out", f"{scratch}/ckpt"))
        return sorted(sprof.read_enriched(spark, f"{scratch}/out").collect())

    done = []
    for i in (0, 1):
        publish([p[i] for p in parts], src)
        rows = enrich()
        profiles = spark.read.parquet(*[f"{kept}/{n}" for n in os.listdir(kept)], f"{src}/profile_log-000{i}.parquet")
        table = purchases.lookup_join(purchases.purchase_records(spark.read.parquet(f"{src}/purchase_log-000{i}.parquet")), profile_records(profiles))
        earlier = {(r["partition"], r["offset"]) for r in done}
        want = [r for r in table.drop("profile").collect() if (r["partition"], r["offset"]) not in earlier]
        assert rows == sorted([*done, *want])
        done = rows
        os.replace(f"{src}/profile_log-000{i}.parquet", f"{kept}/profile_log-000{i}.parquet")
    publish([parts[0][2]], src)
    for name in ("1", ".1.crc"):  # as if the job had died before its last micro-batch was committed
        os.remove(f"{scratch}/ckpt/commits/{name}")
    assert enrich() == done


def test_late_transactions_still_count(spark, sf001, scratch):
    """The later half of the log arrives first; every transaction gets its row, and replayed copies get none."""
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    early, late = split_log(f"{sf001}/txn_log.parquet", scratch, "txn_log", 2)
    for part in ([late], [early], split_log(f"{sf001}/txn_log.parquet", scratch, "txn_log_again", 1)):
        publish(part, src)
        run(sbal.start_balance_updates_stream(_stream(spark, src, "txn_log*"), f"{scratch}/out", f"{scratch}/ckpt"))
    rows = sbal.read_balance_updates(spark, f"{scratch}/out")
    last = rows.groupBy("key").agg(F.max("count").alias("count"), F.count("*").alias("rows"), F.max_by("balance", "count").alias("balance"))
    assert last.where("count != rows").count() == 0
    want = balances.bank_balance(spark, sf001).select("key", "count", "balance")
    assert sorted(last.select("key", "count", "balance").collect()) == sorted(want.collect())
