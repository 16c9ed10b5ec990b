import pytest
from pyspark.sql import functions as F

from keyline.plans import audit, profiles, purchases
from tests.oracle import assert_matches_sql, rows_of_sql

ORACLES = [
    (profiles, "current_profiles", profiles.CURRENT_PROFILES_SQL),
    (profiles, "publish_profile_snapshot", profiles.PUBLISH_PROFILE_SNAPSHOT_SQL),
    (profiles, "profile_versions", profiles.PROFILE_VERSIONS_SQL),
    (profiles, "deleted_users", profiles.DELETED_USERS_SQL),
    (profiles, "profile_change_summary", profiles.PROFILE_CHANGE_SUMMARY_SQL),
    (profiles, "profiles_per_email_domain", profiles.PROFILES_PER_EMAIL_DOMAIN_SQL),
    (profiles, "compact_profile_log", profiles.COMPACT_PROFILE_LOG_SQL),
    (profiles, "upsert_profile_table", profiles.UPSERT_PROFILE_TABLE_SQL),
    (purchases, "enrich_purchases_asof", purchases.ENRICH_PURCHASES_ASOF_SQL),
    (purchases, "enrich_purchases_lookup", purchases.ENRICH_PURCHASES_LOOKUP_SQL),
    (purchases, "enrichment_mismatch", purchases.ENRICHMENT_MISMATCH_SQL),
    (purchases, "purchases_per_user", purchases.PURCHASES_PER_USER_SQL),
    (purchases, "purchases_without_profile", purchases.PURCHASES_WITHOUT_PROFILE_SQL),
    (audit, "replayed_records", audit.REPLAYED_RECORDS_SQL),
    (audit, "out_of_order_records", audit.OUT_OF_ORDER_RECORDS_SQL),
    (audit, "offset_gaps", audit.OFFSET_GAPS_SQL),
    (audit, "log_partition_stats", audit.LOG_PARTITION_STATS_SQL),
    (audit, "key_skew_report", audit.KEY_SKEW_REPORT_SQL),
]


@pytest.mark.parametrize("module,name,sql", ORACLES, ids=[n for _, n, _ in ORACLES])
def test_queries_match_reference_sql(spark, sf001, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, sf001), sf001, sql)


def test_offset_scans_with_small_slices(spark, sf001):
    assert_matches_sql(audit.out_of_order_records(spark, sf001, bucket=97), sf001, audit.OUT_OF_ORDER_RECORDS_SQL)
    assert_matches_sql(audit.offset_gaps(spark, sf001, bucket=97), sf001, audit.OFFSET_GAPS_SQL)


def test_asof_with_small_slices(spark, sf001):
    df = purchases.enrich_purchases_asof(spark, sf001, bucket_ms=1000)
    assert_matches_sql(df, sf001, purchases.ENRICH_PURCHASES_ASOF_SQL)


def _union_find_clusters(rows):
    """Brute-force components of users linked by shared lower-cased emails."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users_with_email = set()
    owner = {}
    for key, value in rows:
        fields = [f for f in value.split(",") if f == "Email" or f.startswith("Email=")]
        if not fields or not fields[0].startswith("Email="):
            continue
        email = fields[0][6:].lower()
        if not email:
            continue
        users_with_email.add(key)
        find(key)
        if email in owner:
            a, b = find(owner[email]), find(key)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[email] = key
    comps = {}
    for u in users_with_email:
        comps.setdefault(find(u), []).append(u)
    out = {}
    for members in comps.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


def test_linked_users_by_email_matches_union_find(spark, sf001):
    sql = profiles._PROFILES_SQL + "SELECT key, value FROM recs WHERE value IS NOT NULL"
    want = _union_find_clusters(rows_of_sql(sf001, sql))
    got = {r.key: (r.cluster, r.size) for r in profiles.linked_users_by_email(spark, sf001).collect()}
    assert got == want
    assert max(s for _, s in want.values()) > 1


def _log(spark, rows, path, topic):
    """Write made-up records (seq, key, value) with record time = seq seconds."""
    data = [(k.encode() if k else None, v.encode() if v is not None else None, topic, 0, seq, seq * 1000, 0)
            for seq, k, v in rows]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, ms long, timestamp_type int")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type").write.parquet(path)


def test_enrichment_demo_scenario(spark, scratch):
    # Profile changes and purchases interleaved in one order (made-up users u1..u4).
    events = [
        (1, "profile", "u1", "First=A"), (2, "purchase", "u1", "p1"), (3, "purchase", "u2", "p2"),
        (4, "profile", "u1", "First=A2"), (5, "purchase", "u1", "p3"), (6, "purchase", "u3", "p4"),
        (7, "profile", "u3", "First=C"), (8, "purchase", "u3", "p5"), (9, "profile", "u3", None),
        (10, "profile", "u4", "First=D"), (11, "profile", "u4", None), (12, "purchase", "u4", "p6"),
    ]
    _log(spark, [(s, k, v) for s, side, k, v in events if side == "profile"], f"{scratch}/profile_log.parquet", "user-table")
    _log(spark, [(s, k, v) for s, side, k, v in events if side == "purchase"], f"{scratch}/purchase_log.parquet", "user-purchases")
    asof = {r.offset: r.text for r in purchases.enrich_purchases_asof(spark, scratch).collect()}
    assert asof == {
        2: "Purchase=p1,UserInfo=[First=A]", 3: "Purchase=p2,UserInfo=null", 5: "Purchase=p3,UserInfo=[First=A2]",
        6: "Purchase=p4,UserInfo=null", 8: "Purchase=p5,UserInfo=[First=C]", 12: "Purchase=p6,UserInfo=null",
    }
    lookup = {r.offset: r.matched for r in purchases.enrich_purchases_lookup(spark, scratch).collect()}
    assert sorted(o for o, m in lookup.items() if m) == [2, 5]
    mism = {r.offset for r in purchases.enrichment_mismatch(spark, scratch).collect()}
    assert mism == {2, 8}


def test_upsert_is_idempotent(spark, sf001):
    recs = profiles.profile_records(spark.read.parquet(f"{sf001}/profile_log.parquet"))
    cut = F.to_timestamp(F.lit("2024-03-16T00:00:00Z"))
    stored = profiles.current_table(recs.where(F.col("timestamp") < cut)).select("key", "value")
    later = recs.where(F.col("timestamp") >= cut)
    once = profiles.merge_changes(stored, later)
    twice = profiles.merge_changes(once, later)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_compaction_keeps_current_table(spark, scratch):
    """Made-up changelog: two partitions, times rising with offsets, replays, deletes, null keys."""
    import random

    rnd = random.Random(3)
    rows = []
    for part in (0, 1):
        t = 1_000
        for off in range(400):
            t += rnd.randrange(0, 3000)
            key = None if rnd.random() < 0.03 else rnd.choice(["u1", "u2", "U1", "u3 ", "u4", "u5"])
            value = None if rnd.random() < 0.2 else f"First=F{off},Email=e{off}@x.example"
            rows.append((key, value, part, off, t))
    rows += rnd.sample(rows, 40)  # replayed copies
    _log_frame(spark, rows, f"{scratch}/profile_log.parquet")
    profiles.run_compact_log(spark, f"{scratch}/profile_log.parquet", f"{scratch}/compacted")
    from keyline.sources.logs import read_log

    before = profiles.current_table(profiles.profile_records(read_log(spark, f"{scratch}/profile_log.parquet")))
    after = profiles.current_table(profiles.profile_records(read_log(spark, f"{scratch}/compacted")))
    assert sorted(before.select("key", "value").collect()) == sorted(after.select("key", "value").collect())
    compacted = spark.read.parquet(f"{scratch}/compacted")
    assert compacted.count() == compacted.select("partition", "key").distinct().count()
    assert compacted.where("key IS NULL").count() == 0


def _log_frame(spark, rows, path):
    data = [(k.encode() if k is not None else None, v.encode() if v is not None else None, "user-table", p, o, ms, 0)
            for k, v, p, o, ms in rows]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, ms long, timestamp_type int")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type").write.parquet(path)


def test_distinct_buyers_per_day_within_error(spark, sf001):
    sql = purchases._INPUTS_SQL + "SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT key) AS buyers FROM pur GROUP BY 1"
    exact = {d: n for d, n in rows_of_sql(sf001, sql)}
    got = {r.day: r.buyers for r in purchases.approx_distinct_buyers_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_compaction_can_purge_deletes(spark, sf001):
    log = spark.read.parquet(f"{sf001}/profile_log.parquet")
    kept = profiles.compacted(log)
    purged = profiles.compacted(log, purge_deletes=True)
    assert purged.where("value IS NULL").count() == 0
    assert kept.count() == purged.count() + kept.where("value IS NULL").count()
