import datetime as dt
import math

import pandas as pd

from keyline.plans import forecasting
from keyline.plans.balances import PARSE_TRANSACTIONS_SQL
from tests.oracle import rows_of_sql


def _accepted(sf001) -> pd.DataFrame:
    rows = rows_of_sql(sf001, PARSE_TRANSACTIONS_SQL)
    return pd.DataFrame(rows, columns=["partition", "offset", "timestamp", "key", "name", "amount", "time"])


def test_forecast_matches_brute_force(spark, sf001):
    acc = _accepted(sf001)
    acc["day"] = acc["timestamp"].dt.normalize()
    last = acc["day"].max()
    alpha = 0.3
    want = {}
    for key, g in acc.groupby("key"):
        per_day = g.groupby("day").agg(n=("amount", "size"), a=("amount", "sum"))
        days = pd.date_range(per_day.index.min(), last, freq="D")
        series = per_day.reindex(days, fill_value=0)
        ages = [(last - d).days for d in days]
        w = [(1 - alpha) ** k for k in ages]
        want[key] = (sum(x * y for x, y in zip(w, series["n"])) / sum(w), sum(x * y for x, y in zip(w, series["a"])) / sum(w))
    got = {r.key: (r.forecast_count, r.forecast_amount)
           for r in forecasting.account_activity_forecast(spark, sf001, alpha).collect()}
    assert set(got) == set(want)
    for k, (c, a) in want.items():
        assert math.isclose(got[k][0], c, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[k][1], a, rel_tol=1e-9, abs_tol=1e-6)


def test_anomaly_scores_match_brute_force(spark, sf001):
    acc = _accepted(sf001).sort_values(["key", "timestamp", "partition", "offset"])
    want = {}
    for key, g in acc.groupby("key"):
        amounts, stamps = [], []
        for r in g.itertuples():
            ms = int(r.timestamp.value // 1_000_000)
            z = None
            if len(amounts) >= 2:
                s = pd.Series(amounts, dtype="float64").std()
                if s > 0:
                    z = (r.amount - sum(amounts) / len(amounts)) / s
            timing = None
            if len(stamps) >= 2:
                mean_gap = (stamps[-1] - stamps[0]) / (len(stamps) - 1)
                timing = abs(math.log((ms - stamps[-1] + 1.0) / (mean_gap + 1.0)))
            want[(r.partition, r.offset)] = (len(amounts), z, timing)
            amounts.append(r.amount)
            stamps.append(ms)
    got = forecasting.transaction_anomaly_scores(spark, sf001, bucket_ms=3_600_000).collect()
    assert len(got) == len(want)
    for r in got:
        n, z, timing = want[(r.partition, r.offset)]
        if timing is None:
            assert r.timing_score is None
        else:
            assert math.isclose(r.timing_score, timing, rel_tol=1e-9, abs_tol=1e-9)
        assert r.prior_count == n
        if z is None:
            assert r.amount_z is None
        else:
            assert math.isclose(r.amount_z, z, rel_tol=1e-6, abs_tol=1e-6)


def test_anomaly_score_of_large_amounts(spark):
    """Nine amounts within 2 of three billion, then one 9 above it."""
    amounts = [3_000_000_000 + d for d in (0, 1, -1, 2, -2, 1, 0, -1, 0, 9)]
    rows = [("a", 0, i, dt.datetime(2024, 3, 1, 0, 0, i), amount) for i, amount in enumerate(amounts)]
    frame = spark.createDataFrame(rows, "key string, partition int, offset bigint, timestamp timestamp, amount bigint")
    last = forecasting.anomaly_scores(frame).where("offset = 9").first()
    want = (amounts[-1] - sum(amounts[:-1]) / 9) / pd.Series(amounts[:-1], dtype="float64").std()
    assert math.isclose(last.amount_z, want, rel_tol=1e-9)
