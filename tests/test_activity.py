import pytest

from keyline.plans import activity
from tests.oracle import assert_matches_sql

ORACLES = [
    ("transaction_sessions", activity.TRANSACTION_SESSIONS_SQL),
    ("hourly_transaction_volume", activity.HOURLY_TRANSACTION_VOLUME_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_activity_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(activity, name)(spark, sf001), sf001, sql)
