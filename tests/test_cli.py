import subprocess
import sys

from tests.oracle import assert_matches_sql

from keyline.plans import balances


def test_cli_bank_balance_job(spark, sf001, scratch):
    out = f"{scratch}/bank"
    subprocess.run(
        [sys.executable, "-m", "keyline.cli", "bank-balance", "--input", f"{sf001}/txn_log.parquet",
         "--output", out, "--master", "local[2]"],
        check=True, capture_output=True, timeout=600,
    )
    assert_matches_sql(spark.read.parquet(f"{out}/balances"), sf001, balances.BANK_BALANCE_SQL)
    records = spark.read.parquet(f"{out}/records")
    assert records.count() == spark.read.parquet(f"{out}/balances").count()
