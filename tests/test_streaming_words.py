import os

from keyline.plans import words
from keyline.sources.logs import read_log_stream
from keyline.streaming import words as swords
from keyline.streaming.common import run
from tests.oracle import assert_matches_sql
from tests.streamkit import publish, split_log


def _two_runs(spark, sf001, scratch, name, starter):
    """Stream the archive in 6 chunks, one per micro-batch, stopping after the first 3."""
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    chunks = split_log(f"{sf001}/{name}.parquet", scratch, name, 6)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for batch in (chunks[:3], chunks[3:]):
        publish(batch, src)
        run(starter(read_log_stream(spark, src, f"{name}-*.parquet", max_files_per_trigger=1), out, ckpt))
    return out


def test_word_count_stream_equals_batch_across_restart(spark, sf001, scratch):
    out = _two_runs(spark, sf001, scratch, "line_log", swords.start_word_count_stream)
    assert_matches_sql(swords.read_word_counts(spark, out), sf001, words.WORD_COUNT_SQL)


def test_word_count_history_stream_equals_batch(spark, sf001, scratch):
    out = _two_runs(spark, sf001, scratch, "line_log", swords.start_word_count_history_stream)
    assert_matches_sql(swords.read_word_history(spark, out), sf001, words.WORD_COUNT_HISTORY_SQL)


def test_registered_word_streams(spark, sf001):
    assert_matches_sql(swords.word_count_stream(spark, sf001), sf001, words.WORD_COUNT_SQL)
