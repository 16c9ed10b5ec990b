"""Instants: strict ISO-8601 parsing, millisecond truncation and rendering.

Everything works on epoch milliseconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of 1-9 digits and a ``Z``.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

MS_PER_DAY = 86_400_000


def parse_instant(text: Column) -> Column:
    """Timestamp for a well-formed instant with valid calendar values, else null."""
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, truncated toward the past."""
    return F.unix_millis(ts)


def truncate_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def format_instant_millis(ms: Column) -> Column:
    """Render epoch milliseconds as ``YYYY-MM-DDTHH:MM:SS[.sss]Z`` in UTC.

    The fraction is always three digits and is left out when it is ``.000``.
    """
    days = F.floor(ms / F.lit(MS_PER_DAY))
    rem = ms - days * F.lit(MS_PER_DAY)
    date_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    hh = F.floor(rem / F.lit(3_600_000))
    mi = F.floor(rem / F.lit(60_000)) % 60
    ss = F.floor(rem / F.lit(1_000)) % 60
    frac = rem % 1000
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0")))
    return F.concat(date_text, F.lit("T"), two(hh), F.lit(":"), two(mi), F.lit(":"), two(ss), frac_text, F.lit("Z"))


def format_instant(ts: Column) -> Column:
    return format_instant_millis(F.unix_millis(ts))
