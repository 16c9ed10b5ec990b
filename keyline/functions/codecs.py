"""Binary value codecs used by count logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """8 bytes, big-endian two's complement (the wire form of a 64-bit count)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes`; a direct cast is not defined for this."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")
