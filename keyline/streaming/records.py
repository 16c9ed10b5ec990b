"""Each record once, with a state that stays small.

A replayed record has the partition and offset of one seen before. Offsets are dense, so what was seen is kept as
compressed bitmaps over runs of offsets, not as one entry for each record: a finished run takes some bytes, however
late its last records come. A partition's offsets are dealt to several lanes, which separate tasks look after.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

LANES = 8
#: Offsets of a lane that share a bitmap.
RUN = 1 << 16


def _unseen(_, chunks, state):
    """The rows whose offset is new to this run; chunks pass through one at a time."""
    seen = np.frombuffer(zlib.decompress(state.get[0]), np.uint8).copy() if state.exists else np.zeros(RUN // 8, np.uint8)
    for rows in chunks:
        at = (rows["offset"].to_numpy() // LANES) % RUN
        first = np.zeros(len(at), bool)
        first[np.unique(at, return_index=True)[1]] = True
        bit = np.left_shift(1, at & 7).astype(np.uint8)
        new = first & (seen[at >> 3] & bit == 0)
        np.bitwise_or.at(seen, at[new] >> 3, bit[new])
        if new.any():
            yield rows[new].drop(columns=["_lane", "_run"])
    state.update((zlib.compress(seen.tobytes(), 1),))


def new_records(stream: DataFrame, within: tuple[str, ...] = ("partition",)) -> DataFrame:
    """A stream of records with ``offset``, unique ``within`` these columns, without copies of those that came before.

    Records may come late and in any order. Other columns pass through Python, so select those needed first.
    """
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    lean = stream.withColumns({c: F.unix_micros(c) for c in times})
    dealt = lean.withColumns({"_lane": F.pmod("offset", F.lit(LANES)), "_run": F.floor(F.col("offset") / (LANES * RUN))})
    kept = dealt.groupBy(*within, "_lane", "_run").applyInPandasWithState(
        _unseen, lean.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return kept.withColumns({c: F.timestamp_micros(c) for c in times})
