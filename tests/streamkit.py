"""Feed an archive to a streaming job in log-ordered chunks, with restarts."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_log(archive: str, folder: str, name: str, parts: int) -> list[str]:
    """Cut an archive into ``parts`` files in log order; return their paths (not yet visible)."""
    table = pq.read_table(archive)
    order = pc.sort_indices(table, sort_keys=[("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    table = table.take(order)
    os.makedirs(os.path.join(folder, "staged"), exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, "staged", f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def publish(paths: list[str], folder: str) -> None:
    """Make staged chunk files visible to the stream, with rising modification times."""
    base = time.time() - 10_000
    for p in paths:
        dest = os.path.join(folder, os.path.basename(p))
        os.replace(p, dest)
        stamp = base + int(os.path.basename(p).rsplit("-", 1)[1].split(".")[0])
        os.utime(dest, (stamp, stamp))


def split_logs_by_time(archives: dict[str, str], folder: str, parts: int) -> list[list[str]]:
    """Cut several archives at shared record-time boundaries; chunk i of every log covers the same span."""
    import pyarrow as pa

    tables = {name: pq.read_table(path) for name, path in archives.items()}
    stamps = pa.concat_arrays([t.column("timestamp").combine_chunks().cast(pa.int64()) for t in tables.values()])
    lo, hi = pc.min(stamps).as_py(), pc.max(stamps).as_py() + 1
    bounds = [lo + (hi - lo) * i // parts for i in range(parts + 1)]
    os.makedirs(os.path.join(folder, "staged"), exist_ok=True)
    chunks = [[] for _ in range(parts)]
    for name, table in tables.items():
        ts = table.column("timestamp").cast(pa.int64())
        for i in range(parts):
            mask = pc.and_(pc.greater_equal(ts, bounds[i]), pc.less(ts, bounds[i + 1]))
            path = os.path.join(folder, "staged", f"{name}-{i:04d}.parquet")
            pq.write_table(table.filter(mask), path)
            chunks[i].append(path)
    return chunks
