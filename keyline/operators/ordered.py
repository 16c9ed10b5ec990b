"""Ordered scans per key that stay balanced when one key is very hot.

A window partitioned by the key alone sends every row of a key to one task; a
key holding a third of a log would then be sorted by a single task. These
operators cut such a key's rows into *slices* that are contiguous in the order
and work in two levels:

1. aggregate each ``(key, slice)`` (partial aggregation, small output), and carry
   totals across the slices of a key with a window over that small table;
2. join the carries back on ``(key, slice)`` and finish with a window
   partitioned by ``(key, slice)``, so one task holds one slice of one key.

Slices are computed from the data alone, so a recomputed task gets the same
slice. By default (:class:`TimeSlices`) only keys with more than ``max_rows`` rows
are cut, at times found from their row counts; all other keys need no carries,
and their rows are shuffled once. Per-partition scans use runs
of offsets, which bound a slice to a fixed number of records by construction.
*Range* slices (``bucket=None``) are the alternative for orders that do not
start with a time: the rows are range-partitioned on ``(key, order)``, which cuts
them into contiguous ranges of about equal size whatever the distribution,
and are written once to the shared checkpoint folder so that both levels see
the same slices.

Key columns must not be null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.session import ensure_rdd_checkpoint_dir

BUCKET = "_kl_bucket"

# The slice of keys that are not cut. Their scans need nothing from other slices.
UNCUT = -(1 << 63)

# A key that is cut has its rows counted by the minute of log time first. ``None``
# selects balanced range slices.
DEFAULT_TIME_BUCKET_MS = 60_000
# Per-partition scans slice offsets into runs of this many offsets: a run holds
# at most this many records whatever the data, so it needs no sampling.
DEFAULT_OFFSET_BUCKET = 100_000
# A key with more rows than this is cut into slices of about this many rows (one
# task's sort).
DEFAULT_MAX_SLICE_ROWS = 1_000_000


@dataclass(frozen=True)
class TimeSlices:
    """Slices by the time column ``ts`` (the first order column), for keys with more than ``max_rows`` rows.

    Their rows are counted in spans of ``width_ms``, and in milliseconds where a
    span alone has more than ``max_rows``. A slice has at most about twice
    ``max_rows`` rows, or those of a single millisecond.
    """

    ts: str = "timestamp"
    width_ms: int = DEFAULT_TIME_BUCKET_MS
    max_rows: int = DEFAULT_MAX_SLICE_ROWS


def time_bucket(
    ts: str = "timestamp", width_ms: int | None = DEFAULT_TIME_BUCKET_MS, max_rows: int = DEFAULT_MAX_SLICE_ROWS
) -> TimeSlices | None:
    """Time slices of ``width_ms``; ``None`` width means balanced range slices."""
    if width_ms is None:
        return None
    return TimeSlices(ts, width_ms, max_rows)


def offset_bucket(offset: Column | str = "offset", width: int = DEFAULT_OFFSET_BUCKET) -> Column:
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(width)).cast("bigint")


def range_slices(df: DataFrame, keys: list[str], order: list, slices: int | None = None) -> DataFrame:
    """Add ``BUCKET``: the index of a contiguous, about equally sized range of ``(keys, order)``.

    ``slices`` defaults to ``spark.sql.shuffle.partitions``; size that setting to
    the data (about 100-200 MB per partition) and each slice stays task-sized.
    Range bounds come from a sample whose rows depend on shuffle read order, so
    the sliced rows are checkpointed (written once to the shared folder): every
    later use reads the same slice assignment.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *_cols(order))
    return ranged.withColumn(BUCKET, F.spark_partition_id().cast("bigint")).checkpoint(eager=True)


def _cuts(counts: DataFrame, within: list[str], at: str, max_rows: int) -> DataFrame:
    """Where a running ``count`` ``within`` these columns passes another ``max_rows`` rows: values of ``at``."""
    order = Window.partitionBy(*within).orderBy(at)
    before = F.coalesce(F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = counts.withColumn("_kl_piece", F.floor(before / F.lit(max_rows)))
    return pieces.withColumn("_kl_last", F.lag("_kl_piece").over(order)).where("_kl_piece > _kl_last")


def split_time_slices(df: DataFrame, keys: list[str], slices: TimeSlices) -> DataFrame:
    """Add ``BUCKET``: ``UNCUT``, or the number of cuts at or before the row's time for keys with too many rows.

    Sizes come from counts, so the assignment is the same however often a task
    runs. There are at most rows / ``max_rows`` keys to cut and about twice as
    many cuts, so both go to every task.
    """
    d = df.withColumn("_kl_ms", F.unix_millis(F.col(slices.ts))).where(F.col("_kl_ms").isNotNull())
    hot = d.groupBy(*keys).count().where(F.col("count") > slices.max_rows).select(*keys)
    span = F.floor(F.col("_kl_ms") / F.lit(slices.width_ms)).alias("_kl_span")
    rows = d.select(*keys, "_kl_ms", span).join(F.broadcast(hot), keys, "left_semi")
    spans = rows.groupBy(*keys, "_kl_span").count()
    dense = spans.where(F.col("count") > slices.max_rows).select(*keys, "_kl_span")
    per_ms = rows.join(F.broadcast(dense), [*keys, "_kl_span"], "left_semi").groupBy(*keys, "_kl_span", "_kl_ms").count()
    between = _cuts(spans, keys, "_kl_span", slices.max_rows).select(*keys, (F.col("_kl_span") * slices.width_ms).alias("_kl_ms"))
    cuts = between.unionByName(_cuts(per_ms, [*keys, "_kl_span"], "_kl_ms", slices.max_rows).select(*keys, "_kl_ms"))
    cuts = cuts.groupBy(*keys).agg(F.sort_array(F.collect_set("_kl_ms")).alias("_kl_cuts"))
    # Steps of a binary search: powers of two, from the first that is no less than the number of cuts.
    powers = F.transform(F.sequence(F.ceil(F.log2(F.size("_kl_cuts"))).cast("int"), F.lit(0), F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))
    out = d.join(F.broadcast(cuts.withColumn("_kl_steps", powers)), keys, "left")

    def search(at: Column, step: Column) -> Column:
        return F.when(F.get("_kl_cuts", at + step - 1) <= F.col("_kl_ms"), at + step).otherwise(at)

    cut = F.aggregate("_kl_steps", F.lit(0), search).cast("bigint")
    return out.withColumn(BUCKET, F.when(F.col("_kl_cuts").isNotNull(), cut).otherwise(F.lit(UNCUT))).drop("_kl_ms", "_kl_cuts", "_kl_steps")


def _sliced(df: DataFrame, keys: list[str], order: list, bucket: Column | TimeSlices | None) -> DataFrame:
    """Add the slice column (range slices when ``bucket`` is None).

    Rows without a key or an order position (null bucket) have no place in the scan;
    filtering them here, once, keeps the two uses of the input identical, so Spark
    computes and shuffles it only once (exchange reuse).
    """
    df = df.dropna(subset=keys)
    if bucket is None:
        return range_slices(df, keys, order)
    if isinstance(bucket, TimeSlices):
        return split_time_slices(df, keys, bucket)
    return df.withColumn(BUCKET, bucket).where(F.col(BUCKET).isNotNull())


def _cut(sliced: DataFrame) -> DataFrame:
    """The rows of keys that have several slices."""
    return sliced.where(F.col(BUCKET) != UNCUT)


def _with_carry(sliced: DataFrame, carry: DataFrame, keys: list[str], bucket: Column | TimeSlices | None) -> DataFrame:
    """Join what earlier (or later) slices hand on; time slices are few enough to go to every task."""
    return sliced.join(F.broadcast(carry) if isinstance(bucket, TimeSlices) else carry, [*keys, BUCKET], "left")


def slice_rows(
    df: DataFrame, keys: list[str], order: list, bucket: Column | TimeSlices | None, name: str = "slice"
) -> DataFrame:
    """``df`` with its slice as column ``name``, to share between scans of the same rows.

    Pass ``F.col(name)`` as the bucket of each scan: chained scans over the same
    keys and order then count and cut the slices once instead of once per scan.
    """
    return _sliced(df, keys, order, bucket).withColumnRenamed(BUCKET, name)


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


_LOCAL = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, local: Column, carry: Column) -> Column:
    if op == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if op == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running(
    df: DataFrame,
    keys: list[str],
    order: list,
    bucket: Column | TimeSlices | None,
    measures: dict[str, tuple[str, Column]],
    exclusive: bool = False,
) -> DataFrame:
    """Running ``sum`` / ``max`` / ``min`` per key in ``order``.

    ``measures`` maps an output column to ``(op, expression)``. With
    ``exclusive`` the current row is left out (totals of strictly earlier rows;
    ``sum`` is then 0 and ``max``/``min`` null for a key's first row).
    """
    staged = {f"_kl_m_{name}": expr for name, (_, expr) in measures.items()}
    d = _sliced(df, keys, order, bucket).withColumns(staged)
    per_bucket = _cut(d).groupBy(*keys, BUCKET).agg(
        *[_LOCAL[op](f"_kl_m_{name}").alias(f"_kl_t_{name}") for name, (op, _) in measures.items()]
    )
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        BUCKET,
        *[_LOCAL[op](f"_kl_t_{name}").over(before).alias(f"_kl_c_{name}") for name, (op, _) in measures.items()],
    )
    joined = _with_carry(d, carry, keys, bucket)
    upto = -1 if exclusive else 0
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upto)
    out = joined.withColumns(
        {
            name: _combine(op, _LOCAL[op](f"_kl_m_{name}").over(inside), F.col(f"_kl_c_{name}"))
            for name, (op, _) in measures.items()
        }
    )
    return out.drop(BUCKET, *staged.keys(), *[f"_kl_c_{name}" for name in measures])


def neighbour(
    df: DataFrame,
    keys: list[str],
    order: list,
    bucket: Column | TimeSlices | None,
    payload: dict[str, Column],
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Columns of the previous (or next) row of the same key in ``order``.

    Adds ``prefix + name`` for every payload column; null for the first (last) row.
    """
    pay = F.struct(*[expr.alias(name) for name, expr in payload.items()])
    pos = F.struct(*_cols(order))
    d = _sliced(df, keys, order, bucket).withColumns({"_kl_pay": pay, "_kl_pos": pos})
    previous = direction == "previous"
    edge_agg = F.max_by if previous else F.min_by
    edges = _cut(d).groupBy(*keys, BUCKET).agg(edge_agg("_kl_pay", "_kl_pos").alias("_kl_edge"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    shift = F.lag if previous else F.lead
    carry = edges.select(*keys, BUCKET, shift("_kl_edge").over(by_bucket).alias("_kl_carry"))
    joined = _with_carry(d, carry, keys, bucket)
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))
    near = F.coalesce(shift("_kl_pay").over(inside), F.col("_kl_carry"))
    out = joined.withColumn("_kl_near", near)
    out = out.withColumns({f"{prefix}{name}": F.col(f"_kl_near.{name}") for name in payload})
    return out.drop(BUCKET, "_kl_pay", "_kl_pos", "_kl_carry", "_kl_near")


def last_seen(
    df: DataFrame,
    keys: list[str],
    order: list,
    bucket: Column | TimeSlices | None,
    value: Column,
    name: str,
    exclusive: bool = False,
) -> DataFrame:
    """Latest non-null ``value`` of the key up to (or strictly before) each row.

    Wrap the value in a struct when a null inside it must count as "seen" (for
    example a delete in a changelog).
    """
    pos = F.struct(*_cols(order))
    d = _sliced(df, keys, order, bucket).withColumns({"_kl_val": value, "_kl_pos": pos})
    edges = _cut(d).groupBy(*keys, BUCKET).agg(
        F.max_by("_kl_val", F.when(F.col("_kl_val").isNotNull(), F.col("_kl_pos"))).alias("_kl_edge")
    )
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(*keys, BUCKET, F.last("_kl_edge", ignorenulls=True).over(before).alias("_kl_carry"))
    joined = _with_carry(d, carry, keys, bucket)
    upto = -1 if exclusive else 0
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upto)
    out = joined.withColumn(name, F.coalesce(F.last("_kl_val", ignorenulls=True).over(inside), F.col("_kl_carry")))
    return out.drop(BUCKET, "_kl_val", "_kl_pos", "_kl_carry")
