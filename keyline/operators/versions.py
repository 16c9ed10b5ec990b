"""Stored tables that advance version by version, each from the one before and new rows alone.

A version is a folder of its own, named for what it covers (a day, say); names sort in order. It counts once its
``_SUCCESS`` marker exists, which Spark writes last, so readers see either the whole new version or the one before, and
a load that failed halfway is simply run again. Loading a version that exists changes nothing.

Every version also says what it changed: rows carry ``change`` (inserted, updated, deleted or null). A deleted row
stays for that one version only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In :attr:`Spec.merge`, true where the key has a new row, else null.
FRESH = "fresh"
_STORED = "stored"


@dataclass(frozen=True)
class Spec:
    """How a stored table takes up new rows.

    ``fresh`` turns a log into at most one row per key with the table's columns. ``merge`` combines a key's stored and
    new row, column by column; the values of a missing row are null. ``live`` tells which merged rows the table holds
    (default: all); the others are deletes.
    """

    key: str
    schema: str
    fresh: Callable[[DataFrame], DataFrame]
    merge: dict[str, Callable[[Column, Column], Column]]
    live: Column | None = None


def newest(stored: Column, new: Column) -> Column:
    """The new row's value, null included; the stored one where there is no new row."""
    return F.when(F.col(FRESH), new).otherwise(stored)


def added(stored: Column, new: Column) -> Column:
    return F.coalesce(stored + new, stored, new)


class VersionedTable:
    """The table of ``spec`` below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, spec: Spec):
        self.spark, self.folder, self.spec = spark, folder.rstrip("/"), spec

    def _files(self, name: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self) -> list[str]:
        """Names of all complete versions, oldest first."""
        fs, path = self._files()
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n for n in names if self.exists(n))

    def exists(self, version: str) -> bool:
        fs, path = self._files(f"{version}/_SUCCESS")
        return fs.exists(path)

    def changes(self, version: str) -> DataFrame:
        """The rows of a version with their ``change``, deleted ones included."""
        return self.spark.read.schema(f"{self.spec.schema}, change string").parquet(f"{self.folder}/{version}")

    def read(self, version: str | None = None) -> DataFrame:
        """The table as of a version (the newest by default); empty before the first."""
        version = version or next(reversed(self.versions()), None)
        if version is None:
            return self.spark.createDataFrame([], self.spec.schema)
        return self.changes(version).where("change IS NULL OR change != 'deleted'").drop("change")

    def load(self, version: str, log: DataFrame) -> None:
        """Write ``version`` from the one before it and the records of ``log``, unless it exists.

        Stored and new rows have one row per key each, so they meet in a join: every stored row is shuffled and sorted
        once, and a hot key is no more than two rows. Loading an older version than the newest is an error, as later
        ones already build on its place.
        """
        done = self.versions()
        if version in done:
            return
        if done and version < done[-1]:
            raise ValueError(f"{self.folder} already stands at {done[-1]}; {version} comes too late")
        spec, key = self.spec, self.spec.key
        stored = self.read(done[-1] if done else None).withColumn(_STORED, F.lit(True))
        stored = stored.withColumnsRenamed({c: f"was_{c}" for c in (key, *spec.merge)})
        both = stored.join(spec.fresh(log).withColumn(FRESH, F.lit(True)), F.col(f"was_{key}").eqNullSafe(F.col(key)), "full")
        merged = both.select(
            F.when(F.col(FRESH), F.col(key)).otherwise(F.col(f"was_{key}")).alias(key), _STORED,
            *(F.col(f"was_{c}") for c in spec.merge), *(how(F.col(f"was_{c}"), F.col(c)).alias(c) for c, how in spec.merge.items()),
        )
        live = F.lit(True) if spec.live is None else spec.live
        same = reduce(and_, (F.col(f"was_{c}").eqNullSafe(F.col(c)) for c in spec.merge))
        change = (
            F.when(F.col(_STORED).isNull(), F.when(live, F.lit("inserted")).otherwise("never live"))
            .when(~live, F.lit("deleted"))
            .when(~same, F.lit("updated"))
        )
        rows = merged.withColumn("change", change).where("change IS NULL OR change != 'never live'")
        rows.select(key, *spec.merge, "change").write.mode("overwrite").parquet(f"{self.folder}/{version}")

    def report(self, version: str) -> dict[str, int]:
        """Number of rows inserted, updated and deleted by a version, and the rows it holds (one small aggregate)."""
        counts = {r.change: r["count"] for r in self.changes(version).groupBy("change").count().collect()}
        changed = {c: counts.get(c, 0) for c in ("inserted", "updated", "deleted")}
        return changed | {"total": sum(counts.values()) - changed["deleted"]}
