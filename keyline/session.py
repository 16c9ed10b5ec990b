"""Session construction and the shared working folder.

Jobs that cut lineage, persist intermediate logs or keep streaming state write
below the folder named by ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every keyline session wants: adaptive execution (runtime join
# strategy, skew splitting, partition coalescing), UTC instants, the RocksDB
# state store for large streaming state, and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "keyline",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with keyline's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return shared_dir(spark, "keyline-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark, "keyline-rdd"))


class StepTables:
    """Intermediate tables of one run, each written whole to the shared folder and read back.

    Like a reliable checkpoint they cut lineage and survive lost executors, and a step that
    nothing reads any more can be removed. Only tables that this object wrote are removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.written = spark, new_run_dir(spark, name), set()

    def write(self, table: DataFrame, step: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{step}")
        self.written.add(step)
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{step}")

    def remove(self, step: str) -> None:
        if step in self.written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{step}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.remove(step)
