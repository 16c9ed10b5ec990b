"""Record logs: the frame a log consumer receives, read from Parquet archives.

Every topic archive has the same record frame::

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestamp_type int

``(topic, partition, offset)`` names one record. Archives may hold several
identical copies of a record (a replayed run), so most jobs start from
:func:`distinct_records`. Order across partitions is the *log order*
``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# The order in which records of one topic are replayed.
LOG_ORDER = ["timestamp", "partition", "offset"]

# The identity of a record inside one topic archive.
RECORD_ID = ["partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of the archive ``name`` inside a folder of archives."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def archive_glob(tables_dir: str, name: str) -> str:
    """:func:`table_path` as a pattern, for streams: it finds a single file as well as a folder of files.

    Without a pattern, Spark takes a stream's path for a folder.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic archive in the record frame (explicit schema, no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_table_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, name))


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record: replayed copies share ``(topic,) partition, offset``.

    Copies are identical, so any one may be kept. The shuffle is keyed by the
    record id, which spreads evenly even when one key holds much of the log.
    Keeping the payload as aggregate output (not grouping keys) also keeps
    filters on parsed payload fields above the shuffle, so parsing runs once,
    in the evenly spread post-shuffle tasks. On a streaming frame the state is
    keyed by the record id.
    """
    ids = id_cols or RECORD_ID
    missing = [c for c in ids if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} must be selected before deduplication")
    return df.dropDuplicates(ids)


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decoded(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Replace binary key and value columns by their UTF-8 text (nulls stay null)."""
    return df.withColumns({key: utf8_text(key), value: utf8_text(value)})


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of record-frame Parquet files as a stream.

    Files are taken in modification-time order; ``max_files_per_trigger`` bounds
    the work of one micro-batch. ``file_glob`` picks files by name; for one archive
    among others, give its :func:`archive_glob` as the folder.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a live topic as a stream of records in the record frame.

    Starts from the earliest offset when the checkpoint has no saved position.
    Needs Spark's Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(c) for c in RECORD_COLUMNS])


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Batch read of a whole topic, earliest to latest offset, in the record frame."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(c) for c in RECORD_COLUMNS])
