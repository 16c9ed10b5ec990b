"""keyline: Spark-native processing of keyed event logs and changelog tables.

The package reads Kafka-style topic archives (records of key, value, topic,
partition, offset and timestamp), turns them into streams of typed records or
into current-state tables, and computes counts, balances, retractions and
enrichments over them in batch or with Structured Streaming.

Layout:

- ``sources``: reading and writing record logs (Parquet archives or Kafka).
- ``functions``: column expressions for decoding, tokenizing and parsing.
- ``operators``: reusable DataFrame -> DataFrame building blocks (tables,
  ordered scans, joins, aggregates, components).
- ``plans``: the batch jobs, one module per application area.
- ``streaming``: the Structured Streaming jobs.
"""

from keyline.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
