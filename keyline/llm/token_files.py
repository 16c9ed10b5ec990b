"""Token-id files: Parquet list columns that a training job reads selectively, by document and by column."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyline.llm.pieces import PieceEncoder
from keyline.llm.texts import blocks, read_table, tokenizer_json
from keyline.session import new_run_dir

#: Bytes of a row group and of a page. Readers skip whole pages by the page index, so pages are small.
ROW_GROUP_BYTES, PAGE_BYTES = 64 << 20, 256 << 10


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode, [t.content for t in tokenizer.get_added_tokens_decoder().values()])


def write_tokens(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encodes every whole `text` and writes its ids, each document closed by `end_id`, in ascending doc_id order.

    A file has doc_id, part, part_start (ids before the document in its part), n_tokens and tokens (list of int).
    Parts hold ascending ranges of doc_id, so files in the order of `part` are the token stream. Ids are
    dictionary-encoded, the sorted number columns delta-encoded; page indexes let a reader fetch a few documents or the
    numbers alone. A null text is an empty document. Rows that repeat a doc_id stay, next to one another.
    """
    definition = tokenizer_json(docs.sparkSession, tokenizer)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = piece_encoder(definition.value), 0
        for rows, data, offsets in blocks(batches):
            ids, ends = encoder.ids(data, offsets)
            closed = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            columns = [rows.column("doc_id"), rows.column("part"), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(closed, pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "tokens"])
            start += int(ends[-1])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    (
        ordered.select("doc_id", F.spark_partition_id().alias("part"), "text")
        .mapInArrow(encoded, "doc_id long, part int, part_start long, n_tokens long, tokens array<int>")
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#part_start", "false")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files with `start`, the ids before each in the whole stream.

    Starts come from the number columns of each part alone; `tokens` is read only by queries that select it.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # one row a part
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    return files.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(rows: DataFrame) -> DataFrame:
    """Replaces `tokens` by ids_crc32, the unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids, ends = tokens.values.to_numpy(zero_copy_only=False).astype("<u4"), tokens.offsets.to_numpy()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "start", "n_tokens")), sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as one token stream and checks what a training job would read back, document by document."""
    path = f"{new_run_dir(spark, 'tokens')}/documents"
    write_tokens(read_table(spark, tables_dir, "documents"), path, end_id=2)
    return token_checksums(read_tokens(spark, path))
