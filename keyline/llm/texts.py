"""Whole texts as byte arrays, so that word-level work runs in numpy over many documents at once."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Text bytes handled at once. A longer document is a block of its own.
BLOCK_BYTES = 4 << 20
#: The same for work with 64-bit hashes at every byte, which take some 60 times as much memory.
HASHED_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(spark: SparkSession, tokenizer: str | None):
    """Broadcasts a tokenizer file (a few MB): `tokenizer`, or byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes of a column, and each text's offset into them (not from 0 in a slice); a null text is empty."""
    texts = column.cast(pa.large_binary())
    texts = pc.fill_null(texts, b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), ends


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into runs of rows with about `size` bytes of text; null texts count as empty.

    Yields the rows, their text bytes joined, and the rows' offsets into those bytes.
    """
    for batch in batches:
        data, ends = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Splits texts into maximal runs of the bytes marked in `is_word`.

    Returns the distinct words, each word's index into them, its first byte, its end, and for each text
    (and one past the last) the number of words before it.
    """
    inside = is_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    distinct, codes = dictionary(data[inside], np.concatenate([[0], np.cumsum(ends - starts)]))
    return distinct, codes, starts, ends, np.searchsorted(starts, offsets)


def dictionary(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings among those that follow one another in `data`, and each one's index into them."""
    strings = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = strings.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Joins the slices values[start : start + length]."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each slice values[offsets[i] : offsets[i + 1]]; 0 for an empty one."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits (the finishing step of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, HASHED_BYTES + (HASHED_BYTES >> 2)), base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors)
    return _POWERS["up"][:n], _POWERS["down"]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each slice data[start:end], equal for equal bytes wherever they stand."""
    up, down = _powers(len(data) + 1)
    before = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=before[1:])
    return mix((before[ends] - before[starts]) * down[starts] + (ends - starts).astype(np.uint64))
