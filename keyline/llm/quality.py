"""Text quality by compression: a text belongs with the examples whose dictionary shrinks it more."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.samples import held_out, labelled_texts
from keyline.llm.texts import blocks, read_table

#: Texts are compressed in parts of so many bytes: later in a long stream its own past counts for more than a dictionary.
PART_BYTES = 1024
DICTIONARY_BYTES = 64 << 10


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries built from good and bad texts, and the logistic curve from compressed sizes to probability."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float]

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Two columns: (size with the bad dictionary - size with the good one) / sum of both, and the log of that sum over
        the plain size, which is low for text that repeats itself. Both are 0 for an empty text."""
        good, bad = (_compressor(d) for d in (self.good, self.bad))
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            parts = [text[at : at + PART_BYTES] for at in range(0, len(text), PART_BYTES)]
            with_good, with_bad = (sum(len(c.compress(p)) for p in parts) for c in (good, bad))
            if text:
                out[i] = (with_bad - with_good) / (with_bad + with_good), np.log((with_bad + with_good) / len(text))
        return out

    def probability(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sizes @ self.curve[:2] + self.curve[2], -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(dictionary)
    made.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=made, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; the joined texts themselves where there are too few to train on."""
    parts = [t[at : at + PART_BYTES] for t in texts for at in range(0, len(t), PART_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(parts)[-DICTIONARY_BYTES:]


def calibrate(sizes: np.ndarray, good: np.ndarray, share_good: float) -> tuple[float, float, float]:
    """The logistic curve through the sizes of known texts, for a population with `share_good` good texts."""
    weight = np.where(good, share_good / max(good.mean(), 1e-9), (1 - share_good) / max(1 - good.mean(), 1e-9))
    scale = np.append(np.maximum(sizes.std(axis=0), 1e-9), 1)
    x = np.column_stack([sizes, np.ones(len(sizes))]) / scale
    at = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.eye(3) * 0.01, x.T @ (weight * (good - p)) - 0.01 * at)
    return tuple((at / scale).tolist())


def fit(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 50_000) -> CompressionClassifier:
    """Learns from at most `rows` good and `rows` bad texts of up to `longest` characters each.

    Dictionaries come from half of them and the curve from the other half, whose texts the dictionaries have not seen.
    Without labels of both kinds, every text scores the share of good ones (one half if there are none).
    """
    sample = labelled_texts(docs, labels, ["quality"], "quality", rows, longest).collect()
    known = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    share = 0.5 if known is None else min(max(known, 0.001), 0.999)
    texts = {q: sorted(r.text.encode() for r in sample if r.quality == q) for q in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return CompressionClassifier(b"-", b"-", (0.0, 0.0, float(np.log(share / (1 - share)))))
    first = CompressionClassifier(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]), (0.0, 0.0, 0.0))
    rest = texts[1][1::2] + texts[0][1::2]
    return replace(first, curve=calibrate(first.sizes(rest), np.arange(len(rest)) < len(texts[1][1::2]), share))


def score(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """doc_id and score: the probability that each whole text is good. Null texts count as empty; repeated rows stay."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            texts = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            p = broadcast.value.probability(broadcast.value.sizes(texts))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def corpus_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, from labels outside the held-out fifth; `predicted` keeps scores from `threshold` up."""
    docs, out = read_table(spark, tables_dir, "documents"), held_out(5, 0)
    model = fit(docs.where(~out), read_table(spark, tables_dir, "labels").where(~out))
    return score(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
