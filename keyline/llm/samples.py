"""Held-out rows and bounded labelled samples for models that are fitted once and scored everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents that no model may learn from: one of `folds` parts by the CRC-32 of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, columns: list[str], by: str, rows: int, longest: int) -> DataFrame:
    """At most `rows` labelled documents for each 0/1 value of label `by`, chosen by a hash of doc_id.

    Returns text and the label columns, for texts of up to `longest` characters. `rows` and `longest` bound what the
    driver learns from; rows with a null label or text are left out, and a document labelled twice counts once.
    """
    known = labels.select("doc_id", *columns).dropna().groupBy("doc_id").agg(*(F.max(c).alias(c) for c in columns))
    chosen = [known.where(F.col(by) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, longest))
    return texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id"]).select("text", *columns)
