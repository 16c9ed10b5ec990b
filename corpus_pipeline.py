"""Prepares a corpus for training: toxic texts, near duplicates and benchmark passages go, secrets are masked, the rest is encoded.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; `run` writes each result to the shared folder and
reads it back for the next, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import bpe, decontamination, ngram_join, secret_scan, toxicity
from keyline.llm.texts import read_table
from keyline.session import StepTables


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the classifier chain, fitted to the corpus's labels, does not call toxic."""
    chain = toxicity.fit_corpus(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.below(docs, chain, "toxic", toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates, once, and all rows without doc_id."""
    groups = ngram_join.near_duplicates(docs, ngram_join.Similarity(words=5, percent=80))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def with_length(docs: DataFrame) -> DataFrame:
    """Brings `n_chars` in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps every document, without the passages that it shares with the benchmark."""
    return with_length(decontamination.cut(docs, read_table(spark, tables_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps every document, with a mark in place of each secret."""
    return with_length(secret_scan.redact(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    encoded = bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("secrets", mask_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs, steps = read_table(spark, tables_dir, "documents"), StepTables(spark, "corpus")
    for name, stage in STAGES:
        docs = steps.write(stage(spark, docs, tables_dir), name)
    return docs
