"""Ranked lexical search through small sketches of documents, with exact results.

A document's sketch is a row of counters. Each of its terms hashes to three of them, and every counter keeps the largest
number of occurrences among its terms. The least of a query term's three counters is then never below the term's real
number, so summed impacts bound a document's score from above. Documents are scored exactly in descending order of
bound: the best-bounded ones first, which gives each query a threshold, then all others whose bound reaches it.

Impacts grow with the number of occurrences, so the counters hold numbers and not impacts: these also depend on how many
documents there are, and a sketch stays valid when documents are added.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.texts import LOWER, blocks, mix, read_table, slice_hashes, text_bytes, words
from keyline.session import StepTables

#: ASCII letters and digits and everything beyond ASCII make up terms.
IS_TERM = np.arange(256) >= 0x80
IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Counters for each different term of a document, rounded up to a power of two; shifts that give a term's three of them.
COUNTERS, SHIFTS = 8, (0, 21, 42)
#: The highest count a counter holds; it stands for any number from there on.
FULL = 255
#: No number of occurrences gives more than this.
HIGHEST_IMPACT = 1_000_000
#: Queries looked up together: at most so many, and about so many bytes of text. The driver holds one batch of them.
QUERIES, QUERY_BYTES = 1000, 1 << 20
#: Counters looked up at once in a task.
LOOKUPS = 1 << 20


@dataclass(frozen=True)
class Terms:
    """The terms of some texts: the different ones, and how often each occurs in each text."""

    distinct: pa.Array
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    lengths: np.ndarray  # of each text, repeats included

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Terms:
        distinct, codes, _, _, first = words(LOWER[data], offsets, IS_TERM)
        lengths = np.diff(first)
        held, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(1, len(distinct)) + codes, return_counts=True)
        return cls(distinct, held // max(1, len(distinct)), held % max(1, len(distinct)), times, lengths)

    def hashes(self) -> np.ndarray:
        data, ends = text_bytes(self.distinct)
        return mix(slice_hashes(data, ends[:-1], ends[1:]))


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def norms(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """How much a document's length dampens its terms: 100 at the average length."""
    return np.array([75 + 25 * int(n) * n_docs // n_terms for n in lengths], np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_terms and counters of every document of `docs(doc_id, text)` that has a term."""

    def folded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            terms = Terms.of(data, offsets)
            different = np.bincount(terms.text, minlength=rows.num_rows)
            widths = np.where(different > 0, 1 << np.ceil(np.log2(np.maximum(1, different * COUNTERS))).astype(np.int64), 0)
            ends = np.concatenate([[0], np.cumsum(widths)])
            counters, hashes = np.zeros(ends[-1], np.uint8), terms.hashes()[terms.term] if len(terms.term) else np.zeros(0, np.uint64)
            times = np.minimum(terms.times, FULL).astype(np.uint8)
            for shift in SHIFTS:
                slots = (hashes >> np.uint64(shift)).astype(np.int64) & (widths[terms.text] - 1)
                np.maximum.at(counters, ends[terms.text] + slots, times)
            column = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(counters)]).cast(pa.binary())
            found = pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(terms.lengths, pa.int64()), column], ["doc_id", "n_terms", "counters"])
            yield found.filter(pc.greater(found.column("n_terms"), 0))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(folded, f"doc_id {id_type}, n_terms long, counters binary")


def document_frequencies(docs: DataFrame) -> DataFrame:
    """term, n_docs: the number of documents that hold each term."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches):
            terms = Terms.of(data, offsets)
            yield pa.RecordBatch.from_arrays([terms.distinct.cast(pa.binary()), pa.array(np.bincount(terms.term, minlength=len(terms.distinct)))], ["term", "n"])

    texts = docs.where("doc_id is not null and text is not null").select("text")
    return texts.mapInArrow(counted, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n_docs"))


class Index:
    """Sketches and document frequencies of a corpus, written to the shared folder. Serves any number of searches."""

    def __init__(self, docs: DataFrame):
        self.docs, self.steps = docs, StepTables(docs.sparkSession, "lexical-index")
        self.sketches = self.steps.write(sketches(docs), "sketches")
        self.frequencies = self.steps.write(document_frequencies(docs), "frequencies")
        totals = self.sketches.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        self.n_docs, self.n_terms = totals[0], totals[1] or 0


class Batch:
    """Some queries, ready for lookups: their terms, and for each term the queries that hold it with its weight there."""

    def __init__(self, index: Index, texts: list[str]):
        data = pa.array(texts, pa.string())
        terms = Terms.of(*text_bytes(data))
        spark = index.docs.sparkSession
        asked = spark.createDataFrame([(bytes(t),) for t in terms.distinct.to_pylist()], "term binary")
        n_docs = {bytes(row.term): row.n_docs for row in index.frequencies.join(F.broadcast(asked), "term", "left_semi").collect()}
        # Terms that no document holds cannot add to a score.
        weights = [math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n_docs[t] + 1))) if t in n_docs else 0 for t in terms.distinct.to_pylist()]
        weight = np.array(weights, np.int64)[terms.term] * terms.times if weights else np.zeros(0, np.int64)
        order = np.flatnonzero(weight > 0)[np.argsort(terms.term[weight > 0], kind="stable")]
        used, first = np.unique(terms.term[order], return_index=True)
        self.n_queries, self.n_docs, self.n_terms = len(texts), index.n_docs, index.n_terms
        self.terms, self.hashes = terms.distinct.take(pa.array(used)), terms.hashes()[used] if len(used) else np.zeros(0, np.uint64)
        self.first, self.held = first, np.diff(np.append(first, len(order)))
        self.query, self.weight = terms.text[order], weight[order]

    def scores(self, row: np.ndarray, term: np.ndarray, impacts: np.ndarray, n_rows: int) -> np.ndarray:
        """Score of each of `n_rows` documents for each query, from the terms that each document (row) holds."""
        held = self.held[term]
        at = np.repeat(self.first[term] - (np.cumsum(held) - held), held) + np.arange(held.sum())
        totals = np.zeros(n_rows * self.n_queries, np.int64)
        np.add.at(totals, np.repeat(row * self.n_queries, held) + self.query[at], np.repeat(impacts, held) * self.weight[at])
        return totals.reshape(-1, self.n_queries)

    def bounds(self, counters: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Upper bounds of each document's score for each query."""
        widths, least = np.diff(ends), None
        for shift in SHIFTS:
            slots = ends[:-1, None] + ((self.hashes >> np.uint64(shift)).astype(np.int64) & (widths[:, None] - 1))
            least = counters[slots] if least is None else np.minimum(least, counters[slots])
        row, term = np.nonzero(least)
        times, norm = least[row, term].astype(np.int64), norms(lengths, self.n_docs, self.n_terms)
        return self.scores(row, term, np.where(times < FULL, impact(times, norm[row]), HIGHEST_IMPACT), len(norm))

    def exact(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's score for each query."""
        terms = Terms.of(data, offsets)
        known = pc.fill_null(pc.index_in(terms.distinct, self.terms), -1).to_numpy(zero_copy_only=False)[terms.term] if len(terms.term) else terms.term
        kept = known >= 0
        row, norm = terms.text[kept], norms(terms.lengths, self.n_docs, self.n_terms)
        return self.scores(row, known[kept], impact(terms.times[kept], norm[row]), len(norm))


def ranked(scores: DataFrame, k: int) -> DataFrame:
    """The `k` best rows of each query by score, equal scores by ascending doc_id, numbered from 1."""
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_batch(index: Index, texts: list[str], k: int, steps: StepTables, name: str) -> DataFrame:
    """query (its place in `texts`), rank, doc_id, score of the `k` best documents with a score above 0."""
    spark = index.docs.sparkSession
    batch = spark.sparkContext.broadcast(Batch(index, texts))
    id_type = index.sketches.schema["doc_id"].dataType.simpleString()

    def bounded(thresholds: np.ndarray | None):
        """Documents whose bounds reach the thresholds; without these, the `k` best-bounded of each task."""

        def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = batch.value
            least = np.ones(asked.n_queries, np.int64) if thresholds is None else thresholds
            best = np.zeros((0, asked.n_queries), np.int64)
            for rows in batches:
                counters, ends = text_bytes(rows.column("counters"))
                lengths, step = rows.column("n_terms").to_numpy(), max(1, LOOKUPS // max(1, len(asked.hashes)))
                for at in range(0, rows.num_rows, step):
                    bounds = asked.bounds(counters, ends[at : at + step + 1], lengths[at : at + step])
                    row, query = np.nonzero(bounds >= least)
                    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), rows.column("doc_id").take(pa.array(at + row)), pa.array(bounds[row, query])], ["query", "doc_id", "score"])
                    if thresholds is None:
                        best = np.sort(np.concatenate([best, bounds]), axis=0)[-k:]
                        if len(best) == k:
                            least = np.maximum(1, best[0])

        return index.sketches.mapInArrow(looked_up, f"query int, doc_id {id_type}, score long")

    def rescored(candidates: DataFrame) -> DataFrame:
        """The exact scores of `candidates(query, doc_id)`."""
        wanted = steps.write(candidates.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), f"{name}-{len(steps.written)}")

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in blocks(batches):
                scores, queries = batch.value.exact(data, offsets), rows.column("queries")
                row, query = pc.list_parent_indices(queries).to_numpy(), queries.flatten().to_numpy()
                found = scores[row, query]
                row, query, found = row[found > 0], query[found > 0], found[found > 0]
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), rows.column("doc_id").take(pa.array(row)), pa.array(found)], ["query", "doc_id", "score"])

        return index.docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(scored, f"query int, doc_id {id_type}, score long")

    first = ranked(rescored(ranked(bounded(None), k)), k)
    last = first.where(F.col("rank") == k).select("query", F.col("score").alias("reached"), F.col("doc_id").alias("last_id")).collect()  # one row a query
    thresholds = np.ones(len(texts), np.int64)
    for row in last:
        thresholds[row.query] = row.reached
    ties = F.broadcast(spark.createDataFrame(last, f"query int, reached long, last_id {id_type}"))
    left = bounded(thresholds).join(ties, "query", "left").where("reached is null or score > reached or doc_id <= last_id")
    return steps.write(ranked(rescored(left), k), f"{name}-found")


def search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """The `k` best documents of `index` for each row of `queries(item_id, text)`: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A term weighs more the fewer
    documents hold it; its repeats count ever less, and less in long documents. Only documents with a score above 0
    are returned. Null and empty texts match nothing. Documents without an id are left out; rows that repeat one are
    documents of their own, and so are repeated queries. Queries pass through the driver in batches of bounded size.
    """
    spark, steps, found, held, size = queries.sparkSession, StepTables(queries.sparkSession, "search"), [], [], 0
    id_type = queries.schema["item_id"].dataType.simpleString()

    def answer() -> None:
        names = F.broadcast(spark.createDataFrame([(i, row.item_id) for i, row in enumerate(held)], f"query int, item_id {id_type}"))
        results = search_batch(index, [row.text for row in held], k, steps, f"batch-{len(found)}")
        found.append(results.join(names, "query").select("item_id", "rank", "doc_id", "score"))

    for row in queries.select("item_id", "text").where("text is not null").toLocalIterator():
        held.append(row)
        size += len(row.text)
        if len(held) == QUERIES or size > QUERY_BYTES:
            answer()
            held, size = [], 0
    if held:
        answer()
    results = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id {index.sketches.schema['doc_id'].dataType.simpleString()}, score long")
    for some in found:
        results = results.unionByName(some)
    return results


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(Index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"), k=20)
