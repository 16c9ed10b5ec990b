"""Benchmark passages in training text, found in an FM-index of each shard of documents."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.texts import LOWER, blocks, ragged, read_table, text_bytes, words

_BYTES = np.arange(256)
WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

#: Text bytes in a shard with an index of its own, and benchmark text bytes searched at once. A longer item is a part of its own.
#: Window tables take some 12 times as much memory as the text.
SHARD_BYTES, BENCHMARK_BYTES = 8 << 20, 4 << 20
#: Every so many words, and at each start of a run of benchmark words, the index keeps a suffix's position.
SAMPLE = 8


@dataclass(frozen=True)
class Windows:
    """Distinct windows of benchmark items: word codes from 1 (0 after the end of a short one), and the items of each."""

    vocabulary: tuple[bytes, ...]
    codes: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray
    names: np.ndarray


def windows(texts: pa.Array, names: list[str], size: int, short: bool = True) -> Windows:
    """All runs of `size` consecutive words of each item; an item with fewer words, but not none, is one window if `short`."""
    data, offsets = text_bytes(texts)
    distinct, codes, *_, first = words(LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0], WORD)
    count = np.diff(first)
    each = np.where(count > 0, np.maximum(int(short), count - size + 1), 0)
    item = np.repeat(np.arange(len(count)), each)
    start = ragged(np.arange(int(each.max(initial=0))), np.zeros(len(each), int), each) + first[item]
    at = start[:, None] + np.arange(size)
    inside = at < first[item + 1][:, None]
    table = np.where(inside, np.append(codes, 0)[np.where(inside, at, len(codes))] + 1, 0)
    table, which = np.unique(table, axis=0, return_inverse=True) if len(table) else (table, np.zeros(0, int))
    pairs = np.unique(np.stack([which.ravel(), item], axis=1), axis=0)
    return Windows(tuple(distinct.to_pylist()), table, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(table) + 1)), np.array(names, object))


def suffix_order(text: np.ndarray, symbols: int) -> np.ndarray:
    """Start of each suffix in sorted order. 0 stands for a break; breaks sort first and by position, so no two are equal.

    Ranks by the first 1, 2, 4, ... words; each round sorts only the suffixes that are still tied.
    """
    n, breaks = len(text), np.flatnonzero(text == 0)
    counts = np.bincount(text, minlength=symbols)
    rank = (np.cumsum(counts) - counts)[text]
    rank[breaks] = np.arange(len(breaks))
    order = np.argsort(rank, kind="stable")
    width, tied = 1, np.flatnonzero((counts[text] > 1) & (text > 0))
    while len(tied):
        keys = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n - 1)]
        by = np.argsort(keys)
        tied, keys = tied[by], keys[by]
        base, new = rank[tied], np.ones(len(tied), bool)
        new[1:] = keys[1:] != keys[:-1]
        group = np.ones(len(tied), bool)
        group[1:] = base[1:] != base[:-1]
        at = np.arange(len(tied))
        within = at - np.maximum.accumulate(np.where(group, at, 0))
        order[base + within] = tied
        rank[tied] = base + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        alone = new.copy()
        alone[:-1] &= new[1:]
        tied, width = tied[~alone], width * 2
    return order


class FmIndex:
    """Counts and finds word sequences in a text of word codes that ends in a break (0)."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text, symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        last = text[order - 1]  # the transform: the word before each suffix
        sampled = (last == 0) | (order % SAMPLE == 0)
        self.last, self.sampled, self.samples = last, np.concatenate([[0], np.cumsum(sampled)]), order[sampled]
        # a wavelet matrix: for each bit of the codes, from the highest, ranks of ones; zeros go first in the next level
        self.levels = []
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32), len(last) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code occurs in the transform before a row."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (code >> bit) & 1 == 1
            start, at = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, at))
        return at - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the suffixes that start with each pattern, read from its last word to its first."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for column in patterns.T[::-1]:
            on = np.flatnonzero((column > 0) & (low < high))
            code = column[on]
            low[on], high[on] = self.before[code] + self.rank(code, low[on]), self.before[code] + self.rank(code, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: steps back a word at a time to one whose position was kept."""
        out, steps, waiting, at = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows
        while len(waiting):
            kept = self.sampled[at + 1] > self.sampled[at]
            out[waiting[kept]] = self.samples[self.sampled[at[kept]]] + steps
            waiting, at, steps = waiting[~kept], at[~kept], steps + 1
            code = self.last[at]
            at = self.before[code] + self.rank(code, at)
        return out


def shard_hits(data: np.ndarray, offsets: np.ndarray, wanted: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For a shard: the number of words before each text, which words are hit, and the texts and items that share a window."""
    distinct, codes, *_, first = words(LOWER[data], offsets, WORD)
    hit, none = np.zeros(len(codes), bool), np.zeros(0, np.int64)
    if not len(codes) or not len(wanted.codes):
        return first, hit, none, none
    known = pa.compute.index_in(distinct, pa.array(wanted.vocabulary, pa.large_binary())).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)[codes] + 1
    # words outside the benchmark and ends of texts break the text; breaks in a row are one
    place = np.flatnonzero(known)
    if not len(place):
        return first, hit, none, none
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[place]
    gap = np.ones(len(place), np.int64)
    gap[1:] += (place[1:] != place[:-1] + 1) | (text[1:] != text[:-1])
    at = np.cumsum(gap)
    line, word_at = np.zeros(at[-1] + 2, np.int64), np.zeros(at[-1] + 2, np.int64)
    line[at], word_at[at] = known[place], place
    index = FmIndex(line, len(wanted.vocabulary) + 1)
    low, high = index.search(wanted.codes)
    count = np.maximum(0, high - low)
    which = np.repeat(np.arange(len(count)), count)
    found = word_at[index.locate(ragged(np.arange(len(line)), low, count))]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + (wanted.codes > 0).sum(axis=1)[which], -1)
    holder = np.searchsorted(first, found, side="right") - 1
    pairs = np.unique(holder * len(wanted.codes) + which)
    holder, which = np.divmod(pairs, len(wanted.codes))
    each = np.diff(wanted.item_starts)[which]
    pairs = np.unique(np.repeat(holder, each) * len(wanted.names) + ragged(wanted.items, wanted.item_starts[which], each))
    return first, np.cumsum(change[:-1]) > 0, *np.divmod(pairs, len(wanted.names))


def benchmark_parts(benchmark: DataFrame, size: int, short: bool) -> list[Broadcast]:
    """The benchmark's windows, pickled, in parts of BENCHMARK_BYTES of text at most; at least one part.

    Tasks build the tables; the driver passes them on one at a time and holds none.
    """

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        text, items = (pa.concat_arrays([rows.column(c) for rows in held]) for c in ("text", "item"))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(windows(text, items.to_pylist(), size, short))], pa.binary())], ["part"])

    def tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0
        for rows, data, _ in blocks(batches, size=BENCHMARK_BYTES):
            if held and held_bytes + len(data) > BENCHMARK_BYTES:
                yield packed(held)
                held, held_bytes = [], 0
            held.append(rows)
            held_bytes += len(data)
        if held:
            yield packed(held)

    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    built = items.repartition(total // BENCHMARK_BYTES + 1).mapInArrow(tables, "part binary")
    parts = [context.broadcast(bytes(row.part)) for row in built.toLocalIterator()]
    return parts or [context.broadcast(pickle.dumps(windows(pa.array([], pa.string()), [], size)))]


def opened(part: Broadcast) -> Windows:
    """A part read from the worker's disk. `value` would keep it in memory for as long as the worker lives."""
    path = getattr(part, "_path", None)  # none if Spark encrypts its files
    return pickle.loads(part.value if path is None else part.load_from_path(path))


def without_hits(text: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the words in their hits, and what stands between the words of one hit."""
    some, new = pa.compute.greater(pa.compute.list_value_length(hits), 0), []
    for old, spans in zip(text.filter(some).to_pylist(), hits.filter(some).to_pylist(), strict=True):
        data = np.frombuffer(old.encode(), np.uint8)
        _, _, starts, ends, _ = words(LOWER[data], np.array([0, len(data)]), WORD)
        kept = np.ones(len(data), bool)
        for span in spans:
            kept[starts[span["start"]] : ends[span["end"] - 1]] = False
        new.append(data[kept].tobytes().decode())
    return pa.compute.replace_with_mask(text, some, pa.array(new, text.type))


def find(docs: DataFrame, benchmark: DataFrame, keep: list[str], size: int = 10, short: bool = True, clean: bool = False) -> DataFrame:
    """Looks for every window of `size` words of every benchmark item in every whole text. An item with fewer words is looked
    for as a whole, unless `short` is off. With `clean`, a kept `text` comes back without the runs found.

    Returns the columns `keep` of `docs` with `n_words`, `hits` (array of start and end: the runs of words, counted from 0,
    that lie in any window found, merged) and `items` (the ids, as strings, of the items with a window there, sorted).
    Texts compare by lower-case words, so marks and spaces don't hide a copy. A null or empty text has no words; a null item
    text has no windows; repeated rows and rows without doc_id stay. A large benchmark is searched part by part within the
    same pass over the documents, and a task holds one part at a time.
    """
    parts = benchmark_parts(benchmark, size, short)
    hits_type = "array<struct<start:int,end:int>>"
    schema = docs.select(*keep, F.lit(0).cast("long").alias("n_words"), F.array().cast(hits_type).alias("hits"), F.array().cast("array<string>").alias("items")).schema

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, at = None, None
        for rows, data, offsets in blocks(batches, size=SHARD_BYTES):
            n, hit, held = rows.num_rows, False, [set() for _ in range(rows.num_rows)]
            for i, part in enumerate(parts):
                if i != at:
                    table = None  # goes before the next one comes
                    table, at = opened(part), i
                first, new, holders, items = shard_hits(data, offsets, table)
                hit = hit | new
                for holder, item in zip(holders.tolist(), table.names[items], strict=True):
                    held[holder].add(item)
            edge = np.zeros(len(hit) + 1, bool)
            edge[first] = True
            starts = np.flatnonzero(hit & np.append(True, ~hit[:-1] | edge[1:-1])[: len(hit)])
            ends = np.flatnonzero(hit & np.append(~hit[1:] | edge[1:-1], True)[: len(hit)]) + 1
            owner = np.searchsorted(first, starts, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - first[owner], pa.int32()), pa.array(ends - first[owner], pa.int32())], ["start", "end"])
            hits = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]), pa.int32()), spans)
            kept = [without_hits(rows.column(c), hits) if clean and c == "text" else rows.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(first), pa.int64()), hits, pa.array([sorted(h) for h in held], pa.list_(pa.string()))], [*keep, "n_words", "hits", "items"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(searched, schema)


def cut(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Cuts every passage out of `text` that lies in windows of `size` words of the benchmark; all else stays as it is.

    Items with fewer words than that cut nothing: they may be common words, which say nothing about where a text is from.
    """
    return find(docs, benchmark, docs.columns, size, short=False, clean=True).select(*docs.columns)


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items it gives away."""
    found = find(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
