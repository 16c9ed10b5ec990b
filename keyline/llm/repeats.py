"""Removes long passages that stand elsewhere in the corpus too, byte for byte.

A text's windows of `length` bytes are grouped by their anchor: the 64 bytes in them with the least hash, the leftmost of
equals. Equal windows have equal anchors at equal places. Where all surroundings of an anchor agree, one hash settles its
windows. The surroundings that differ are lined up by the anchor and go through a column-wise suffix construction; those of
an anchor that has too many for one task are compared window by window, by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.texts import HASHED_BYTES, blocks, ragged, read_table, slice_hashes

ANCHOR_BYTES = 64
#: Bits of the filter that picks anchors with differing surroundings. A full filter only lets more of them through.
FILTER_BITS = 1 << 25
#: Surroundings in one column-wise construction. An anchor with more of them takes no part in any.
COLLECTION = 40_000


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each `width` values in a row, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's text, hash and position, and the first and last start of the windows that it is the anchor of."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none, none
    width = length - ANCHOR_BYTES + 1
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = slice_hashes(data, at, at + ANCHOR_BYTES)
    least = _sliding(hashes, width, np.minimum)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    least[text[: len(least)] != text[length - 1 :]] = 0  # no window crosses into the next text
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(around, width, np.maximum) == hashes)
    value, n = hashes[chosen], len(chosen)
    before, after = np.arange(n) - 1, np.arange(n) + 1
    far_before, far_after = chosen - width, chosen + width
    moving = np.arange(n)
    while len(moving := moving[(before[moving] >= 0) & (chosen[before[moving]] > far_before[moving]) & (value[before[moving]] > value[moving])]):
        before[moving] -= 1
    moving = np.arange(n)
    while len(moving := moving[(after[moving] < n) & (chosen[np.minimum(after[moving], n - 1)] < far_after[moving]) & (value[np.minimum(after[moving], n - 1)] >= value[moving])]):
        after[moving] += 1
    owner = text[chosen]
    first = np.maximum.reduce([chosen - width + 1, np.append(chosen, -1)[before] + 1, offsets[owner]])
    last = np.minimum.reduce([chosen, np.append(chosen, len(data) + width)[after] - width, offsets[owner + 1] - length])
    real = first <= last
    return owner[real], value[real], chosen[real], first[real], last[real]


def twice_at_most(some: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Those of the indices `some` that name the first or second of equal surroundings."""
    order = some[np.argsort(around[some], kind="stable")]
    third = np.zeros(len(order), bool)
    third[2:] = around[order[2:]] == around[order[:-2]]
    return order[~third]


def surroundings(docs: DataFrame, length: int, only: np.ndarray | None = None, but: np.ndarray | None = None) -> DataFrame:
    """A row for each anchor: its hash, the hash `around` of all its windows' bytes, the document's key, the first window's
    start and the number of starts. With the filter `only`, just the anchors in it that are not among `but`, with those bytes
    and the anchor's place in them; a block names equal surroundings twice at most."""
    broadcast, without = (docs.sparkSession.sparkContext.broadcast(x) for x in (only, but))

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=HASHED_BYTES):
            owner, anchor, at, first, last = anchors(data, offsets, length)
            around = slice_hashes(data, first, last + length)
            key = rows.column("key").to_numpy(zero_copy_only=False)
            if broadcast.value is not None:
                some = np.flatnonzero(broadcast.value[(anchor % np.uint64(FILTER_BITS)).astype(np.int64)])
                some = twice_at_most(some[~np.isin(anchor[some].view(np.int64), without.value)], around)
                owner, anchor, at, first, last, around = (x[some] for x in (owner, anchor, at, first, last, around))
            columns = [anchor.view(np.int64), around.view(np.int64), key[owner], first - offsets[owner], last - first + 1]
            names = ["anchor", "around", "key", "start", "starts"]
            arrays = [pa.array(c.astype(np.int64)) for c in columns]
            if broadcast.value is not None:
                size = last - first + length
                ends = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                arrays += [pa.array(at - first), pa.Array.from_buffers(pa.binary(), len(size), [None, ends, pa.py_buffer(ragged(data, first, size).tobytes())])]
                names += ["place", "bytes"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "anchor long, around long, key long, start long, starts long" + (", place long, bytes binary" if only is not None else "")
    return docs.select("key", "text").mapInArrow(found, schema)


def repeated_windows(docs: DataFrame, length: int, of: np.ndarray) -> DataFrame:
    """(key, start, end) of the windows with an anchor among `of` that stand elsewhere too. No task needs to hold all the
    surroundings of an anchor for it, however many there are. Of equal surroundings, some may be left out."""
    broadcast = docs.sparkSession.sparkContext.broadcast(of)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=HASHED_BYTES):
            owner, anchor, _, first, last = anchors(data, offsets, length)
            some = np.flatnonzero(np.isin(anchor.view(np.int64), broadcast.value))
            some = twice_at_most(some, slice_hashes(data, first, last + length))
            starts = last[some] - first[some] + 1
            at, owner = ragged(np.arange(len(data)), first[some], starts), np.repeat(owner[some], starts)
            key = rows.column("key").to_numpy(zero_copy_only=False)
            columns = [slice_hashes(data, at, at + length).view(np.int64), key[owner], at - offsets[owner]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["window", "key", "start"])

    every = docs.select("key", "text").mapInArrow(found, "window long, key long, start long")
    again = every.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return every.join(again, "window", "left_semi").select("key", "start", (F.col("start") + length).alias("end"))


def repeated_starts(group: np.ndarray, texts: list[bytes], place: np.ndarray, length: int) -> np.ndarray:
    """For texts lined up by their anchors: whether the window at each start from the line's first column also stands, at the
    same column, in another text of its group.

    Column by column from the last one, every text gets one more symbol in front. `order` holds the texts by what has been
    read of them, as the transform of the collection does, and `common` the symbols that each shares with the one before it.
    """
    width, n = length - ANCHOR_BYTES + 1, len(texts)
    sizes = np.array([len(t) for t in texts])
    columns = np.zeros((width - 1 + length, n), np.int16)
    row = np.repeat(np.arange(n), sizes)
    columns[np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - (width - 1 - place), sizes), row] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
    order, common, found = np.argsort(group, kind="stable"), np.zeros(n, np.int16), np.zeros((n, width), bool)
    base = np.unique(group, return_inverse=True)[1] * 512
    for column in range(len(columns) - 1, -1, -1):
        symbol = columns[column][order]
        keys = base[order] + symbol
        by = np.argsort(keys, kind="stable")
        same = np.flatnonzero((keys[by[1:]] == keys[by[:-1]]) & (symbol[by[1:]] > 0)) + 1
        low, high = by[same - 1] + 1, by[same] + 1
        fresh, level = np.zeros(n, np.int16), np.log2(np.maximum(high - low, 1)).astype(np.int64)
        least = common
        for step in range(int(level.max(initial=-1)) + 1):  # minima of 1, 2, 4, ... neighbours answer any range
            now = np.flatnonzero(level == step)
            fresh[same[now]] = np.minimum(np.minimum(least[low[now]], least[high[now] - (1 << step)]) + 1, length)
            least = np.minimum(least[: -(1 << step)], least[1 << step :]) if len(least) > 1 << step else least
        order, common = order[by], fresh
        if column < width:
            whole = common >= length
            whole[:-1] |= common[1:] >= length
            found[order[whole], column] = True
    return found


def partly_repeated(rows: DataFrame, length: int) -> DataFrame:
    """(key, start, end) of repeated bytes around anchors whose surroundings stand nowhere else as a whole."""

    def settled(table: pa.Table) -> pa.RecordBatch:
        around, anchor = (table.column(c).to_numpy() for c in ("around", "anchor"))
        _, one, count = np.unique(around, return_index=True, return_counts=True)
        many = np.isin(anchor[one], (groups := np.unique(anchor[one], return_counts=True))[0][groups[1] > 1])
        one, count = one[many], count[many]
        key, start, place = (table.column(c).to_numpy()[one] for c in ("key", "start", "place"))
        if not len(one):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["key", "start", "end"])
        found = repeated_starts(anchor[one], table.column("bytes").take(pa.array(one)).to_pylist(), place, length)
        found[count > 1] = False
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        shift = start[row] + place[row] - (length - ANCHOR_BYTES)
        return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(shift + first), pa.array(shift + end - 1 + length)], ["key", "start", "end"])

    def collections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= COLLECTION:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
                if cut:
                    yield settled(table[:cut].combine_chunks())
                    held = table[cut:].to_batches()
        if held:
            yield settled(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(collections, "key long, start long, end long")


def repeated_bytes(docs: DataFrame, length: int) -> DataFrame:
    """`key` and `spans`, the bytes of each text (start, end) that lie in a string of `length` bytes that also starts elsewhere."""
    every = surroundings(docs, length)
    counts = every.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"))
    again = every.join(counts.where("n > 1").select("around"), "around", "left_semi").select("key", "start", (F.col("start") + F.col("starts") - 1 + length).alias("end"))
    each = counts.groupBy("anchor").agg(F.sum("n").alias("n"), (F.min("around") < F.max("around")).alias("differ")).where(F.col("differ") | (F.col("n") > COLLECTION))
    bit = F.pmod(F.pmod("anchor", F.lit(FILTER_BITS)) + FILTER_BITS, F.lit(FILTER_BITS)) + 1
    few = F.when(F.col("n") <= COLLECTION, F.bitmap_bit_position(bit))
    many = F.when(F.col("n") > COLLECTION, F.struct("anchor", "differ"))
    bits = each.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(few).alias("bits"), F.collect_list(many).alias("many"))
    only, large = np.zeros((FILTER_BITS >> 15, 1 << 15), bool), []
    for row in bits.collect():  # FILTER_BITS bits at most, and one anchor in COLLECTION
        only[row.part - 1] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        large += row.many
    parts = partly_repeated(surroundings(docs, length, only.ravel(), np.array([a.anchor for a in large], np.int64)), length)
    if spread := [a.anchor for a in large if a.differ]:
        parts = parts.unionByName(repeated_windows(docs, length, np.array(spread, np.int64)))
    return again.unionByName(parts).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 200, text: bool = True) -> DataFrame:
    """Cuts from every text each byte covered by a `length`-byte string that also starts anywhere else in the corpus, in the
    same text included. All strings are judged on the input, so every copy goes, the first too.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and, if asked for, `kept`: the bytes that
    stay (a cut may split a character). A null text counts as empty; rows that repeat a document are copies of each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            spans = rows.column("spans")
            size = np.diff(offsets)
            removed, runs, kept = [], [], []
            for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
                own = data[a:b]
                if spans[i].is_valid:
                    ends = spans[i].values.flatten()
                    change = np.bincount(ends[0], minlength=b - a + 1) - np.bincount(ends[1], minlength=b - a + 1)
                    gone = np.cumsum(change[:-1]) > 0
                    runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    own = own[~gone]
                else:
                    runs.append(0)
                removed.append(int(b - a) - len(own))
                kept.append(own.tobytes())
            columns = [rows.column("doc_id"), pa.array(size), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(kept, pa.binary())] if text else [])], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * text
    names = [c.split()[0] for c in schema.split(", ")]
    return keyed.join(repeated_bytes(keyed, length), "key", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that the corpus repeats."""
    return without_repeats(read_table(spark, tables_dir, "documents"), text=False)
