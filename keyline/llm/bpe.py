"""Byte-level BPE encoding and decoding, with every short word's parts and ranks in contiguous arrays."""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.pieces import PieceEncoder
from keyline.llm.texts import blocks, ragged, read_table, tokenizer_json

_SPACE = r"\t-\r \x85   -     　"
#: How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Longer words merge through a heap: scanning for the minimum would take time in the square of their length.
SHORT_WORD = 64
NO_MERGE = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Merge ranks and token bytes of one tokenizer file."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        vocabulary, letters = made["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in made["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        token_bytes = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.token_lengths = np.array([len(b) for b in token_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = PieceEncoder(self.encode_pieces, list(self.special))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring parts, NO_MERGE if they never merge."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Merges words of one length together: every row of the arrays is a word.

        Each step finds every word's lowest rank (the leftmost of equals), deletes the boundary there and
        refreshes the ranks on both sides. Every word still merging loses one part a step, so rows stay equally long.
        """
        out: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            n = parts.shape[1]
            at = ranks.argmin(axis=1) if n > 1 else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if n > 1 else np.full(len(rows), NO_MERGE)
            done = best == NO_MERGE
            for row, ids in zip(rows[done], parts[done], strict=True):
                out[row] = ids.tobytes()
            rows, parts, ranks, at, best = rows[~done], parts[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
            each = np.arange(len(rows))
            parts[each, at] = self.merged[best]
            parts = parts[np.arange(n) != at[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(rows), n - 2)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < n - 2)
            ranks[left, at[left] - 1] = self.rank(parts[left, at[left] - 1], parts[left, at[left]])
            ranks[right, at[right]] = self.rank(parts[right, at[right]], parts[right, at[right] + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, lowest rank and leftmost first from a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        end = len(parts)
        before, after, ranks = list(range(-1, end - 1)), list(range(1, end + 1)), self.rank(np.array(parts[:-1], np.int64), np.array(parts[1:], np.int64)).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NO_MERGE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= end or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end:
                    pair = parts[a], parts[b]
                    if pair not in known:
                        known[pair] = int(self.rank(np.array([pair[0]]), np.array([pair[1]]))[0])
                    if known[pair] != NO_MERGE:
                        heapq.heappush(heap, (known[pair], a, *pair))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as int32 bytes; strings of special tokens become their own ids."""
        split: list[list[str]] = []
        for piece in pieces:
            if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():
                split.append([piece])
            elif self.splitter and (found := self.splitter.split(piece))[1:]:
                split.append([w for i, part in enumerate(found) for w in ([part] if i % 2 else WORDS.findall(part))])
            else:
                split.append(WORDS.findall(piece))
        ids = {s: np.array([i], np.int32).tobytes() for s, i in self.special.items()}
        by_length: dict[int, list[str]] = {}
        for word in {w for parts in split for w in parts} - ids.keys():
            by_length.setdefault(len(word.encode()), []).append(word)
        for length, words in by_length.items():
            coded = [w.encode() for w in words]
            ids.update(zip(words, self.merge_short(coded) if length <= SHORT_WORD else map(self.merge_long, coded), strict=True))
        return [ids[parts[0]] if len(parts) == 1 else b"".join(map(ids.__getitem__, parts)) for parts in split]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, joined."""
        return ragged(self.token_data, self.token_starts[ids], self.token_lengths[ids])


#: Text bytes encoded and decoded at once where whole rows are passed on.
CHECKED_BYTES = 1 << 20


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds `ids`, the token ids (array of int) of each whole `text`; a null or empty text has none.

    `tokenizer` is a byte-level BPE tokenizer file. All other columns stay; an `ids` column is replaced.
    """
    definition, kept = tokenizer_json(docs.sparkSession, tokenizer), docs.drop("ids")

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for rows, data, offsets in blocks(batches):
            ids, ends = pairs.pieces.ids(data, offsets)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], [*rows.schema.names, "ids"])

    return kept.mapInArrow(encoded, kept.withColumn("ids", F.array().cast("array<int>")).schema)


def encode_checked(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Like :func:`encode`, and adds `round_trip`: whether the ids decode to the text again. One pass, in one Python worker."""
    definition, kept = tokenizer_json(docs.sparkSession, tokenizer), docs.drop("ids", "round_trip")

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for rows, data, offsets in blocks(batches, size=CHECKED_BYTES):
            ids, ends = pairs.pieces.ids(data, offsets)
            text, text_ends = pairs.decode(ids), np.concatenate([[0], np.cumsum(pairs.token_lengths[ids])])[ends]
            same = [np.array_equal(data[a:b], text[c:d]) for a, b, c, d in zip(offsets, offsets[1:], text_ends, text_ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(same, pa.bool_())], [*rows.schema.names, "ids", "round_trip"])

    return kept.mapInArrow(checked, kept.withColumns({"ids": F.array().cast("array<int>"), "round_trip": F.lit(True)}).schema)


def decode(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds `decoded`, the text of each row's `ids`; bytes that are not UTF-8 become U+FFFD, null ids an empty text."""
    definition, kept = tokenizer_json(rows.sparkSession, tokenizer), rows.drop("decoded")

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for batch in batches:
            texts = [pairs.decode(np.asarray(ids.values, np.int64)).tobytes().decode("utf-8", "replace") if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decoded, kept.withColumn("decoded", F.lit("")).schema)


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of every text's ids and of the text that they decode to, without passing the ids on.

    Returns doc_id, n_tokens, ids_sha256 (little-endian unsigned 32-bit ids) and decoded_sha256 (UTF-8), one row
    for each row of `docs`, repeated ones included.
    """
    definition = tokenizer_json(docs.sparkSession, tokenizer)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for rows, data, offsets in blocks(batches):
            ids, ends = pairs.pieces.ids(data, offsets)
            coded, text = ids.astype("<u4", copy=False), pairs.decode(ids)
            text_ends = np.concatenate([[0], np.cumsum(pairs.token_lengths[ids])])[ends]
            of_ids = [hashlib.sha256(coded[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]
            of_text = [hashlib.sha256(text[a:b].tobytes().decode("utf-8", "replace").encode()).hexdigest() for a, b in zip(text_ends, text_ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(ends)), pa.array(of_ids), pa.array(of_text)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def corpus_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document, to prove that training on its ids loses nothing."""
    return round_trip(read_table(spark, tables_dir, "documents"))
