"""Document fingerprints that subtract: two versions' sketches leave only the paragraphs in which they differ."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.texts import HASHED_BYTES, blocks, mix, slice_hashes, text_bytes, words

#: Cells of a stored fingerprint: enough to recover about 16 differing digests.
CELLS = 24
HASHES = 3

#: A paragraph ends at a line feed. Inside one, a piece also ends after a word whose hash divides by this number, so that
#: an edit in a long paragraph changes the pieces around it and no others.
WORDS_IN_PIECE = 6

_BYTES = np.arange(256)
VISIBLE = (_BYTES > 32) | (_BYTES < 9) | ((_BYTES > 13) & (_BYTES < 32))

Digests = tuple[np.ndarray, np.ndarray]


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> Digests:
    """The text and the 64-bit digest of every piece; a piece that a text repeats has another digest each time."""
    _, _, starts, ends, first = words(data, offsets, VISIBLE)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = slice_hashes(data, starts, ends) % np.uint64(WORDS_IN_PIECE) == 0
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    last[first[1:][first[1:] > 0] - 1] = True
    at = np.flatnonzero(last)
    begin = starts[np.concatenate([[0], at[:-1] + 1])]
    text, digest = np.searchsorted(first, at, side="right") - 1, slice_hashes(data, begin, ends[at])
    order = np.lexsort((digest, text))
    text, digest = text[order], digest[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])
    nth = np.arange(len(text)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return text, mix(digest + nth.astype(np.uint64))


class Cells:
    """One table of cells for each text: how many digests fell into a cell, their sum, and the sum of their checks."""

    def __init__(self, texts: int, cells: int):
        self.texts, self.cells = texts, cells
        self.count, self.digests, self.checks = np.zeros(texts * cells, np.int64), np.zeros(texts * cells, np.uint64), np.zeros(texts * cells, np.uint64)

    def places(self, text: np.ndarray, digest: np.ndarray) -> list[np.ndarray]:
        """The cell of each digest in each third of its text's table."""
        part = self.cells // HASHES
        return [text * self.cells + k * part + (mix(digest + np.uint64(k + 1)) % np.uint64(part)).astype(np.int64) for k in range(HASHES)]

    def add(self, text: np.ndarray, digest: np.ndarray, times: np.ndarray | int) -> np.ndarray:
        """Adds each digest `times` (1, or -1 to subtract it); returns the cells touched."""
        places, check, factor = self.places(text, digest), mix(~digest), np.asarray(times, np.int64).astype(np.uint64)
        for at in places:
            np.add.at(self.count, at, times)
            np.add.at(self.digests, at, digest * factor)
            np.add.at(self.checks, at, check * factor)
        return np.unique(np.concatenate(places))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Takes out digests that are alone in a cell until none is. Returns text, digest and sign of each, and which
        texts are now empty, so wholly recovered."""
        found, at = [], np.flatnonzero(self.count)
        while len(at):
            at = at[np.abs(self.count[at]) == 1]
            sign = self.count[at]
            digest = self.digests[at] * sign.astype(np.uint64)
            alone = mix(~digest) * sign.astype(np.uint64) == self.checks[at]
            text, digest, sign = at[alone] // self.cells, digest[alone], sign[alone]
            one = np.unique(mix(digest + text.astype(np.uint64)), return_index=True)[1]
            if not len(one):
                break
            found.append((text[one], digest[one], sign[one]))
            at = self.add(text[one], digest[one], -sign[one])
        left = (self.count != 0) | (self.digests != 0)
        none = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        return *(np.concatenate(x) for x in zip(*(found or none), strict=True)), ~left.reshape(self.texts, self.cells).any(axis=1)

    def packed(self) -> list[str]:
        """Each table as text."""
        rows = np.stack([self.count.astype("<u8"), self.digests.astype("<u8"), self.checks.astype("<u8")], axis=1).reshape(self.texts, -1)
        return [base64.b64encode(r).decode() for r in rows]


def differences(texts: int, old: Digests, new: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, digest and sign (1 only in the old version, -1 only in the new) of all differing pieces.

    Versions too different for their tables are subtracted again in tables four times as large.
    """
    cells, found, waiting = CELLS, [], np.arange(texts)
    while len(waiting):
        number = np.full(texts, -1)
        number[waiting] = np.arange(len(waiting))
        table = Cells(len(waiting), cells)
        for (text, digest), sign in ((old, 1), (new, -1)):
            held = number[text] >= 0
            table.add(number[text[held]], digest[held], sign)
        text, digest, sign, whole = table.peel()
        done = whole[text]
        found.append((waiting[text[done]], digest[done], sign[done]))
        waiting, cells = waiting[~whole], cells * 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def compare(rows: DataFrame, text: str, versions: list[str], digests: bool = False) -> DataFrame:
    """Fingerprints the whole texts of column `text` and of each column in `versions`, and compares each version with it.

    Adds `<column>_fingerprint` for all of them (equal texts have equal ones), and for each version `<column>_likeness`: the
    share of pieces that both hold among all that either holds, 0 to 1, and 1 if neither holds any. With `digests`, also
    `<column>_removed` and `<column>_added`, the digests found on one side only. Text columns are dropped, all others stay,
    and so do repeated rows. A null text counts as empty.
    """
    kept = rows.drop(text, *versions)
    names = kept.columns
    made = {f"{c}_fingerprint": "string" for c in (text, *versions)} | {f"{c}_likeness": "double" for c in versions}
    made |= {f"{c}_{side}": "array<bigint>" for c in versions for side in ("removed", "added")} if digests else {}

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, text, HASHED_BYTES):
            n = batch.num_rows
            columns, own = {}, paragraph_digests(data, offsets)
            for name in (text, *versions):
                other = own
                if name != text:
                    every, ends = text_bytes(batch.column(name))
                    other = paragraph_digests(every[ends[0] : ends[-1]], ends - ends[0])
                    at, digest, sign = differences(n, own, other)
                    removed, added = np.bincount(at[sign > 0], minlength=n), np.bincount(at[sign < 0], minlength=n)
                    held = np.bincount(own[0], minlength=n)
                    columns[f"{name}_likeness"] = pa.array(np.where(held + added > 0, (held - removed) / np.maximum(1, held + added), 1.0))
                    for side, count, chosen in (("removed", removed, sign > 0), ("added", added, sign < 0)) if digests else ():
                        values = digest[chosen][np.argsort(at[chosen], kind="stable")].view(np.int64)
                        columns[f"{name}_{side}"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(values))
                table = Cells(n, CELLS)
                table.add(*other, 1)
                columns[f"{name}_fingerprint"] = pa.array(table.packed())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(columns[c] for c in made)], [*names, *made])

    return rows.mapInArrow(compared, kept.select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in made.items())).schema)
