"""Cuts texts where a byte-level BPE tokenizer always starts a new token, to encode each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from keyline.llm.texts import dictionary, ragged, sums

_ASCII = np.arange(256)
_LETTER = ((_ASCII >= 65) & (_ASCII <= 90)) | ((_ASCII >= 97) & (_ASCII <= 122))
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_MARK = (_ASCII > 32) & (_ASCII < 127) & ~_LETTER & ~_DIGIT
_VISIBLE = (_ASCII > 32) & (_ASCII < 127)
#: First bytes of characters that are never white space (some that start with C2, E1, E2 or E3 are).
_SOLID = _VISIBLE | ((_ASCII >= 0xC3) & ~np.isin(_ASCII, [0xE1, 0xE2, 0xE3]))

#: Distinct pieces kept with their ids in each Python worker.
CACHED_PIECES = 400_000


def cuts(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Offsets of pieces that encode to the same ids alone as in their text.

    A cut stands before a space and after a letter or line feed only where the pre-tokenizer's pattern
    cannot join both sides. Strings of special tokens stay whole, with the character before them.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        last, next_ = data[:-1], data[1:]
        solid = _SOLID[next_]
        cut[:-2] |= (last == 32) & solid
        cut[1:-1] |= _LETTER[last] & _MARK[next_]
        line = np.flatnonzero((last == 10) & solid)
        line = line[(line > 0) & _VISIBLE[data[line - 1]]]
        cut[line] = cut[line + 1] = True
        text = data.tobytes() if special else b""
        for token in special:
            at = text.find(token)
            while at >= 0:
                cut[max(0, at - 1) : at + len(token)] = False
                at = text.find(token, at + len(token))
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes blocks of texts through `encode`, which turns a list of strings into their ids as int32 bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: list[str]):
        self.encode, self.special = encode, [s.encode() for s in special]
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block in order, and the offsets of each text's ids."""
        at = cuts(data, offsets, self.special)
        if len(at) < 2:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        distinct, codes = dictionary(data, at)
        pieces = distinct.to_pylist()
        found = self.pieces_ids(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        each = lengths[codes]
        ids = ragged(np.frombuffer(b"".join(found), np.int32), (np.cumsum(lengths) - lengths)[codes], each)
        return ids, np.concatenate([[0], np.cumsum(sums(each, np.searchsorted(at, offsets)))])

    def pieces_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces. Those used lately are kept: of two halves of the cache, the older one goes when the other is full."""
        if len(self.recent) > CACHED_PIECES // 2:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            before = list(map(self.older.get, [pieces[i] for i in missing]))
            new = [i for i, ids in zip(missing, before, strict=True) if ids is None]
            coded = iter(self.encode([pieces[i].decode("utf-8", "replace") for i in new]))
            for i, ids in zip(missing, before, strict=True):
                found[i] = self.recent[pieces[i]] = next(coded) if ids is None else ids
        return found
