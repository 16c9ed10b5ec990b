"""Language of whole texts and of the spans in mixed ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.samples import held_out
from keyline.llm.texts import LOWER, blocks, mix, ragged, read_table, words

_BYTES = np.arange(256)
WORD = ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 128)

#: First code points of script ranges; a word's script is that of its first letter beyond ASCII, else Latin.
SCRIPTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0])

#: Hashed n-grams (two to four bytes, and whole words) whose counts make up the model.
GRAMS = 1 << 16
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram in each language, and which languages each script range is used for."""

    languages: tuple[str, ...]
    grams: np.ndarray
    scripts: np.ndarray


def word_grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of each word (lower-case bytes between spaces), the word of each, and each word's script."""
    offsets = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    plain = np.frombuffer(distinct.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    spaced = np.full(len(plain) + 2 * len(lengths), 32, np.uint8)
    at = np.arange(len(lengths)) * 2 + 1
    spaced[np.arange(len(plain)) + np.repeat(at, lengths)] = LOWER[plain]
    word, within = np.repeat(np.arange(len(lengths)), lengths + 2), ragged(np.arange(int(lengths.max(initial=0)) + 2), np.zeros(len(lengths), int), lengths + 2)
    left = np.repeat(lengths + 2, lengths + 2) - within
    value, grams, of = spaced.astype(np.uint64), [], []
    for n in (2, 3, 4):
        value = (value[:-1] << np.uint64(8)) | spaced[n - 1 :] if len(value) > 1 else value[:0]
        whole = left[: len(value)] >= n
        grams.append(mix(value[whole]) % np.uint64(GRAMS))
        of.append(word[: len(value)][whole])
    high = np.flatnonzero(plain >= 0xC2)
    script = np.zeros(len(lengths), np.int64)
    if len(high):
        follow = [plain[np.minimum(high + k, len(plain) - 1)].astype(np.int64) & 63 for k in (1, 2)]
        lead = plain[high].astype(np.int64)
        points = np.where(lead < 0xE0, (lead & 31) << 6 | follow[0], (lead & 15) << 12 | follow[0] << 6 | follow[1])
        owner = np.searchsorted(starts, high, side="right") - 1
        first = np.unique(owner, return_index=True)[1]
        script[owner[first]] = np.searchsorted(SCRIPTS, points[first], side="right") - 1
    return np.concatenate(grams).astype(np.int64), np.concatenate(of), script


def fit(docs: DataFrame) -> LanguageModel:
    """Counts the n-grams of every document with a non-null `lang` (which must be few different values)."""
    known = docs.select("text", "lang").where("lang is not null and text is not null")
    languages = tuple(r.lang for r in known.select("lang").distinct().orderBy("lang").collect())

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = GRAMS + len(SCRIPTS)
        counts = np.zeros((len(languages), size), np.int64)
        for rows, data, offsets in blocks(batches):
            distinct, codes, *_, first = words(data, offsets, WORD)
            if not len(distinct):
                continue
            language = pa.compute.index_in(rows.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
            held = np.bincount(np.repeat(language, np.diff(first)) * len(distinct) + codes, minlength=len(languages) * len(distinct)).reshape(len(languages), -1)
            grams, word, script = word_grams(distinct)
            for i in np.flatnonzero(held.any(axis=1)):
                counts[i] += np.bincount(np.concatenate([grams, GRAMS + script]), weights=np.concatenate([held[i][word], held[i]]), minlength=size).astype(np.int64)
        language, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(gram, pa.int32()), pa.array(counts[language, gram])], ["language", "gram", "n"])

    made = known.mapInArrow(counted, "language int, gram int, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), GRAMS + len(SCRIPTS)))
    counts[made.language, made.gram] = made.n
    grams, scripts = counts[:, :GRAMS] + 0.5, counts[:, GRAMS:]
    used = scripts > 0.001 * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32), used.T)


def word_scores(model: LanguageModel, distinct: pa.Array) -> np.ndarray:
    """Log-probability of each word in each language, less the best one's; -30 where its script rules a language out.

    A script that no language uses rules out none.
    """
    grams, word, script = word_grams(distinct)
    out = np.stack([np.bincount(word, weights=column[grams], minlength=len(distinct)) for column in model.grams.T], axis=1)
    allowed = model.scripts[script]
    out[~allowed & allowed.any(axis=1, keepdims=True)] = -1e9
    return np.maximum(out - out.max(axis=1, keepdims=True), -30).astype(np.float32)


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word where every change of language within a text costs `penalty`.

    Texts advance together, one word a step, the longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, active = first[:-1][order], np.searchsorted(np.sort(-lengths), -np.arange(lengths.max(initial=0)), side="left")
    best, origin = np.zeros((len(order), scores.shape[1]), np.float32), np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    for t, n in enumerate(active.tolist()):
        at, now = starts[:n] + t, best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        origin[at] = np.where(now >= switched, own, top[:, None].astype(np.uint8))
        best[:n] = np.maximum(now, switched) + scores[at]
    labels, state = np.zeros(len(scores), np.uint8), best.argmax(axis=1).astype(np.uint8)
    for t, n in zip(range(len(active) - 1, -1, -1), active[::-1].tolist(), strict=True):
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = origin[at, state[:n]]
    return labels


def label(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Languages of each whole text: doc_id, lang_pred, score and spans.

    `spans` lists the runs of words in one language: start and end (bytes of the UTF-8 text, end exclusive) and lang.
    `lang_pred` is the language of most letters and `score` its share of them. A text that is null or without a letter,
    and any text if no language was learned, is `und` with score 0 and no spans. Repeated rows stay.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        names = np.array([*model.languages, UNKNOWN], object)
        for rows, data, offsets in blocks(batches):
            distinct, codes, starts, ends, first = words(data, offsets, WORD)
            n, count = len(offsets) - 1, max(1, len(model.languages))
            best, share, runs = np.full(n, len(model.languages)), np.zeros(n), np.zeros(0, np.int64)
            labels = np.zeros(len(codes), np.uint8)
            if len(distinct) and model.languages:
                labels = viterbi(word_scores(model, distinct)[codes], first, penalty)
                letters = np.bincount(np.repeat(np.arange(n), np.diff(first)) * count + labels, weights=ends - starts, minlength=n * count).reshape(n, count)
                # text in other scripts may hold marks and digits only
                for i in np.flatnonzero(letters.any(axis=1)):
                    text = data[offsets[i] : offsets[i + 1]]
                    if not WORD[:128][text[text < 128]].any() and not any(map(str.isalpha, text.tobytes().decode("utf-8", "replace"))):
                        letters[i] = 0
                said = letters.any(axis=1)
                best[said], share[said] = letters[said].argmax(axis=1), letters[said].max(axis=1) / letters[said].sum(axis=1)
                text = np.repeat(np.arange(n), np.diff(first))
                change = np.ones(len(codes), bool)
                change[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
                runs = np.flatnonzero(change)
                runs = runs[said[text[runs]]]
                last = np.append(np.flatnonzero(change)[1:], len(codes))[np.searchsorted(np.flatnonzero(change), runs)] - 1
                shift = offsets[text[runs]]
                spans = pa.StructArray.from_arrays([pa.array(starts[runs] - shift, pa.int32()), pa.array(ends[last] - shift, pa.int32()), pa.array(names[labels[runs]], pa.string())], ["start", "end", "lang"])
                held = np.concatenate([[0], np.cumsum(np.bincount(text[runs], minlength=n))])
            else:
                spans, held = pa.array([], pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])), np.zeros(n + 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(held, pa.int32()), spans)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(labelled, schema)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs, out = read_table(spark, tables_dir, "documents"), held_out(4, 2)
    found = label(docs, fit(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
