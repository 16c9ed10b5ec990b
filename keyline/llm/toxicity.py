"""Toxicity by a classifier chain: each category's linear model also sees the probabilities of those before it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.samples import held_out, labelled_texts
from keyline.llm.texts import LOWER, blocks, read_table, words

_ASCII = np.arange(256)
WORD = ((_ASCII >= 97) & (_ASCII <= 122)) | (_ASCII >= 128)
CHARACTER_KINDS = ((_ASCII >= 65) & (_ASCII <= 90), (_ASCII >= 48) & (_ASCII <= 57), (_ASCII > 32) & (_ASCII < 127) & ~np.char.isalnum(_ASCII.astype(np.uint8).view("S1")))
#: Text bytes scored at once. Small blocks keep Python workers small for the stages that reuse them.
SCORED_BYTES = 1 << 19


@dataclass(frozen=True)
class Chain:
    """Model words and one weight row for each category: words, shares of character kinds, earlier categories, constant."""

    categories: tuple[str, ...]
    vocabulary: tuple[bytes, ...]
    weights: tuple[np.ndarray, ...]


def shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the shares of capitals, digits and marks."""
    out = np.zeros((len(offsets) - 1, len(CHARACTER_KINDS)), np.float32)
    for i, kind in enumerate(CHARACTER_KINDS):
        held = np.concatenate([[0], np.cumsum(kind[data])])[offsets]
        out[:, i] = np.diff(held) / np.maximum(1, np.diff(offsets))
    return out


def features(data: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """For each text: whether each word of the vocabulary occurs, and the shares of capitals, digits and marks."""
    distinct, codes, *_, first = words(LOWER[data], offsets, WORD)
    known = pa.compute.index_in(distinct, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)[codes] if len(distinct) else np.zeros(0, int)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    out = np.zeros((len(offsets) - 1, len(vocabulary)), np.float32)
    out[text[known >= 0], known[known >= 0]] = 1
    return np.column_stack([out, shares(data, offsets)])


def word_sets(texts: DataFrame) -> DataFrame:
    """In place of each row's `text`: its distinct `words` and its `shares` of character kinds."""
    others = [c for c in texts.columns if c != "text"]
    types = ", ".join([*(f"{c} {texts.schema[c].dataType.simpleString()}" for c in others), "words array<binary>", "shares array<float>"])

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=SCORED_BYTES):
            distinct, codes, *_, first = words(LOWER[data], offsets, WORD)
            text, word = np.divmod(np.unique(np.repeat(np.arange(rows.num_rows), np.diff(first)) * max(1, len(distinct)) + codes), max(1, len(distinct)))
            ends = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), distinct.take(pa.array(word)).cast(pa.binary()))
            kinds = pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * len(CHARACTER_KINDS)), pa.array(shares(data, offsets).ravel()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), sets, kinds], [*others, "words", "shares"])

    return texts.mapInArrow(reduced, types)


def telling_words(text: np.ndarray, word: np.ndarray, rank: np.ndarray, targets: np.ndarray, part: np.ndarray, size: int) -> list[np.ndarray]:
    """For each category, the `size` words whose presence says most about it (G-test) in the texts of `part`, ties by `rank`.

    `text` and `word` are pairs: which text has which word.
    """
    inside = part[text]
    text, word, texts, chosen = text[inside], word[inside], part.sum(), []
    having = np.bincount(word, minlength=len(rank)).astype(float)
    for column in targets.T:
        target = column[part]
        both, share = np.bincount(word, weights=column[text], minlength=len(rank)), target.mean()
        gain = np.zeros(len(rank))
        for seen, of, expected in ((both, having, share), (having - both, having, 1 - share), (target.sum() - both, texts - having, share), ((1 - target).sum() - having + both, texts - having, 1 - share)):
            gain += np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(of * expected, 1e-9)), 0)
        best = np.lexsort((rank, -gain))
        chosen.append(best[having[best] > 0][:size])
    return chosen


def fit_linear(x: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the last one the constant."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    penalty, at = np.full(x.shape[1], ridge), np.zeros(x.shape[1])
    penalty[-1] = 1e-3
    for _ in range(12):
        p = predict(x[:, :-1], at)
        at += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(penalty), x.T @ (weight * (target - p)) - penalty * at)
    return at


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = 2000, longest: int = 50_000, vocabulary: int = 125, folds: int = 5) -> Chain:
    """Learns the categories (0/1 label columns) in the order given, the last one deciding the sample.

    At most `rows` texts for each value of the last category, of up to `longest` characters, weighted back to its share
    among all labels. Each category has its own `vocabulary` words. A later model learns from probabilities that earlier
    ones gave to texts outside their own folds, whose words were not chosen from those texts either, so it sees them as
    wrong as they will be on new texts. With no labels, every probability is one half.
    """
    last = categories[-1]
    # Tasks split the texts; only their word sets come here.
    sample = word_sets(labelled_texts(docs, labels, categories, last, rows, longest).orderBy("text", *categories)).toArrow()
    if not sample.num_rows:
        return Chain(tuple(categories), (), tuple(np.zeros(len(CHARACTER_KINDS) + i + 1) for i in range(len(categories))))
    targets = np.column_stack([sample[c].to_numpy() for c in categories]).astype(float)
    sets, more = sample["words"].combine_chunks(), sample["shares"].combine_chunks().flatten().to_numpy().reshape(len(targets), -1)
    coded = sets.flatten().dictionary_encode()
    text, word = np.repeat(np.arange(len(targets)), sets.value_lengths().to_numpy()), coded.indices.to_numpy()
    rank = np.empty(len(coded.dictionary), int)
    rank[pa.compute.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    share = labels.agg(F.avg(F.col(last).cast("double"))).first()[0]
    chosen = targets[:, -1].mean()
    weight = np.where(targets[:, -1] == 1, share / max(chosen, 1e-9), (1 - share) / max(1 - chosen, 1e-9))
    fold = np.arange(len(targets)) % folds
    parts = [np.ones(len(targets), bool), *(fold != k for k in range(folds) if 0 < (fold == k).sum() < len(targets))]
    telling = [telling_words(text, word, rank, targets, part, vocabulary) for part in parts]
    known = np.unique(np.concatenate([own for chosen in telling for own in chosen]))
    known = known[np.argsort(rank[known])]
    place = np.full(len(rank), -1)
    place[known] = np.arange(len(known))
    present = np.zeros((len(targets), len(known)), bool)
    present[text[place[word] >= 0], place[word][place[word] >= 0]] = True
    weights = []
    for i, target in enumerate(targets.T):
        outside = np.full(len(targets), target.mean())
        for part, chosen in reversed([*zip(parts, telling)]):
            columns = place[chosen[i]]
            x = np.column_stack([present[:, columns], more])
            own = fit_linear(x[part], target[part], weight[part])
            outside[~part] = predict(x[~part], own)
        # The last fit saw all texts and is the one to keep. Shares and earlier categories stand after the words.
        spread = np.zeros(len(known) + more.shape[1] + 1)
        spread[columns], spread[len(known) :] = own[: len(columns)], own[len(columns) :]
        weights.append(spread)
        more = np.column_stack([more, outside])
    used = np.flatnonzero(np.any([w[: len(known)] != 0 for w in weights], axis=0))
    return Chain(tuple(categories), tuple(coded.dictionary.take(pa.array(known[used])).to_pylist()), tuple(np.concatenate([w[used], w[len(known) :]]) for w in weights))


def probabilities(data: np.ndarray, offsets: np.ndarray, chain: Chain) -> np.ndarray:
    """A column for each category, in the order of the chain."""
    x = features(data, offsets, pa.array(chain.vocabulary, pa.large_binary()))
    for weights in chain.weights:
        x = np.column_stack([x, predict(x, weights)])
    return x[:, -len(chain.categories) :].astype(float)


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id and the probability of each category for every whole text; null texts count as empty, repeated rows stay."""
    broadcast, names = docs.sparkSession.sparkContext.broadcast(chain), ["doc_id", *chain.categories]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=SCORED_BYTES):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, probabilities(data, offsets, broadcast.value).T)], names)

    return docs.select("doc_id", "text").mapInArrow(scored, ", ".join(["doc_id long", *(f"{c} double" for c in chain.categories)]))


def below(docs: DataFrame, chain: Chain, category: str, threshold: float) -> DataFrame:
    """The rows of `docs`, unchanged, whose text has a lower probability of `category` than `threshold`."""
    broadcast = docs.sparkSession.sparkContext.broadcast(chain)

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = broadcast.value.categories.index(category)
        for rows, data, offsets in blocks(batches, size=SCORED_BYTES):
            yield rows.filter(pa.array(probabilities(data, offsets, broadcast.value)[:, column] < threshold))

    return docs.mapInArrow(kept, docs.schema)


def fit_corpus(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for the corpus's labels: junk text first, then toxic text."""
    return fit(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])


#: A text counts as toxic from this probability up: clean texts in held-out data stay below it.
TOXIC_FROM = 0.3


def corpus_toxicity(spark: SparkSession, tables_dir: str, threshold: float = TOXIC_FROM) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth.

    `score` is the probability that the text is toxic, `junk` that of low quality; `predicted` is 1 from `threshold` up.
    """
    docs, out = read_table(spark, tables_dir, "documents"), held_out(5, 0)
    chain = fit_corpus(docs.where(~out), read_table(spark, tables_dir, "labels").where(~out))
    return score(docs, chain).select("doc_id", out.alias("held_out"), F.col("toxic").alias("score"), (F.col("toxic") >= threshold).cast("int").alias("predicted"), "junk")
