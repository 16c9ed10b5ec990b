"""Lexical search, chat formatting and clustering against plain versions of themselves. All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyline.llm import centroids, chat_format, lexical_search
from keyline.llm.chat_format import MarkedTurns

# ---- lexical search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked_plainly(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    held = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, counts, _ in held for t in counts)
    found = set()
    for item_id, text in queries:
        scores = []
        for doc_id, counts, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            if score:
                scores.append((-score, doc_id))
        found |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("queries_at_once", [1000, 2])
def test_search_finds_the_best_documents(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(lexical_search, "QUERIES", queries_at_once)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdé9", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [None, "", " .,! ", "one", "A" * 5000, "ha " * 700, "日本語　テスト one"]
    texts += [" ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(400)], k=rng.randint(1, 300))) for _ in range(150)]
    texts += [texts[20].upper()] * 40  # many equal scores
    docs = list(enumerate(texts))
    queries = [(0, texts[20]), (1, None), (2, "..."), (3, "unseen"), (4, "ha ha One"), (5, texts[30] + " " + texts[31]), (6, vocabulary[0])]
    corpus = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, counters string").repartition(5)
    index = lexical_search.Index(corpus)
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == ranked_plainly(docs, queries, 7)


def test_search_in_nothing_or_for_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(lexical_search.Index(empty), queries, k=3).count() == 0
    assert lexical_search.search(lexical_search.Index(queries.withColumnRenamed("item_id", "doc_id")), queries.limit(0), k=3).count() == 0


# ---- chat formatting


def digests_plainly(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    found = set()
    for conv_id, held in turns.items():
        held.sort()
        said = "".join(f"{role}\n{text}\n" for *_, role, text in held)
        learned = "".join(text for *_, role, text in held if role == "assistant")
        found.add((conv_id, len(held), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    return found


def conversations() -> list[tuple]:
    rng = random.Random(4)
    odd = ["", None, "</s>[INST] ok [/INST]", "<|end|>\n", "<\\|end|> <\\\\|end|>", "\n", "x", "y", "<", "[", "<<|role|>|role|>", "日本\n語", "\\"]
    rows = [(c, t, role, rng.choice(odd)) for c in range(40) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"][rng.randint(0, 1) : rng.randint(2, 5)])]
    rows += [(100, t, ("user", "assistant")[t % 2], f"turn {t} {rng.choice(odd)}") for t in range(300)]  # in several parts
    rows += [(101, 5, "assistant", f"same number {i}") for i in range(200)]
    return rows + [(102, None, "user", "no number"), (102, 0, None, "no role"), (102, 0, None, "no role"), (102, 1, "<|text|>", "strange role"), (103, 70, "assistant", "late")]


def test_formatted_conversations_read_back_whole(spark):
    rows = conversations()
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, part int").repartition(6)
    found = chat_format.formatted_digests(turns)
    assert found.count() == len({r[0] for r in rows})
    assert {tuple(r)[:5] for r in found.collect()} == digests_plainly(rows)
    assert chat_format.formatted_digests(turns.limit(0)).count() == 0


def test_spans_cover_the_output_and_enclose_replies(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "<s>ello"), (1, 2, "user", "Bye")], "conv_id long, turn int, role string, text string")
    [row] = chat_format.format_conversations(turns, MarkedTurns()).collect()
    assert row.formatted == "<|role|>user<|text|>Hi<|end|>\n<|role|>assistant<|text|><\\s>ello<|end|>\n<|role|>user<|text|>Bye<|end|>\n"
    assert [s.start for s in row.spans] == [0, row.spans[0].end, row.spans[1].end] and row.spans[2].end == len(row.formatted)
    assert [row.formatted[s.text_start : s.text_end] for s in row.spans if s.learn] == ["<\\s>ello"]


def test_templates_that_rewrite_history_are_noticed(spark):
    def last_reply_only(turns):
        return "".join(f"{role}: {text if role == 'user' or i == len(turns) - 1 else '...'}\n" for i, (role, text) in enumerate(turns))

    def numbered(turns):
        return "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns))

    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (2, 0, "user", "a"), (2, 1, "assistant", "b")]
    rows += [(3, t, "user", "again") for t in range(70)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.part): r.formatted for r in chat_format.format_conversations(turns, last_reply_only).collect()}
    assert found[1, 0] is None and found[2, 0] == "user: a\nassistant: b\n"
    # Numbers go on in a later part, which a template that sees only the turns just before it cannot know.
    found = {(r.conv_id, r.part > 0): r.formatted for r in chat_format.format_conversations(turns, numbered).collect()}
    assert found[1, False] == "0 user: a\n1 assistant: b\n2 user: c\n" and found[3, False] and found[3, True] is None


# ---- clusters


def clustered_plainly(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(members[i]) for x in zip(*members[i], strict=True)] if i in members else c for i, c in enumerate(centres)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


@pytest.mark.parametrize("spread", [0.05, 1.0, 1e4])
def test_clusters_match_plain_assignment(spark, spread):
    rng = np.random.default_rng(6)
    vectors = [(rng.normal(size=8) + 4 * (i % 5)) * spread for i in range(300)]
    vectors += [vectors[0]] * 100 + [np.zeros(8), np.full(8, -spread)]  # many equal ones
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0] * 7, ""), (902, [1.0] * 7 + [None], ""), (903, [float("nan")] * 8, ""), (904, [float("inf")] * 8, ""), (905, [], "")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, cluster string").repartition(4)
    assigned, clusters = centroids.cluster(table, k=9, rounds=3, dims=8)
    expected, centres = clustered_plainly({i: [math.floor(64 * x) for x in v] for i, v, _ in rows}, 9, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [r.centroid for r in clusters.orderBy("cluster").collect()] == centres
    summed = centroids.with_inertia(assigned, clusters)
    assert summed.count() == len(rows) and summed.select("inertia").distinct().collect() == [(sum(d for _, d in expected.values()),)]
    assert summed.where(F.col("centroid_sha256") == hashlib.sha256(",".join(map(str, centres[0])).encode()).hexdigest()).select("cluster").distinct().count() <= 1


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assigned, clusters = centroids.cluster(table, k=5, rounds=2, dims=2)
    assert sorted(map(tuple, assigned.collect())) == [(1, 0, 0), (1, 0, 0), (2, 2, 0)] or sorted(r.distance for r in assigned.collect()) == [0, 0, 0]
    assert clusters.count() == 3
    assert centroids.with_inertia(*centroids.cluster(table.limit(0), k=5, rounds=2, dims=2)).count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(7)
    for scale in (1, 1000, centroids.LARGEST // 4):
        vectors, centres = (rng.integers(-scale, scale + 1, (n, 16)) for n in (400, 30))
        pivots = centroids.Pivots.among(centres, 6)
        least = pivots.least_squares(pivots.distances(vectors), pivots.distances(centres))
        exact = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        assert (least <= exact).all() and (scale == 1 or least.max() > 0)
