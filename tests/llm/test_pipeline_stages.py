"""Texts on one template, and the corpus pipeline stage by stage. All texts and credentials are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyline.llm import ngram_join, toxicity
from keyline.llm.pieces import PieceEncoder
from keyline.session import StepTables

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(words)]


def components(texts: list[str], words: int, percent: int) -> list[int]:
    """The smallest index that links lead to, by comparing all pairs."""
    sets = [{tuple(t.split()[i : i + words]) for i in range(len(t.split()) - words + 1)} for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("percent", [85, 80])
def test_texts_on_one_template_are_never_paired(spark, monkeypatch, percent):
    """120 texts of which nine tenths are the same do not link, and are not even compared; edited copies of some do link."""
    rng, pairs = random.Random(9), []

    class Seen(StepTables):
        def write(self, table, step):
            out = super().write(table, step)
            if step == "apart":
                pairs.append(out.count())
            return out

    monkeypatch.setattr(ngram_join, "StepTables", Seen)
    template, own = made_up(rng, 270), 30 if percent == 85 else 45
    texts = [" ".join([*template, f"text{i}", *made_up(rng, own)]) for i in range(120)]
    like = ngram_join.Similarity(percent=percent)

    def found(texts: list[str]) -> list[int]:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        return [r.component_id for r in ngram_join.near_duplicates(docs, like).orderBy("doc_id").collect()]

    assert found(texts) == list(range(120)) and pairs == [0]
    texts += [" ".join(["edited", *t.split()[1:]]) for t in texts[:20]] + [" ".join(template)] * 3 + [" ".join(template + made_up(rng, 8)) for _ in range(5)]
    assert found(texts) == components(texts, like.words, percent)


def test_copies_just_short_of_a_link_are_paired_once(spark, monkeypatch):
    """Each of 20 edited copies shares dozens of index entries with every other one; most pairs fall just short of a link."""
    rng, made, pairs_apart = random.Random(12), [], ngram_join.pairs_apart

    def seen(placed, like):
        pairs = pairs_apart(placed, like)
        made.append((pairs.count(), pairs.distinct().count()))
        return pairs

    monkeypatch.setattr(ngram_join, "pairs_apart", seen)
    base, texts = [f"word{i}" for i in range(300)], []
    for copy in range(20):
        edited = set(rng.sample(range(300), 19))
        texts.append(" ".join(f"own{copy}x{i}" if i in edited else w for i, w in enumerate(base)))
    texts.append(texts[7] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    like = ngram_join.Similarity(words=1, percent=80)
    found = [r.component_id for r in ngram_join.near_duplicates(docs, like).orderBy("doc_id").collect()]
    assert found == components(texts, like.words, like.percent) and 10 < len(set(found)) < 21
    (rows, pairs), = made
    assert pairs > 20 and rows <= 1.1 * pairs


def test_stages_decide_row_by_row(spark, tmp_path):
    rng = random.Random(10)
    text = " ".join(made_up(rng, 120))
    rows = [(1, text, "x", "s", 0), (2, text + " more", "x", "s", 0), (3, "password = hunter2secret, fine", "x", "s", 0), (4, None, None, None, None), (None, "no id", None, None, None), (5, "", "x", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, None}

    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()}
    assert len(masked) == 6 and "hunter2secret" not in masked[3].text and masked[3].text.endswith(", fine")
    assert masked[3].n_chars == len(masked[3].text) and masked[1].text == text and masked[4].text is None

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert len(encoded) == 6 and all(r.round_trip and r.n_tokens == len(r.ids) for r in encoded)
    assert {r.doc_id: r.ids for r in encoded} == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}


def test_toxic_texts_are_dropped(spark, tmp_path):
    rng = random.Random(11)
    clean = [" ".join(made_up(rng, 40)) for _ in range(120)]
    rows = [(i, t if i % 4 else f"{t} vilebad {t}", "x", "s", 0) for i, t in enumerate(clean)]
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"file://{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, DOCS), f"file://{tmp_path}")
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert {r.doc_id for r in kept.collect()} == {i for i in range(120) if i % 4}


def test_held_out_toxic_texts_are_found(spark, data_dir):
    scored = toxicity.corpus_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
    known = scored.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic").dropna(), "doc_id").collect()
    toxic = [r.predicted for r in known if r.toxic]
    clean = [r.predicted for r in known if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.005 * len(clean)


def test_pieces_keep_their_ids_when_the_cache_turns_over(monkeypatch):
    from keyline.llm import pieces

    monkeypatch.setattr(pieces, "CACHED_PIECES", 6)
    asked: list[str] = []

    def encode(new: list[str]) -> list[bytes]:
        asked.extend(new)
        return [p.encode() for p in new]

    encoder = PieceEncoder(encode, [])
    for wanted in (["a", "b", "c", "d"], ["a", "e"], ["a", "f", "g"], ["h", "i", "a"], ["b"]):
        assert encoder.pieces_ids([w.encode() for w in wanted]) == [w.encode() for w in wanted]
    assert asked.count("a") == 1 and asked.count("b") == 2
