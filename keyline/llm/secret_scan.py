"""Secrets in texts: a trigram index picks the rules that can match a document, and only those run over its text.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.texts import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match whose `group` is shorter than `least` characters is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials as they stand in code, settings and logs.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of other issuers' tokens and of key files.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: One clause lists alternatives; a text meets it if it holds every trigram of one of them. A query is a list of clauses.
Clause = frozenset[frozenset[str]]
MOST_STRINGS = 64


def _clause(strings: set[str]) -> list[Clause]:
    """Some trigrams that a text holding one of the strings must have; nothing can be asked if one is too short."""
    if min(map(len, strings)) < 3:
        return []
    every = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return [frozenset(a for a in every if not any(b < a for b in every))]


def _strings(item: tuple) -> tuple[set[str] | None, list[Clause]]:
    """The strings that a part of a pattern can match, in lower case (None if too many), else what its matches must hold."""
    kind, of = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(of).lower()}, []
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in of):
        return {chr(c).lower() for _, c in of}, []
    if kind == "SUBPATTERN":
        return _sequence(of[-1])
    if kind == "BRANCH":
        arms = [_sequence(arm) for arm in of[1]]
        if all(strings is not None for strings, _ in arms):
            return set().union(*(strings for strings, _ in arms)), []
        asked = [_clause(strings) if strings is not None else clauses for strings, clauses in arms]
        return None, [frozenset().union(*(clauses[0] for clauses in asked))] if all(asked) else []
    if kind in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, part = of
        strings, clauses = _sequence(part)
        if strings is not None and (least, most) in ((0, 1), (1, 1)):
            return strings | ({""} if least == 0 else set()), []
        return None, [] if least == 0 else clauses if strings is None else _clause(strings)
    return None, []


def _sequence(items) -> tuple[set[str] | None, list[Clause]]:
    now, clauses, whole = {""}, [], True
    for item in items:
        strings, asked = _strings(item)
        if strings is not None and len(now) * len(strings) <= MOST_STRINGS:
            now = {a + b for a in now for b in strings}
            continue
        clauses += [*_clause(now), *asked]
        now, whole = strings or {""}, False
    return (now, []) if whole else (None, clauses + _clause(now))


def trigram_query(pattern: str) -> list[Clause]:
    """What the lower-cased text of any match must hold. An empty query means that every text has to be scanned."""
    strings, clauses = _sequence(pattern_parser.parse(pattern))
    return clauses if strings is None else _clause(strings)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, doc_id) for each of the given trigrams in a document's lower-cased text."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    return low.select("doc_id", F.explode(F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("low", t))).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and `rules`, the kinds whose trigram queries it meets; documents that meet none are absent.

    The index is intersected by document, so its hottest trigram is spread over all of them.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    found = postings(docs, sorted({t for q in queries.values() for clause in q for trigrams in clause for t in trigrams}))
    held = found.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def meets(query: list[Clause]) -> Column:
        met = F.lit(True)
        for clause in query:
            either = F.lit(False)
            for trigrams in sorted(map(sorted, clause)):
                either |= F.size(F.array_intersect("held", F.array(*map(F.lit, trigrams)))) == len(trigrams)
            met &= either
        return met

    kinds = F.array_compact(F.array(*(F.when(meets(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("doc_id", kinds.alias("rules")).where(F.size("rules") > 0)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _fold(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walks an array with a running position: `step(position, item)` gives the next position and an array to append.

    Appending copies what is there, so the items are folded in parts of the root of their number and the parts are joined
    once: a text with 100,000 matches copies some 30 million references, not 5 billion. Returns the last position (`at`)
    and all that was appended (`out`), an array of `kind`.
    """

    def walked(at: Column, part: Column) -> Column:
        def one(done: Column, item: Column) -> Column:
            to, more = step(done["at"], item)
            return F.struct(to.alias("at"), F.concat(done["out"], more).alias("out"))

        return F.aggregate(part, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out")), one)

    def joined(done: Column, part: Column) -> Column:
        return _with(walked(done["at"], part), lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    def parts(items: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(1), F.size(items), length), lambda first: F.slice(items, first, length)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    split = F.coalesce(_with(items, parts), F.array())
    return F.aggregate(split, start, joined, lambda done: F.struct(done["at"].alias("at"), F.flatten(done["out"]).alias("out")))


SPAN = "struct<start:int,rule:int,end:int>"


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, order and end (code points) of a rule's matches: what lies between matches, and they, add up to positions."""
    between, matches = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    none = F.array().cast(f"array<{SPAN}>")

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["between"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"))
        return end, F.when(F.length(part["kept"]) >= rule.least, F.array(span)).otherwise(none)

    parts = _with(matches, lambda found: F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("match"), kept.alias("kept")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), _fold(parts, SPAN, step)["out"]).otherwise(none)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """Adds `secrets`: array of (start, rule, end) of every match in the whole text, by start and then order of the rules.

    Positions are code points, the end is exclusive, and `rule` is the index into `rules`. Matches of one rule never
    overlap; those of two rules may. A null text has none. All columns stay (one named `secrets` is replaced), and so do
    repeated rows and rows without a doc_id.
    """
    docs = docs.drop("secrets")
    index = candidates(docs, rules).select(F.col("doc_id").alias("_of"), F.col("rules").alias("_rules"))
    text, found = F.coalesce("text", F.lit("")), []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_rules", rule.kind), spans).otherwise(F.array().cast(f"array<{SPAN}>"))
        found.append(spans)
    joined = docs.join(index, docs["doc_id"].eqNullSafe(index["_of"]), "left")
    return joined.select(*(docs[c] for c in docs.columns), F.array_sort(F.concat(*found)).alias("secrets"))


def redact(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """Replaces every secret in `text` by `mark`; overlapping ones by a single mark. Other columns stay as they are."""
    found, block = scan(docs, rules), 1024

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        """Characters of a text held in blocks, so that a late one is not counted from the beginning."""
        first = F.floor(start / block).cast("int")
        held = F.slice(blocks, first + 1, F.greatest(F.lit(0), F.ceil(end / block).cast("int") - first))
        return F.substring(F.array_join(held, ""), start - first * block + 1, F.greatest(F.lit(0), end - start))

    def marked(blocks: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(cut(blocks, at, span["start"]), F.lit(mark))).otherwise(F.array().cast("array<string>"))

        return _with(_fold(F.col("secrets"), "string", step), lambda done: F.concat(F.array_join(done["out"], ""), cut(blocks, done["at"], F.length("text"))))

    clean = _with(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)), marked)
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the base rules, and the spans of all rules."""
    rules = BASE_RULES + ISSUER_RULES
    found, kinds = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"), rules), F.array(*(F.lit(r.kind) for r in rules))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")

    def count(order: int) -> Column:
        # Spark gives a second parameter of the function, even one with a default, the item's position.
        return F.size(F.filter("secrets", lambda s: s["rule"] == order)).cast("long")

    counts = [count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
