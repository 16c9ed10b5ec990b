"""Near-duplicate texts: an exact Jaccard join of word n-gram sets over prefixes of token combinations.

Tokens (hashed n-grams) are ordered rare ones first. Two similar sets must share enough of the start of that order, so
only a prefix of each set is indexed: single tokens where they are rare, and pairs of tokens from longer prefixes where
they are frequent. Sets that share an entry are verified on their whole token sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.texts import LOWER, blocks, mix, read_table, slice_hashes, words
from keyline.operators.components import connected_components
from keyline.session import StepTables

_BYTES = np.arange(256)
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

#: Text bytes whose tokens are hashed at once.
TOKEN_BYTES = 1 << 18
#: Counters of the frequency sketch, and how many are summed in one row.
COUNTERS, COUNTERS_IN_ROW = 1 << 22, 1 << 17
#: Signs of a set, 64 in a number.
SIGNS = 512
#: How common tokens are, by how far their counter is above the usual one: levels 0 to 5 are rare, 6 is frequent.
FREQUENT = 6
#: Set ids have 60 bits; those above them rank how well a set stands for its neighbours.
ID_BITS = 60
#: Sets rank by their share of rare tokens, those with fewest best. The edges are parts of `Similarity.own`: two sets with
#: ranks from OWN up that share no rare token cannot link, whatever frequent ones they share.
RANKS, OWN = (0, 0, 0.125, 0.25, 0.5, 0.75, 1, 1.5), 6
#: Entries of each kind by which two sets tell where they meet first.
FIRST = 16


@dataclass(frozen=True)
class Similarity:
    """Sets link when 100 * intersection >= percent * union; sets are distinct runs of `words` words."""

    words: int = 4
    percent: int = 85

    def least(self, size: int) -> int:
        """Tokens that a set of `size` must share with any set that it links with."""
        return -(-self.percent * size // 100)

    @property
    def own(self) -> float:
        """The share of rare tokens beyond which a set has too much of its own to link by frequent tokens alone."""
        return (100 - self.percent) / (100 + self.percent)

    def rank(self, rare: int, size: int) -> int:
        return sum((100 + self.percent) * rare > edge * (100 - self.percent) * size for edge in RANKS[1:])


def token_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct tokens of each text: its runs of `size` lower-case words, or all its words if there are fewer."""
    lower = LOWER[data]
    _, _, starts, ends, first = words(lower, offsets, NOT_SPACE)
    hashes = slice_hashes(lower, starts, ends)
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs + hashes[k : k + len(runs)])
    for a, b in zip(first.tolist(), first[1:].tolist(), strict=False):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            value = np.zeros(min(1, b - a), np.uint64)
            for word in hashes[a:b]:
                value = mix(value + word)
            yield value


def set_id(tokens: np.ndarray) -> int:
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))], np.uint64))[0]) & ((1 << ID_BITS) - 1)


def profile(tokens: np.ndarray) -> bytes:
    """How many tokens fall on each of some 1/8 as many places. Counts from 255 up read as any number."""
    places = 1 << max(3, len(tokens).bit_length() - 3)
    return np.minimum(np.bincount((tokens % np.uint64(places)).astype(np.int64), minlength=places), 255).astype(np.uint8).tobytes()


def signs(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each of some places. Two sets differ in at least as many tokens as signs."""
    odd = np.bincount((tokens % np.uint64(SIGNS)).astype(np.int64), minlength=SIGNS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(n_a: int, n_b: int, a: bytes, b: bytes, like: Similarity) -> bool:
    """False if the profiles of two sets leave too few tokens that both could hold."""
    x, y = (np.frombuffer(p, np.uint8).astype(np.int64) for p in (a, b))
    if max(x.max(), y.max()) == 255:
        return True
    places = min(len(x), len(y))
    both = int(np.minimum(x.reshape(-1, places).sum(axis=0), y.reshape(-1, places).sum(axis=0)).sum())
    return 100 * both >= like.percent * (n_a + n_b - both)


def known_sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """A row for each document (doc_id, n, id, profile, signs) and rows of the frequency sketch (row, counts): how many sets of this task hold
    a token that falls on each counter."""

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for rows, data, offsets in blocks(batches, size=TOKEN_BYTES):
            sizes, ids, profiles, signed = [], [], [], []
            for tokens in token_sets(data, offsets, like.words):
                sizes.append(len(tokens))
                ids.append(set_id(tokens))
                profiles.append(profile(tokens))
                signed.append(signs(tokens))
                np.add.at(counts, (tokens % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            nothing, ends = pa.nulls(len(ids)), pa.array(np.arange(len(ids) + 1, dtype=np.int32) * (SIGNS // 64))
            signed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(signed)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(profiles, pa.binary()), signed, nothing.cast(pa.int32()), nothing.cast(pa.binary())], schema)
        for i, part in enumerate(counts.reshape(-1, COUNTERS_IN_ROW)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64())] * 3 + [pa.nulls(1).cast(pa.binary()), pa.nulls(1).cast(pa.list_(pa.int64())), pa.array([i], pa.int32()), pa.array([zlib.compress(part.astype("<u4").tobytes(), 1)])], schema)

    schema = ["doc_id", "n", "id", "profile", "signs", "row", "counts"]
    return docs.select("doc_id", "text").mapInArrow(known, "doc_id long, n long, id long, profile binary, signs array<long>, row int, counts binary")


def token_levels(sketches: DataFrame) -> np.ndarray:
    """The level of each counter, from the sketches of all tasks.

    They are summed in groups of a few hundred first. The driver gets one byte a counter, whatever the corpus.
    """

    def total(table: pa.Table) -> np.ndarray:
        total = np.zeros(COUNTERS_IN_ROW, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_py()), "<u4")
        return np.minimum(total, 2**32 - 1)

    def summed(table: pa.Table) -> pa.Table:
        return pa.table({"row": table.column("row")[:1], "counts": [zlib.compress(total(table).astype("<u4").tobytes(), 1)]})

    def leveled(table: pa.Table) -> pa.Table:
        counts = total(table)
        usual = float(np.median(counts))
        level = np.searchsorted([usual + far * usual**0.5 + more for far, more in ((0, 0), (1, 0), (2, 0), (3, 1), (6, 6), (8, 24))], counts)
        return pa.table({"row": table.column("row")[:1], "levels": [level.astype(np.uint8).tobytes()]})

    partly = sketches.groupBy("row", (F.spark_partition_id() / 400).cast("int").alias("tasks")).applyInArrow(summed, "row int, counts binary")
    rows = partly.groupBy("row").applyInArrow(leveled, "row int, levels binary").collect()
    levels = np.zeros((COUNTERS // COUNTERS_IN_ROW, COUNTERS_IN_ROW), np.uint8)
    for row in rows:
        levels[row.row] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def levels_of(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels[(tokens % np.uint64(COUNTERS)).astype(np.int64)]


def index_entries(rare: np.ndarray, frequent: np.ndarray, like: Similarity) -> np.ndarray:
    """Index entries of one set from its tokens in the order of all sets; similar sets share at least one entry. The lowest
    bit marks pairs of frequent tokens.

    A similar set lacks at most `missing` tokens. So one of any missing + 1 rare tokens is shared. Frequent tokens are
    dealt to classes, and losing `missing` of them cannot leave every class with one shared token or none once the
    classes hold that many more tokens than there are classes: two tokens of some class are then shared. The number of
    classes depends on the size of a set, so a set also enters the pairs that sets somewhat smaller or larger form.
    """
    size = len(rare) + len(frequent)
    missing = size - like.least(size)
    entries = [mix(rare[: missing + 1]) & ~np.uint64(1)]
    need = missing + 1 - len(rare)
    if need > 0 and size > 1:
        for scale in {int(n).bit_length() for n in (like.least(size), size, size * 100 // like.percent)}:
            classes = max(1, (1 << scale) // 8)
            of = (mix(frequent) % np.uint64(classes)).astype(np.int64)
            repeated = np.ones(len(of), bool)
            repeated[np.unique(of, return_index=True)[1]] = False
            end = int(np.searchsorted(np.cumsum(repeated), need)) + 1
            order = np.argsort(of[:end], kind="stable")
            token, of = frequent[:end][order], of[:end][order]
            for apart in range(1, len(of)):
                both = of[apart:] == of[:-apart]
                if not both.any():
                    break
                entries.append(mix(mix(token[:-apart][both] + np.uint64(scale)) + token[apart:][both]) | np.uint64(1))
    return np.concatenate(entries)


def index(docs: DataFrame, levels: np.ndarray, like: Similarity) -> DataFrame:
    """(entry, ranked): the entries of every document's set. `ranked` is the set's id below a rank, lowest where few tokens
    are rare: such a set has least of its own, so most of its near copies link with it."""
    broadcast = docs.sparkSession.sparkContext.broadcast(levels)

    def entered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches, size=TOKEN_BYTES):
            entries, owners, counts = [], [], []
            for tokens in token_sets(data, offsets, like.words):
                if len(tokens):
                    level = levels_of(tokens, broadcast.value)
                    order, rare = np.argsort(level, kind="stable"), int((level < FREQUENT).sum())
                    entries.append(index_entries(tokens[order[:rare]], tokens[order[rare:]], like))
                    owners.append(like.rank(rare, len(tokens)) << ID_BITS | set_id(tokens))
                    counts.append(len(entries[-1]))
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.repeat(np.array(owners, np.int64), counts))], ["entry", "ranked"])

    return docs.select("text").mapInArrow(entered, "entry long, ranked long")


def verified(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) that are similar enough by the tokens of both."""

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= like.percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = (sets.select(F.col("id").alias(end), F.col("tokens").alias(name)) for end, name in (("a", "one"), ("b", "other")))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(kept, "a long, b long")


def linked(steps: StepTables, name: str, pairs: DataFrame, docs: DataFrame, known: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose whole token sets are similar enough.

    Profiles, a hundredth of the sets' size, rule out most pairs, so only the texts of likely pairs are read again.
    """
    profiles = known.select("id", "n", "profile").dropDuplicates(["id"])

    def possible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("n_a", "n_b", "profile_a", "profile_b")]
            yield batch.select(["a", "b"]).filter(pa.array([may_link(*row, like) for row in zip(*columns, strict=True)], pa.bool_()))

    one, other = (profiles.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("profile").alias(f"profile_{end}")) for end in ("a", "b"))
    likely = steps.write(pairs.join(one, "a").join(other, "b").select("a", "b", "n_a", "n_b", "profile_a", "profile_b").mapInArrow(possible, "a long, b long"), f"{name}-likely")
    needed = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = steps.write(known.where("doc_id is not null").join(needed, "id").groupBy("id").agg(F.min("doc_id").alias("doc_id")), f"{name}-wanted")
    sets = steps.write(_sets(docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id", "id", "text"]), like), f"{name}-sets")
    return steps.write(verified(likely, sets, like), name)


def similar_signs(like: Similarity) -> Column:
    """Condition on the sizes n and signs of two sets (suffixes _a and _b): they do not show more differences than linked sets have."""
    differing = sum((F.bit_count(F.get("signs_a", F.lit(i)).bitwiseXOR(F.get("signs_b", F.lit(i)))) for i in range(SIGNS // 64)), F.lit(0))
    return (100 + like.percent) * differing <= (100 - like.percent) * (F.col("n_a") + F.col("n_b"))


def similar_sizes(like: Similarity) -> Column:
    """Condition on the sizes n and ranks of two sets (suffixes _a and _b) that may link through `entry`.

    Sets that meet only in pairs of frequent tokens have every rare token indexed, so they share no rare one.
    """
    n_a, n_b, often = F.col("n_a"), F.col("n_b"), F.array(*(F.lit(100 - 100 * edge * like.own + 1e-6) for edge in RANKS))
    frequent = F.least(n_a * F.get(often, F.col("rank_a").cast("int")), n_b * F.get(often, F.col("rank_b").cast("int")))
    sizes = 100 * F.least(n_a, n_b) >= like.percent * F.greatest(n_a, n_b)
    return sizes & ((F.col("entry") % 2 == 0) | (100 * frequent >= like.percent * (100 * (n_a + n_b) - frequent)))


def meeting_points(entries: DataFrame) -> DataFrame:
    """(entry, best, alike): entries that different sets share, with the best ranked of these sets.

    Two near copies share hundreds of entries that no other set has. Entries with the same sets lead to the same pairs, so
    one of them stands for all `alike`. They are told by the least and greatest set and two sums over a hash of each.
    """
    digest = F.xxhash64("ranked")
    halves = F.sum(digest.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftright(digest, 32)).alias("high")
    shared = entries.groupBy("entry").agg(F.min("ranked").alias("best"), F.max("ranked").alias("last"), *halves).where("best < last")
    same = shared.groupBy("best", "last", "low", "high", (F.col("entry") % 2 == 0).alias("rare"))
    return same.agg(F.min("entry").alias("entry"), F.count(F.lit(1)).alias("alike")).select("entry", "best", "alike")


def first_entries(met: DataFrame) -> DataFrame:
    """(id, rare, frequent): the least entries of each set that others share, single tokens and pairs of frequent ones."""
    kinds = {"rare": F.col("entry") % 2 == 0, "frequent": F.col("entry") % 2 != 0}
    return met.groupBy("id").agg(*(F.slice(F.sort_array(F.collect_set(F.when(kind, F.col("entry")))), 1, FIRST).alias(name) for name, kind in kinds.items()))


def pairs_apart(placed: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) of sets in different components that share an entry and may link by their sizes and signs.

    Near copies that fall just short of a link share hundreds of entries. Whether two sets may link is the same at all of
    them that are of one kind, so a pair is only made at the least that both know of: hardly ever more than once a kind.
    """
    # Texts on one template meet in its frequent tokens alone. Those with enough of their own are never paired there.
    has_own, often = F.col("rank") >= OWN, F.col("entry") % 2 != 0
    placed = placed.withColumn("first", F.when(often, F.col("frequent")).otherwise(F.col("rare"))).withColumn("apart", F.col("component") != F.col("of_best"))
    columns = ("id", "n", "signs", "rank", "component", "first")
    meets = F.when(often & has_own, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    one = placed.where("apart").select("entry", F.explode(meets).alias("has_own"), *(F.col(c).alias(f"{c}_a") for c in columns))
    other = placed.select("entry", has_own.alias("has_own"), "apart", *(F.col(c).alias(f"{c}_b") for c in columns))
    once = (F.col("component_a") != F.col("component_b")) & (~F.col("apart") | (F.col("id_a") > F.col("id_b")))
    least = F.coalesce(F.array_min(F.array_intersect("first_a", "first_b")), F.col("entry")) >= F.col("entry")
    pairs = one.join(other, ["entry", "has_own"]).where(once & similar_sizes(like) & similar_signs(like) & least)
    return pairs.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b"))


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles (tokens of its set) and component_id of every document.

    component_id is the smallest doc_id that links lead to, itself included. Texts with equal sets always link, whatever
    their order; a null or empty text has no tokens and links with nothing. A doc_id given on several rows gets a row for
    each, with one component if their sets link; rows without doc_id stay, and never name a component.

    Large groups of copies are not expanded into pairs: equal sets count once, each set is first compared with the one that
    stands best for its neighbours at most of its entries, and after that only sets that are still apart are compared.
    """
    steps = StepTables(docs.sparkSession, "near-duplicates")
    made = steps.write(known_sets(docs, like), "known")
    known = made.where("row is null").select("doc_id", "n", "id", "profile", "signs")
    levels = token_levels(made.where("row is not null").select("row", "counts"))
    entries, own = index(docs, levels, like), F.col("ranked").bitwiseAND((1 << ID_BITS) - 1)
    met = steps.write(entries.join(meeting_points(entries), "entry").select("entry", own.alias("id"), F.shiftright("ranked", ID_BITS).alias("rank"), "best", "alike").distinct(), "met")

    best = F.col("best").bitwiseAND((1 << ID_BITS) - 1)
    often = met.where(F.col("id") != best).groupBy("id", "best").agg((-F.sum("alike")).alias("rarely"))
    first = often.groupBy("id").agg(F.min(F.struct("rarely", "best")).getField("best").alias("best")).select(F.col("id").alias("a"), best.alias("b"))
    links = linked(steps, "links", first, docs, known, like)
    labels = connected_components(links)

    sizes = known.join(first_entries(met), "id").dropDuplicates(["id"]).join(labels.withColumnRenamed("node", "id"), "id", "left")
    sizes = steps.write(sizes.select("id", "n", "signs", "rare", "frequent", F.coalesce("component", "id").alias("component")), "sizes")
    of_best = sizes.select(F.col("id").alias("best"), F.col("component").alias("of_best"))
    placed = met.select("entry", "id", "rank", best.alias("best")).join(sizes, "id").join(of_best, "best")
    rest = steps.write(pairs_apart(placed, like).distinct(), "apart")
    component = connected_components(links.unionByName(linked(steps, "late-links", rest, docs, known, like)))

    grouped = known.where("n > 0").join(component.withColumnRenamed("node", "id"), "id", "left").select("doc_id", "n", F.coalesce("component", "id").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = known.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def _sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """The sorted tokens of the set named by each document's `id`."""

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=TOKEN_BYTES):
            sets = list(token_sets(data, offsets, like.words))
            batch = pa.RecordBatch.from_arrays([rows.column("id"), pa.array([t.tobytes() for t in sets], pa.binary())], ["id", "tokens"])
            yield batch.filter(pa.compute.equal(pa.array([set_id(t) for t in sets], pa.int64()), rows.column("id")))

    return docs.select("id", "text").mapInArrow(made, "id long, tokens binary")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the corpus."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
