"""Connected components of graphs given as edge lists.

A round joins every node's larger neighbours to its least one, then its smaller neighbours
likewise. Paths shorten by a constant factor a round, so long chains need few rounds, and the
loop ends when a round changes nothing: every edge then leads from a node to the least node of
its component. Minimums combine map-side and are joined back, so a node with very many edges is
spread over tasks. Each round is written to the shared folder and the one before it removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import StepTables


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` with ``least``, the least of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    smaller = _with_least(larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return smaller.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` -> ``(node, component)`` for every node with an edge to another node.

    ``component`` is the least node that can be reached. Repeated edges, loops and edges given in
    both directions make no difference; edges with a null end are left out.
    """
    steps, turn = StepTables(edges.sparkSession, "components"), 0
    now = steps.write(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "round-0")
    state = None
    while True:
        new_state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new_state == state or not new_state[0]:
            break
        state, turn = new_state, turn + 1
        following = steps.write(_round(now), f"round-{turn}")
        steps.remove(f"round-{turn - 1}")
        now = following
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def bipartite_components(edges: DataFrame) -> DataFrame:
    """``edges(member, item)`` -> ``(member, component, size)`` for every member with an edge.

    Members are linked through shared items. ``component`` is the least member id of the
    component; ``size`` counts its members.
    """
    edges = edges.select("member", "item").distinct()
    first = edges.groupBy("item").agg(F.min("member").alias("b"))
    linked = connected_components(edges.join(first, "item").select(F.col("member").alias("a"), "b"))
    labels = edges.select("member").distinct().join(linked.withColumnRenamed("node", "member"), "member", "left")
    labels = labels.select("member", F.coalesce("component", "member").alias("component"))
    return labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select("member", "component", "size")
