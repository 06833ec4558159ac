"""Connected components of a distributed edge list, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): component is the smallest node reachable.

    Each round hooks every node to its smallest neighbour, follows the hooks
    2, 4, 8, ... steps down, and replaces both ends of every edge by the nodes
    reached, so that edges vanish as components close and long chains take few
    rounds. Minima combine before the shuffle and edges are joined
    to them by key, so a node with very many neighbours is no single task's
    work. Edges with a NULL end and loops are ignored; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = _tidy(edges.select("a", "b")).checkpoint()
    hooks = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = (
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("low"))
            .select("node", F.least("node", "low").alias("component"))
        )
        for _ in range(len(hooks) + 1):
            hook = hook.checkpoint()
            hook = _follow(hook, hook)
        hook = hook.checkpoint()
        hooks.append(hook)
        at_a = hook.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        at_b = hook.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        moved = edges.join(at_a, "a").join(at_b, "b")
        edges = _tidy(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))).checkpoint()
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Later rounds say where the nodes that earlier ones hooked to went in the end.
    found = hooks.pop()
    while hooks:
        found = _follow(hooks.pop(), found)
    return found


def _follow(start: DataFrame, onward: DataFrame) -> DataFrame:
    """Replace each component of ``start`` by what ``onward`` says of that node, if anything."""
    onward = onward.select(F.col("node").alias("component"), F.col("component").alias("final"))
    return start.join(onward, "component", "left").select(
        "node", F.coalesce("final", "component").alias("component")
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, larger end first, without loops."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
