"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; nodes of one component share their root.

    Each round moves every node to the smallest node within two links of it,
    in an order drawn anew for the round, and carries the links over. Moved
    links still join what they joined before, so a component is one node when
    none of its links is left. A star collapses in one round, and a chain
    loses a constant share of its nodes in each. The links of a hub are only
    ever grouped by an aggregation that combines before the shuffle, or joined
    in a way that adaptive execution can split.
    """
    checkpoint_root(links.sparkSession)
    left = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = left.distinct().checkpoint()
    roots, salt = None, 0
    while not left.isEmpty():
        salt += 1
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = f"struct(xxhash64({{0}}, {salt}) AS h, {{0}} AS v)"
        near = both.groupBy("a").agg(F.expr(f"min({place.format('b')})").alias("m"))
        near = near.select(F.col("a").alias("b"), F.expr(f"least(m, {place.format('a')})").alias("m"))
        step = both.join(near, "b").groupBy("a").agg(F.min("m").alias("m")).select("a", F.col("m.v").alias("to"))
        step = step.checkpoint()
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(step, roots.root == step.a, "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = roots.checkpoint()
        moved = left.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        moved = moved.join(step, "a").select(F.col("x").alias("a"), F.col("to").alias("b")).where("a <> b")
        left = moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
