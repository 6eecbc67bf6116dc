"""Importance of linked things: where a walk along the links spends its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import workspace

#: Steps between two stored tables, which also are the points where the scores are tested.
STEPS = 8


def importance(nodes: DataFrame, pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """``node`` and ``score``, its share of the time of an endless walk.

    ``pairs`` links two different nodes ``a`` and ``b`` both ways; each pair comes once. With chance ``damping``
    the walk follows a link of its node, one of more ``weight`` more often. Otherwise, and from a
    node without links, it jumps to any of ``nodes``. Steps repeat until one moves less than
    ``tolerance`` of all time.

    Jumps reach all nodes alike, so they are left out of the steps and made up for by scaling
    the scores to a sum of 1 at the end. Links go both ways, so Chebyshev's recurrence
    applies: each step also looks at the one before, which takes a quarter of the steps.
    """
    links = pairs.select("a", "b", "weight").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    totals = links.groupBy("a").agg(F.sum("weight").alias("total"))
    known = nodes.select("node").dropna().distinct()
    # each node also passes on its own scores
    own = known.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0.0).alias("share"), F.lit(1.0).alias("own"))
    shares = links.join(totals, "a").select("a", "b", (F.col("weight") / F.col("total")).alias("share"), F.lit(0.0).alias("own"))
    shares = workspace.cut_lineage(shares.unionByName(own))

    def step(scores: DataFrame, weight: float) -> DataFrame:
        reached, now, before = (F.sum(F.col(score) * F.col(part)) for score, part in (("score", "share"), ("score", "own"), ("before", "own")))
        return shares.join(scores, F.col("a") == F.col("node")).groupBy(F.col("b").alias("node")).agg(
            (weight * (1 + damping * reached - before) + before).alias("score"), now.alias("before"))

    scores, weight = known.select("node", F.lit(1.0).alias("score"), F.lit(1.0).alias("before")), 1.0
    stored = None
    while True:
        for _ in range(STEPS):
            scores = step(scores, weight)
            weight = 1 / (1 - damping ** 2 * weight / (2 if weight == 1.0 else 4))
        scores = workspace.cut_lineage(scores)
        if stored:
            workspace.release(stored)
        stored = scores
        moved, total = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        if total is None or moved <= tolerance * total:
            return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
