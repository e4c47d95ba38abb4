"""Root-to-leaf paths through reply trees, ranked by score.

Parent links are doubled by self-joins: after the k-th join every message
knows its ancestor 2^k steps up and the score in between. The number of joins
grows with the logarithm of the longest thread, and a message contributes one
narrow row to each, whatever the size of its tree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import cut


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of every tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` and
    ``score``. A message whose parent is missing from its tree is a root, so a
    tree may hold several threads. Paths rank by their mean score, a missing
    score counting as zero, and ties go to the smaller leaf. Returns ``tree``,
    ``leaf``, ``rank`` (from 1), ``node`` and ``height`` (steps above the leaf).
    Messages that reply to each other in a circle lie on no path.
    """
    own = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    above = own.select("tree", F.col("node").alias("parent"), F.lit(True).alias("found"))
    hop = cut(own.join(above, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("found"), F.col("parent")).alias("up"),
        F.col("score").alias("total"), F.lit(1).cast("long").alias("steps")))
    parents = hop.where("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = hop.join(parents, ["tree", "node"], "left_anti").select("tree", "node")

    hops = []
    for _ in range(math.ceil(math.log2(hop.count() + 1)) + 1):
        moving = hop.where("up is not null")
        if moving.isEmpty():
            break
        hops.append(moving.select("tree", "node", "up"))
        ahead = hop.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                           F.col("total").alias("more"), F.col("steps").alias("further"))
        # Only messages still below a root move on; the others are final.
        moved = moving.join(ahead, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"),
            (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("further")).alias("steps"))
        hop = cut(hop.where("up is null").unionByName(moved))

    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    path = cut(leaves.join(hop.where("up is null"), ["tree", "node"])
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
               .select("tree", F.col("node").alias("leaf"), "rank", "node", F.lit(0).cast("long").alias("height")))
    for k in reversed(range(len(hops))):
        higher = path.join(hops[k], ["tree", "node"]).select(
            "tree", "leaf", "rank", F.col("up").alias("node"), (F.col("height") + 2 ** k).alias("height"))
        path = cut(path.unionByName(higher))
    return path
