"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import cut


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, as (``node``, ``component``).

    ``links`` has columns ``a`` and ``b`` in either direction; repeats and
    self-links are allowed. Every round points a node's larger neighbours, then
    its smaller ones, at its smallest neighbour, so the number of rounds grows
    with the logarithm of the nodes. Only minima are kept per node, so a hub
    with any number of neighbours is never gathered in one place.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_smallest(large), "a")
        links = cut(small.select("a", F.col("low").alias("b"))
                    .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                    .distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    hubs = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)
