"""Mixing sources to target weights with a tree of budgets.

The tree has one level per column, from domain over language to source. A
token budget flows down in proportion to the weights. A node that can't use
its share, because its documents run out even after the allowed epochs, gives
the rest to its siblings; only what a whole subtree can't use moves to the
level above. Each leaf then takes its documents in a seeded order, epoch by
epoch, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import cut, text_of

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
BROADCAST_LEAVES = 100_000  # a leaf is a row of a few short columns
RANGES = 512  # ranges of the seeded order that are summed before single documents are looked at
MISSING = "unknown"

# Share of the training tokens per node, relative to its siblings; nodes that
# are not named weigh 1.
WEIGHTS = {"domain": {"web": 6.0, "reference": 4.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
REFERENCE_SOURCES = tuple(f"src{i}" for i in range(10, 20))


def word_count(text: Column) -> Column:
    """Words separated by white space, a stand-in for tokens that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    known = weights.get(level)
    if not known:
        return F.lit(1.0)
    pairs = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, F.col(level)), F.lit(1.0)).cast("double")


def _share_out(nodes: DataFrame, parents: Sequence[str], level: str,
               weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """``nodes`` with the ``budget`` of their parent (``above``) shared among siblings by weight.

    Siblings are taken by how soon they are full. Each is full if its weighted
    share of what the fuller ones leave exceeds its ``capacity``; the others
    share the remainder.
    """
    family = Window.partitionBy(F.lit(0), *parents)
    order = family.orderBy("fill", level)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("weight", _weight(level, weights))
    nodes = nodes.withColumn("fill", F.col("capacity") / F.col("weight"))
    left = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rest = F.col("above") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    nodes = nodes.withColumn("full", F.col("capacity") * left <= F.col("weight") * rest)
    full_capacity = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.when(open_weight > 0, F.col("weight") * (F.col("above") - full_capacity) / open_weight).otherwise(0.0)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(share)).drop(
        "weight", "fill", "full", "above")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float | None, max_epochs: int) -> DataFrame:
    """Per leaf, its ``tokens`` and its ``budget``; ``leaves`` has the levels and ``tokens``.

    ``budget`` defaults to all tokens there are. Leaves below a node of weight
    0 take no part and get no row.
    """
    for level in levels:
        leaves = leaves.where(_weight(level, weights) > 0)
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    above = None
    for depth, level in enumerate(levels):
        parents, own = list(levels[:depth]), list(levels[:depth + 1])
        nodes = leaves.groupBy(*own).agg(F.sum("capacity").alias("capacity"))
        if parents:
            nodes = nodes.join(above, parents)
        else:
            available = F.sum("capacity").over(Window.partitionBy(F.lit(0)))
            nodes = nodes.withColumn("above", F.least(available, F.lit(float(budget))) if budget is not None
                                     else available / max_epochs)
        above = _share_out(nodes, parents, level, weights).select(*own, F.col("budget").alias("above"))
    return leaves.join(above, list(levels)).select(*levels, "tokens", F.col("above").alias("budget"))


def mix(docs: DataFrame, tokens: Column, levels: Mapping[str, Column],
        weights: Mapping[str, Mapping[str, float]] = WEIGHTS, budget: int | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """``docs`` as a training mixture, a row per document and epoch, with the column ``epoch`` (from 1).

    ``levels`` names the levels of the budget tree, top first, and how to
    compute them; a missing value is the node ``unknown``. ``budget`` is in
    ``tokens`` and defaults to the size of the corpus. In each epoch a leaf's
    order is another hash of seed and id; the last epoch is the longest prefix
    of that order within what is left of the leaf's budget. Documents below a
    node of weight 0 are left out. Rows that share an id, or have none, enter
    together. A leaf without tokens gives its documents once. A column named ``epoch`` is replaced; an empty table gives
    no rows.
    """
    names = [f"__{name}" for name in levels]
    tagged = docs.drop("epoch").withColumns({f"__{n}": F.coalesce(c.cast("string"), F.lit(MISSING))
                                             for n, c in levels.items()})
    rows = cut(tagged.select(*(F.col(f"__{n}").alias(n) for n in levels), F.col(id_column).alias("id"),
                             tokens.alias("tokens")))
    plan = leaf_budgets(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), list(levels), weights,
                        budget, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = cut(plan.withColumn("epochs", F.least(whole, F.lit(max_epochs)).cast("int"))
               # Where all epochs are whole, not even documents without tokens fit into one more.
               .withColumn("rest", F.when(F.col("epochs") < max_epochs, F.greatest(
                   F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens"))).otherwise(-1.0)))

    # The leaves are stored and counted, so it is known whether every task can
    # have them all; if not, documents meet their leaf in a shuffle.
    few = plan.count() <= BROADCAST_LEAVES

    def to_all(leaves: DataFrame) -> DataFrame:
        return F.broadcast(leaves) if few else leaves

    def place(epochs: Column, id_: Column) -> Column:
        return F.xxhash64(F.lit(seed), epochs, id_)

    # The last epoch's prefix: whole ranges of the order first, then the
    # documents of the one range in which the budget ends.
    own = list(levels)
    placed = (rows.join(to_all(plan.select(*own, "epochs", "rest")), own)
              .withColumn("place", place(F.col("epochs"), F.col("id")))
              .withColumn("range", F.floor(F.col("place") / (2 ** 64 // RANGES))))
    upto = Window.partitionBy(*own).orderBy("range")
    ranges = (placed.groupBy(*own, "range", "rest").agg(F.sum("tokens").alias("size"), F.max("place").alias("last"))
              .withColumn("sum", F.sum("size").over(upto)))
    inside = ranges.where("sum <= rest").groupBy(*own).agg(F.max("last").alias("cutoff"))
    edge = (ranges.where("sum > rest and sum - size <= rest")
            .select(*own, "range", (F.col("sum") - F.col("size")).alias("before")))
    near = Window.partitionBy(*own).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    inside_edge = (placed.join(edge, [*own, "range"])
                   .withColumn("sum", F.col("before") + F.sum("tokens").over(near)).where("sum <= rest")
                   .groupBy(*own).agg(F.max("place").alias("cutoff")))
    cutoff = inside.unionByName(inside_edge).groupBy(*own).agg(F.max("cutoff").alias("cutoff"))
    plan = cut(plan.join(cutoff, own, "left").select(*(F.col(n).alias(f"__{n}") for n in own),
                                                     F.col("epochs").alias("__epochs"), F.col("cutoff").alias("__cutoff")))
    last = F.coalesce(place(F.col("__epochs"), F.col(id_column)) <= F.col("__cutoff"), F.lit(False)).cast("int")
    return (tagged.join(to_all(plan), names).withColumn("__times", F.col("__epochs") + last).where("__times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .drop(*names, "__epochs", "__cutoff", "__times"))


def mix_sources(docs: DataFrame, budget: int | None = None, seed: int = 0) -> DataFrame:
    """The documents table mixed by domain, language and source; see ``mix``."""
    domain = F.when(F.col("source").isin(*REFERENCE_SOURCES), "reference").otherwise("web")
    return mix(docs, word_count(text_of()), {"domain": domain, "lang": F.col("lang"), "source": F.col("source")},
               budget=budget, seed=seed)
