"""Labelled rows that the classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import is_held_out


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` (0.0 or 1.0) of at most ``size`` labelled documents.

    Held-out documents and rows without a label never enter. Where more are
    labelled, a fixed pseudo-random choice by hashed id is taken, in which both
    classes keep their shares. The chosen ids are at most ``size`` narrow rows,
    so they are broadcast and texts are not shuffled.
    """
    usable = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~is_held_out(id_column))
              .groupBy(F.col(id_column).alias("chosen")).agg(F.max(label).cast("double").alias("label")))
    chosen = usable.orderBy(F.xxhash64("chosen"), "chosen").limit(size)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select("id", "text", "label")
