"""Exact deduplication by progressively longer keys.

Documents are grouped by length and a hash of their opening first, which takes
one count, and by a digest of the whole text only where both agree with another
document. Only narrow rows (id, hash, digest) are ever shuffled; texts stay in
the scan.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import cut, join_groups, text_of

OPENING_CHARS = 256


def _lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other character, accented letters included, stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the document that represents its group of equal texts.

    Texts are equal when identical after lower-casing A-Z. The row with the
    largest id stays. Returns the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest of the lower-cased text).

    A missing text counts as empty, so all empty and missing texts form one
    group. Rows that share an id share its result; a row without an id stays
    only when no row with an id has its text. An empty table gives no rows.
    """
    text = text_of(text_column)
    # The digest is part of every row's result, so the one scan computes it;
    # the digests grouped are only those left by the openings.
    rows = cut(docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.length(text), _lower_ascii(F.substring(text, 1, OPENING_CHARS))).alias("opening"),
        F.sha2(_lower_ascii(text), 256).alias("digest")))
    openings = rows.groupBy("opening").agg(F.count("*").alias("size")).where("size > 1")
    groups = (join_groups(rows, openings, "opening").drop("size")
              .groupBy("digest").agg(F.max("id").alias("keep"), F.count("*").alias("size"))
              .where("size > 1"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return join_groups(rows, groups, "digest", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"))
