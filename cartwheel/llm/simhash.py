"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A 64-bit fingerprint falls into three segments. When two fingerprints differ
in at most two bits, some segment is equal and the segment after it (in a
circle) differs in at most one bit. So every fingerprint is filed under each
exact segment together with the codewords near the next one, and only
fingerprints filed together are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import cut, text_of
from cartwheel.llm.components import connected
from cartwheel.llm.golay import codeword_indices

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, number of bits
WORDS_AT_ONCE = 200_000
# Fingerprints filed together up to this number are compared pairwise; larger
# groups are linked through shared one-bit neighbours instead.
PAIRWISE_UP_TO = 12


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs without ASCII white space, A-Z count as a-z, and a text with
    fewer words than a shingle is one shingle. A bit is set when more than half
    of the shingles' XXH64 values have it, repeats included.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start:start + WORDS_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _filing_keys(prints: pd.Series) -> pd.Series:
    values = prints.to_numpy(dtype="int64").view("uint64")
    parts = [((values >> np.uint64(first)) & np.uint64((1 << bits) - 1)).astype("int64") for first, bits in SEGMENTS]
    rows = [[] for _ in values]
    for i in range(len(SEGMENTS)):
        j = (i + 1) % len(SEGMENTS)
        keys = codeword_indices(parts[j], SEGMENTS[j][1]) | (parts[i] << 12 | i << 34)[:, None]
        for row, own in zip(rows, keys.tolist()):
            row.extend(set(own))
    return pd.Series(rows)


def _links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (``print``) of at most two differing bits.

    Their connected components are exact; within a large group not every pair
    gets a link of its own.
    """
    filed = cut(prints.select("print", F.explode(F.pandas_udf(_filing_keys, "array<long>")("print")).alias("key")))
    sizes = filed.groupBy("key").count().where("count > 1")
    filed = cut(filed.join(sizes, "key"))
    few = filed.where(F.col("count") <= PAIRWISE_UP_TO)
    pairs = (few.select("key", F.col("print").alias("a")).join(few.select("key", F.col("print").alias("b")), "key")
             .where("a < b and bit_count(a ^ b) <= 2").select("a", "b"))
    # Two fingerprints differ in at most two bits exactly when some value is
    # within one bit of both; each links to the smallest that shares the value.
    around = (filed.where(F.col("count") > PAIRWISE_UP_TO).select("print").distinct()
              .select("print", F.explode(F.expr(
                  "array_append(transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)), print)")).alias("near")))
    hubs = around.groupBy("near").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b")
    stars = around.join(hubs.select("near", "a"), "near").where("a < print").select("a", F.col("print").alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: the id column, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most two bits;
    ``component_id`` is the smallest id reachable over links, the document's
    own included. A missing text counts as empty, and texts without words have
    fingerprint zero and link like any other. Equal texts link whatever their
    number. Rows without an id take part, but give no component its id; a
    component without any id has none. An empty table gives no rows.
    """
    rows = cut(docs.select(F.col(id_column).alias("id"),
                           fingerprints(text_of(text_column), shingle_words).alias("print")))
    prints = cut(rows.groupBy("print").agg(F.min("id").alias("first")))
    classes = connected(_links(prints)).select(F.col("node").alias("print"), F.col("component").alias("class"))
    prints = prints.join(classes, "print", "left").withColumn("class", F.coalesce("class", "print"))
    smallest = prints.groupBy("class").agg(F.min("first").alias("component_id"))
    members = prints.join(smallest, "class").select("print", "component_id")
    return rows.join(members, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
