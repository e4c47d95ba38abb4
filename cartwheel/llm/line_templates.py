"""Line deduplication with a log-template tree.

Lines, and the sentences of long lines, descend a tree of fixed depth: first by
their number of tokens, then by their leading tokens. At the leaf, tokens with
a digit (dates, counters, addresses, keys) are variable fields and all look
alike, while every other token counts. A template is a hashed key, so nothing
is compared pairwise, and one that many documents share costs one partially
aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import cut, join_groups

# A token that holds a digit. It can only start after white space, so a long
# run without digits is read once.
VARIABLE_FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# The end of a sentence, if the next one has at least 8 tokens and the line has begun 40 characters before.
SENTENCE_END = r"[.!?] (?<=[^\n]{40})(?=(?:[^\s.!?]++ ){7})"
BORDER = "￿"  # no character of any text

LEADING_TOKENS = 2
MIN_TOKENS = 4
MIN_CHARS = 40


def _pieces(text: Column) -> Column:
    """A text in lines, sentences of long lines, and line feeds, which join to the same text.

    A text that holds U+FFFF, which stands for no character, is one piece.
    """
    lines = F.replace(text, F.lit("\n"), F.lit(f"{BORDER}\n{BORDER}"))
    return (F.when(F.contains(text, F.lit(BORDER)), F.array(text))
            .otherwise(F.split(F.regexp_replace(lines, SENTENCE_END, f"$0{BORDER}"), BORDER, -1)))


def _key(text: Column, masked: Column, leading: int, min_tokens: int) -> Column:
    """A piece's template, or none if it is short.

    ``masked`` is ``text`` with its variable fields alike. A piece with fewer
    than ``min_tokens`` other tokens is compared as it stands.
    """
    def without(part: str) -> Column:
        return F.octet_length(masked) - F.octet_length(F.replace(masked, F.lit(part), F.lit("")))

    count = without(" ") + 1
    path = F.call_function("substring_index", masked, F.lit(" "), F.lit(leading))
    return (F.when((count < min_tokens) & (F.char_length(text) < MIN_CHARS), None)
            .when(count - without("0") < min_tokens, F.xxhash64(text))
            .otherwise(F.xxhash64(count, path, masked)))


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         leading_tokens: int = LEADING_TOKENS, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """``docs`` without lines and sentences whose template an earlier document (smaller id) already has.

    Sentences are looked at in lines of over 40 characters; one of fewer than
    eight tokens goes with the sentence before it. Apart from variable fields,
    every dropped line or sentence is still in the first document that has it.
    A text that only repeats others becomes empty; its row stays. Pieces with
    fewer than ``min_tokens`` tokens and 40 characters, which recur by chance,
    always stay, as do repeats within one document. Pieces that are nearly all
    numbers must be equal to count as repeats.

    A dropped line takes its line feed along; a line all of whose sentences go
    one by one stays as an empty line. All columns and their order are kept. A
    missing text stays missing and a document without an id keeps its text.
    Rows that repeat an id count as one document. An empty table gives no rows.
    """
    row = [F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("hash")]
    pieces = _pieces(F.col(text_column))

    found = (docs.where(F.col(id_column).isNotNull()).select(*row, pieces.alias("pieces"))
             .select("id", "hash", F.posexplode_outer("pieces").alias("place", "text")).where("text NOT IN ('', '\n')")
             .withColumn("text", F.btrim(F.replace("text", F.lit("\t"), F.lit(" ")), F.lit(" \r")))
             .withColumn("text", F.when(F.contains("text", F.lit("  ")), F.regexp_replace("text", " {2,}", " "))
                         .otherwise(F.col("text")))
             .withColumn("masked", F.when(F.col("text").rlike("[0-9]"), F.regexp_replace("text", VARIABLE_FIELD, "0"))
                         .otherwise(F.col("text"))))
    # Filtered only once stored; a filter further up would compute each key's parts over and over.
    keys = cut(found.select("id", "hash", "place", _key(F.col("text"), F.col("masked"), leading_tokens, min_tokens)
                            .alias("key"))).where("key is not null")
    recurring = (keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("size"))
                 .where("first < last").drop("last"))
    dropped = (join_groups(keys, recurring, "key").where("id > first")
               .groupBy(F.col("id").alias("__drop_id"), F.col("hash").alias("__drop_hash"))
               .agg(F.collect_set("place").alias("__dropped")))

    # The pieces cross the join as an array, so each text is split once.
    split = docs.select("*", *(c.alias(f"__{n}") for c, n in zip(row, ("id", "hash"))),
                        pieces.alias("__pieces")).drop(text_column)
    joined = split.join(dropped, (F.col("__id") == F.col("__drop_id")) & (F.col("__hash") == F.col("__drop_hash")), "left")

    def feeds_line(place: Column) -> Column:
        return F.coalesce(F.get("__pieces", place), F.lit("\n")) == "\n"

    # A whole line goes with the line feed before it.
    feeds = F.transform(F.filter("__dropped", lambda i: feeds_line(i - 1) & feeds_line(i + 1)), lambda i: i - 1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("__pieces") - 1), F.concat("__dropped", feeds))
    rest = F.array_join(F.transform(stay, lambda i: F.get(F.col("__pieces"), i)), "")
    # Where the first line is gone, the next one has its line feed left over.
    rest = F.when(F.array_contains("__dropped", 0) & F.startswith(rest, F.lit("\n")), F.substring(rest, 2, 2 ** 31 - 1)).otherwise(rest)
    text = F.when(F.col("__dropped").isNull(), F.array_join("__pieces", "")).otherwise(rest).alias(text_column)
    return joined.select(*(text if c == text_column else F.col(c) for c in docs.columns))
