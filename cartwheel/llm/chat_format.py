"""Reply trees as training conversations with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings
inside roles and texts (these markers, any other ``<|``, and the common
``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``) get a backslash after their
first character, and one more if they already have some, so ``unescape``
restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.reply_trees import best_paths

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_REST_OF_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _REST_OF_CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _REST_OF_CONTROL, "$1$2")


def format_trees(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation for each of the best paths of every reply tree.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and
    ``text``; see ``best_paths`` for the choice of paths. Returns ``tree``,
    ``leaf``, ``rank``, ``formatted`` and ``loss_spans``: start and end (code
    points, end exclusive) of each text by ``learn_from`` in ``formatted``.
    Missing roles and texts count as empty. An empty table gives no rows.
    """
    path = best_paths(messages, branches)
    turns = path.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = escape(F.coalesce("text", F.lit("")))
    so_far = Window.partitionBy("tree", "leaf", "rank").orderBy(F.desc("height"))
    turns = (turns.select("tree", "leaf", "rank", "height", head.alias("head"), body.alias("body"),
                          F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"))
             .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(so_far) - len(END)))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end"))
    whole = F.sort_array(F.collect_list(F.struct(
        (-F.col("height")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"))))
    return turns.groupBy("tree", "leaf", "rank").agg(
        F.array_join(F.transform(whole, lambda t: t.turn), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """Role and text of each turn, read back from a formatted conversation."""
    turns = F.split(formatted, r"<\|end\|>")
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(p[0], len(TURN) + 1, 2 ** 31 - 1)).alias("role"), unescape(p[1]).alias("text")))


def thread(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """A table of numbered turns as reply trees, each turn replying to the one before.

    Turns are ordered by ``turn``, then role and text, so repeated turn numbers
    have a fixed order; rows without a number come first. Rows without an id
    form one conversation.
    """
    order = Window.partitionBy(id_column).orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    # A struct equals another with the same missing id, which a bare id would not.
    return turns.select(F.struct(F.col(id_column).alias("id")).alias("tree"), place.alias("node"),
                        (place - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, described by digests of what the output holds.

    One row per ``conv_id``: ``n_turns``, ``turns_sha256`` (role and text of
    each turn as parsed from the output, each followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (the unescaped text under the loss mask)
    and ``formatted_chars``.
    """
    formatted = format_trees(thread(turns))
    masked = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    read = formatted.select(F.col("tree.id").alias("conv_id"), F.length("formatted").alias("chars"),
                            parse(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
