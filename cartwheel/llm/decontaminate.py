"""Benchmark passages inside documents, found within an edit budget.

An item with a budget of k edits is cut into k + 1 pieces. Wherever the item
occurs with at most k edits, one piece at least is unchanged (pigeonhole), so
an exact search for all pieces finds every candidate place. Myers' bit-parallel
edit distance then verifies the text around it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import cut, text_of

ERROR_RATE = 0.05
MIN_CHARS = 16
BLOCK_CHARS = 4_000_000
_SPACES = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def fold(text: str) -> str:
    """The case-folded text's UTF-8 bytes as one character each, with white space as spaces."""
    return text.casefold().encode("utf-8", "surrogatepass").translate(_SPACES).decode("latin-1")


def _chars(folded: str) -> int:
    """How many characters of the case-folded text some folded bytes are; a last one that is cut doesn't count."""
    return len(folded.encode("latin-1").decode("utf-8", "ignore"))


def _original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """The characters of ``text`` that some characters of its case-folded form come from.

    Folding makes one or more characters of each (``ß`` becomes ``ss``), so
    equal lengths mean equal positions.
    """
    if len(text.casefold()) == len(text):
        return start, end
    starts = list(accumulate((len(c.casefold()) for c in text), initial=0))
    return bisect_right(starts, start) - 1, bisect_left(starts, end)


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends."""
    size = len(pattern)
    full, top, peq = (1 << size) - 1, 1 << (size - 1), {}
    for i, c in enumerate(pattern):
        peq[c] = peq.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = peq.get(c, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(vertical | plus) & full, plus & vertical
        if distance < best[0]:
            best = distance, end
    return best


class Matcher:
    """Finds items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, pieces = [], {}
        for item_id, text in items:
            text = fold(text)
            edits = int(len(text) * error_rate)
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item_id, text, edits))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """Each place where an item occurs within its budget."""
        if not self.items:
            return []
        original, text, found, tried = text, fold(text), [], {}
        for last, (size, places) in self.automaton.iter(text):
            for place, offset in places:
                item_id, item, edits = self.items[place]
                first = last + 1 - size - offset
                seen_to, seen = tried.get(place, (-1, set()))
                if first + edits < seen_to or first in seen:
                    continue
                seen.add(first)
                low = max(0, first - edits)
                distance, end = best_end(item, text[low:first + len(item) + edits])
                if distance <= edits:
                    back = best_end(item[::-1], text[max(0, low + end - len(item) - edits):low + end][::-1])[1]
                    start = _chars(text[:low + end - back])
                    start, stop = _original_span(original, start, start + _chars(text[low + end - back:low + end]))
                    found.append({"item_id": item_id, "start": start, "end": stop, "distance": distance})
                    seen_to, seen = low + end, set()
                tried[place] = seen_to, seen
        return found


def _matches(text: Column, items: list[tuple[int, str]], error_rate: float) -> Column:
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, error_rate)
        for texts in batches:
            yield pd.Series([matcher.find(t) for t in texts])

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, "array<struct<item_id:long,start:int,end:int,distance:int>>")(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text",
                      error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every occurrence of a benchmark item in a document, with at most ``error_rate`` edits per byte.

    Returns the document id, ``item_id``, ``start`` and ``end`` (code points,
    end exclusive) and ``distance`` (edits of UTF-8 bytes). Capitals of all
    alphabets match their small letters (Unicode case folding) and white space
    characters match each other. Items with fewer than ``min_chars`` characters
    besides white space, which texts hold by chance, match nothing, nor do
    missing ones. Missing documents hold nothing, and an item listed twice is
    found twice.

    The benchmark is a stated set of queries. Items go to the executors in
    blocks of about ``BLOCK_CHARS`` characters, each searched for in all
    documents, so a benchmark of any size keeps the tasks and the driver within
    their memory.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"),
                             F.length(item_text_column).alias("size")).where(
                                 F.length(F.regexp_replace("text", r"\s+", "")) >= min_chars)
    blocks = int((items.agg(F.sum("size")).first()[0] or 0) // BLOCK_CHARS) + 1
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted((r[0] if r[0] is not None else -1, r[0], r[1]) for r in chosen.select("item_id", "text").collect())
        matches = (docs.select(F.col(id_column), F.explode(_matches(text_of(text_column), [r[1:] for r in rows], error_rate))
                               .alias("__match")).select(id_column, "__match.*"))
        # With several blocks, each is searched for and forgotten before the next is fetched.
        matches = cut(matches) if blocks > 1 else matches
        found = matches if found is None else found.unionByName(matches)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; see ``benchmark_matches``.

    Documents without an id stay only if no match has a missing id.
    """
    matches = benchmark_matches(docs, benchmark, id_column, text_column)
    hit = matches.select(F.col(id_column).alias("__hit")).distinct()
    return docs.join(hit, F.col(id_column).eqNullSafe(F.col("__hit")), "left_anti")
