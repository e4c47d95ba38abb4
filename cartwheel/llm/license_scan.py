"""License scans with templates that have optional and replaceable regions.

All templates become one automaton over words. It is started at each word that
can open a template and follows the text while some mandatory wording still
fits, so nearly every start ends after a word or two. Its states are built when
a text first needs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_of
from cartwheel.llm.license_texts import PHRASES, TEMPLATES
from cartwheel.llm.words import fold, slices

KNOWN_STEPS = 200_000
_MARKUP = re.compile(r"(\[\[|\]\])|\{\{[^|{}]*\|(\d+)-(\d+)\}\}")
_ANY = b""

Templates = Sequence[tuple[str, str]]
Match = tuple[int, int, int]  # template, first word, word after the last


class TemplateAutomaton:
    """Finds templates, given as markup, in a sequence of words."""

    def __init__(self, markups: Sequence[str]):
        # A place has the steps (word, next place) that leave it and the places reached without a word.
        self.steps: list[list[tuple[bytes, int]]] = []
        self.skips: list[list[int]] = []
        self.ends: dict[int, int] = {}
        self.longest = 0
        starts = []
        for template, markup in enumerate(markups):
            starts.append(self._place())
            self.ends[self._compile(markup, starts[-1])] = template
        self.start = self._closed(starts)
        self.opening = {word for place in self.start for word, _ in self.steps[place]}
        if _ANY in self.opening or self.start & self.ends.keys():
            raise ValueError("a template must begin with a mandatory word")
        self.known: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}
        self.words = {word for steps in self.steps for word, _ in steps}

    def _place(self) -> int:
        self.steps.append([])
        self.skips.append([])
        return len(self.steps) - 1

    def _word(self, word: bytes, place: int) -> int:
        self.steps[place].append((word, self._place()))
        return len(self.steps) - 1

    def _compile(self, markup: str, place: int) -> int:
        """Add a template's places from ``place`` on and return its last one."""
        optional, position, size = [], 0, 0
        for mark in [*_MARKUP.finditer(markup), None]:
            for word in fold(markup[position:mark.start() if mark else None]).split():
                place, size = self._word(word, place), size + 1
            if mark is None:
                break
            position = mark.end()
            if mark[1] == "[[":
                optional.append(place)
            elif mark[1] == "]]":
                self.skips[optional.pop()].append(place)
            else:
                early = []
                for number in range(int(mark[3])):
                    early += [place] if number >= int(mark[2]) else []
                    place, size = self._word(_ANY, place), size + 1
                for reached in early:
                    self.skips[reached].append(place)
        self.longest = max(self.longest, size)
        return place

    def _closed(self, places: list[int]) -> frozenset[int]:
        """The places, and all that are reached from them without a word."""
        found, waiting = set(places), list(places)
        while waiting:
            new = [p for p in self.skips[waiting.pop()] if p not in found]
            found.update(new)
            waiting += new
        return frozenset(found)

    def _next(self, state: frozenset[int], word: bytes) -> frozenset[int]:
        key = (state, word if word in self.words else _ANY)
        if key not in self.known:
            if len(self.known) >= KNOWN_STEPS:
                self.known.clear()
            self.known[key] = self._closed([to for place in state for by, to in self.steps[place] if by in (key[1], _ANY)])
        return self.known[key]

    def at(self, words: list[bytes], start: int) -> dict[int, int]:
        """Each template that fits from ``start`` on, with the word after its longest fit."""
        state, found = self.start, {}
        for place in range(start, len(words)):
            state = self._next(state, words[place])
            if not state:
                break
            found.update((self.ends[end], place + 1) for end in state & self.ends.keys())
        return found

    def find(self, text: str) -> tuple[int, list[Match]]:
        """The number of words, and all places where a template fits."""
        before, words, found = 0, [], []
        parts = slices(fold(text))
        part = next(parts, None)
        while part is not None:
            words += part.split()
            part = next(parts, None)
            # What can still reach into the next part waits for it.
            ready = len(words) if part is None else max(0, len(words) - self.longest)
            for start in [i for i, word in enumerate(words[:ready]) if word in self.opening]:
                found += [(template, before + start, before + end) for template, end in self.at(words, start).items()]
            before, words = before + ready, words[ready:]
        return before, found


def covered(matches: list[Match]) -> int:
    """How many words lie in at least one match."""
    total = reached = 0
    for _, start, end in sorted(matches, key=lambda m: m[1]):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def license_matches(text: Column, templates: Templates) -> Column:
    """``words`` and ``covered`` of a text, and its ``matches`` (place in ``templates``, label, first word, end)."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TemplateAutomaton([markup for _, markup in templates])
        for texts in batches:
            rows = [automaton.find(text) for text in texts]
            yield pd.DataFrame({
                "words": [words for words, _ in rows], "covered": [covered(found) for _, found in rows],
                "matches": [[{"template": t, "label": templates[t][0], "start": s, "end": e} for t, s, e in found]
                            for _, found in rows]})

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(find, "words long, covered long, "
                              "matches array<struct<template:int,label:string,start:long,end:long>>")(text)


def license_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   phrases: Templates = PHRASES, templates: Templates = TEMPLATES) -> DataFrame:
    """Per document, where it names a license and which licenses its wording matches.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the places of
    the short ``phrases`` (words from 0; null without one); ``base_labels`` are
    their labels. ``labels`` adds those of ``templates``, the wording of notices
    and whole licenses. ``score`` is the share of the text's ``n_words`` words
    that belongs to such wording: 1 for a bare license, 0 without any.
    ``matches`` lists every place.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z. A missing text counts as empty and has score 0. Every row, repeated
    ones too, gives one row.
    """
    found = docs.select(F.col(id_column), license_matches(text_of(text_column), [*phrases, *templates]).alias("found"))
    everywhere = F.col("found.matches")
    base = F.filter(everywhere, lambda m: m.template < len(phrases))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    def starts(matches: Column) -> Column:
        return F.transform(matches, lambda m: m.start)

    return found.select(
        id_column, F.col("found.words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts(base)).alias("first_word"), F.array_max(starts(base)).alias("last_word"),
        labels(base).alias("base_labels"), labels(everywhere).alias("labels"),
        F.coalesce(F.try_divide("found.covered", "found.words"), F.lit(0.0)).alias("score"),
        everywhere.alias("matches"))
