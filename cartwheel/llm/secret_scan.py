"""Secrets in texts, found through a trigram index.

Each rule's regular expression yields a Boolean query over trigrams. Each
Arrow batch of texts gets an inverted index of just those trigrams; the
posting lists are intersected and united as the query says, and only the texts
left are searched with the expression. Rules without a mandatory trigram
search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_of
from cartwheel.llm.trigram_query import Query, trigram_query

BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              group=2, at_least=12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", at_least=18)
HEX = Rule("hex", r"[0-9a-f]{16,}")
RULES = (
    ASSIGN, ACCESS, HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,200}:[^\s:/@]{1,200}@"),
    Rule("bearer", r"(?i:authorization: bearer) [A-Za-z0-9._~+/-]{16,}"),
)


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Posting lists of some trigrams over a batch of texts, filled in one pass over the batch."""

    def __init__(self, trigrams: set[str]):
        self.codes = {t: ord(t[0]) << 16 | ord(t[1]) << 8 | ord(t[2]) for t in trigrams}
        self.wanted = np.zeros(1 << 24, dtype=bool)
        self.wanted[list(self.codes.values())] = True

    def fill(self, texts: list[str]) -> None:
        """Index a batch instead of the last one."""
        self.size, found = len(texts), []
        for start, block in _blocks(texts):
            ends = np.cumsum([len(b) + 1 for b in block])
            data = np.frombuffer(b"\n".join(block).lower(), dtype=np.uint8).astype(np.int32)
            codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            hits = np.flatnonzero(self.wanted[codes])
            found.append(np.unique(codes[hits].astype(np.int64) << 32 | start + np.searchsorted(ends, hits, "right")))
        self.postings = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *found]))

    def candidates(self, query: Query) -> np.ndarray:
        """The texts that satisfy a trigram query, in order."""
        if query is True:
            return np.arange(self.size)
        if isinstance(query, str):
            first, last = np.searchsorted(self.postings, [self.codes[query] << 32, self.codes[query] + 1 << 32])
            return self.postings[first:last] & (1 << 32) - 1
        kind, parts = query
        lists = map(self.candidates, parts)
        return reduce(np.union1d if kind == "or" else np.intersect1d, lists)


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts' UTF-8 bytes in blocks of at least ``BLOCK_BYTES``, each with the place of its first text."""
    start, block, size = 0, [], 0
    for place, text in enumerate(texts):
        block.append(text.encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size >= BLOCK_BYTES or place == len(texts) - 1:
            yield start, block
            start, block, size = place + 1, [], 0


def scan(texts: list[str], rules: tuple[Rule, ...], index: TrigramIndex) -> list[list[tuple[int, int, str, int]]]:
    """Matches in each text as (start, place of the rule, kind, end), sorted."""
    index.fill(texts)
    found: list[list] = [[] for _ in texts]
    for place, rule in enumerate(rules):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in index.candidates(trigram_query(rule.pattern)).tolist():
            found[i].extend((m.start(), place, rule.kind, m.end()) for m in search(texts[i])
                            if m.end(rule.group) - m.start(rule.group) >= rule.at_least)
    return [sorted(f) for f in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind``, ``start`` and ``end`` (code points, end exclusive) of each secret, by start, then rule."""
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TrigramIndex(set().union(*(_trigrams(trigram_query(rule.pattern)) for rule in rules)))
        for texts in batches:
            found = scan(texts.tolist(), rules, index)
            yield pd.Series([[{"kind": k, "start": s, "end": e} for s, _, k, e in f] for f in found])

    spans.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(spans, "array<struct<kind:string,start:int,end:int>>")(text)


def secret_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document, the number of secrets of the three basic kinds and where all secrets lie.

    ``spans`` lists ``kind:start:end`` of every match, comma-joined;
    ``base_sha256`` is the digest of the same list with only the basic kinds
    (assigned credentials, access keys, long hex strings). A missing text
    counts as empty; every row, repeated ones too, gives one row.
    """
    found = docs.select(F.col(id_column), secret_spans(text_of(text_column)).alias("__spans"))
    basic = (ASSIGN.kind, ACCESS.kind, HEX.kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("__spans", lambda s: s.kind == kind)).cast("long")

    return found.select(
        id_column, *(number(k).alias(f"n_{k}") for k in basic),
        F.sha2(listed(F.filter("__spans", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("__spans")).alias("spans"))
