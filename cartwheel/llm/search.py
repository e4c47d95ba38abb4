"""Ranked lexical search that scans documents for the terms of all queries at once.

There is no index of the documents. One automaton (Aho-Corasick) of all query
terms, each guarded by spaces so that only whole words match, counts the terms
in every text. A first scan gives the corpus statistics, a second one scores
each document and keeps the best of each query per task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import cut, text_of
from cartwheel.llm.words import fold, slices

BEST = 10
BLOCK_CHARS = 4_000_000
SPREAD = 64
_NO_ID = (1 << 63) - 1  # stands for a missing id, after all others


class TermCounter:
    """Counts the terms of one block of items in texts."""

    def __init__(self, items: list[list[bytes]]):
        self.terms = sorted({term for item in items for term in item})
        number = {term: i for i, term in enumerate(self.terms)}
        self.automaton = ahocorasick.Automaton()
        for term, i in number.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        if number:
            self.automaton.make_automaton()
        # The items of each term, one term after the other.
        pairs = sorted((number[term], i) for i, item in enumerate(items) for term in item)
        self.items = np.array([i for _, i in pairs], dtype=np.int64)
        self.first = np.searchsorted([t for t, _ in pairs], np.arange(len(number) + 1))

    def count(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """All words of a text, the numbers of the terms it holds, and how often it holds each."""
        words, found = 0, [np.empty(0, dtype=np.int64)]
        for part in slices(fold(text)):
            words += len(part.split())
            if self.terms:
                hits = self.automaton.iter(f" {part.decode('latin-1')} ")
                found.append(np.fromiter(map(itemgetter(1), hits), dtype=np.int64))
        return words, *np.unique(np.concatenate(found), return_counts=True)


@dataclass(frozen=True)
class Corpus:
    """Documents with words, all their words, and the documents that hold each term."""

    documents: int
    words: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """A term's weight: the rarer, the higher."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1)))
                         for df in self.holding], dtype=np.int64)


def _corpus(texts: DataFrame, items: list[list[bytes]]) -> Corpus:
    """The statistics of all ``text``s; each task sends one row per term that it has met."""
    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter(items)
        documents, total, holding = 0, 0, np.zeros(len(counter.terms), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                words, terms, _ = counter.count(text)
                documents, total = documents + (words > 0), total + words
                holding[terms] += 1
        met = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [-2, -1, *met], "n": [documents, total, *holding[met]]})

    sums = dict(map(tuple, texts.mapInPandas(statistics, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    terms = len({term for item in items for term in item})
    return Corpus(sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(terms)], dtype=np.int64))


class Ranking:
    """The best documents of each item among those shown."""

    def __init__(self, counter: TermCounter, corpus: Corpus, size: int, best: int):
        self.counter, self.corpus, self.weights, self.best = counter, corpus, corpus.weights(), best
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        self.least = np.ones(size)

    def show(self, doc_id: int, text: str) -> None:
        """Score one document for every item and keep it where it is among the best."""
        words, terms, times = self.counter.count(text)
        if not len(terms):
            return
        length = 10 + 90 * words * self.corpus.documents // self.corpus.words
        gain = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
        sizes = self.counter.first[terms + 1] - self.counter.first[terms]
        place = np.repeat(self.counter.first[terms + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        # A sum stays far below 2**53, so it is exact in doubles.
        scores = np.bincount(self.counter.items[place], weights=np.repeat(gain, sizes), minlength=len(self.least))
        for item in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[item], (int(scores[item]), -doc_id)
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.best:
                self.least[item] = max(1, heap[0][0])


def _search(docs: DataFrame, items: list[list[bytes]], best: int) -> DataFrame:
    """``item`` (place in ``items``), ``doc_id`` and ``score`` of the best documents in each task."""
    corpus = _corpus(docs.select("text"), items)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = Ranking(TermCounter(items), corpus, len(items), best)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ranking.show(doc_id, text)
        kept = [(i, -doc, score) for i, heap in enumerate(ranking.heaps) for score, doc in heap]
        yield pd.DataFrame(kept, columns=["item", "doc_id", "score"], dtype="int64")

    return docs.mapInPandas(rank, "item long, doc_id long, score long")


def _terms(rows: list[Row]) -> dict[int | None, list[bytes]]:
    """The distinct terms of each item; rows that share an id are one item."""
    terms: dict[int | None, set[bytes]] = {}
    for item_id, text in rows:
        terms.setdefault(item_id, set()).update(fold(text).split())
    return {item_id: sorted(found) for item_id, found in terms.items()}


def best_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score adds up, over the distinct terms of the item, the term's
    weight times its damped count, which a long document lowers (BM25 in whole
    numbers). Terms are runs of letters, digits and characters beyond ASCII,
    with A-Z as a-z. Only scores above 0 count; equal scores go by ascending
    id. Ids are whole numbers; documents without one come last.

    A missing text has no terms. Every row is a document of its own, also where
    ids repeat, while items that share an id are one item. Without items or
    documents there are no rows.

    Items are a stated set of queries and go to the tasks in blocks of about
    ``BLOCK_CHARS`` characters, one after the other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                        text_of(text_column).alias("text"))
    queries = items.select(F.col(item_column).cast("long").alias("item_id"), text_of(item_text_column).alias("text"))
    blocks = int((queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    found = None
    for block in range(blocks):
        terms = _terms(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        numbers = spark.createDataFrame(list(enumerate(terms)), "item long, item_id long")
        ranked = cut(_search(texts, list(terms.values()), best).join(F.broadcast(numbers), "item"))
        found = ranked if found is None else found.unionByName(ranked)
    # Any number of tasks can send their best, so these meet in parts first.
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))], ["item_id"]):
        window = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= best)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
