"""Token counts with a tokenizer file, without keeping any tokens.

Texts are cut at white space, which the supported tokenizers drop, into batches
of about equal bytes, however long a text is. Of a batch, only pieces that the
task has not met yet go to the tokenizer, and only their lengths come back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_of

TOKEN_LIMIT = 2048
BATCH_BYTES = 4 << 20
KNOWN_PIECES = 700_000
PIECES_TOGETHER = 500
_WHITE_SPACE = re.compile(rb"[ \t-\r]")
_SEPARATORS = re.compile(rb"[\x1c-\x1f]")


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in slices of about ``BATCH_BYTES`` that end at white space."""
    start = 0
    while start < len(text):
        gap = _WHITE_SPACE.search(text, start + BATCH_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


class TokenCounter:
    """Counts tokens as the tokenizer library does for whole texts, without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        if self._lengths([" \n"]) != [0]:
            raise ValueError(f"{path} gives tokens for white space, so texts can't be cut there")
        self.lower = self._normal("A") == "a"
        self.stop = {mark: self._lengths([mark])[0] for mark in ".,"}

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _lengths(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _piece_lengths(self, texts: list[str]) -> Iterator[int]:
        """The number of tokens of each piece.

        Plain words go many at a time, joined by spaces; where the tokenizer
        doesn't make one unit of each word, they are encoded one by one.
        """
        groups = [texts[i:i + PIECES_TOGETHER] for i in range(0, len(texts), PIECES_TOGETHER)]
        joined = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            sizes = np.bincount(np.array(encoding.word_ids, dtype=np.int64), minlength=len(group)).tolist()
            yield from sizes if len(sizes) == len(group) and min(sizes) else self._lengths(group)

    def _piece(self, word: str) -> tuple[str, int]:
        """The part of a word to encode, and the tokens already counted.

        A full stop or comma after a plain word is a token of its own, and
        plain words go in lower case if the tokenizer lower-cases. Both make
        more pieces equal.
        """
        counted = 0
        if word[-1] in self.stop and word[:-1].isalpha():
            counted, word = self.stop[word[-1]], word[:-1]
        elif not word.isalpha():
            return word, 0
        lower = word.lower() if self.lower else word
        # Python alone writes a last sigma in its own way.
        return (word if lower != word and "\u03a3" in word else lower), counted

    def _count_words(self, words: set[str]) -> dict[str, int]:
        """The number of tokens of each distinct word."""
        pieces = {word: self._piece(word) for word in words}
        new = {piece for piece, _ in pieces.values()}.difference(self.known)
        if len(new) + len(self.known) > KNOWN_PIECES:
            self.known.clear()
            new = {piece for piece, _ in pieces.values()}
        plain = [p for p in new if p.isalpha()]
        other = [p for p in new if not p.isalpha()]
        self.known.update(zip(plain, self._piece_lengths(plain)))
        self.known.update(zip(other, self._lengths(other)))
        return {word: self.known[piece] + counted for word, (piece, counted) in pieces.items()}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens in each text."""
        totals, waiting, size = [0] * len(texts), [], 0

        def flush() -> None:
            tokens = self._count_words(set().union(*(words for _, words in waiting)))
            for i, words in waiting:
                totals[i] += sum(map(tokens.__getitem__, words))
            waiting.clear()

        for i, text in enumerate(texts):
            for part in _slices(text.encode("utf-8", "replace")):
                # The separators x1c to x1f are white space to Python, not to tokenizers.
                words = [w.decode() for w in part.split()] if _SEPARATORS.search(part) else part.decode().split()
                waiting.append((i, words))
                size += len(part)
                if size >= BATCH_BYTES:
                    flush()
                    size = 0
        flush()
        return totals


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens per text with the tokenizer file at ``tokenizer_path``, which every worker can read."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer_path)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)


def token_report(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: the id, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit`` (more than ``limit`` tokens).

    A missing text counts as empty and has no tokens. Repeated rows give a row
    each; an empty table gives none.
    """
    text = text_of(text_column)
    return (docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
