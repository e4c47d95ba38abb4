"""Boolean trigram queries that every match of a regular expression satisfies."""

from __future__ import annotations

from re import _constants as op
from re import _parser

# A query is True (nothing is mandatory), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple


def _all(queries: list[Query]) -> Query:
    needed = [q for q in dict.fromkeys(queries) if q is not True]
    return True if not needed else needed[0] if len(needed) == 1 else ("and", tuple(needed))


def _sequence(items) -> Query:
    found, literal = [], ""

    def close() -> None:
        nonlocal literal
        found.extend(literal[i:i + 3] for i in range(len(literal) - 2))
        literal = ""

    for kind, value in items:
        if kind is op.LITERAL and value < 128:
            literal += chr(value).lower()
            continue
        close()
        if kind is op.SUBPATTERN:
            found.append(_sequence(value[3]))
        elif kind is op.BRANCH:
            options = [_sequence(option) for option in value[1]]
            found.append(True if True in options else ("or", tuple(options)))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            found.append(_sequence(value[2]))
    close()
    return _all(found)


def trigram_query(pattern: str) -> Query:
    """The trigrams that a text with a match must hold, compared with A-Z as a-z.

    Literal runs give trigrams that must all occur, alternatives give a choice,
    and everything else nothing; True means that any text may match.
    """
    return _sequence(_parser.parse(pattern))
