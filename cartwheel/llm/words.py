"""Words of a text as runs of ASCII letters, digits and all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

SLICE_BYTES = 1 << 20
# A-Z become a-z, other letters, digits and the bytes of longer characters stay, the rest separates words.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def fold(text: str) -> bytes:
    """The text's UTF-8 bytes with A-Z as a-z and every separator as a space."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD)


def slices(folded: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """A folded text in parts of about ``size`` bytes that end at a space, so no word is cut."""
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + size)
        end = len(folded) if end < 0 else end
        yield folded[start:end]
        start = end
