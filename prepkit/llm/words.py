"""Words of UTF-8 texts: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 20
# Every byte of a character beyond ASCII is above 0x7F, so bytes decide as characters would.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in order, about a megabyte at a time; none for a null text."""
    marked = (text or b"").translate(WORD_BYTES)
    start = 0
    while start < len(marked):
        end = marked.find(b" ", start + PIECE)
        end = len(marked) if end < 0 else end
        yield marked[start:end].split()
        start = end
