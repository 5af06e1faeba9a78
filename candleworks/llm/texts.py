"""Whole texts in pieces, so that a very long one never has to be split into words at once."""

from collections.abc import Iterator

import regex

PIECE = 1 << 20


def pieces(text: str, border: regex.Pattern, size: int = PIECE) -> Iterator[str]:
    """Parts of ``text`` of about ``size`` characters, each but the first beginning where ``border`` matches."""
    first = 0
    while len(text) - first > size:
        cut = border.search(text, first + size)
        if cut is None:
            break
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:] if first else text
