"""Splitting texts into terms: runs of letters, with ASCII letters in lower case."""

from __future__ import annotations

import string


def separators(characters: str) -> bytes:
    """A table for ``split_terms``: terms are runs of ``characters`` and of everything beyond ASCII."""
    kept = {ord(c) for c in characters}
    lowered = bytes(range(128)).lower()
    return bytes(b if b > 127 else lowered[b] if b in kept else 0x20 for b in range(256))


LETTERS = separators(string.ascii_letters)
LETTERS_AND_DIGITS = separators(string.ascii_letters + string.digits)


def split_terms(text: str | None, table: bytes) -> list[bytes]:
    """The terms of ``text`` in UTF-8, in order; a null text has none."""
    return text.encode().translate(table).split() if text else []
