"""Words of UTF-8 texts as bytes: only ASCII letters change case, and texts of any length fit in memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x09-\x0D\x20]")


def word_lists(text: bytes, most: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words between white space, from pieces of about ``most`` bytes that end between words."""
    start = 0
    while len(text) - start > most:
        space = _SPACE.search(text, start + most)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end
    yield text[start:].split()
