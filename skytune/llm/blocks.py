"""Texts in blocks of bounded size, so that array work covers many short texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def in_blocks(texts: Iterable[str | None], chars: int) -> Iterator[list[str]]:
    """Texts in order, in lists of at most ``chars`` characters; a longer text has a list of its own.

    Null becomes an empty text.
    """
    block, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block
