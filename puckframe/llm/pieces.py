"""Encode texts piece by piece, computing the ids of each distinct piece once per worker.

A tokenizer that never joins characters across certain spaces gives the same
ids whether it sees the whole text or its pieces. Corpora repeat their pieces,
so a worker keeps the packed ids of those that it has met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import filterfalse

#: Pieces kept by a worker before it starts afresh: about 150 MB.
KEPT_PIECES = 700_000
#: Characters of text that are split at a time.
SLICE_CHARS = 8_000_000


def encoded_texts(texts: list[str], cut: Callable[[str], list[str]], encode: Callable[[list[str]], Iterator[bytes]], known: dict[str, bytes]) -> Iterator[bytes]:
    """Ids of each text as little-endian 32-bit numbers.

    ``cut`` gives a text's pieces in order and ``encode`` the packed ids of new
    pieces; ``known`` holds what earlier calls found.
    """
    begin = 0
    while begin < len(texts):
        end, chars = begin, 0
        while end < len(texts) and chars < SLICE_CHARS:
            chars += len(texts[end])
            end += 1
        if len(known) > KEPT_PIECES:
            known.clear()
        pieces, new = [cut(text) for text in texts[begin:end]], set()
        for own in pieces:
            new.update(filterfalse(known.__contains__, own))
        ordered = list(new)
        known.update(zip(ordered, encode(ordered), strict=True))
        for own in pieces:
            yield b"".join(map(known.__getitem__, own))
        begin = end
