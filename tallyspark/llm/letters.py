"""Letter n-grams of texts over an alphabet of 64 classes.

White space, a-z and A-Z are told apart; digits, three kinds of punctuation and
other characters share the remaining classes.  Runs of white space count once.
So there are at most 64^n different n-grams, whatever the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS

# Texts whose n-grams are made in one go have about this many characters.
CHUNK_CHARACTERS = 2 << 20


def _ascii_classes() -> np.ndarray:
    classes = np.full(128, 56, dtype=np.uint8)
    classes[: ord(" ") + 1] = 0
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("A") : ord("Z") + 1] = np.arange(27, 53)
    classes[ord("0") : ord("9") + 1] = 53
    classes[[ord(mark) for mark in ".,;:"]] = 54
    classes[[ord(mark) for mark in "!?'\"()-"]] = 55
    return classes


_ASCII = _ascii_classes()
_FIRST_OTHER = 57


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    plain = _ASCII[np.minimum(codes, 127)]
    return np.where(codes < 128, plain, _FIRST_OTHER + codes % (CLASSES - _FIRST_OTHER)).astype(np.uint8)


def letter_grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of ``texts`` as numbers, and the index of each one's text."""
    classes = classes_of("".join(texts))
    text_of = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    kept = np.ones(len(classes), dtype=bool)
    kept[1:] = (classes[1:] > 0) | (classes[:-1] > 0) | (text_of[1:] != text_of[:-1])
    classes, text_of = classes[kept].astype(np.int64), text_of[kept]
    size = max(0, len(classes) - order + 1)
    grams = np.zeros(size, dtype=np.int64)
    for at in range(order):
        grams = grams << CLASS_BITS | classes[at : at + size]
    inside = text_of[:size] == text_of[len(text_of) - size :]
    return grams[inside], text_of[:size][inside]


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Yield (first row, texts from there), each with a bounded number of characters."""
    first, chunk, size = 0, [], 0
    for row, text in enumerate(texts):
        text = text or ""
        if chunk and size + len(text) > CHUNK_CHARACTERS:
            yield first, chunk
            first, chunk, size = row, [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield first, chunk
