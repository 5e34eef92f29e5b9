"""Hashed byte n-grams of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK = 1 << 20  # bytes hashed together, which bounds memory whatever a text's length

# Letters (a-z and every byte of other scripts) stay; all else separates words.
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32
                     for c in range(256))


def hashed_ngrams(text: bytes, size: int, buckets: int) -> np.ndarray:
    """Bucket of every ``size``-byte run; runs that cross from one word to the next are left out."""
    raw = np.frombuffer(text, np.uint8)
    n = len(raw) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    code = np.full(n, size, np.uint32)
    for k in range(size):
        code = (code ^ raw[k : k + n]) * np.uint32(0x01000193)
    inner = np.ones(n, bool)
    for k in range(1, size - 1):
        inner &= raw[k : k + n] != 32
    code ^= code >> np.uint32(15)
    return (code[inner] & np.uint32(buckets - 1)).astype(np.int64)


def pieces(text: bytes | None) -> Iterator[bytes]:
    """The whole text as lower-case words, cut between words into pieces of bounded length."""
    text = b" " + b" ".join((text or b"").translate(LETTER_BYTES).split()) + b" "
    at = 0
    while len(text) - at > CHUNK:
        end = text.rfind(b" ", at + 1, at + CHUNK)
        end = end if end > at else at + CHUNK
        yield text[at : end + 1]
        at = end
    yield text[at:]


def ngram_counts(text: bytes | None, sizes: Sequence[int], buckets: int) -> np.ndarray:
    """How often each bucket occurs in a whole text."""
    total = np.zeros(buckets, np.float32)
    for piece in pieces(text):
        for size in sizes:
            total += np.bincount(hashed_ngrams(piece, size, buckets), minlength=buckets)
    return total
