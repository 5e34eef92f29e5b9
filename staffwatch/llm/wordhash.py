"""Stable 64-bit hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20
# A-Z count as a-z; space, tab, line feed, vertical tab, form feed and carriage return separate.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


FORTH, RETURN = _powers(STEP, CHUNK + 2), _powers(BACK, CHUNK + 2)


def _hashes(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], raw == 32, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    forth, back = (FORTH, RETURN) if len(raw) < CHUNK + 2 else (
        _powers(STEP, len(raw) + 1), _powers(BACK, len(raw) + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[raw] * forth[: len(raw)],
                                                             dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word in order, whatever stands between the words; no words for null."""
    text, at, parts = (text or b"").translate(WORD_BYTES), 0, []
    while len(text) - at > CHUNK:
        end = text.rfind(b" ", at, at + CHUNK)
        if end < 0:  # a word longer than a chunk stays whole
            end = text.find(b" ", at)
            end = len(text) if end < 0 else end
        parts.append(_hashes(text[at:end]))
        at = end + 1
    return np.concatenate([*parts, _hashes(text[at:])])
