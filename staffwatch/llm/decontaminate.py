"""Find and cut benchmark passages out of training texts with a generalised suffix automaton.

The automaton recognises every run of words that occurs in some benchmark item. Training words
stream through it; after each word it knows the longest run, ending there, that an item shares.
Runs as long as the window mark their words, and whole short items mark theirs. A document loses
the marked spans, or goes altogether if they cover too much of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from staffwatch.llm.common import stored

WINDOW = 10
# Letters, digits and all bytes of non-ASCII characters make words; A-Z count as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122
                   else 32 for c in range(256))
FOUND = "struct<n_words: long, n_hit: long, items: array<string>, hit: binary, cleaned: string>"
SLICE_BYTES = 4 << 20  # benchmark text in one automaton; a task needs about a hundred times as much memory


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words of a set of items, and which items hold which windows."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, set[str]] = {}  # state of a full window -> its items
        self.short: dict[int, list[tuple[int, set[str]]]] = {}  # state -> whole short items
        runs = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)])
                for name, text in items]
        runs = [(name, run) for name, run in runs if run]
        for _, run in runs:
            last = 0
            for word in run:
                last = self._extend(last, word)
        for name, run in runs:
            self._name(name, run)
        self.shortest = min((min(len(run), window) for _, run in runs), default=1)
        pairs = np.array([p for _, run in runs for p in zip(run, run[1:])], np.int64).reshape(-1, 2)
        self.mask = (1 << max(16, 4 + len(pairs).bit_length())) - 1
        self.follows = np.zeros(self.mask + 1, bool)  # may hold for a pair that no item has
        self.follows[self._pair(pairs[:, 0], pairs[:, 1])] = True

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 2654435761 + b * 40503) & self.mask

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``; items start at the root, so runs never join two."""
        held = self.next[last].get(word)
        if held is not None and self.length[held] == self.length[last] + 1:
            return held
        if held is not None:
            return self._split(last, word, held)
        new = self._state({}, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            held = self.next[last][word]
            exact = self.length[held] == self.length[last] + 1
            self.link[new] = held if exact else self._split(last, word, held)
        return new

    def _state(self, moves: dict[int, int], length: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, held: int) -> int:
        """Give the shorter runs of state ``held`` a state of their own."""
        own = self._state(dict(self.next[held]), self.length[last] + 1)
        self.link[own], self.link[held] = self.link[held], own
        while last != -1 and self.next[last].get(word) == held:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest run ending in ``word``, given the longest one before it.

        Runs are cut to the window's length, so a state has at most that many shorter ones above it.
        """
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word not in self.next[state]:
            return 0, 0
        state, matched = self.next[state][word], matched + 1
        if matched > self.window:
            return self._holds(state, self.window), self.window
        return state, matched

    def _holds(self, state: int, size: int) -> int:
        """The state, at or above ``state``, that holds the run's last ``size`` words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _name(self, name: str | None, run: list[int]) -> None:
        own, state, matched = {name} - {None}, 0, 0
        for word in run:
            state, matched = self.step(state, matched, word)
            if matched >= self.window:
                self.windows.setdefault(self._holds(state, self.window), set()).update(own)
        if len(run) < self.window:
            known = self.short.setdefault(self._holds(state, len(run)), [])
            for size, names in known:
                if size == len(run):
                    names.update(own)
                    return
            known.append((len(run), set(own)))

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window's occurrence, and the items whose windows occur."""
        hit, names = np.zeros(len(words), bool), set()
        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        known = ids >= 0
        joined = known[:-1] & known[1:] & self.follows[self._pair(ids[:-1], ids[1:])]
        starts = np.flatnonzero(known & np.concatenate(([True], ~joined))[: len(words)])
        ends = np.flatnonzero(known & np.concatenate((~joined, [True]))[-len(words) :]) + 1
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            if b - a < self.shortest:
                continue
            state = matched = 0
            for i, word in enumerate(ids[a:b].tolist(), a + 1):
                state, matched = self.step(state, matched, word)
                if matched >= self.window:
                    hit[i - self.window : i] = True
                    names |= self.windows[self._holds(state, self.window)]
                if self.short:
                    at = state
                    while at:
                        for size, own in self.short.get(at, ()):
                            if size <= matched:
                                hit[i - size : i] = True
                                names |= own
                        at = self.link[at]
        return hit, names


def without_spans(text: bytes, hit: np.ndarray) -> str:
    """The text without its marked words and what stands between two of them."""
    spaced = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.diff(np.concatenate(([0], spaced.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    runs = np.diff(np.concatenate(([0], hit.view(np.int8), [0])))
    out, at = [], 0
    for a, b in zip(np.flatnonzero(runs == 1), np.flatnonzero(runs == -1), strict=True):
        out.append(text[at : starts[a]])
        at = ends[b - 1]
    return b"".join([*out, text[at:]]).decode("utf-8", "replace")


def scan_texts(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 1.0,
               clean: bool = False, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc`` (a row of ``docs``) and ``found``: ``n_words``, ``n_hit``, ``items``, ``hit``, ``cleaned``.

    ``hit`` holds one bit a word. ``cleaned`` is null without ``clean`` and where nothing was hit, and
    empty where more than ``max_coverage`` of the words was. Null texts have no words. Items without
    words are ignored, repeated ones count once, and an item without an id marks words but is not
    named. Items go through in slices of about ``slice_bytes``, one automaton at a time; the texts
    are written in between, with what earlier slices hit.
    """
    items = items.select(F.col(item_key).cast("string").alias("name"),
                         F.col(item_text).cast("binary").alias("text")).distinct()
    slices = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // slice_bytes + 1
    if slices > 1:
        items = stored(items, "benchmark-items")
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r.name, r.text and bytes(r.text)) for r in part])
        scanned = _scanner(sent, window, max_coverage, clean and k == slices - 1)
        rows = rows.select("doc", scanned(F.col("doc")[text].cast("binary"), F.col("found.hit"),
                                          F.col("found.items")).alias("found"))
        if k < slices - 1:
            rows = stored(rows, "scanned-texts")
    return rows


def _scanner(items: Broadcast, window: int, max_coverage: float, clean: bool) -> Callable[..., Column]:
    """A function of a text and of what other items hit in it that adds what ``items`` hit."""
    def scanned(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = SuffixAutomaton(items.value, window)
        for batch in batches:
            found = []
            for text, before, named in zip(*batch, strict=True):
                words = words_of(text)
                hit, names = automaton.scan(words)
                if before is not None:
                    hit |= np.unpackbits(np.frombuffer(before, np.uint8), count=len(words)).view(bool)
                    names = names.union(named)
                n, cleaned = int(hit.sum()), None
                if clean and n:
                    cleaned = "" if n > max_coverage * len(words) else without_spans(text, hit)
                found.append((len(words), n, sorted(names), np.packbits(hit).tobytes() if n else None, cleaned))
            yield pd.DataFrame(found, columns=["n_words", "n_hit", "items", "hit", "cleaned"])

    return F.pandas_udf(scanned, FOUND)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id",
                       text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Per row of ``docs``: ``key, n_words, n_hit, items`` (ids as text, sorted).

    Repeated rows are judged one by one, other columns are ignored, and an empty table gives no rows.
    """
    found = scan_texts(docs.select(key, text), items, window, text=text, slice_bytes=slice_bytes)
    return found.select(F.col("doc")[key].alias(key), "found.n_words", "found.n_hit", "found.items")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5,
                  text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` without benchmark passages: their spans are cut, and rows they dominate go.

    Untouched texts, null and empty ones included, stay as they are, with all their columns.
    """
    found = scan_texts(docs, items, window, max_coverage, True, text, slice_bytes=slice_bytes)
    kept = found.where("found.cleaned is null or found.cleaned <> ''")
    return kept.select(*[F.coalesce("found.cleaned", F.col("doc")[c]).alias(c) if c == text else
                         F.col("doc")[c].alias(c) for c in docs.columns])
