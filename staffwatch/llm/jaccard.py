"""Link texts whose word shingles overlap, with an R-tree over shingle-group counts.

A text is its set of hashed word shingles. Hashing shingles into groups turns the set into a
point: how many shingles fall into each group. Two sets share at most the sum of the smaller
counts, so boxes of an R-tree over these points, and then single points, rule out most pairs
before any two sets are compared.

One tree cannot hold a corpus, so texts first meet in cells. Two linked sets of known size differ
in a bounded number of shingles. Split into more groups than that, some group is equal in both:
texts with an equal group of shingles, at a like size, fall into one cell. No linked pair is
missed, whatever the order or frequency of its shingles, and each cell gets trees of bounded size.

A passage that many texts share also makes equal groups. Trees over finer points, a small part of
a set's size, therefore first take apart the texts of every cell that cannot be linked; only then
do whole sets travel.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from staffwatch.llm.common import stored
from staffwatch.llm.components import components
from staffwatch.llm.wordhash import mix, word_hashes

PERCENT, WORDS = 80, 5
GROUPS = 64  # coordinates of a point
NODE = 32  # points in a box
LEAF_SHINGLES = 400_000  # of the texts that one task compares with each other or with as many
LEAF_TEXTS = 10_000  # of one cell whose points one task compares
ENTRIES_A_TASK = 100_000  # texts in cells
LEAF_GUESTS = 16  # a leaf takes in one guest for so many texts of its own
BROADCAST_BYTES = 64 << 20
CELLS_A_TASK = 2_000_000


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    code = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        code = mix(code * np.uint64(0x100000001B3) + h[k : k + len(code)])
    return np.unique(code)


class Cells:
    """Which cells a set belongs to, so that linked sets share one.

    Sizes fall into levels; linked sets are at most one level apart. A level splits shingles into
    more groups than two linked sets of its sizes can differ in.
    """

    def __init__(self, percent: int = PERCENT) -> None:
        self.percent, self.bounds = percent, [1]
        self.splits: dict[int, tuple[int, int, int]] = {}

    def level(self, n: int) -> int:
        while self.bounds[-1] <= n:
            self.bounds.append(max(self.bounds[-1] + 1, -(-self.bounds[-1] * 100 // self.percent)))
        return bisect_right(self.bounds, n) - 1

    def of(self, hashes: np.ndarray) -> np.ndarray:
        own = self.level(len(hashes))
        return np.concatenate([self._at(hashes, level) for level in (own, own + 1)])

    def _split(self, level: int) -> tuple[int, int, int]:
        """Groups of a level, how many may be light, and the shingles that make one heavy.

        A cell of few shingles could be a common phrase, so only heavy groups count. One equal
        group more than there are light ones is sure to be heavy.
        """
        if level not in self.splits:
            while len(self.bounds) < level + 2:
                self.level(self.bounds[-1])
            least, most = self.bounds[level] * self.percent / 100, self.bounds[level + 1] - 1
            differ = 2 * most * (100 - self.percent) // (100 + self.percent)
            for heavy in (4, 3, 2, 1):
                light = 0.0
                for _ in range(30):
                    load = least / (differ + 1 + light)
                    share = exp(-load) * sum(load**k / factorial(k) for k in range(heavy))
                    light = (differ + 1 + light) * share
                    light += 2 * light**0.5
                if light <= 0.4 * differ + 1:
                    break
            self.splits[level] = (differ + 1 + int(light), int(light), heavy)
        return self.splits[level]

    def _at(self, hashes: np.ndarray, level: int) -> np.ndarray:
        groups, spare, heavy = self._split(level)
        group = ((hashes >> np.uint64(11)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        held, starts, loads = np.unique(group[order], return_index=True, return_counts=True)
        digest = np.add.reduceat(mix(hashes[order]), starts)
        tag = np.uint64(level << 32)
        cells = mix(digest + mix(held.astype(np.uint64) + tag))
        if groups - (loads >= heavy).sum() <= spare:
            return cells[loads >= heavy]
        empty = np.setdiff1d(np.arange(groups), held).astype(np.uint64)
        return np.concatenate((cells, mix(mix(empty + tag)))) if groups - len(held) > spare else cells


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    shared = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def point(hashes: np.ndarray, groups: int) -> np.ndarray:
    """How many shingles fall into each group; ``groups`` is a power of two."""
    return np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups)


def fine_point(hashes: np.ndarray) -> bytes:
    """A point with three to six shingles a group, one byte each."""
    groups = 1 << max(4, (len(hashes) // 3).bit_length() - 1)
    return np.minimum(point(hashes, groups), 255).astype(np.uint8).tobytes()


def tree_links(sets: list[np.ndarray], known: np.ndarray | None = None,
               percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all texts which links connect; texts already connected are not compared.

    Texts of the same ``known`` part count as connected from the start.
    """
    return search_tree(np.array([len(s) for s in sets]), np.stack([point(s, GROUPS) for s in sets]),
                       percent, lambda i, j: linked(sets[i], sets[j], percent), known)


def search_tree(sizes: np.ndarray, points: np.ndarray, percent: int,
                confirm: Callable[[int, int], bool] = lambda i, j: True,
                known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Connect points whose counts allow a link that ``confirm`` agrees to.

    Points of the same ``known`` part are connected already.
    """
    points = points.astype(np.int32)
    packed = np.lexsort((points[:, 1], points[:, 0], sizes))  # neighbours share a box
    levels = [(points[packed], sizes[packed])]
    while len(levels[-1][1]) > NODE:
        cuts = np.arange(0, len(levels[-1][1]), NODE)
        levels.append((np.maximum.reduceat(levels[-1][0], cuts), np.minimum.reduceat(levels[-1][1], cuts)))
    joined, links = np.arange(len(sizes)) if known is None else known.copy(), []
    for i in packed:
        near = np.arange(len(levels[-1][1]))
        for depth in range(len(levels) - 1, -1, -1):
            counts, least = levels[depth]
            if depth == 0:
                near = near[joined[packed[near]] != joined[i]]
            shared = np.minimum(counts[near], points[i]).sum(1)
            # Linked sets share at least this part of both sizes together.
            fits = (100 + percent) * shared >= percent * (least[near] + sizes[i])
            near, shared = near[fits], shared[fits]
            if depth:
                near = (near[:, None] * NODE + np.arange(NODE)).ravel()
                near = near[near < len(levels[depth - 1][1])]
        for j in packed[near[np.argsort(-shared, kind="stable")]]:
            if joined[j] != joined[i] and confirm(i, j):
                links.append((int(i), int(j)))
                joined[joined == joined[j]] = joined[i]
    return links


def all_pairs(sizes: np.ndarray, points: np.ndarray, percent: int) -> np.ndarray:
    """Every two of a few points whose counts allow a link: quicker there than a tree."""
    shared = np.minimum(points[:, None], points).sum(2)
    return np.argwhere(np.triu((100 + percent) * shared >= percent * (sizes[:, None] + sizes), 1))


def _sets(text: Column, words: int) -> Column:
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, words).tobytes() for t in texts])

    return F.pandas_udf(hashed, "binary")(text.cast("binary"))


def _outline(text: Column, words: int) -> Column:
    def outlined(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(t, words) for t in texts]
            yield pd.DataFrame({"n": [len(s) for s in sets], "digest": [_digest(s) for s in sets],
                                "point": [fine_point(s) for s in sets]})

    return F.pandas_udf(outlined, "n long, digest long, point binary")(text.cast("binary"))


def _digest(hashes: np.ndarray) -> np.int64:
    return mix(hashes).sum(dtype=np.uint64).astype(np.int64)


def _cell_members(texts: DataFrame, parts: int, words: int, percent: int) -> DataFrame:
    """``cell, node, leaves``: the set digests in every cell that holds different sets.

    Cells are dealt by their hash to ``parts`` tasks, packed, each with a share of every text's
    cells; a cell that very many texts share adds one entry a text to a single task. Cells with
    the same members are one. ``leaves`` is the number of parts in which a cell can be searched.
    """
    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, held, own = Cells(percent), 0, []
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text, words)
                if len(found):
                    own.append((_digest(found), cells.of(found)))
                    held += len(own[-1][1])
                if held > 500_000:
                    yield packed(own)
                    held, own = 0, []
        if own:
            yield packed(own)

    def packed(own: list[tuple[np.int64, np.ndarray]]) -> pd.DataFrame:
        cells = np.concatenate([c for _, c in own])
        nodes = np.repeat(np.array([n for n, _ in own], np.int64), [len(c) for _, c in own])
        part = (cells % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, cuts = np.unique(part[order], return_index=True)
        return pd.DataFrame({"part": found, "nodes": [x.tobytes() for x in np.split(nodes[order], cuts[1:])],
                             "cells": [x.tobytes() for x in np.split(cells[order], cuts[1:])]})

    def met(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = np.frombuffer(b"".join(rows["nodes"]), np.int64)
        cells = np.frombuffer(b"".join(rows["cells"]), np.uint64)
        order = np.lexsort((nodes, cells))
        nodes, cells = nodes[order], cells[order]
        new = np.concatenate(([True], (cells[1:] != cells[:-1]) | (nodes[1:] != nodes[:-1])))
        nodes, cells = nodes[new], cells[new]
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        counts = np.diff(np.append(starts, len(nodes)))
        lists = mix(np.add.reduceat(mix(nodes.view(np.uint64)), starts)).view(np.int64)
        _, first = np.unique(lists, return_index=True)
        kept = np.zeros(len(starts), bool)
        kept[first] = True
        several = np.repeat(kept & (counts > 1), counts)
        return pd.DataFrame({"cell": np.repeat(lists, counts)[several], "node": nodes[several],
                             "leaves": np.repeat(-(-counts // LEAF_TEXTS), counts)[several]})

    packs = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(
        dealt, "part int, nodes binary, cells binary")
    return packs.groupBy("part").applyInPandas(met, "cell long, node long, leaves int").distinct()


def _first_meetings() -> Column:
    """The leaves in which a text of a group (``node, leaves``) is compared.

    That is one leaf, but a few texts of every group sit in all its leaves. Through them the leaves of
    a family of near copies connect, so the rows of a group grow with its texts and not their square.
    """
    leaf = F.pmod(F.xxhash64("node"), F.col("leaves")).cast("int")
    everywhere = F.pmod(F.xxhash64(F.lit("everywhere"), "node"), F.col("leaves") * LEAF_GUESTS) == 0
    return F.when(everywhere, F.sequence(F.lit(0), F.col("leaves") - 1)).otherwise(F.array(leaf))


def _later_meetings(members: DataFrame, group: str, limit: int) -> DataFrame:
    """``members`` (``group, node, part, weight, leaves``) with their second ``meetings``.

    ``part`` is what a text is connected to so far. In every group, all texts outside the heaviest part
    meet all texts; groups that are one part already are left out.
    """
    parts = members.groupBy(group, "part").agg(F.sum("weight").alias("held"))
    rest = (parts.groupBy(group).agg(F.max(F.struct("held", "part")).alias("main"), F.sum("held").alias("total"))
            .select(group, F.col("main.part").alias("main"),
                    F.ceil((F.col("total") - F.col("main.held")) / limit).cast("int").alias("askers"))
            .where("askers > 0"))
    leaf = F.pmod(F.xxhash64("node"), F.col("leaves")).cast("int")
    asker = F.pmod(F.xxhash64(F.lit("asker"), "node"), F.col("askers")).cast("int")
    answers = F.transform(F.sequence(F.lit(0), F.col("askers") - 1), lambda a: leaf * F.col("askers") + a)
    asks = F.transform(F.sequence(F.lit(0), F.col("leaves") - 1), lambda b: b * F.col("askers") + asker)
    both = F.when(F.col("part") == F.col("main"), answers).otherwise(F.array_union(answers, asks))
    return members.join(rest, group).withColumn("meetings", both).drop("main", "askers")


def _possible_links(entries: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """``a, b``: ids that connect all texts of a cell whose fine points allow links."""
    tasks = entries.count() // ENTRIES_A_TASK + 1

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        points = [np.frombuffer(p, np.uint8) for p in rows["point"]]
        at = np.repeat(np.arange(len(rows)), [len(c) for c in rows["cells"]])
        cells = np.concatenate(rows["cells"].to_list())
        order = np.argsort(cells, kind="stable")
        cuts = np.flatnonzero(np.diff(cells[order])) + 1
        joined, found = pd.factorize(rows["part"])[0], []
        joined = np.unique(joined, return_index=True)[1][joined].tolist()  # a part's first row stands for it

        def top(i: int) -> int:
            while joined[i] != i:
                joined[i] = i = joined[joined[i]]
            return i

        for held in np.split(at[order], cuts):
            known = np.array([top(i) for i in held.tolist()])
            if (known == known[0]).all():
                continue
            groups = min(len(points[i]) for i in held)
            coarse = np.stack([points[i].reshape(-1, groups).sum(0, dtype=np.int32) for i in held])
            if len(held) <= 2 * NODE:
                pairs = all_pairs(sizes[held], coarse, percent)
            else:
                pairs = search_tree(sizes[held], coarse, percent, known=known)
            for i, j in pairs:
                i, j = top(int(held[i])), top(int(held[j]))
                if i != j:
                    joined[i] = j
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"])

    dealt = (entries.groupBy(F.pmod("cell", F.lit(tasks)).alias("task"), "node")
             .agg(F.collect_list("cell").alias("cells")))
    return (dealt.join(firsts.select(F.col("digest").alias("node"), "id", "n", "point", "part"), "node")
            .groupBy("task").applyInPandas(links, "a long, b long"))


def _possible_components(entries: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """``node, component``: ids connected by links that fine points allow."""
    split = F.when(F.col("leaves") == 1, F.col("cell")).otherwise(F.xxhash64("cell", "meeting"))
    meet = lambda rows: stored(rows.withColumn("meeting", F.explode("meetings")).select(split.alias("cell"), "node"),
                               "cell-meetings")
    large = entries.where("leaves > 1")
    if large.isEmpty():
        return components(_possible_links(entries, firsts.withColumn("part", F.col("id")), percent))
    met = components(_possible_links(meet(entries.withColumn("meetings", _first_meetings())),
                                     firsts.withColumn("part", F.col("id")), percent))
    firsts = stored(firsts.join(met, F.col("id") == F.col("node"), "left")
                    .select(*firsts.columns, F.coalesce("component", "id").alias("part")), "set-parts")
    members = large.join(firsts.select(F.col("digest").alias("node"), "part"), "node").withColumn("weight", F.lit(1))
    more = _possible_links(meet(_later_meetings(members, "cell", LEAF_TEXTS)), firsts, percent)
    return components(met.toDF("a", "b").union(more))


def _verified_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links between the whole sets of ``members`` (``node, component, part, meetings``)."""
    members = members.select("node", "component", "part", "meetings")
    size = members.agg(F.sum(40 + 4 * F.size("meetings"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        members = F.broadcast(members)
    sets = texts.join(members, texts["id"] == members["node"]).dropDuplicates(["id"]).select(
        "id", "component", "part", "meetings", _sets(F.col("text"), words).alias("set"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, known = rows["id"].to_numpy(), pd.factorize(rows["part"])[0]
        found = tree_links([np.frombuffer(s, np.uint64) for s in rows["set"]], known, percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"])

    return (sets.select("id", "component", "part", "set", F.explode("meetings").alias("meeting"))
            .groupBy("component", "meeting").applyInPandas(links, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Texts are linked if their shared shingles are at least ``percent`` of all their shingles; the
    component is the smallest key that links reach. Equal sets are one text from the start, so
    copies cost nothing more. Null and empty texts have no shingles and no links. Repeated rows
    are copies; a row without a key takes part in no link. Extra columns are ignored, and an
    empty table gives no rows.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    outlines = stored(texts.select("id", _outline(F.col("text"), words).alias("o"))
                      .select("id", "o.*"), "outlines")
    with_id = outlines.where("n > 0 and id is not null")
    firsts = stored(with_id.groupBy("n", "digest").agg(F.min(F.struct("id", "point")).alias("first"))
                    .select("n", "digest", "first.*"), "set-classes")
    total = with_id.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    entries = stored(_cell_members(texts.where("id is not null"), total // CELLS_A_TASK + 1, words, percent),
                     "cell-members")
    met = _possible_components(entries, firsts, percent)

    members = stored(met.join(firsts.select(F.col("id").alias("node"), F.col("n").alias("weight")), "node"), "members")
    cut = (members.groupBy("component").agg(F.sum("weight").alias("total"), F.count("*").alias("texts"))
           .where("texts > 1")
           .select("component", F.ceil(F.col("total") / LEAF_SHINGLES).cast("int").alias("leaves")))
    members = stored(members.join(cut, "component"), "leaf-members")
    joined = components(_verified_links(texts, members.withColumn("part", F.col("node"))
                                        .withColumn("meetings", _first_meetings()), words, percent))
    large = members.where("leaves > 1")
    if not large.isEmpty():
        parts = joined.select("node", F.col("component").alias("joined"))
        large = large.join(parts, "node", "left").withColumn("part", F.coalesce("joined", "node"))
        later = stored(_later_meetings(large, "component", LEAF_SHINGLES), "later-meetings")
        if not later.isEmpty():
            joined = components(joined.toDF("a", "b").union(_verified_links(texts, later, words, percent)))

    classes = firsts.join(joined, firsts["id"] == joined["node"], "left").select(
        "n", "digest", F.coalesce("component", "id").alias("component"))
    return (outlines.select("id", "n", "digest").join(classes, ["n", "digest"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
