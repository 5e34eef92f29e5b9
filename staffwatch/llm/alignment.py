"""Align the tokens of two tokenizers and count which tokens stand for the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group ends, so a
group is the smallest stretch that both cut alike. Every token of the one side is linked with every
token of the other side in its group.

Most groups hold one token of each side with the same bytes. An array from one vocabulary to the other
names these pairs, so the documents that hold them are counted in vectors as long as the vocabulary.
Only other pairs are exchanged between tasks, once for each block of texts that holds them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from staffwatch.llm.common import stored

# Byte-level vocabularies write every byte as a printable character: these stand for themselves,
# all others for the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {
    chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
# How byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A part starts at a space behind a character that is none. No token of either side reaches over its
# start, so equal parts are cut once for all their texts.
BLANK = r"\t-\r\x85\xa0  -     　"  # white space but for the space itself
PART = re.compile(f" [ {BLANK}]*[^ {BLANK}]*(?:[{BLANK}][ {BLANK}]*[^ {BLANK}]*)*")

BLOCK_CHARS = 4_000_000  # texts cut together, which bounds a task's memory; a longer text stands alone
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers:
    """A byte-level BPE vocabulary (side A) and a sentencepiece model (side B)."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        spec = json.loads(byte_bpe)
        special = {t["content"] for t in spec.get("added_tokens", ())}
        ranks = {bytes(map(BYTE_OF.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        merged = [ranks[bytes(map(BYTE_OF.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))]
                  for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary must number its tokens in the order of their merges")
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("no piece may go on behind the end of a word")
        self.space = self.b.piece_to_id("▁")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        self.a_size = max(ranks.values()) + 1
        self.a_lengths, self.same = np.zeros(self.a_size, np.int64), np.full(self.a_size, -1)
        # A character of one byte can be a piece and a byte of its own; the piece is the usual one.
        usual = {t: i for i, t in enumerate(self.b_bytes) if self.b.is_byte(i)}
        usual |= {t: i for i, t in enumerate(self.b_bytes)
                  if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        for token, i in ranks.items():
            self.a_lengths[i], self.same[i] = len(token), usual.get(token, -1)
        # Ids as text with what follows them: another token, the other side or the next group.
        self.a_text = np.array([[f"{i},", f"{i}|"] for i in range(self.a_size)], object)
        self.b_text = np.array([[f"{i},", f"{i};"] for i in range(len(pieces))], object)

    def cut(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of each part on both sides; none for parts that side B doesn't keep as written."""
        encode = self.a._core_bpe.encode_ordinary
        a, b = [encode(p) for p in parts], self.b.encode([p[1:] for p in parts], num_threads=1)
        b = [[self.space] if p == " " else tokens for p, tokens in zip(parts, b)]
        written = lambda tokens: b"".join(map(self.b_bytes.__getitem__, tokens))
        if written(i for tokens in b for i in tokens) != "".join(parts).encode():
            for k, part in enumerate(parts):
                if written(b[k]) != part.encode():
                    a[k], b[k] = [], []
        return a, b


@lru_cache(1)
def tokenizers(byte_bpe: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_bpe, piece_model)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1 and so on, ``size`` of them, one stretch after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Block:
    """The alignment of some texts: per text its ``counts`` and ``digests``, and its links.

    A link is a number: the id of side A where side B has the same bytes, or else the vocabulary's
    size plus the pair's place in ``pairs``. ``links`` holds those of all texts, ``ends`` where each
    text's end.
    """

    def __init__(self, texts: list[str | None], tok: Tokenizers):
        known = defaultdict(count().__next__)
        by_text = [np.fromiter(map(known.__getitem__, PART.findall(" " + t) if t else ()), np.int64) for t in texts]
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, by_text), np.int64, len(texts)))
        code, parts = np.concatenate([*by_text, np.zeros(0, np.int64)]), list(known)
        tokens_a, tokens_b = tok.cut(parts)
        n_a, n_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (tokens_a, tokens_b))
        a, b = (np.fromiter((i for t in tokens for i in t), np.int64, n.sum())
                for tokens, n in ((tokens_a, n_a), (tokens_b, n_b)))

        # Groups end where both sides have a token's end; parts end groups, too.
        end_a, end_b = np.cumsum(tok.a_lengths[a]), np.cumsum(tok.b_lengths[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        in_a, in_b = (np.bincount(g, minlength=len(ends)) for g in (group_a, group_b))
        part_of = np.repeat(np.arange(len(parts)), n_a)
        first = np.cumsum(in_a) - in_a
        n_groups = np.bincount(part_of[first], minlength=len(parts))
        n_links = np.bincount(part_of, in_b[group_a], len(parts)).astype(np.int64)

        # Every token of side A with each token of side B in its group.
        left = np.repeat(a, in_b[group_a])
        right = b[spread((np.cumsum(in_b) - in_b)[group_a], in_b[group_a])]
        irregular = tok.same[left] != right
        link = left.copy()
        self.pairs, place = np.unique(left[irregular] << 32 | right[irregular], return_inverse=True)
        link[irregular] = tok.a_size + place

        # A text whose bytes side B changes has no tokens at all.
        lost = np.zeros(len(texts), bool)
        lost[owner[(n_a == 0)[code]]] = True
        keep = ~lost[owner]
        owner, code = owner[keep], code[keep]
        self.counts = {name: np.bincount(owner, n[code], len(texts)).astype(np.int64)
                       for name, n in zip(COUNTS, (n_a, n_b, n_groups, n_links))}
        self.links = link[spread((np.cumsum(n_links) - n_links)[code], n_links[code])]
        self.ends = np.cumsum(self.counts["n_links"])
        self.digests = self._digests(tok, a, b, group_a, group_b, n_a + n_b, code, np.bincount(owner, minlength=len(texts)))

        # In how many texts each link occurs.
        size = tok.a_size + len(self.pairs)
        seen = np.unique(np.repeat(np.arange(len(texts)), self.counts["n_links"]) * size + self.links) % size
        docs = np.bincount(seen, minlength=size)
        self.same_docs, self.pair_docs = docs[: tok.a_size], docs[tok.a_size :]

    @staticmethod
    def _digests(tok, a, b, group_a, group_b, sizes, code, words) -> list[str]:
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)].astype(int)
        text = np.concatenate([tok.a_text[a, last(group_a)], tok.b_text[b, last(group_b)]])
        text = text[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        ends = np.cumsum(sizes).tolist()
        shown = ["".join(text[s:e]) for s, e in zip([0, *ends], ends)]
        code, out, at = code.tolist(), [], 0
        for n in words.tolist():
            groups = "".join(map(shown.__getitem__, code[at : at + n]))[:-1]
            out.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            at += n
        return out


def align(docs: DataFrame, byte_bpe: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers on every text; texts are read with a space in front.

    ``byte_bpe`` is the JSON file of a byte-level BPE (side A), ``piece_model`` a sentencepiece model
    (side B); the session's own process reads both. Special tokens in a text are plain text. Per row of
    ``docs``: ``key``, how many tokens each side has (``n_a``, ``n_b``), ``n_groups``, ``n_links``;
    ``n_best``, the links that occur in as many documents as any link of their token of side A;
    ``count_sum``, the sum over links of the documents that hold them; ``groups_sha256``, a digest of
    all groups. Null and empty texts, and texts that side B doesn't keep byte for byte, have zeros and
    an empty digest. Repeated rows count as documents of their own, keys may be null, other columns
    are ignored, and an empty table gives no rows.
    """
    with open(byte_bpe, "rb") as a, open(piece_model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType
    one = f"key {kind.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, task = tokenizers(*files.value), TaskContext.get().partitionId() << 32
        same_docs, schema = np.zeros(tok.a_size, np.int64), None
        for n, (keys, texts) in enumerate(gathered(batches)):
            block = Block(texts, tok)
            same_docs += block.same_docs
            # Sorted links as differences are mostly small numbers, which compress well.
            links = [np.diff(np.sort(x), prepend=0).astype(np.int32).tobytes()
                     for x in np.split(block.links, block.ends[:-1])]
            rows = pa.table({"key": keys, **block.counts, "groups_sha256": block.digests,
                             "block": np.full(len(texts), task + n), "links": pa.array(links, pa.binary())})
            pairs = pa.table({"block": [task + n], "pairs": pa.array([block.pairs], pa.list_(pa.int64())),
                              "docs": pa.array([block.pair_docs], pa.list_(pa.int64()))})
            yield from pa.concat_tables([rows, pairs], promote_options="default").combine_chunks().to_batches()
            schema = rows.schema
        if schema:
            total = pa.table({"docs": pa.array([same_docs], pa.list_(pa.int64()))})
            empty = schema.append(pa.field("pairs", pa.list_(pa.int64()))).empty_table()
            yield from pa.concat_tables([empty, total], promote_options="default").combine_chunks().to_batches()

    found = stored(docs.mapInArrow(cut, f"{one}, block long, links binary, pairs array<long>, docs array<long>"),
                   "token-alignment")
    same = (found.where("block is null").select(F.posexplode("docs").alias("a", "n")).where("n > 0")
            .groupBy("a").agg(F.sum("n").alias("n")))
    pairs = found.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("n"))
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    most = totals.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("n"))
    # Both vectors are as long as the vocabulary of side A, whatever the input.
    vectors = docs.sparkSession.sparkContext.broadcast((vector(same), vector(most)))
    known = pairs.select(F.col("block").alias("home"), "pair").join(totals, "pair").groupBy("home").agg(
        F.collect_list(F.struct("pair", "n")).alias("totals"))

    def judge(rows: pa.Table, known: pa.Table) -> pa.Table:
        tok, (same, most) = tokenizers(*files.value), vectors.value
        same, most = (np.pad(v, (0, tok.a_size - len(v))) for v in (same, most))
        flat = known["totals"].combine_chunks().flatten() if len(known) else pa.array([], pa.struct(
            [("pair", pa.int64()), ("n", pa.int64())]))
        pair, n = flat.field("pair").to_numpy(), flat.field("n").to_numpy()
        order = np.argsort(pair)
        docs = np.concatenate([same, n[order]])
        best = docs == np.maximum(same, most)[np.concatenate([np.arange(tok.a_size), pair[order] >> 32])]
        links = [np.cumsum(np.frombuffer(x, np.int32)) for x in rows["links"].to_pylist()]
        return (rows.select(["key", *COUNTS, "groups_sha256"])
                .append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
                .append_column("count_sum", pa.array([int(docs[x].sum()) for x in links], pa.int64())))

    out = found.where("groups_sha256 is not null").drop("pairs", "docs").groupBy("block").cogroup(
        known.groupBy("home")).applyInArrow(judge, f"{one}, n_best long, count_sum long")
    return out.select(F.col("key").alias(key), *COUNTS, "n_best", "count_sum", "groups_sha256")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.ChunkedArray, list[str | None]]]:
    """Keys and texts of a task in blocks of bounded length."""
    held, size = [], 0
    for batch in batches:
        at = 0
        for k, n in enumerate(batch["text"].to_pandas().str.len().fillna(0).tolist()):
            if size and size + n > BLOCK_CHARS:
                held.append(batch.slice(at, k - at))
                yield joined(held)
                held, size, at = [], 0, k
            size += n
        held.append(batch.slice(at))
    if any(len(b) for b in held):
        yield joined(held)


def joined(batches: list[pa.RecordBatch]) -> tuple[pa.ChunkedArray, list[str | None]]:
    table = pa.Table.from_batches(batches)
    return table["key"], table["text"].to_pylist()


def vector(counts: DataFrame) -> np.ndarray:
    """Numbers ``n`` by their place ``a``."""
    rows = counts.toPandas()
    out = np.zeros(int(rows["a"].max()) + 1 if len(rows) else 0, np.int64)
    out[rows["a"]] = rows["n"]
    return out
