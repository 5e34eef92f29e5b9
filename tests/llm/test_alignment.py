"""Token alignment against the tokenizers' own output on whole texts, and pairs counted one by one."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from staffwatch.llm.alignment import Block, Tokenizers, align

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no tokenizer files")

# Made up for the test: odd spacing, special tokens as text, other scripts, long words.
PARTS = ["the", " ", "  ", "\n", "\t", "a", "Entwicklung", "é", "文字", "don't", "<|endoftext|>", "<s>", "12", "345", "...", "　",
         "\x00", "\xa0", "🙂", "_", " of", "\r\n", "\x1c", "naïve", "ing", "́", "<0x41>", "}\r", "for", "mation", "\u2003", "\u2028", "\u1680", "\x85"]


@pytest.fixture(scope="module")
def whole():
    """Both tokenizers' ids and the bytes of every token, read apart from the library."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    known = Tokenizers(*(open(f, "rb").read() for f in FILES))
    a_bytes = {i: t for t, i in known.a._mergeable_ranks.items()}
    assert decoders.ByteLevel().decode([a.id_to_token(1000)]).encode() == a_bytes[1000]
    return lambda text: (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text), a_bytes, known.b_bytes)


def groups_of(text, whole):
    a, b, a_bytes, b_bytes = whole(text or "")
    if not text or b"".join(b_bytes[i] for i in b) != (" " + text).encode():
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if at_a <= at_b:
            left.append(a.pop())
            at_a += len(a_bytes[left[-1]])
        else:
            right.append(b.pop())
            at_b += len(b_bytes[right[-1]])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def one_by_one(texts, whole):
    every = [groups_of(t, whole) for t in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in every]
    docs = Counter(p for found in links for p in set(found))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    for groups, found in zip(every, links):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
               sum(docs[p] == most[p[0]] for p in found), sum(docs[p] for p in found),
               hashlib.sha256(shown.encode()).hexdigest() if shown else "")


def test_equals_pairs_counted_one_by_one(spark, whole):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [" ".join(rng.choices(PARTS, k=200)) for _ in range(200)]
    texts += [None, "", " ", "  ", "\n", "x ", "kept ▁ not", "a" * 50_000, "w " * 50_000, "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.selectExpr("*", "doc_id AS block", "text AS links")
    got = {r[0]: tuple(r[1:]) for r in align(docs, *FILES).collect()}
    assert len(got) == len(texts)
    for k, want in enumerate(one_by_one(texts, whole)):
        assert got[k] == want, repr(texts[k][:200])


def test_blocks_of_any_length_give_the_same():
    tok = Tokenizers(*(open(f, "rb").read() for f in FILES))
    assert [x.tolist() for x in Block([], tok).counts.values()] == [[], [], [], []]
    texts = ["in formation", None, "information for all", ""]
    both = Block(texts, tok)
    alone = [Block([t], tok) for t in texts]
    assert both.digests == [b.digests[0] for b in alone]
    assert both.same_docs.tolist() == sum(b.same_docs for b in alone).tolist()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (7, None)], "doc_id long, text string")
    got = sorted(align(docs, *FILES).collect(), key=str)
    assert sorted(r.n_a for r in got) == [0, 2, 2]
    assert {r.count_sum for r in got} == {0, 4}
    assert align(docs.limit(0), *FILES).collect() == []
