"""Benchmark passages in training texts against a search for every window."""

import random
import re
import time

from staffwatch.llm.decontaminate import SuffixAutomaton, decontaminate, find_contamination, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_search(text, items, window):
    words, hit, names = WORD.findall(text), set(), set()
    for name, item in items:
        item = WORD.findall(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == item[k : k + size]:
                    hit.update(range(i, i + size))
                    names.add(name)
    return sorted(hit), names


def test_scan_equals_a_search_for_every_window():
    rng = random.Random(2)
    for trial in range(400):
        letters = "abü"[: rng.randint(1, 3)]
        some = lambda n: " ".join(rng.choices(letters, k=rng.randint(0, n)))
        items = [(str(i), some(9)) for i in range(rng.randint(0, 5))]
        automaton = SuffixAutomaton([(n, t.encode()) for n, t in items], window=4)
        for _ in range(5):
            text = some(25)
            hit, names = automaton.scan(words_of(text.encode()))
            assert (hit.nonzero()[0].tolist(), names) == by_search(text, items, 4), (items, text)


def test_spans_are_cut_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(5, passage), (5, passage), (6, None), (7, "..."), (None, "zulu yankee")],
                                  "item_id long, text string")
    rows = [(1, "Ä start. " + passage.upper().replace(" ", ", ") + "! And " + "more " * 12, "a"),
            (2, passage, "a"), (3, None, "a"), (4, "", "a"), (5, "one two three four five six seven eight nine.", None),
            (6, "x y z a b Zulu-Yankee c", "a"), (6, "x y z a b Zulu-Yankee c", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    got = [tuple(r) for r in find_contamination(docs, items).collect()]
    assert got == [(1, 26, 11, ["5"]), (2, 11, 11, ["5"]), (3, 0, 0, []), (4, 0, 0, []), (5, 9, 0, []),
                   (6, 8, 2, []), (6, 8, 2, [])]
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text) for r in kept.collect()] == [
        (1, "Ä start. ! And " + "more " * 12), (3, None), (4, ""), (5, rows[4][1]), (6, "x y z a b  c"), (6, "x y z a b  c")]
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_slices_of_items_find_what_one_automaton_finds(spark):
    rng = random.Random(6)
    some = lambda n: " ".join(rng.choices("abcdef", k=n))
    items = spark.createDataFrame([(i, some(rng.randint(0, 9))) for i in range(40)], "item_id long, text string")
    docs = spark.createDataFrame([(i, some(rng.randint(0, 60)), "x") for i in range(50)] + [(7, None, None)],
                                 "doc_id long, text string, found string")
    for find in (find_contamination, decontaminate):
        whole = [tuple(r) for r in find(docs, items, 5).collect()]
        sliced = [tuple(r) for r in find(docs, items, 5, slice_bytes=150).collect()]
        assert sorted(whole, key=repr) == sorted(sliced, key=repr) and whole


def test_time_grows_with_the_words_of_a_text():
    automaton = SuffixAutomaton([("1", b"again " * 100_000), ("2", b"again more")])
    start = time.process_time()
    hit, names = automaton.scan([b"again"] * 100_000)
    assert hit.all() and names == {"1"} and time.process_time() - start < 20
