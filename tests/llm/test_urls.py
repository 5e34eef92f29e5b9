"""URL rules against a plain loop over every rule."""

import random

from staffwatch.llm.urls import build_index, judge, judge_urls, RuleIndex

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("bücher.de", "/ü", "block")]


def by_loop(host, path, rules, default="allow"):
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, default)


def test_longest_rule_wins_like_a_loop_over_all_rules():
    rng = random.Random(1)
    hosts = ["a.example.com", "www.example.com", "x.www.example.com", "example.com", "notexample.com",
             "net", "b.net", "", ".", "bücher.de", "a.bücher.de", "com"]
    paths = ["", "/", "/en/", "/en/1", "/en", "/es/", "/es/x/", "/üb", "/ü"]
    extra = [(h, p, rng.choice(["allow", "block"])) for h in hosts if h.strip(".") for p in paths]
    cases = [(h, p) for h in hosts for p in paths]
    for rules in (RULES, extra, extra[:7]):
        image, forms = build_index(rules)
        got = judge([h for h, _ in cases], [p for _, p in cases], RuleIndex(image), forms, "allow")
        assert [tuple(r) for r in got.itertuples(index=False)] == [by_loop(h, p, rules) for h, p in cases]


def test_equal_digests_are_told_apart_by_their_texts(monkeypatch):
    monkeypatch.setattr("staffwatch.llm.urls.digests", lambda texts: __import__("numpy").full(
        len(texts), 5, dtype="uint64"))
    image, forms = build_index(RULES)
    got = judge(["a.net", "a.org"], ["/es/1", "/es/1"], RuleIndex(image), forms, "allow")
    assert got["rule"].tolist() == ["net/es/", None]


def test_odd_urls(spark):
    rows = [(1, "HTTP://WWW.Example.COM/en/1?q#f", "x"), (2, None, "x"), (3, "no scheme/en/", "x"), (4, "a://b.net", "x"),
            (5, "a://b.net/es/\n?x", "x"), (6, "a://b?c://d.net/es/", "x"), (None, "a://b.net#/es/", "x"), (5, "a://b.net/es/\n?x", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = {tuple(r) for r in judge_urls(pages, RULES).collect()}
    assert got == {
        (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (2, "", "", None, "allow"),
        (3, "", "", None, "allow"), (4, "b.net", "", None, "allow"), (5, "b.net", "/es/\n", "net/es/", "block"),
        (6, "b", "", None, "allow"), (None, "b.net", "", None, "allow")}
    assert judge_urls(pages, RULES).count() == 8
    assert judge_urls(pages.limit(0), RULES).count() == 0
