"""Personal data: plain finds against the bare patterns, disguised ones at their source place.

All addresses and numbers here are made up for the tests.
"""

import random
import re
import time

from staffwatch.llm import personal
from staffwatch.llm.personal import all_spans, find_personal_data, luhn, plain_spans, redact

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def by_patterns(text):
    count = lambda m: sum(c.isdigit() for c in m[0])
    found = [(m.span(), 0) for m in EMAIL.finditer(text)]
    found += [(m.span(), 1) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.span(), 2) for m in CARD.finditer(text)
              if 12 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))]
    found += [(m.span(), 3) for m in PHONE.finditer(text) if 9 <= count(m) <= 15]
    return [(a, b, ("email", "ip", "card", "phone")[k]) for (a, b), k in sorted(found, key=lambda f: (f[0][0], f[1]))]


def test_plain_finds_equal_the_bare_patterns():
    rng = random.Random(4)
    parts = ["a", "Z9", "@", ".", "-", "+", " ", "1", "25", "300", "0", "4111 1111-1111 1111", "é", "%", "(", "..",
             "@x.y", "10.0.0.1", "+49 (30) 1234-567", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert plain_spans(text) == by_patterns(text), text


def found(text):
    return [(kind, text[a:b]) for a, b, kind in all_spans(text, plain_spans(text))]


def test_disguises_map_back_to_their_source():
    assert found("é write to jo.do [at] mail (dot) example (dot) com now") == [
        ("email", "jo.do [at] mail (dot) example (dot) com")]
    assert found("jo at example dot org.") == [("email", "jo at example dot org")]
    assert found("pаul@exаmple.com") == [("email", "pаul@exаmple.com")]
    assert found("１０.0.0.７ x") == [("ip", "１０.0.0.７")]
    card = "four one one one " + "one " * 11 + "one"
    assert found(f"card {card}, thanks") == [("card", card)]
    assert found("call plus four nine three zero 1234567!") == [("phone", "plus four nine three zero 1234567")]
    assert found("ring +49\u200b30 1234567") == [("phone", "+49\u200b30 1234567")]


def test_a_single_disguise_is_enough():
    assert found("call plus 49 30 1234567") == [("phone", "plus 49 30 1234567")]
    assert found("card 4111 1111 1111 111 one") == [("card", "4111 1111 1111 111 one")]
    assert found("host 10.0.0.one") == [("ip", "10.0.0.one")]
    assert found("ring +49 (30) 1234-ſeven") == [("phone", "+49 (30) 1234-ſeven")]


def test_the_quick_test_never_changes_the_spans(monkeypatch):
    rng = random.Random(5)
    parts = ["4111 1111 1111 111", "+49 30 12345", "10.0.0", "1", "7", "one", "Two", "ſix", "fıve", "plus", "PLUS ", "at",
             "dot", "(at)", "[dot]", "@", ".", "-", "(", ")", " ", " ", " ", "\n", "jo", "mail", "com", "é", "\u200b", " at ", "jo.do", "x_y", "mail.com"]
    texts = ["".join(rng.choices(parts, k=rng.randint(2, 12))) for _ in range(60_000)]
    quick = [all_spans(t, plain_spans(t)) for t in texts]
    monkeypatch.setattr(personal, "is_disguised", lambda text: True)
    for text, spans in zip(texts, quick, strict=True):
        assert spans == all_spans(text, plain_spans(text)), text


def test_a_name_before_a_plain_host():
    assert found("ask jane.doe at example.com today") == [("email", "jane.doe at example.com")]
    assert found("jo_do  at mail.example.org") == [("email", "jo_do  at mail.example.org")]
    assert found("See us at example.com, or section 3.2 at example.com") == []


def test_time_grows_with_the_number_of_finds():
    text = "a@b.cd " * 100_000 + "jo (at) mail.com"
    start = time.process_time()
    assert len(all_spans(text, plain_spans(text))) == 100_001
    assert time.process_time() - start < 20


def test_plain_prose_and_plain_finds_stay():
    for text in ("We met at noon. One dot remained.", "at one two three", "", "look at this (at last)"):
        assert found(text) == []
    text = "a@b.cd and c (at) d.ef"
    assert found(text) == [("email", "a@b.cd"), ("email", "c (at) d.ef")]
    assert redact(text, all_spans(text, plain_spans(text))) == "[email] and [email]"


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a@b.cd", "x"), (3, "w " * 200_000 + "a@b.cd", "x"), (3, "1" * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, r.base) for r in find_personal_data(docs).collect()]
    assert got == [(1, []), (2, []), (None, ["email:0:6"]), (3, ["email:400000:400006"]), (3, [])]
    assert find_personal_data(docs.limit(0)).count() == 0
