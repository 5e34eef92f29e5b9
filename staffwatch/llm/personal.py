"""Find personal data in texts, plainly written or disguised, at its exact place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern and check rule.
Disguised ones are first undone: look-alike characters become ASCII, spelled digits become
digits, and forms like ``(at)`` or `` dot `` become ``@`` and ``.``. The rewriting keeps, for every
character it emits, the source characters it stands for, so what is found in the rewritten text
maps back to a span of the original.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
FOUND = "base array<string>, spans array<string>, redacted string"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# An address never starts inside a run of digits: its first part would match from the run's start.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαορνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                            "aeopcyxijsdhqwABEKMHOPCTYXIJSaopviABEZHIKMNOPTYX")
LOOK_ALIKES |= {0xFEE0 + c: c for c in range(0x21, 0x7F)}  # full-width forms of ASCII
LOOK_ALIKES |= {first + d: 48 + d for first in (0x660, 0x6F0, 0x966) for d in range(10)}
LOOK_ALIKES |= {0x130: 73, 0x131: 105, 0x17F: 115, 0x212A: 75}  # other cases of I, i, s and K
LOOK_ALIKES |= {0xFE6B: 64, 0x2024: 46, 0x3002: 46, 0x2010: 45, 0x2011: 45, 0x2013: 45, 0xA0: 32}
DIGIT_WORDS = dict(zero="0", one="1", two="2", three="3", four="4", five="5", six="6", seven="7",
                   eight="8", nine="9")
WORDS = "|".join(DIGIT_WORDS)
OPEN, CLOSE = r"[\[({<]\s{0,3}", r"\s{0,3}[\])}>]"
DOT = rf"(?:\s{{0,3}}{OPEN}(?:dot|\.){CLOSE}\s{{0,3}}|\s{{0,2}}\x20dot\x20\s{{0,2}})"
# A name that looks like the first part of an address may also stand before a plainly written host.
NAME_BEFORE = re.compile(r"[A-Za-z0-9][._][A-Za-z][A-Za-z0-9]{0,40}\Z")
HOST = r"(?:[A-Za-z0-9-]{1,63}\.){1,4}[A-Za-z]{2,}"
DISGUISE = re.compile(
    rf"(?P<hidden>[\u200b-\u200d\u2060\ufeff\xad])"
    rf"|(?P<at>\s{{0,3}}{OPEN}(?:at|@){CLOSE}\s{{0,3}}|(?<=[A-Za-z0-9])\s{{1,3}}at\s{{1,3}}(?=[A-Za-z0-9-]{{1,63}}{DOT}))"
    rf"|(?P<named>(?<=[A-Za-z0-9])\s{{1,3}}at\s{{1,3}}(?={HOST}))"
    rf"|(?P<dot>(?<=[A-Za-z0-9]){DOT}(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|(?:{WORDS})\b))"
    rf"|\b(?P<digit>{WORDS})\b(?:[\x20-]{{1,2}}(?=[0-9]|(?:{WORDS})\b))?", re.IGNORECASE)
# What a lower-case text must hold for any rewriting to matter.
CUE = re.compile(rf"{OPEN}(?:at|@|dot|\.){CLOSE}|plus\s{{1,3}}(?:[0-9]|{WORDS})"
                 r"|[._][a-z][a-z0-9]{0,40}\s{1,3}at\s{1,3}[a-z0-9-]{1,63}\.[a-z0-9]")
# A spelled digit matters beside another digit, with only what may part digits in between.
GAP = r"[\x20().-]+"
SPELLED = re.compile(rf"(?:{WORDS}){GAP}(?:{WORDS}|[0-9])|[0-9]{GAP}(?:{WORDS})")
ODD = re.compile("[\u200b-\u200d\u2060\ufeff\xad" + "".join(map(chr, sorted(LOOK_ALIKES))) + "]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[Span]:
    """Personal data as written: start, end and kind, in order of start, then of kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text)
                  if all(len(p) <= 3 and int(p) <= 255 for p in
                         (p.lstrip("0") or "0" for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in PHONE.finditer(text)
                      if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The rewritten text and, per character of it, the start and end of its source."""
    text = text.translate(LOOK_ALIKES)
    out, starts, ends, at = [], [], [], 0
    for m in DISGUISE.finditer(text):
        if m.lastgroup == "named" and not NAME_BEFORE.search(text[max(0, m.start() - 90) : m.start()]):
            continue
        out.append(text[at : m.start()])
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        kind, at = m.lastgroup, m.end()
        if kind != "hidden":
            out.append({"at": "@", "named": "@", "dot": ".", "plus": "+"}.get(kind) or DIGIT_WORDS[m["digit"].lower()])
            starts.append(m.start())
            ends.append(m.end("digit") if kind == "digit" else m.end())
    out.append(text[at:])
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join(out), starts, ends


def is_disguised(text: str) -> bool:
    if not text.isascii() and ODD.search(text):
        return True
    low = text.lower()
    return bool(" dot " in low or CUE.search(low) or SPELLED.search(low))


def all_spans(text: str, plain: list[Span]) -> list[Span]:
    """The plain spans and those that appear only once disguises are undone."""
    if not is_disguised(text):
        return plain
    written, starts, ends = undisguise(text)
    extra = [(starts[a], ends[b - 1], kind) for a, b, kind in plain_spans(written)]
    # Of the plain spans that start before an extra one ends, none may reach into it.
    opened = [a for a, _, _ in plain]
    reach = [0, *accumulate((b for _, b, _ in plain), max)]
    extra = [s for s in extra if reach[bisect_left(opened, s[1])] <= s[0]]
    return sorted({*plain, *extra}, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping ones the first."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(text: Column) -> Column:
    """A struct per text: ``base`` (plain spans), ``spans`` (all) and ``redacted``.

    Spans read ``kind:start:end`` in code points, end exclusive. A null or empty text has none;
    ``redacted`` is null where there is nothing to hide.
    """
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shown = lambda spans: [f"{kind}:{a}:{b}" for a, b, kind in spans]
        for texts in batches:
            rows = []
            for text in texts:
                plain = plain_spans(text or "")
                spans = all_spans(text or "", plain)
                rows.append((shown(plain), shown(spans), redact(text, spans) if spans else None))
            yield pd.DataFrame(rows, columns=["base", "spans", "redacted"])

    return F.pandas_udf(found, FOUND)(text)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key, base, spans, redacted``; other columns are ignored."""
    return (docs.select(F.col(key), personal_data(F.col(text)).alias("found"))
            .select(key, "found.base", "found.spans", "found.redacted"))
