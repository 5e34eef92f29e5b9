"""Find secrets in texts: those that patterns name, and others that a small network recognises.

Patterns find assignments to names like ``password`` or ``token``, access key ids and long hexadecimal
runs. Every other run of letters and digits is a candidate. A convolutional network reads the candidate's
characters with those before and behind it and gives the probability that it is a secret. It learns from
labelled findings. Part of them is kept back to calibrate the probability, and to set for short and long
candidates the threshold that finds the demanded share of secrets with the fewest false alarms.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KINDS = ("assign", "access", "hex", "learned")
FOUND = "base array<string>, spans array<string>, redacted string"

ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
NAMES = re.compile("passw|secret|token|api_?key")  # what a lower-case text must hold for an assignment
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
LETTERS = r"A-Za-z+/_=.~\-"
# Whole runs with a digit in them; a run is tried from its start only, so long ones cost no more.
CANDIDATE = re.compile(rf"(?<![0-9{LETTERS}])[{LETTERS}]*+[0-9][0-9{LETTERS}]*+")
LEAST_LENGTH, LONG = 8, 20

BEFORE, INSIDE, AFTER, WIDTH = 28, 40, 12, 5  # characters the network sees, and those a filter spans
ENDS = (BEFORE, BEFORE + INSIDE, BEFORE + INSIDE + AFTER)
SYMBOLS = 98  # printable ASCII, white space, any other character, and none

Span = tuple[int, int, str]
Finding = tuple[str, int, int, bool]  # a text, where the candidate starts and ends, whether it is a secret


def plain_spans(text: str) -> list[Span]:
    """What the patterns find: start, end and kind, in order of start, then of kind."""
    found = [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if NAMES.search(text.lower()):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    return ordered(found)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Runs of letters and digits that no taken span touches, without punctuation at their ends."""
    out, spans, at, reached = [], sorted(taken), 0, 0
    for m in CANDIDATE.finditer(text):
        run = m[0].rstrip(".-/+~")
        start = m.end() - len(m[0].lstrip(".-/+~="))
        end = m.start() + len(run)
        if end - start < LEAST_LENGTH or not re.search("[A-Za-z]", run):
            continue
        while at < len(spans) and spans[at][0] < end:
            reached = max(reached, spans[at][1])
            at += 1
        if reached <= start:
            out.append((start, end))
    return out


def view(text: str, start: int, end: int) -> bytes:
    """The candidate with its surroundings as symbols; of a long one the first and last characters."""
    inside = text[start:end]
    if len(inside) > INSIDE:
        inside = inside[: INSIDE - 10] + inside[-10:]
    code = lambda s: bytes(ord(c) - 31 if " " <= c <= "~" else 96 if c.isspace() else 97 for c in s)
    return (code(text[max(0, start - BEFORE) : start]).rjust(BEFORE, b"\0") + code(inside).ljust(INSIDE, b"\0")
            + code(text[end : end + AFTER]).ljust(AFTER, b"\0"))


@dataclass
class SecretModel:
    """Filters over characters, the strongest answer of each before, in and behind the candidate, two layers."""

    filters: np.ndarray  # width x symbols x filters
    hidden: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)  # calibration: slope and shift of the logit
    thresholds: dict[bool, float] = field(default_factory=lambda: {False: 0.5, True: 0.5})  # by "is long"

    def forward(self, seen: np.ndarray):
        n = seen.shape[1] - WIDTH + 1
        answers = sum(self.filters[k][seen[:, k : k + n]] for k in range(WIDTH))
        starts = (0, *ENDS[:2])
        where = np.stack([answers[:, a : min(b, n)].argmax(1) + a for a, b in zip(starts, ENDS)], 1)
        pooled = np.maximum(np.take_along_axis(answers, where.reshape(len(seen), -1, answers.shape[2]), 1), 0)
        flat = np.concatenate([pooled.reshape(len(seen), -1), np.ones((len(seen), 1), np.float32)], 1)
        inner = np.concatenate([np.maximum(flat @ self.hidden, 0), np.ones((len(seen), 1), np.float32)], 1)
        return where, flat, inner, inner @ self.out

    def probability(self, views: Sequence[bytes]) -> np.ndarray:
        seen = np.frombuffer(b"".join(views), np.uint8).reshape(-1, ENDS[2])
        logits = np.concatenate([self.forward(some)[3] for some in np.array_split(seen, len(seen) // 256 + 1)])
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -50, 50)))

    def secrets(self, text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        if not spans:
            return []
        chance = self.probability([view(text, *s) for s in spans])
        return [s for s, p in zip(spans, chance) if p >= self.thresholds[s[1] - s[0] >= LONG]]


def fit(findings: Sequence[Finding], least_recall: float = 0.95, n_filters: int = 32, inner: int = 16,
        epochs: int = 8, rate: float = 0.003, batch: int = 64, seed: int = 3) -> SecretModel:
    """Train on four fifths of the findings; the rest calibrates and sets the thresholds."""
    rng = np.random.default_rng(seed)
    seen = np.frombuffer(b"".join(view(t, a, b) for t, a, b, _ in findings), np.uint8).reshape(-1, ENDS[2])
    truth = np.array([f[3] for f in findings], np.float32)
    is_long = np.array([b - a >= LONG for _, a, b, _ in findings])
    order = rng.permutation(len(findings))
    check, learn = order[: len(order) // 5], order[len(order) // 5 :]
    model = SecretModel(rng.normal(0, 0.2, (WIDTH, SYMBOLS, n_filters)).astype(np.float32),
                        rng.normal(0, 0.1, (3 * n_filters + 1, inner)).astype(np.float32),
                        rng.normal(0, 0.1, inner + 1).astype(np.float32))
    weights = [model.filters, model.hidden, model.out]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step, rows in enumerate(r for _ in range(epochs) for r in np.array_split(rng.permutation(learn), len(learn) // batch + 1)):
        where, flat, inside, logits = model.forward(seen[rows])
        off = ((1 / (1 + np.exp(-logits)) - truth[rows]) / len(rows)).astype(np.float32)
        back = np.outer(off, model.out[:-1]) * (inside[:, :-1] > 0)
        pooled = ((back @ model.hidden[:-1].T) * (flat[:, :-1] > 0)).reshape(where.shape)
        # Only the characters under each filter's strongest answer take part.
        f = np.broadcast_to(np.arange(n_filters), where.shape)
        r = np.arange(len(rows))[:, None, None]
        grown = np.stack([np.bincount((seen[rows][r, where + k].astype(np.int64) * n_filters + f).ravel(), pooled.ravel(),
                                      SYMBOLS * n_filters).reshape(SYMBOLS, n_filters) for k in range(WIDTH)])
        for w, (mean, square), slope in zip(weights, moments, (grown, flat.T @ back, inside.T @ off)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8)
    logits = model.forward(seen[check])[3]
    model.scale = calibrated(logits, truth[check])
    chance = 1 / (1 + np.exp(-np.clip(model.scale[0] * logits + model.scale[1], -50, 50)))
    for long in (False, True):
        secret, other = (np.sort(chance[(truth[check] == t) & (is_long[check] == long)]) for t in (1, 0))
        if len(secret):
            model.thresholds[long] = threshold(secret, other, least_recall)
    return model


def threshold(secret: np.ndarray, other: np.ndarray, least_recall: float) -> float:
    """Where the demanded share of secrets is found with the fewest false alarms.

    All cuts between two neighbouring harmless findings raise the same false alarms; of these the one
    halfway to the next secret is taken. It is never below one half.
    """
    highest = secret[int((1 - least_recall) * len(secret))]
    below = float(other[other < highest].max(initial=0.0))
    return max(0.5, (below + float(secret[secret > below][0])) / 2)


def calibrated(logits: np.ndarray, truth: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and shift that make the logits' probabilities match how often they are right."""
    slope, shift, size = 1.0, 0.0, max(float(np.abs(logits).max(initial=1)), 1.0)
    for _ in range(steps):
        off = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -50, 50))) - truth
        slope -= float((off * logits).mean()) / size
        shift -= float(off.mean())
    return max(slope, 0.05), shift


# --- labelled findings made by rule -----------------------------------------------------------

# What people write before a secret, and before runs that only look like one.
TELLING = ("pwd=", "pass: ", "password is ", "passphrase ", "my password: ", "login with ", "auth_token ", "Authorization: Bearer ",
           "client secret ", "secret is ", "private key ", "credentials: ", "access key ", "api key is ", "--token ", "TOKEN ",
           "key='", "signing key: ", "api-key: ", "unlock code ", "token is ", "auth=", "PASSWD ", "webhook secret ")
HARMLESS = ("commit ", "file ", "see ", "version ", "order ", "id ", "ref ", "model ", "page ", "at ", "sha1 of ", "release ",
            "invoice ", "https://", "http://www.", "on ", "the ", "build ", "room ", "item ", "checksum ", "doc ", "mail ", "")
PREFIXES = ("ghp_", "gho_", "sk_live_", "sk-", "xoxb-", "AIza", "glpat-", "ASIA", "npm_", "SG.", "eyJ")
FILES = ("pdf", "html", "csv", "txt", "png", "json", "com", "org", "zip", "parquet")


def example_findings(n: int = 8000, seed: int = 11) -> list[Finding]:
    """Made-up findings, half of them secrets, each within a few made-up words."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    text = lambda chars, a, b: "".join(chars[i] for i in rng.integers(0, len(chars), int(rng.integers(a, b + 1))))
    mixed, vowels, others = string.ascii_letters + string.digits, "aeiouéü", "bcdfghlmnprstvw"
    word = lambda: "".join(pick(others) + pick(vowels) for _ in range(int(rng.integers(1, 5))))
    plain = lambda: "".join(pick("bcdfghlmnprst") + pick("aeiou") for _ in range(int(rng.integers(2, 6))))
    number = lambda a, b: str(int(rng.integers(a, b)))
    secrets = (lambda: text(mixed, 12, 44), lambda: text(mixed + "+/", 20, 60) + pick(("", "=", "==")),
               lambda: pick(PREFIXES) + text(mixed, 16, 40), lambda: text(string.hexdigits[:16], 10, 23),
               lambda: plain().title() + number(10, 99999) + pick(("", "_", "-x", "=")), lambda: text(mixed + "_-", 10, 30))
    likely = lambda: f"{plain()}{pick('._-')}{number(1, 9999)}"
    harmless = (lambda: f"{likely()}@{plain()}{number(1, 99)}.{plain()}.com", lambda: f"{plain()}.{pick(FILES)}/{plain()}/{number(1, 99999)}",
                lambda: f"{likely()}.{pick(FILES)}", lambda: f"20{number(10, 30)}-0{number(1, 9)}-{number(10, 28)}T{number(10, 23)}",
                lambda: f"v{number(0, 20)}.{number(0, 20)}.{number(0, 99)}-{plain()}", lambda: f"{plain()}{number(1, 999)}",
                lambda: f"{plain()}/{plain()}{number(1, 99)}/{plain()}", lambda: f"{plain().upper()}-{number(100, 99999)}",
                lambda: text(string.hexdigits[:16], 8, 23), lambda: "-".join(text(string.hexdigits[:16], k, k) for k in (8, 4, 4, 4, 12)),
                lambda: f"{number(100, 9999)}{pick(('kg', 'km', 'px', 'th', 'MB'))}/{plain()}", lambda: "=" * 5 + plain() + number(1, 9) + "=" * 5)
    out: list[Finding] = []
    while len(out) < n:
        secret = len(out) % 2 == 0
        kind = int(rng.integers(len(secrets if secret else harmless)))
        # A secret of a known form needs no telling words; others do, as any run could stand alone.
        # An address is no secret, whatever stands before it.
        telling = rng.random() < 0.5 if kind == (2 if secret else 0) else secret
        before = " ".join(word() for _ in range(6)) + pick((" ", ". ", "\n", ", "))
        before += (pick(TELLING) if telling else pick(HARMLESS)) + pick(("", "", "", '"', "'", "`"))
        whole = before + (secrets if secret else harmless)[kind]() + pick((" ", ". ", '" ', "\n", ", ")) + word() + " " + word()
        found = [s for s in candidates(whole, []) if s[1] > len(before)]
        if found:
            out.append((whole, *found[0], secret))
    return out


@lru_cache(1)
def default_model() -> SecretModel:
    return fit(example_findings())


# --- on documents -----------------------------------------------------------------------------

def redact(text: str, spans: list[Span]) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping ones count as the first."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secrets_of(text: Column, model: SecretModel) -> Column:
    """A struct per text: ``base`` (spans of the patterns), ``spans`` (all) and ``redacted``."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shown = lambda spans: [f"{kind}:{a}:{b}" for a, b, kind in spans]
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                base = plain_spans(text)
                spans = ordered(base + [(*s, "learned") for s in sent.value.secrets(text, candidates(text, base))])
                rows.append((shown(base), shown(spans), redact(text, spans) if spans else None))
            yield pd.DataFrame(rows, columns=["base", "spans", "redacted"])

    return F.pandas_udf(found, FOUND)(text)


def find_secrets(docs: DataFrame, model: SecretModel | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``base``, ``spans`` and ``redacted``.

    Spans read ``kind:start:end`` in code points, end exclusive. Without a ``model`` the one trained on
    the example findings judges. Null and empty texts hold nothing; ``redacted`` is null where there is
    nothing to hide. Repeated rows are judged each, keys may be null, other columns are ignored, and an
    empty table gives no rows.
    """
    return (docs.select(F.col(key), secrets_of(F.col(text), model or default_model()).alias("found"))
            .select(key, "found.base", "found.spans", "found.redacted"))
