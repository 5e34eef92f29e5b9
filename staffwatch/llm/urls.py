"""Judge URLs by host and path rules held in a sorted array of 64-bit digests.

A rule is a host and a path prefix; it covers the host, its subdomains and every path that
starts with its path. All rules go into one file image: their xxHash keys in ascending order,
then their full texts. Executors memory-map that image, look up every form a URL's rule could
have by vectorised binary search, and compare the full text, so a digest collision never decides.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ENTRY = np.dtype([("key", "<u8"), ("start", "<u8"), ("host", "<u4"), ("path", "<u4"), ("allow", "u1")])


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def digests(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts),
                       dtype=np.uint64, count=len(texts))


def build_index(rules: Sequence[tuple[str, str, str]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The file image of ``(host, path, "allow" | "block")`` rules, and the forms they take.

    A form is a number of host labels and a path length in characters; a URL is looked up once
    per form. A later rule for the same host and path replaces an earlier one.
    """
    merged = {(host.lower().strip("."), path): verdict for host, path, verdict in rules}
    texts = [host + path for host, path in merged]
    raw = [t.encode("utf-8") for t in texts]
    table = np.zeros(len(merged), ENTRY)
    table["key"] = digests(texts)
    table["start"] = np.cumsum([0, *map(len, raw)])[:-1]
    table["host"] = [len(host.encode()) for host, _ in merged]
    table["path"] = [len(path.encode()) for _, path in merged]
    table["allow"] = [v == "allow" for v in merged.values()]
    image = (np.uint64(len(table)).tobytes() + table[np.argsort(table["key"], kind="stable")].tobytes()
             + b"".join(raw))
    return image, sorted({(host.count(".") + 1, len(path)) for host, path in merged})


class RuleIndex:
    """A memory-mapped rule image; the file has no name and goes when the mapping does."""

    def __init__(self, image: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(image)
            file.flush()
            mapped = np.memmap(file, dtype=np.uint8, mode="r")
        n = int(mapped[:8].view("<u8")[0])
        self.table = mapped[8 : 8 + n * ENTRY.itemsize].view(ENTRY)
        self.keys = np.ascontiguousarray(self.table["key"])
        self.texts = mapped[8 + n * ENTRY.itemsize :]

    def find(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Row of the rule with exactly this host and path, or -1."""
        found = np.full(len(hosts), -1)
        keys = digests([h + p for h, p in zip(hosts, paths, strict=True)])
        at = np.searchsorted(self.keys, keys)
        for i in np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == keys)):
            want, j = (hosts[i].encode(), paths[i].encode()), at[i]
            while j < len(self.keys) and self.keys[j] == keys[i]:
                rule = self.table[j]
                start, mid = int(rule["start"]), int(rule["start"]) + int(rule["host"])
                if want == (self.texts[start:mid].tobytes(),
                            self.texts[mid : mid + int(rule["path"])].tobytes()):
                    found[i] = j
                    break
                j += 1
        return found


def judge(hosts: Sequence[str], paths: Sequence[str], index: RuleIndex,
          forms: Sequence[tuple[int, int]], default: str) -> pd.DataFrame:
    """The longest rule that covers each host and path, with its verdict."""
    rule, verdict = np.full(len(hosts), None, object), np.full(len(hosts), default, object)
    longest = np.full(len(hosts), -1)
    labels = [h.split(".") for h in hosts]
    for count, length in forms:
        fits = [i for i, (parts, path) in enumerate(zip(labels, paths, strict=True))
                if len(parts) >= count and len(path) >= length]
        if not fits:
            continue
        ends = [".".join(labels[i][-count:]) for i in fits]
        heads = [paths[i][:length] for i in fits]
        for i, host, path, j in zip(fits, ends, heads, index.find(ends, heads), strict=True):
            # Of two rules of one length the one with the longer host is met last and wins.
            if j >= 0 and len(host) + length >= longest[i]:
                longest[i], rule[i] = len(host) + length, host + path
                verdict[i] = "allow" if index.table[j]["allow"] else "block"
    return pd.DataFrame({"rule": rule, "verdict": verdict})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: ``key``, host, path, the winning rule (null if none fits) and the verdict.

    A null URL or one without ``://`` has an empty host and path and gets ``default``, as does a
    URL that no rule covers. Repeated rows are judged alike, extra columns are ignored, and an
    empty table gives no rows. The rule list is the caller's own and reaches each executor once.
    """
    image, forms = build_index(rules)
    sent = pages.sparkSession.sparkContext.broadcast(image)

    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(sent.value)
        for hosts, paths in batches:
            yield judge(hosts.tolist(), paths.tolist(), index, forms, default)

    judged = F.pandas_udf(judged, "rule string, verdict string")
    return (pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
            .withColumn("judged", judged("host", "path"))
            .select(key, "host", "path", "judged.rule", "judged.verdict"))
