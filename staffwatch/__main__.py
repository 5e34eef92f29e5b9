"""Run one job by name: ``python -m staffwatch <job> <tables folder> <output folder>``.

The result is written as Parquet (``--format`` for another writer format). ``--list`` shows
the job names.
"""

from __future__ import annotations

import argparse
import inspect

from staffwatch.plans import leave, messages, runlog, streams, strikes, workforce
from staffwatch.session import build_session

_MODULES = [workforce, leave, messages, strikes, runlog, streams]
_HELPERS = {"history", "timeframe_feed", "leave_table", "quota_table", "words", "parsed",
            "flagged", "strike_events", "strikes", "monthly", "run_log"}


def jobs() -> dict:
    """Every job of the plans modules: public functions of (session, tables folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in _HELPERS or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staffwatch", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    if not (args.tables and args.output):
        parser.error("give the tables folder and the output folder")
    spark = build_session(args.master)
    jobs()[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
