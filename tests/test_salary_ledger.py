"""Salary changes folded at once equal the daily job's steps, one day after the other."""

import datetime as dt
import random

from oracle import rows_of_spark
from staffwatch.operators import strikes as ops

UTC = dt.timezone.utc


def made_up(spark):
    """Strikes near 07:00 and month starts, and salary changes of which some equal the cut salary."""
    rng = random.Random(4)
    times = [dt.datetime(2024, m, d, 7, 0, 0, us, UTC) for m in (1, 2, 3) for d in (1, 2, 28) for us in (0, 1)]
    times += [dt.datetime(2024, m, 1, tzinfo=UTC) for m in (2, 3)]
    struck = [(0, k, rng.choice([1, 1, 1, 2, 3, 9]), rng.choice(times)) for k in range(45)]
    days = [dt.date(2024, m, d) for m in (1, 2, 3) for d in (1, 2, 28)]
    changes = [(day, e, rng.choice(["a", "b", None]), rng.choice([900, 1000, 810, 729, None]))
               for day in days for e in (1, 2, 3, 4, 9) if rng.random() < 0.7]
    return (spark.createDataFrame(struck, "msg_partition int, msg_offset long, emp_id long, strike_time timestamp"),
            spark.createDataFrame(changes, "landed_on date, emp_id long, designation string, salary long"), days)


def test_counts_on_days_equal_the_ledger_at_seven(spark):
    strikes, _, days = made_up(spark)
    employees = spark.createDataFrame([(e,) for e in (1, 2, 3, 4, 9)], "emp_id long")
    asked = employees.crossJoin(spark.createDataFrame([(d,) for d in days], "day date"))
    got = {(r.emp_id, r.day): r.strike_cnt for r in ops.counts_on_days(strikes, asked).collect()}
    assert len(got) == 5 * len(days)
    for day in days:
        at = dt.datetime.combine(day, dt.time(7), UTC)
        want = {r.emp_id: r.strike_cnt for r in ops.monthly_counts(ops._until(strikes, at), at).collect()}
        assert {e: got[e, day] for e in (1, 2, 3, 4, 9)} == {e: want.get(e, 0) for e in (1, 2, 3, 4, 9)}, day


def test_changes_folded_at_once_equal_a_replay_by_day(spark):
    strikes, changes, days = made_up(spark)
    seed = spark.createDataFrame([(1, "x", 1000), (2, "x", 1000), (3, "y", None), (5, "z", 1)], "emp_id long, designation string, salary long")
    stored = seed
    for day in days:
        before = ops.stored_ledger(stored, strikes, dt.datetime.combine(day, dt.time(7), UTC))
        after = ops.reconcile_salaries(before, changes.where(f"landed_on = '{day}'")).select(seed.columns)
        stored = spark.createDataFrame(after.collect(), seed.schema)
    at_once = ops.keep_up_salaries(seed, changes, strikes)
    as_of = dt.datetime(2024, 4, 1, tzinfo=UTC)
    assert rows_of_spark(ops.stored_ledger(at_once, strikes, as_of)) == rows_of_spark(ops.stored_ledger(stored, strikes, as_of))
