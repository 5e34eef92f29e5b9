"""The history's states by landing day: starts in any order, and merging day by day."""

import datetime as dt
import random

from oracle import rows_of_spark
from staffwatch.operators import timeframes

FEED = "emp_id long, designation string, start_date long, end_date double, salary int, landed_on date, file_name string, seq long"
DAY = 86_400


def made_up_feed(spark, seed=2, rows=400):
    """Few employees, starts and landing days, so that starts land in every order."""
    rng, first = random.Random(seed), dt.date(2024, 1, 1)
    data = []
    for seq in range(rows):
        start = rng.randint(0, 7) * DAY
        data.append((rng.choice([1, 2, 3, 4, None]), rng.choice(["a", "b", None]), start,
                     rng.choice([None, None, float(start + rng.randint(-1, 9) * DAY)]), rng.choice([1, 2, None]),
                     first + dt.timedelta(days=rng.randint(0, 12)), "f", seq))
    return spark.createDataFrame(data, FEED).where("(emp_id + seq) % 5 < 2")


def test_every_day_holds_the_history_built_by_then(spark):
    for seed in range(3):
        feed = made_up_feed(spark, seed).cache()
        versions = timeframes.history_versions(feed).cache()
        for (day,) in feed.select("landed_on").distinct().collect():
            stands = versions.where("stored_from <= '%s' AND coalesce(stored_until > '%s', true)" % (day, day))
            built = timeframes.build_history(feed.where(f"landed_on <= '{day}'"))
            assert rows_of_spark(stands.select(built.columns)) == rows_of_spark(built), (seed, day)


def test_merging_day_by_day_gives_the_same_versions(spark):
    feed = made_up_feed(spark, rows=120).cache()
    stored = timeframes.history_versions(feed.limit(0))
    for (day,) in sorted(feed.select("landed_on").distinct().collect()):
        touched = feed.where(f"landed_on = '{day}'").select("emp_id").distinct()
        history = timeframes.build_history(feed.where(f"landed_on <= '{day}'").join(touched, "emp_id", "left_semi"))
        for _ in range(2):  # a rerun changes nothing
            merged = timeframes.merge_versions(stored, history, day)
            rest = stored.join(history.select("emp_id").distinct(), "emp_id", "left_anti")
            stored = spark.createDataFrame(rest.unionByName(merged).collect(), stored.schema)
    assert rows_of_spark(stored) == rows_of_spark(timeframes.history_versions(feed))
