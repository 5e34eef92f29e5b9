"""Daily loads from landing CSV folders equal the full loads over the same days."""

import datetime as dt
import os
import shutil
import tempfile

import pyspark.sql.functions as F
import pytest

from oracle import rows_of_spark
from staffwatch.operators import employees, leave, messages, timeframes
from staffwatch.plans import daily
from staffwatch.sources.feeds import FEED_CSV_SCHEMAS, read_table, read_word_files


def write_landing(feed_df, feed, root, days):
    """Lay out stored feed rows as landing CSV folders, one folder per day (test input)."""
    cols = [f.name for f in FEED_CSV_SCHEMAS[feed].fields]
    for d in days:
        (feed_df.where(F.col("landed_on") == d).orderBy("seq").select(cols).coalesce(1).write
         .option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(root, feed, d.isoformat())))
    return [os.path.join(root, feed, d.isoformat()) for d in days]


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _days(df, n=None):
    days = sorted(r[0] for r in df.select("landed_on").distinct().collect())
    return days[:n] if n else days


def test_daily_loads_equal_full_loads(spark, small):
    landing, wh = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    feeds = {f: read_table(spark, small, f"{f}_feed") for f in FEED_CSV_SCHEMAS}
    for i, path in enumerate(write_landing(feeds["holiday"], "holiday", landing, _days(feeds["holiday"]))):
        daily.load_holiday_year(spark, path, wh, "First Load" if i == 0 else "Incremental")
    for i, path in enumerate(write_landing(feeds["quota"], "quota", landing, _days(feeds["quota"]))):
        daily.load_quota_year(spark, path, wh, "First Load" if i == 0 else "Incremental")
    emp_days, tf_days, leave_days = _days(feeds["emp"], 4), _days(feeds["timeframe"], 4), _days(feeds["leave"], 6)
    for i, path in enumerate(write_landing(feeds["emp"], "emp", landing, emp_days)):
        daily.load_employee_day(spark, path, wh, "First Load" if i == 0 else "Incremental")
    tf_paths = write_landing(feeds["timeframe"], "timeframe", landing, tf_days)
    for i, path in enumerate(tf_paths):
        daily.load_timeframe_day(spark, path, wh, "First Load" if i == 0 else "Incremental")
    daily.load_timeframe_day(spark, tf_paths[-1], wh, "Incremental")  # a rerun changes nothing
    for i, path in enumerate(write_landing(feeds["leave"], "leave", landing, leave_days)):
        daily.load_leave_day(spark, path, wh, "First Load" if i == 0 else "Incremental")

    emp_expect = employees.load_employees(feeds["emp"].where(F.col("landed_on").isin(emp_days)))
    assert rows_of_spark(spark.read.parquet(os.path.join(wh, "employees")).select("emp_id", "emp_name", "age")) \
        == rows_of_spark(emp_expect)
    tf_expect = timeframes.build_history(feeds["timeframe"].where(F.col("landed_on").isin(tf_days)))
    assert rows_of_spark(daily.read_history(spark, wh)) == rows_of_spark(tf_expect)
    lv_expect = leave.load_leave(feeds["leave"].where(F.col("landed_on").isin(leave_days)),
                                 leave.holiday_dates(feeds["holiday"]))
    assert rows_of_spark(daily.read_leave(spark, wh)) == rows_of_spark(lv_expect)
    q = spark.read.parquet(os.path.join(wh, "quota")).select("emp_id", "quota_year", "leave_quota")
    assert rows_of_spark(q) == rows_of_spark(leave.load_quota(feeds["quota"]).drop("landed_on"))
    runs = spark.read.parquet(os.path.join(wh, "run_log"))
    assert runs.where("status = 'Success'").count() == runs.count() > 0

    seed = daily.export_ledger_seed(spark, wh)
    assert seed.count() == tf_expect.where("status = 'ACTIVE'").count()
    assert seed.where("strike_cnt <> 0 OR status <> 'ACTIVE'").count() == 0
    daily.publish_daily_reports(spark, wh, leave_days[-1])
    notices = daily.publish_quota_notices(spark, wh, "2024-02-01")
    daily.publish_quota_notices(spark, wh, "2024-02-01")
    assert spark.read.text(os.path.join(wh, "notices")).count() == notices.count()


def test_missing_folders_are_logged_as_failed_and_empty_days_succeed(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    wh, day = os.path.join(root, "wh"), os.path.join(root, "leave", "2024-01-02")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        daily.load_leave_day(spark, day, wh, "First Load")
    os.makedirs(day)
    with open(os.path.join(day, "empty.csv"), "w") as file:  # made up: a header without rows
        file.write(",".join(f.name for f in FEED_CSV_SCHEMAS["leave"].fields) + "\n")
    daily.load_leave_day(spark, day, wh, "First Load")
    log = spark.read.parquet(os.path.join(wh, "run_log")).orderBy("run_id").collect()
    assert [r.status for r in log] == ["Failed", "Success"]


def test_salary_changes_apply_once_and_only_after_their_load(spark):
    wh = tempfile.mkdtemp(prefix="wh-")
    day, today = dt.date(2024, 3, 5), dt.datetime.now(dt.timezone.utc).date()
    seed = [(1, "Lead", 1000), (2, "Lead", 1000), (3, "Clerk", 500)]
    spark.createDataFrame(seed, "emp_id long, designation string, salary long").write.parquet(f"{wh}/ledger_seed")
    # One strike each for 1, 2 and the unknown sender 9; made up for the test.
    struck = spark.createDataFrame([(e, dt.datetime(2024, 3, 2)) for e in (1, 2, 9)], "emp_id long, strike_time timestamp")
    landed = os.path.join(wh, "landing", day.isoformat())
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        daily.load_timeframe_day(spark, landed, wh, "First Load")
    with pytest.raises(RuntimeError, match="no successful"):
        daily.apply_salary_changes(spark, wh, struck, day, loaded_on=today)
    os.makedirs(landed)
    with open(os.path.join(landed, "changes.csv"), "w") as file:
        file.write("emp_id,designation,start_date,end_date,salary\n1,Head,1709596800,,900\n2,Head,1709596800,,1800\n"
                   "4,Clerk,1709596800,,700\n9,Guard,1709596800,,300\n")
    daily.load_timeframe_day(spark, landed, wh, "First Load")
    for _ in range(2):
        daily.apply_salary_changes(spark, wh, struck, day, loaded_on=today)
        # 1 already earns 900 after its strike; 2 earns 1800 net of one strike, so 2000 before it.
        assert rows_of_spark(daily.read_salary_ledger(spark, wh, day)) == [
            (1, "Lead", 1000), (2, "Head", 2000), (3, "Clerk", 500), (4, "Clerk", 700), (9, "Guard", 300)]
    snapshot = spark.read.parquet(f"{wh}/ledger_snapshot").select("emp_id", "active_salary", "strike_cnt")
    assert rows_of_spark(snapshot) == [(1, 900, 1), (2, 900, 1), (3, 500, 0), (9, None, 1)]


def test_word_files_read_like_the_stored_lines(spark):
    root = tempfile.mkdtemp(prefix="words-")
    for name, text in {"vocab_words.json": '["a", "b"]\n\n["c"]\n', "reserved_words.json": '["b"]'}.items():
        with open(os.path.join(root, name), "w") as file:
            file.write(text)
    lines = read_word_files(spark, root)
    assert rows_of_spark(lines) == [("reserved_words.json", 1, '["b"]'), ("vocab_words.json", 1, '["a", "b"]'),
                                    ("vocab_words.json", 3, '["c"]')]
    assert rows_of_spark(messages.vocabulary_words(lines)) == [
        ("marked", "b"), ("vocab", "a"), ("vocab", "b"), ("vocab", "c")]


def test_bad_word_lines_are_quarantined_with_file_and_number(spark):
    root = tempfile.mkdtemp(prefix="words-")
    lines = {"vocab_words.json": ['["a", "B b", "Cat"]', '["a"] ["x"]', "", '["cAt", 1]', '["cat", ""]', "[]"],
             "reserved_words.json": ['["a", "B b", "CAT", "", "ghost"]', '{"a": 1}', '["x", null]', "['y']", '["z"']}
    for name, text in lines.items():
        with open(os.path.join(root, name), "w") as file:
            file.write("\n".join(text))
    read = read_word_files(spark, root)
    bad = [(r.file_name, r.line_no) for r in messages.word_line_quarantine(read).orderBy("file_name", "line_no").collect()]
    assert bad == [("reserved_words.json", k) for k in (2, 3, 4, 5)] + [("vocab_words.json", k) for k in (2, 4)]
    assert rows_of_spark(messages.check_word_lists(read)) == sorted(
        [("a", True, 1), ("B b", False, 1), ("CAT", False, 2), ("", False, 1), ("ghost", False, 0)], key=repr)
