"""Hand-made cases with known answers. All rows below are made up for the tests."""

import datetime as dt

import contextlib
import io

import pytest

from staffwatch.operators import employees, leave, messages, strikes, timeframes
from staffwatch.sources.feeds import FEED_TABLES, MESSAGE_FEED

D = dt.date
UTC = dt.timezone.utc


def T(*a):
    return dt.datetime(*a, tzinfo=UTC)


def epoch(*a):
    return int(T(*a).timestamp())


def feed(spark, name, rows):
    return spark.createDataFrame(rows, FEED_TABLES[name])


def landing(day, seq):
    return (day, f"landing/{day}/f.csv", seq)


# --- employees ----------------------------------------------------------------------------

def test_employee_first_day_last_row_wins(spark):
    rows = [("Ann", 30, 5000000001, *landing(D(2024, 1, 1), 1)),
            ("ANN", 31, 5000000001, *landing(D(2024, 1, 1), 2)),
            ("Ann B", 32, 5000000001, *landing(D(2024, 1, 2), 3)),
            (None, None, None, *landing(D(2024, 1, 2), 4))]
    df = feed(spark, "emp_feed", rows)
    got = employees.load_employees(df).collect()
    assert [(r.emp_id, r.emp_name, r.age) for r in got] == [(5000000001, "ANN", 31)]
    assert employees.employee_quarantine(df).count() == 1
    stored = employees.load_employees(df.where("landed_on = '2024-01-01'"))
    assert employees.append_employees(stored, df.where("landed_on = '2024-01-02'")).count() == 0


# --- salary history -----------------------------------------------------------------------

def tf(emp, des, start, end, sal, day, seq):
    return (emp, des, start, end, sal, *landing(day, seq))


def test_normalize_keeps_best_paid_row(spark):
    rows = [tf(1, "Dev", 1704067200, None, 100, D(2024, 1, 1), 1),
            tf(1, "Lead", 1704067200, None, 120, D(2024, 1, 1), 2)]
    got = timeframes.normalize_day(feed(spark, "timeframe_feed", rows), D(2024, 1, 1)).collect()
    assert [(r.designation, r.start_date, r.salary, r.status) for r in got] == \
        [("Lead", D(2024, 1, 1), 120, "ACTIVE")]


def test_history_closes_superseded_period_and_replay_changes_nothing(spark):
    first = [tf(1, "Dev", 1704067200, None, 100, D(2024, 1, 1), 1),
             tf(1, "Lead", 1704067200, None, 120, D(2024, 1, 1), 2)]
    later = [tf(1, "Manager", 1717200000, None, 150, D(2024, 6, 1), 3)]
    once = feed(spark, "timeframe_feed", first + later)
    twice = feed(spark, "timeframe_feed", first + later + [later[0][:-1] + (4,)])
    for df in (once, twice):
        got = sorted((r.designation, r.start_date, r.end_date, r.status)
                     for r in timeframes.build_history(df).collect())
        assert got == [("Lead", D(2024, 1, 1), D(2024, 6, 1), "INACTIVE"),
                       ("Manager", D(2024, 6, 1), None, "ACTIVE")]


def test_incremental_merge_equals_full_load(spark):
    first = [tf(1, "Dev", epoch(2023, 1, 1), None, 100, D(2024, 1, 1), 1),
             tf(2, "Ops", epoch(2023, 5, 5, 13), float(epoch(2023, 9, 1)), 90, D(2024, 1, 1), 2),
             tf(2, "Ops", epoch(2023, 9, 1), None, 95, D(2024, 1, 1), 3)]
    later = [tf(1, "Lead", epoch(2024, 3, 1, 8), None, 130, D(2024, 3, 2), 4),
             tf(1, "Dev", epoch(2023, 1, 1), float(epoch(2024, 3, 1)), 100, D(2024, 3, 2), 5)]
    stored = timeframes.pick_period_rows(timeframes.valid_periods(feed(spark, "timeframe_feed", first)))
    merged = timeframes.merge_history_picks(stored, feed(spark, "timeframe_feed", later))
    untouched = stored.join(merged.select("emp_id").distinct(), "emp_id", "left_anti")
    incremental = timeframes.chain_periods(untouched.unionByName(merged))
    full = timeframes.build_history(feed(spark, "timeframe_feed", first + later))
    assert sorted(incremental.collect()) == sorted(full.collect())
    # at most one open period per employee, and periods meet
    rows = sorted(full.collect(), key=lambda r: (r.emp_id, r.start_date))
    for a, b in zip(rows, rows[1:]):
        if a.emp_id == b.emp_id:
            assert a.end_date == b.start_date and a.status == "INACTIVE"


def test_quarantine_reasons_in_order(spark):
    rows = [tf(None, "X", None, None, 1, D(2024, 1, 1), 1),
            tf(1, "X", None, None, 1, D(2024, 1, 1), 2),
            tf(1, "X", 200, 100.0, 1, D(2024, 1, 1), 3),
            tf(1, "X", 100, None, None, D(2024, 1, 1), 4)]
    got = sorted((r.seq, r.reason) for r in timeframes.timeframe_quarantine(
        feed(spark, "timeframe_feed", rows)).collect())
    assert got == [(1, "null_emp_id"), (2, "null_start"), (3, "end_before_start")]


# --- calendar and leave -------------------------------------------------------------------

def hol(reason, day, seq):
    return (reason, day, *landing(D(2024, 1, 1), seq))


def test_holidays_and_working_days(spark):
    hf = feed(spark, "holiday_feed", [hol("Xmas", D(2024, 12, 25), 1), hol("Xmas again", D(2024, 12, 25), 2),
                                      hol("Sat", D(2024, 12, 28), 3), hol(None, None, 4)])
    cal = leave.load_holidays(hf).collect()
    assert [(r.holiday_date, r.holiday_year, r.reason) for r in cal] == [(D(2024, 12, 25), 2024, "Xmas")]
    w = spark.range(1).select(leave.working_days(hf, "2024-12-16", "2024-12-31").alias("w")).first().w
    assert w == 11
    months = {r.month_start: r.working_days for r in
              leave.working_days_by_month(hf, "2024-11-01", "2024-12-01").collect()}
    assert months == {D(2024, 11, 1): 21, D(2024, 12, 1): 21}


def lv(emp, day, status, landed, seq):
    return (emp, day, status, *landing(landed, seq))


def test_leave_latest_request_wins_and_skips_nonworking_days(spark):
    hf = feed(spark, "holiday_feed", [hol("Xmas", D(2024, 12, 25), 1)])
    rows = [lv(1, D(2024, 12, 17), "ACTIVE", D(2024, 12, 1), 1),
            lv(1, D(2024, 12, 17), "CANCELLED", D(2024, 12, 2), 2),
            lv(1, D(2024, 12, 21), "ACTIVE", D(2024, 12, 1), 3),
            lv(1, D(2024, 12, 25), "ACTIVE", D(2024, 12, 1), 4),
            lv(1, None, "ACTIVE", D(2024, 12, 1), 5)]
    lf = feed(spark, "leave_feed", rows)
    got = leave.load_leave(lf, leave.holiday_dates(hf)).collect()
    assert [(r.leave_date, r.status, r.leave_year, r.leave_month) for r in got] == \
        [(D(2024, 12, 17), "CANCELLED", 2024, 12)]
    kinds = sorted((r.seq, r.kind) for r in leave.nonworking_requests(lf, leave.holiday_dates(hf)).collect())
    assert kinds == [(3, "weekend"), (4, "holiday")]
    assert [r.reason for r in leave.leave_quarantine(lf).collect()] == ["null_date"]


def test_upsert_replaces_cancelled_leave_only(spark):
    hf = feed(spark, "holiday_feed", [hol("Xmas", D(2024, 12, 25), 1)])
    h = leave.holiday_dates(hf)
    stored_rows = [lv(1, D(2024, 3, 4), "ACTIVE", D(2024, 3, 1), 1),
                   lv(1, D(2024, 3, 5), "ACTIVE", D(2024, 3, 1), 2),
                   lv(2, D(2024, 4, 1), "ACTIVE", D(2024, 3, 1), 3)]
    stored = leave.upsert_leave(spark.createDataFrame([], "emp_id long, leave_date date, status string, "
                                                           "seq long, leave_year int, leave_month int"),
                                feed(spark, "leave_feed", stored_rows), h)
    batch = feed(spark, "leave_feed", [lv(1, D(2024, 3, 5), "CANCELLED", D(2024, 3, 3), 9)])
    got = sorted((r.emp_id, r.leave_date, r.status) for r in leave.upsert_leave(stored, batch, h).collect())
    # only the touched month comes back; the April partition is left alone
    assert got == [(1, D(2024, 3, 4), "ACTIVE"), (1, D(2024, 3, 5), "CANCELLED")]
    replay = leave.upsert_leave(leave.upsert_leave(stored, batch, h), batch, h)
    assert sorted(replay.collect()) == sorted(leave.upsert_leave(stored, batch, h).collect())


def test_upcoming_leave_threshold_is_strict(spark):
    hf = feed(spark, "holiday_feed", [hol("Xmas", D(2024, 12, 25), 1)])
    # 16-31 December has 11 working days: 1 leave is 9.09%, flagged
    one = leave.load_leave(feed(spark, "leave_feed", [lv(1, D(2024, 12, 17), "ACTIVE", D(2024, 12, 1), 1)]),
                           leave.holiday_dates(hf))
    got = leave.upcoming_leave(one, hf, "2024-12-16").collect()
    assert [(r.upcoming_leaves, r.exceeds) for r in got] == [(1, "yes")]
    # exactly 8%: 2 leaves in 25 working days
    empty = feed(spark, "holiday_feed", [])
    two = leave.load_leave(feed(spark, "leave_feed", [lv(1, D(2024, 12, 2), "ACTIVE", D(2024, 11, 1), 1),
                                                      lv(1, D(2024, 12, 3), "ACTIVE", D(2024, 11, 1), 2)]),
                           leave.holiday_dates(empty))
    got = leave.upcoming_leave(two, empty, "2024-11-27").collect()  # 27 Nov - 31 Dec: 25 days
    assert [(r.upcoming_leaves, r.exceeds) for r in got] == [(2, "no")]


def test_quota_usage_strictly_above_80_percent(spark):
    empty = feed(spark, "holiday_feed", [])
    days = [D(2025, 1, 6), D(2025, 1, 7), D(2025, 1, 8), D(2025, 1, 9), D(2025, 1, 10)]
    rows = [lv(1, d, "ACTIVE", D(2025, 1, 1), i) for i, d in enumerate(days[:4])]
    rows += [lv(2, d, "ACTIVE", D(2025, 1, 1), 10 + i) for i, d in enumerate(days)]
    rows += [lv(3, days[0], "ACTIVE", D(2025, 1, 1), 20), lv(4, days[0], "ACTIVE", D(2025, 1, 1), 21)]
    lt = leave.load_leave(feed(spark, "leave_feed", rows), leave.holiday_dates(empty))
    q = leave.load_quota(feed(spark, "quota_feed", [(1, 5, 2025, *landing(D(2025, 1, 1), 1)),
                                                    (2, 5, 2025, *landing(D(2025, 1, 1), 2)),
                                                    (3, 0, 2025, *landing(D(2025, 1, 1), 3))]))
    got = [(r.emp_id, r.percent) for r in leave.quota_usage(lt, q, "2025-02-01").collect()]
    assert got == [(2, 100.0)]


def test_quota_last_row_of_first_file_wins(spark):
    rows = [(1, 20, 2024, *landing(D(2024, 1, 1), 1)), (1, 25, 2024, *landing(D(2024, 1, 1), 2)),
            (1, 22, 2025, *landing(D(2025, 1, 1), 3)), (1, 30, 2024, *landing(D(2025, 1, 1), 4))]
    got = sorted((r.quota_year, r.leave_quota) for r in leave.load_quota(feed(spark, "quota_feed", rows)).collect())
    assert got == [(2024, 25), (2025, 22)]


# --- messages -----------------------------------------------------------------------------

def record(offset, payload, ts=T(2024, 1, 1, 9)):
    return (None, payload, "staff_chat", 0, offset, ts, 0)


def test_parse_drops_self_malformed_and_keeps_quoted_ids(spark):
    rows = [record(0, b'{"sender": "5", "receiver": "5", "message": "hi"}'),
            record(1, b'{"sender": "5", "rec'),
            record(2, b'{"receiver": "0007", "message": "x", "sender": "6", "extra": 1}'),
            record(3, b'{"sender": 6, "receiver": "6a", "message": "x"}'),
            record(4, b'\xff\xfe'),
            record(2, b'{"receiver": "0007", "message": "x", "sender": "6", "extra": 1}')]
    fd = spark.createDataFrame(rows, MESSAGE_FEED)
    got = [(r.msg_offset, r.sender, r.receiver) for r in messages.parse_messages(fd).collect()]
    assert got == [(2, 6, 7)]
    reasons = sorted((r.msg_offset, r.reason) for r in messages.message_quarantine(fd).collect())
    assert reasons == [(0, "self"), (1, "unparsable"), (3, "bad_id"), (4, "unparsable")]


def test_only_a_whole_text_that_is_one_object_parses(spark):
    good = '{"sender": "5", "receiver": "6", "message": "%s"}'
    texts = {good % "hi": None, f" {good % 'it is {so}'} \n": None, good % "don't": None, good % "hi" + " more": "unparsable",
             good % "hi" + good % "hi": "unparsable", good % "hi" + "]": "unparsable", good % "hi" + "," + good % "hi": "unparsable",
             good % "hi" + ",0] {}": "unparsable", "[" + good % "hi" + "]": "unparsable", "{'sender': '5'}": "unparsable",
             good % "a\nb": "unparsable"}
    fd = spark.createDataFrame([record(k, t.encode()) for k, t in enumerate(texts)], MESSAGE_FEED)
    reasons = {r.msg_offset: r.reason for r in messages.decode_records(fd).collect()}
    assert [reasons[k] for k in range(len(texts))] == list(texts.values())


def test_flagging_is_exact_and_keeps_first_appearance(spark):
    words = spark.createDataFrame([("vocab", "hello"), ("vocab", "bad"), ("marked", "bad"),
                                   ("marked", "ghost")], "word_list string, word string")
    msgs = spark.createDataFrame(
        [(0, 0, T(2024, 1, 1), 1, 2, "hello bad bad"), (0, 1, T(2024, 1, 1), 1, 2, "Bad bad,"),
         (0, 2, T(2024, 1, 1), 1, 2, "ghost"), (0, 3, T(2024, 1, 1), 1, 2, None),
         (0, 4, T(2024, 1, 1), 1, 2, "bad  hello ")],
        "msg_partition int, msg_offset long, ts timestamp, sender long, receiver long, message string")
    got = {r.msg_offset: (r.words, r.is_flagged) for r in messages.flag_messages(msgs, words).collect()}
    assert got == {0: (["hello", "bad"], "Yes"), 1: ([], "No"), 2: ([], "No"), 3: ([], "No"),
                   4: (["bad", "hello"], "Yes")}


# --- strikes and ledger -------------------------------------------------------------------

def history_of(spark, rows):
    return spark.createDataFrame(rows, "emp_id long, designation string, start_date date, "
                                       "end_date date, salary long, status string")


def strike_rows(spark, emp, times):
    return spark.createDataFrame([(0, i, emp, t) for i, t in enumerate(times)],
                                 "msg_partition int, msg_offset long, emp_id long, strike_time timestamp")


def test_salary_ladder(spark):
    hist = history_of(spark, [(1, "Dev", D(2024, 1, 1), None, 100000, "ACTIVE")])
    s = strike_rows(spark, 1, [T(2024, 1, 2, h) for h in range(9)])
    r = strikes.accrual_ledger(hist, s).first()
    assert [r[f"strike_{k}_salary"] for k in range(1, 10)] == \
        [90000, 81000, 72900, 65610, 59049, 53144, 47830, 43047, 38742]
    assert r.active_salary == 38742 and r.status == "ACTIVE"


def test_tenth_strike_deactivates_and_cooldown_stops(spark):
    hist = history_of(spark, [(1, "Dev", D(2024, 1, 1), None, 100000, "ACTIVE")])
    s = strike_rows(spark, 1, [T(2024, 1, 2, h) for h in range(11)])
    r = strikes.monthly_ledger(hist, s, T(2024, 4, 1)).first()
    assert (r.status, r.strike_cnt, r.active_salary) == ("INACTIVE", 11, 38742)
    r = strikes.rolling_ledger(hist, s, T(2024, 4, 1)).first()
    assert (r.status, r.strike_cnt) == ("INACTIVE", 11)
    d = strikes.deactivations(strikes.number_strikes(s)).first()
    assert (d.strike_no, d.deactivated_at) == (10, T(2024, 1, 2, 9).replace(tzinfo=None))


def test_cooldown_examples(spark):
    hist = history_of(spark, [(1, "Dev", D(2024, 1, 1), None, 100000, "ACTIVE")])
    s = strike_rows(spark, 1, [T(2024, 1, 31, 15)])
    monthly = {a: strikes.monthly_ledger(hist, s, a).first().strike_cnt
               for a in (T(2024, 1, 31, 23), T(2024, 2, 1))}
    rolling = {a: strikes.rolling_ledger(hist, s, a).first().strike_cnt
               for a in (T(2024, 2, 29, 23), T(2024, 3, 1))}
    assert monthly == {T(2024, 1, 31, 23): 1, T(2024, 2, 1): 0}
    assert rolling == {T(2024, 2, 29, 23): 1, T(2024, 3, 1): 0}


def test_count_never_negative_and_timeline(spark):
    s = strike_rows(spark, 1, [T(2024, 1, 5), T(2024, 1, 6), T(2024, 5, 1, 0, 0)])
    got = {r.month_start: (r.strike_cnt, r.status)
           for r in strikes.count_timeline(strikes.number_strikes(s), T(2024, 2, 1), T(2024, 6, 1)).collect()}
    assert got == {D(2024, 2, 1): (1, "ACTIVE"), D(2024, 3, 1): (0, "ACTIVE"),
                   D(2024, 4, 1): (0, "ACTIVE"), D(2024, 5, 1): (1, "ACTIVE"),
                   D(2024, 6, 1): (0, "ACTIVE")}


def test_strike_numbers_follow_time_then_offset_across_buckets(spark):
    times = [T(2024, 1, 1, 10), T(2024, 1, 1, 9, 30), T(2024, 1, 1, 9, 30), T(2024, 1, 2)]
    s = strike_rows(spark, 7, times)
    got = sorted((r.msg_offset, r.strike_no) for r in strikes.number_strikes(s, 3600).collect())
    assert got == [(0, 3), (1, 1), (2, 2), (3, 4)]


def test_reconciliation_cases(spark):
    ledger = spark.createDataFrame(
        [(1, "Dev", 100000, "ACTIVE", 1), (2, None, None, "ACTIVE", 2), (3, "Ops", 100000, "ACTIVE", 1)],
        "emp_id long, designation string, salary long, status string, strike_cnt int")
    from staffwatch.functions.salary import ladder_columns
    before = ledger.select("*", *ladder_columns())
    changes = spark.createDataFrame([(1, "Dev2", 90000), (2, "Lead", 50000), (4, "New", 70000),
                                     (3, "Ops2", 99000)],
                                    "emp_id long, designation string, salary long")
    got = {r.emp_id: (r.designation, r.salary, r.active_salary, r.strike_cnt)
           for r in strikes.reconcile_salaries(before, changes).collect()}
    assert got == {1: ("Dev", 100000, 90000, 1), 2: ("Lead", 50000, 40500, 2),
                   3: ("Ops2", 110000, 99000, 1), 4: ("New", 70000, 70000, 0)}


# --- run log ------------------------------------------------------------------------------


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_in_batch_plans(spark):
    import os

    from staffwatch.plans import leave as leave_plans
    from staffwatch.plans import messages as message_plans
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for df in (message_plans.message_flag(spark, root), leave_plans.upcoming_leave_report(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(leave_plans.leave_table(spark, root, "2024-07-01"))
    assert "PushedFilters: [IsNotNull(landed_on), LessThanOrEqual(landed_on" in scan
