"""Random strike histories: the cooldown ledgers against a step-by-step simulation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffwatch.operators import strikes

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
AS_OF = dt.datetime(2024, 9, 1, tzinfo=UTC)


def simulate_monthly(times, as_of):
    """Apply strikes and month starts one event at a time."""
    times = sorted(t for t in times if t <= as_of)
    if not times:
        return 0, "ACTIVE"
    events = [(t, 1) for t in times]
    m = dt.datetime(times[0].year, times[0].month, 1, tzinfo=UTC)
    while True:
        m = (m + dt.timedelta(days=32)).replace(day=1)
        if m > as_of:
            break
        if m > times[0]:
            events.append((m, 0))
    events.sort(key=lambda e: (e[0], e[1]))  # a month start goes before a strike at that instant
    cnt, inactive = 0, False
    for _, kind in events:
        if kind == 1:
            cnt += 1
            inactive = inactive or cnt >= 10
        elif not inactive:
            cnt = max(0, cnt - 1)
    return cnt, "INACTIVE" if inactive else "ACTIVE"


def simulate_rolling(times, as_of, days=30):
    times = sorted(t for t in times if t <= as_of)
    live, inactive, cnt = [], False, 0
    for t in times:
        if inactive:
            cnt += 1
            continue
        live = [x for x in live if x.date() + dt.timedelta(days=days) > t.date()]
        live.append(t)
        if len(live) >= 10:
            inactive, cnt = True, 10
    if not inactive:
        cnt = sum(1 for x in live if x.date() + dt.timedelta(days=days) > as_of.date())
    return cnt, "INACTIVE" if inactive else "ACTIVE"


# Offsets in hours from the start, some exactly on a month start.
hours = st.one_of(st.integers(0, 24 * 240), st.sampled_from([24 * 31, 24 * 60, 24 * 91]))
histories = st.lists(st.lists(hours, min_size=1, max_size=25), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_cooldowns_match_simulation(spark, emp_hours):
    rows, expect_m, expect_r = [], {}, {}
    for emp, hs in enumerate(emp_hours):
        times = [START + dt.timedelta(hours=h) for h in hs]
        rows += [(0, len(rows) + i, emp, t) for i, t in enumerate(times)]
        expect_m[emp] = simulate_monthly(times, AS_OF)
        expect_r[emp] = simulate_rolling(times, AS_OF)
    s = spark.createDataFrame(rows, "msg_partition int, msg_offset long, emp_id long, strike_time timestamp")
    got_m = {r.emp_id: (r.strike_cnt, r.status) for r in strikes.monthly_counts(s, AS_OF).collect()}
    got_r = {r.emp_id: (r.strike_cnt, r.status) for r in strikes.rolling_counts(s, AS_OF).collect()}
    assert got_m == expect_m
    assert got_r == expect_r
    numbered = {(r.emp_id, r.msg_offset): r.strike_no for r in strikes.number_strikes(s, 7200).collect()}
    for emp in expect_m:
        mine = sorted((t, o) for (_, o, e, t) in rows if e == emp)
        assert [numbered[(emp, o)] for _, o in mine] == list(range(1, len(mine) + 1))
