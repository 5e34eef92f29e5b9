"""The strike log and the strike ledger.

Each flagged message is one strike against its sender. The ledger holds, per employee, the
base salary, the live strike count, the salary ladder (10% off per strike, from the base)
and the status; the tenth live strike deactivates the employee for good.

The strike log is the source of truth: every ledger here is a function of the log, the
base salaries and a point in time, so retries are harmless and any past state can be asked
for. Strike counts under a cooldown depend on history, so they are computed from counts per
(employee, month) or (employee, day) with running sums and minima — tables whose size per
employee is bounded by the calendar, not by how many messages the employee sends. One very
active sender therefore never puts all of its strikes into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwatch.functions.dates import (MICROS_PER_DAY, as_utc, lit_utc, month_index, month_index_of_ts,
                                        month_start_of_index, utc_date, utc_midnight)
from staffwatch.functions.keyed import in_bounded_tasks
from staffwatch.functions.salary import (DEACTIVATION_STRIKES, LADDER_COLUMNS, gross_up_sql,
                                         ladder_columns, settle_changes)
from staffwatch.operators import headcount
from staffwatch.functions.text import tokens
from staffwatch.operators.messages import RECORD_KEY, decode_records, flagged_only, lexicon

LEDGER_COLUMNS = (["emp_id", "designation", "salary", "status", "active_salary", "strike_cnt"]
                  + LADDER_COLUMNS)
STRIKE_COLUMNS = ["msg_partition", "msg_offset", "emp_id", "strike_time", "strike_no"]

# Strikes are numbered within time buckets of this many seconds, then offset by the count of
# the employee's earlier buckets; a bucket bounds the rows one window task sorts.
NUMBERING_BUCKET_SECONDS = 3600


def strike_events(flagged: DataFrame) -> DataFrame:
    """One strike per flagged message, against its sender, at the message's Kafka time."""
    return flagged_only(flagged).select("msg_partition", "msg_offset",
                                        F.col("sender").alias("emp_id"),
                                        F.col("ts").alias("strike_time"))


def strikes_in(records: DataFrame, words: DataFrame) -> DataFrame:
    """The strikes of a message topic, straight from its records (a table or a stream).

    A record strikes when one of its space-separated words is a reserved vocabulary word. Records are
    decoded where they are read, and only the strikes are shuffled to drop redelivered ones.
    """
    # Unusable records have the word null. To leave them out here would add a filter that Spark pushes
    # below the decoding, so that every payload is decoded twice.
    usable = F.when(F.col("reason").isNull(), tokens(F.col("message")))
    words_said = decode_records(records).select(*RECORD_KEY, "sender", "ts", F.explode_outer(usable).alias("token"))
    reserved = lexicon(words).where("marked").select("token")
    return words_said.join(reserved, "token", "left_semi").select(
        *RECORD_KEY, F.col("sender").alias("emp_id"), F.col("ts").cast("timestamp").alias("strike_time")).dropDuplicates(RECORD_KEY)


def number_strikes(strikes: DataFrame, bucket_seconds: int = NUMBERING_BUCKET_SECONDS) -> DataFrame:
    """Number each employee's strikes 1..n by (strike_time, msg_partition, msg_offset).

    A plain row_number over the employee would sort all of a hot sender's strikes in one
    task. Instead strikes are counted per (employee, time bucket) — a map-side-combined
    aggregate — the counts of earlier buckets are summed per employee over that small table,
    and each strike's number is that offset plus its position inside its bucket. ``strikes`` are read
    several times, so they should be stored.
    """
    bucket = F.floor(F.unix_micros("strike_time") / F.lit(bucket_seconds * 1_000_000))
    s = in_bounded_tasks(strikes.withColumn("_bucket", bucket), strikes.count(), "emp_id", "_bucket")
    counts = s.groupBy("emp_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("emp_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("emp_id", "_bucket",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    inner = Window.partitionBy("emp_id", "_bucket").orderBy("strike_time", "msg_partition",
                                                             "msg_offset")
    numbered = s.join(offsets, ["emp_id", "_bucket"])
    return numbered.select("msg_partition", "msg_offset", "emp_id", "strike_time",
                           (F.col("_before") + F.row_number().over(inner)).cast("int")
                           .alias("strike_no"))


def strike_log(flagged: DataFrame) -> DataFrame:
    return number_strikes(strike_events(flagged))


# --- ledger membership --------------------------------------------------------------------

def active_salaries(history: DataFrame) -> DataFrame:
    """Current designation and base salary: the open period of each employee."""
    return history.where(F.col("status") == "ACTIVE").select("emp_id", "designation", "salary")


def ledger_members(history: DataFrame, strikes: DataFrame) -> DataFrame:
    """Employees with an open period, plus struck senders without one as placeholders."""
    active = active_salaries(history)
    struck = strikes.select("emp_id").distinct()
    placeholders = struck.join(active.select("emp_id"), "emp_id", "left_anti").select(
        "emp_id", F.lit(None).cast("string").alias("designation"),
        F.lit(None).cast("long").alias("salary"))
    return active.unionByName(placeholders)


def assemble_ledger(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Ledger rows from members and (emp_id, strike_cnt, status); no strikes means 0, ACTIVE."""
    joined = members.join(counts, "emp_id", "left").select(
        "emp_id", "designation", "salary",
        F.coalesce("status", F.lit("ACTIVE")).alias("status"),
        F.coalesce("strike_cnt", F.lit(0)).cast("int").alias("strike_cnt"))
    return joined.select("emp_id", "designation", "salary", "status", "strike_cnt",
                         *ladder_columns()).select(LEDGER_COLUMNS)


def seed_ledger(history: DataFrame) -> DataFrame:
    """Every employee with an open period at full salary and no strikes."""
    active = active_salaries(history).select(
        "emp_id", "designation", "salary", F.lit("ACTIVE").alias("status"),
        F.lit(0).alias("strike_cnt"))
    steps = [c for c in LADDER_COLUMNS if c.startswith("strike_")]
    # No strike means no reduced salary, whether or not the salary is known.
    return active.select("*", *ladder_columns()).select(LEDGER_COLUMNS).fillna(0, steps)


def _ts(as_of) -> F.Column:
    """A point in time as a timestamp column: a Column as is, else a UTC literal."""
    return as_of if isinstance(as_of, F.Column) else lit_utc(as_utc(as_of))


def _until(strikes: DataFrame, as_of) -> DataFrame:
    return strikes if as_of is None else strikes.where(F.col("strike_time") <= _ts(as_of))


# --- no cooldown --------------------------------------------------------------------------

def accrued_counts(strikes: DataFrame) -> DataFrame:
    """Every strike counted: deactivated from the tenth."""
    counts = strikes.groupBy("emp_id").agg(F.count(F.lit(1)).cast("int").alias("strike_cnt"))
    status = F.when(F.col("strike_cnt") >= DEACTIVATION_STRIKES, "INACTIVE").otherwise("ACTIVE")
    return counts.select("emp_id", "strike_cnt", status.alias("status"))


def accrual_ledger(history: DataFrame, strikes: DataFrame) -> DataFrame:
    return assemble_ledger(ledger_members(history, strikes), accrued_counts(strikes))


# --- monthly cooldown ---------------------------------------------------------------------

def monthly_trajectory(strikes: DataFrame, as_of=None) -> DataFrame:
    """Per employee and month, from its first strike's month to the month of ``as_of``.

    Events: +1 per strike; -1 at each month start after the first strike (before a strike
    at the same instant); the count never drops below 0. Within a month only strikes
    happen, so the count right after the month start and the count at month end describe
    the month. With T the raw count right after each month start, the floored count is
    T - least(0, running min of T) — a running sum and a running minimum over the months.

    Columns: emp_id, m (month index), month_start (timestamp), n (strikes in the month),
    n_at_start (strikes exactly at the month start), n_before (strikes in earlier months),
    start_cnt (count after the month start), end_cnt (count at month end), ignoring
    deactivation, plus deact_m / deact_no: the month and strike number of the strike that
    first brings the count to 10, null if none.
    """
    return trajectory_from_months(strikes_per_month(_until(strikes, as_of)), as_of)


def strikes_per_month(strikes: DataFrame) -> DataFrame:
    """Strikes per (employee, month index), and how many fell exactly on the month start."""
    s = strikes.withColumn("m", month_index_of_ts("strike_time"))
    start_ts = utc_midnight(month_start_of_index(F.col("m")))
    return s.groupBy("emp_id", "m").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("strike_time") == start_ts).alias("n_at_start"))


def trajectory_from_months(per_month: DataFrame, as_of=None) -> DataFrame:
    """The monthly trajectory from strike counts per (employee, month); see above."""
    span = per_month.groupBy("emp_id").agg(F.min("m").alias("m0"), F.max("m").alias("m_last"))
    if as_of is None:
        end_m = F.col("m_last")
    else:
        end_m = F.greatest(F.col("m_last"), month_index_of_ts(_ts(as_of)))
    grid = span.select("emp_id", F.explode(F.sequence("m0", end_m)).alias("m"),
                       F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("n_at_start"))
    months = (grid.unionByName(per_month).groupBy("emp_id", "m")
              .agg(F.sum("n").alias("n"), F.sum("n_at_start").alias("n_at_start")))
    w = Window.partitionBy("emp_id").orderBy("m")
    n_before = F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    m0 = F.min("m").over(Window.partitionBy("emp_id"))
    t = months.select("emp_id", "m", "n", "n_at_start", n_before.alias("n_before"),
                      (n_before - (F.col("m") - m0)).alias("_t"))
    min_t = F.min("_t").over(w.rowsBetween(Window.unboundedPreceding, 0))
    t = t.select("*", (F.col("_t") - F.least(F.lit(0), min_t)).alias("start_cnt"))
    t = t.withColumn("end_cnt", F.col("start_cnt") + F.col("n"))
    everyone = Window.partitionBy("emp_id")
    hit = F.min(F.when(F.col("end_cnt") >= DEACTIVATION_STRIKES, F.col("m"))).over(everyone)
    t = t.withColumn("deact_m", hit)
    deact_no = F.max(F.when(F.col("m") == F.col("deact_m"),
                            F.col("n_before") + F.lit(DEACTIVATION_STRIKES) - F.col("start_cnt")))
    t = t.withColumn("deact_no", deact_no.over(everyone))
    return t.select("emp_id", "m", utc_midnight(month_start_of_index(F.col("m"))).alias("month_start"),
                    "n", "n_at_start", "n_before", "start_cnt", "end_cnt", "deact_m",
                    F.col("deact_no").cast("int").alias("deact_no"))


def monthly_counts(strikes: DataFrame, as_of) -> DataFrame:
    """Live count and status at ``as_of`` under the monthly cooldown."""
    return monthly_counts_from_months(strikes_per_month(_until(strikes, as_of)), as_of)


def monthly_counts_from_months(per_month: DataFrame, as_of) -> DataFrame:
    """Live count and status at ``as_of`` from strike counts per (employee, month)."""
    last = folded_months(per_month)
    end = F.greatest(F.col("last.m"), month_index_of_ts(_ts(as_of)).cast("long"))
    return last.select("emp_id", _cooled(F.col("last"), end).cast("int").alias("strike_cnt"),
                       F.when(F.col("last.deact_no").isNotNull(), "INACTIVE").otherwise("ACTIVE").alias("status"))


def _cooled(state, m):
    """The count right after the start of month ``m``, from the ``state`` at the end of an earlier one."""
    left = F.greatest(F.lit(0).cast("long"), state["cnt"] - (m - state["m"]))
    return F.when(state["deact_no"].isNotNull(), state["cnt"]).otherwise(left)


def folded_months(per_month: DataFrame) -> DataFrame:
    """The state of each employee at the end of its last month with strikes, as a struct ``last``.

    An employee's months with strikes are folded in one row, whose length the calendar bounds: each month
    start since the month before takes one strike off, but never below 0 nor after a deactivation.

    Fields: cnt (live count), m (month index), total (all strikes so far) and deact_no (the number of the
    strike that first brought the count to 10, null if none).
    """
    months = per_month.groupBy("emp_id").agg(F.array_sort(F.collect_list(F.struct("m", "n"))).alias("months"))

    def add(state, month):
        before = _cooled(state, month["m"])
        cnt = before + month["n"]
        hit = F.when(cnt >= DEACTIVATION_STRIKES, state["total"] + F.lit(DEACTIVATION_STRIKES).cast("long") - before)
        return F.struct(cnt.alias("cnt"), month["m"].cast("long").alias("m"), (state["total"] + month["n"]).alias("total"),
                        F.coalesce(state["deact_no"], hit).alias("deact_no"))

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("cnt"), F.col("months")[0]["m"].cast("long").alias("m"), zero.alias("total"),
                     F.lit(None).cast("long").alias("deact_no"))
    return months.select("emp_id", F.aggregate("months", start, add).alias("last"))


def monthly_ledger(history: DataFrame, strikes: DataFrame, as_of) -> DataFrame:
    s = _until(strikes, as_of)
    return assemble_ledger(ledger_members(history, s), monthly_counts(s, as_of))


def deactivations(strike_log_df: DataFrame) -> DataFrame:
    """Employees whose monthly-cooldown count ever reaches 10, and the strike that did it."""
    hits = folded_months(strikes_per_month(strike_log_df)).where(F.col("last.deact_no").isNotNull()).select(
        "emp_id", F.col("last.deact_no").cast("int").alias("strike_no"))
    return (hits.join(strike_log_df.select("emp_id", "strike_no", "strike_time"),
                      ["emp_id", "strike_no"])
            .select("emp_id", F.col("strike_time").alias("deactivated_at"), "strike_no"))


def count_timeline(strike_log_df: DataFrame, first_month, last_month,
                   with_first: bool = False) -> DataFrame:
    """Count and status of each struck employee at every month start after its first strike.

    ``with_first`` adds the start of the first strike's own month.

    The count includes every event at or before the month start: the month start itself and
    strikes at exactly that instant.
    """
    traj = monthly_trajectory(strike_log_df, last_month)
    deact = deactivations(_until(strike_log_df, last_month)).select(
        "emp_id", F.col("deactivated_at"), F.col("strike_no").alias("_deact_no"))
    m0 = F.min("m").over(Window.partitionBy("emp_id"))
    rows = traj.select("*", m0.alias("_m0")).where(F.lit(with_first) | (F.col("m") > F.col("_m0")))
    rows = rows.where(F.col("month_start").between(lit_utc(as_utc(first_month)),
                                                   lit_utc(as_utc(last_month))))
    rows = rows.join(deact, "emp_id", "left")
    inactive = F.col("deactivated_at").isNotNull() & (F.col("deactivated_at") <= F.col("month_start"))
    upto = F.col("n_before") + F.col("n_at_start")
    cnt = F.when(inactive, F.lit(DEACTIVATION_STRIKES) + upto - F.col("_deact_no")) \
        .otherwise(F.col("start_cnt") + F.col("n_at_start"))
    return rows.select("emp_id", utc_date("month_start").alias("month_start"),
                       cnt.cast("int").alias("strike_cnt"),
                       F.when(inactive, "INACTIVE").otherwise("ACTIVE").alias("status"))


# --- rolling 30-day cooldown --------------------------------------------------------------

def rolling_counts(strikes: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Live count and status at ``as_of`` when each strike expires ``days`` after its day.

    A strike on UTC day d expires at 00:00 of day d + days. Within a day the live count only
    grows, so per (employee, day) counts with a running sum and a sum over
    ``rangeBetween(unboundedPreceding, -days)`` find the first day the count reaches 10, and
    the deactivating strike's number is the expired count plus 10.
    """
    return rolling_counts_from_days(strikes_per_day(_until(strikes, as_of)), as_of, days)


def strikes_per_day(strikes: DataFrame) -> DataFrame:
    """Strikes per (employee, UTC day number)."""
    day = F.floor(F.unix_micros("strike_time") / F.lit(MICROS_PER_DAY))
    return strikes.groupBy("emp_id", day.alias("dn")).agg(F.count(F.lit(1)).alias("n"))


def rolling_counts_from_days(per_day: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Live count and status at ``as_of`` from strike counts per (employee, day)."""
    w = Window.partitionBy("emp_id").orderBy("dn")
    cum = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))
    expired = F.coalesce(F.sum("n").over(w.rangeBetween(Window.unboundedPreceding, -days)), F.lit(0))
    t = per_day.select("emp_id", "dn", "n", cum.alias("cum"), expired.alias("expired"))
    everyone = Window.partitionBy("emp_id")
    hit = F.min(F.when(F.col("cum") - F.col("expired") >= DEACTIVATION_STRIKES, F.col("dn"))).over(everyone)
    t = t.withColumn("_hit", hit)
    deact_no = F.max(F.when(F.col("dn") == F.col("_hit"),
                            F.col("expired") + F.lit(DEACTIVATION_STRIKES))).over(everyone)
    asof_dn = F.floor(F.unix_micros(_ts(as_of)) / F.lit(MICROS_PER_DAY))
    live = F.sum(F.when(F.col("dn") > asof_dn - F.lit(days), F.col("n")).otherwise(F.lit(0))).over(everyone)
    t = (t.select("emp_id", deact_no.alias("deact_no"), live.alias("live"),
                  F.sum("n").over(everyone).alias("total"))
         .groupBy("emp_id").agg(F.first("deact_no").alias("deact_no"),
                                F.first("live").alias("live"), F.first("total").alias("total")))
    deactivated = F.col("deact_no").isNotNull()
    cnt = F.when(deactivated, F.lit(DEACTIVATION_STRIKES) + F.col("total") - F.col("deact_no")) \
        .otherwise(F.col("live"))
    return t.select("emp_id", cnt.cast("int").alias("strike_cnt"),
                    F.when(deactivated, "INACTIVE").otherwise("ACTIVE").alias("status"))


def rolling_ledger(history: DataFrame, strikes: DataFrame, as_of, days: int = 30) -> DataFrame:
    s = _until(strikes, as_of)
    return assemble_ledger(ledger_members(history, s), rolling_counts(s, as_of, days))


# --- snapshot and salary reconciliation ---------------------------------------------------

def snapshot(ledger: DataFrame, snapshot_date) -> DataFrame:
    return ledger.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), "emp_id",
                         "active_salary", "strike_cnt")


def reconcile_salaries(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply salary changes to a ledger while keeping strikes.

    The first matching case applies to each change: (1) the salary equals the ledger's
    active salary: nothing changes; (2) the ledger holds the employee without a salary: the
    change's salary becomes the base; (3) the employee is unknown: a new row without
    strikes; (4) otherwise the change is net of strikes, and the base is
    salary * 10^k div 9^k with k the strike count capped at 9. Cases 2 and 4 take the
    change's designation. Status and strike count stay; the ladder is rebuilt.
    """
    b = before.select("emp_id", "designation", "salary", "status", "strike_cnt", "active_salary")
    c = changes.select("emp_id", F.col("designation").alias("_c_designation"),
                       F.col("salary").alias("_c_salary"), F.lit(True).alias("_changed"))
    j = b.withColumn("_known", F.lit(True)).join(c, "emp_id", "full_outer")
    changed = F.coalesce("_changed", F.lit(False))
    known = F.coalesce("_known", F.lit(False))
    unchanged = F.coalesce(F.col("_c_salary") == F.col("active_salary"), F.lit(False))
    gross = F.expr(gross_up_sql("_c_salary", "least(strike_cnt, 9)"))
    salary = (F.when(~changed | unchanged, F.col("salary"))
              .when(~known | F.col("salary").isNull(), F.col("_c_salary"))
              .otherwise(gross))
    designation = F.when(~changed | unchanged, F.col("designation")).otherwise(F.col("_c_designation"))
    out = j.select("emp_id", designation.alias("designation"), salary.cast("long").alias("salary"),
                   F.coalesce("status", F.lit("ACTIVE")).alias("status"),
                   F.coalesce("strike_cnt", F.lit(0)).cast("int").alias("strike_cnt"))
    return out.select("emp_id", "designation", "salary", "status", "strike_cnt",
                      *ladder_columns()).select(LEDGER_COLUMNS)


def counts_on_days(strikes: DataFrame, days: DataFrame, hour: int = 7) -> DataFrame:
    """Live count of each (``emp_id``, ``day``) at ``hour`` UTC of that day, under the monthly cooldown.

    Strikes are counted per employee and day first, so what follows has a row per employee and day
    with a strike or a question, however many messages an employee sends.
    """
    # A strike counts from the first day whose hour it does not come after.
    since = F.unix_micros("strike_time") - F.lit(hour * 3_600_000_000 + 1)
    per_day = strikes.groupBy("emp_id", F.date_from_unix_date(
        (F.floor(since / F.lit(MICROS_PER_DAY)) + 1).cast("int")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    asked = days.select("emp_id", "day").distinct().withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)})
    upto = F.sum("n").over(Window.partitionBy("emp_id").orderBy("day"))
    asked = (asked.unionByName(per_day.withColumn("asked", F.lit(False))).withColumn("upto", upto).where("asked")
             .select("emp_id", "day", "upto", month_index(F.col("day")).alias("m")))
    months = monthly_trajectory(strikes, days.agg(utc_midnight(F.max("day"))).scalar())
    found = asked.join(months.select("emp_id", "m", "n_before", "start_cnt", "deact_no"), ["emp_id", "m"], "left")
    count = F.when(F.col("upto") >= F.col("deact_no"), F.lit(DEACTIVATION_STRIKES) + F.col("upto") - F.col("deact_no")) \
        .otherwise(F.col("start_cnt") + F.col("upto") - F.col("n_before"))
    return found.select("emp_id", "day", F.coalesce(count, F.lit(0)).cast("int").alias("strike_cnt"))


def keep_up_salaries(seed: DataFrame, changes: DataFrame, strikes: DataFrame) -> DataFrame:
    """Designation and base salary of everyone after all salary changes, each applied once and in order.

    ``changes`` holds one row per landing day and employee; each is judged by the strikes live at
    07:00 UTC of its day and by the salary that the change before it left. An employee's changes are
    folded in one row, whose length the landing days bound.
    """
    counts = counts_on_days(strikes, changes.select("emp_id", F.col("landed_on").alias("day")))
    judged = changes.join(counts.withColumnRenamed("day", "landed_on"), ["emp_id", "landed_on"])
    lists = judged.groupBy("emp_id").agg(F.array_sort(F.collect_list(
        F.struct("landed_on", "designation", "salary", "strike_cnt"))).alias("changes"))
    held = seed.select("emp_id", "designation", "salary").join(lists, "emp_id", "full_outer")
    settled = settle_changes("changes", "designation", "salary")
    return held.select("emp_id", F.when(F.col("changes").isNull(), F.struct("designation", "salary"))
                       .otherwise(settled).alias("_held")).select("emp_id", "_held.*")


def stored_ledger(stored: DataFrame, strikes: DataFrame, as_of) -> DataFrame:
    """The ledger at ``as_of`` over stored salaries, with placeholders for others struck by then."""
    return monthly_ledger(stored.withColumn("status", F.lit("ACTIVE")), strikes, as_of)


def payroll_register(history: DataFrame, strike_log_df: DataFrame, first_month, last_month) -> DataFrame:
    """Designation, salary, live strikes and salary after strikes of everyone employed at each month start."""
    staff = headcount.at_month_starts(history, first_month, last_month)
    counts = count_timeline(strike_log_df, first_month, last_month, with_first=True)
    rows = staff.join(counts, ["month_start", "emp_id"], "left").select(
        "month_start", "emp_id", "designation", "salary",
        F.coalesce("strike_cnt", F.lit(0)).alias("strike_cnt"), F.coalesce("status", F.lit("ACTIVE")).alias("status"))
    return rows.select("*", *ladder_columns()).select(
        *rows.columns, "active_salary", (F.col("salary") - F.col("active_salary")).alias("deduction"))


def register_ledger_views(ledger: DataFrame, prefix: str = "ledger") -> None:
    """Read-only SQL views of a ledger: strike counts, and salaries before and after strikes."""
    ledger.select("emp_id", "strike_cnt").createOrReplaceTempView(f"{prefix}_strike_counts")
    ledger.select("emp_id", "designation", "salary", "active_salary").createOrReplaceTempView(
        f"{prefix}_salaries")


def strikes_by_designation_month(history: DataFrame, strikes: DataFrame) -> DataFrame:
    """Strikes per month and the struck employee's current designation.

    Strikes are counted per (employee, month) first — map-side, so a hot sender is one row
    per month — and only then joined to the one open period per employee. Placeholders
    (no open period) form the null designation.
    """
    per_month = strikes.groupBy("emp_id", F.trunc(utc_date("strike_time"), "month").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("n"))
    current = active_salaries(history).select("emp_id", "designation")
    j = per_month.join(current, "emp_id", "left")
    return j.groupBy("month_start", "designation").agg(
        F.sum("n").alias("strikes"), F.count(F.lit(1)).alias("struck_employees"))
