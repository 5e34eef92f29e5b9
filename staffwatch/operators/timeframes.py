"""Designation and salary history (slowly changing, with validity periods).

Raw feed rows carry epoch seconds. A row is valid when it has an employee and a start and
its end, if any, is not before its start. Dates are UTC days with the time of day dropped.
The history keeps one row per (employee, start day); each period ends where the next one
starts, and only the last, open period is ACTIVE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwatch.functions.dates import epoch_to_date
from staffwatch.functions.keyed import asc_key, desc_key, in_bounded_tasks, pick_first

HISTORY_COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary", "status"]


def is_valid_timeframe() -> F.Column:
    return (F.col("emp_id").isNotNull() & F.col("start_date").isNotNull()
            & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))


def timeframe_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected rows with the first rule they break; raw values are kept."""
    reason = (F.when(F.col("emp_id").isNull(), "null_emp_id")
              .when(F.col("start_date").isNull(), "null_start")
              .when(F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date")),
                    "end_before_start"))
    return (feed.select("seq", "emp_id", "start_date", "end_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_periods(feed: DataFrame) -> DataFrame:
    """Valid rows with UTC day dates (``end_day`` null for an open period) and a long salary."""
    return (feed.where(is_valid_timeframe())
            .select("emp_id", "designation", "salary", "landed_on", "seq",
                    epoch_to_date("start_date").alias("start_day"),
                    epoch_to_date("end_date").alias("end_day"))
            .withColumn("salary", F.col("salary").cast("long")))


def _status(end: str) -> F.Column:
    return F.when(F.col(end).isNull(), F.lit("ACTIVE")).otherwise(F.lit("INACTIVE")).alias("status")


def normalize_periods(periods: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (employee, start, end) — plus any extra ``keys`` — with the best-paid row.

    Salary is the highest (null only if all are null); designation is that of a
    highest-salary row, the smallest text on ties. No chaining across rows.
    """
    keys = (keys or []) + ["emp_id", "start_day", "end_day"]
    order = desc_key(F.col("salary")) + asc_key(F.col("designation"))
    best = pick_first(periods, keys, order, ["designation", "salary"])
    return best


def normalize_day(feed: DataFrame, day) -> DataFrame:
    """Normalize the valid rows of one landing day."""
    periods = valid_periods(feed.where(F.col("landed_on") == F.lit(day)))
    best = normalize_periods(periods)
    return best.select("emp_id", F.col("start_day").alias("start_date"),
                       F.col("end_day").alias("end_date"), "designation", "salary",
                       _status("end_day"))


def pick_period_rows(periods: DataFrame) -> DataFrame:
    """One row per (employee, start day) before chaining.

    Among the rows holding the pair: the latest landing day, then the highest salary (null
    lowest), then a row with an end before one without, then the smallest designation. The
    remaining ties (same designation, other end) go to the earliest end, then the last seq.
    The result carries ``landed_on`` so a later batch can be merged with the same rule.
    """
    return pick_first(periods, ["emp_id", "start_day"], [-F.unix_date("landed_on")] + _best_of_day(),
                      ["designation", "salary", "end_day", "landed_on", "seq"])


def _best_of_day() -> list[F.Column]:
    """The order among rows of one landing day that hold the same employee and start."""
    return (desc_key(F.col("salary")) + [F.col("end_day").isNull().cast("int")] + asc_key(F.col("designation"))
            + asc_key(F.col("end_day")) + [-F.col("seq")])


def chain_periods(picked: DataFrame) -> DataFrame:
    """Close each period at the next period's start; the last keeps its own end.

    The window is per employee, whose history holds a handful of periods, so no task
    gathers more than one employee's career.
    """
    w = Window.partitionBy("emp_id").orderBy("start_day")
    nxt = F.lead("start_day").over(w)
    end = F.when(nxt.isNotNull(), nxt).otherwise(F.col("end_day"))
    return picked.select(
        "emp_id", "designation", F.col("start_day").alias("start_date"),
        end.alias("end_date"), "salary").select(*HISTORY_COLUMNS[:-1], _status("end_date"))


def build_history(feed: DataFrame) -> DataFrame:
    """The full history from every landed file, as a first load would build it.

    Rows are hash-partitioned by employee once; the per-(employee, start) pick and the
    per-employee chaining window both accept that partitioning, so the job shuffles once.
    An employee's history is a handful of rows, so partitioning by employee cannot skew. What is joined
    to the history by employee takes over its tasks, so their rows are bounded.
    """
    periods = in_bounded_tasks(valid_periods(feed).repartition("emp_id"), feed.count(), "emp_id")
    return chain_periods(pick_period_rows(periods))


def merge_history_picks(stored_picks: DataFrame, batch_feed: DataFrame) -> DataFrame:
    """Merge a landing batch into the stored per-(employee, start) picks.

    The pick rule is a total order, so picking over stored picks plus the batch equals
    picking over all rows ever landed. Only employees the batch touches can change.
    """
    batch = valid_periods(batch_feed)
    touched = batch.select("emp_id").distinct()
    old = stored_picks.join(touched, "emp_id", "left_semi")
    return pick_period_rows(old.unionByName(batch.select(old.columns)))


def history_versions(feed: DataFrame) -> DataFrame:
    """Every state the stored history had, landing day by landing day.

    A row holds a period as it stood from ``stored_from`` until the landing day ``stored_until``
    (null: it still stands). The rows that stand on a day are the history built from the files
    landed by then.

    A period changes when a row for its own start lands, or when a start lands that becomes its
    next one. Starts mostly land in order, so the next start is final once it has landed; only
    starts that landed before the one in front of them are kept as candidates for the time between.
    """
    held = F.struct("landed_on", "designation", "salary", "end_day")
    daily = pick_first(valid_periods(feed).repartition("emp_id"), ["emp_id", "start_day", "landed_on"],
                       _best_of_day(), ["designation", "salary", "end_day"])
    starts = daily.groupBy("emp_id", "start_day").agg(F.array_sort(F.collect_list(held)).alias("rows"),
                                                      F.min("landed_on").alias("first"))
    w = Window.partitionBy("emp_id").orderBy("start_day")
    place = F.struct(F.col("first").alias("landed_on"), F.col("start_day").alias("next_start"))
    starts = starts.withColumn("early", F.when(F.col("first") < F.lag("first").over(w), place))
    starts = starts.select("emp_id", "start_day", "rows", "first", F.array_compact(F.concat(
        F.array(F.lead(place).over(w)),
        F.collect_list("early").over(w.rowsBetween(2, Window.unboundedFollowing)))).alias("later"))
    days = F.array_union(F.transform("rows", lambda r: r["landed_on"]),
                         F.transform("later", lambda n: F.greatest(n["landed_on"], F.col("first"))))
    states = starts.select("*", F.explode(days).alias("stored_from")).select(
        "emp_id", F.col("start_day").alias("start_date"), "stored_from",
        F.element_at(F.filter("rows", lambda r: r["landed_on"] <= F.col("stored_from")), -1).alias("row"),
        F.array_min(F.transform(F.filter("later", lambda n: n["landed_on"] <= F.col("stored_from")),
                                lambda n: n["next_start"])).alias("next_start")).select(
        "emp_id", "start_date", "stored_from", "row.designation",
        F.coalesce("next_start", "row.end_day").alias("end_date"), "row.salary").select("*", _status("end_date"))
    # Days on which nothing changed join the state before them.
    by_day = Window.partitionBy("emp_id", "start_date").orderBy("stored_from")
    state = F.struct("designation", "end_date", "salary", "status")
    changed = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_day))).where(~F.col("_same"))
    return changed.select("emp_id", "start_date", "stored_from", F.lead("stored_from").over(by_day).alias("stored_until"),
                          "designation", "end_date", "salary", "status")


def merge_versions(stored: DataFrame, history: DataFrame, day) -> DataFrame:
    """Bring stored versions up to ``day``, on which ``history`` became the history of some employees.

    Returns all versions of these employees: what changed ends on ``day`` and its new state starts
    then. Merging the same day again changes nothing.
    """
    keys, values = ["emp_id", "start_date"], ["designation", "end_date", "salary", "status"]
    stored = stored.join(history.select("emp_id").distinct(), "emp_id", "left_semi")
    now = history.select(*keys, F.struct(*values).alias("_new"))
    # A state that an earlier attempt opened on this very day is decided anew.
    before = stored.where(F.col("stored_from") < F.lit(day)).withColumn(
        "stored_until", F.when(F.col("stored_until") < F.lit(day), F.col("stored_until")))
    standing = before.where(F.col("stored_until").isNull()).select(*keys, "stored_from", F.struct(*values).alias("_old"))
    both = standing.join(now, keys, "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    kept = both.where(F.col("_old").isNotNull()).select(
        *keys, "stored_from", F.when(~same, F.lit(day)).cast("date").alias("stored_until"), "_old.*")
    opened = both.where(~same & F.col("_new").isNotNull()).select(
        *keys, F.lit(day).cast("date").alias("stored_from"), F.lit(None).cast("date").alias("stored_until"), "_new.*")
    return before.where(F.col("stored_until").isNotNull()).unionByName(kept).unionByName(opened)


def open_period_conflicts(feed: DataFrame) -> DataFrame:
    """Employees whose landing day carries more than one open period (distinct start days)."""
    open_rows = valid_periods(feed).where(F.col("end_day").isNull())
    return (open_rows.groupBy("emp_id", "landed_on")
            .agg(F.countDistinct("start_day").alias("open_periods"))
            .where(F.col("open_periods") >= 2))


def salary_changes(feed: DataFrame) -> DataFrame:
    """Per landing day and employee, the designation and salary of the batch's open period.

    Normalization of open rows and "latest start wins" fold into one ordering, so one
    map-side-combined aggregate does both.
    """
    open_rows = valid_periods(feed).where(F.col("end_day").isNull())
    order = ([-F.unix_date("start_day")] + desc_key(F.col("salary")) + asc_key(F.col("designation")))
    return pick_first(open_rows, ["landed_on", "emp_id"], order, ["designation", "salary"])


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that do not occur with identical values in ``before``."""
    cols = HISTORY_COLUMNS
    return after.select(cols).subtract(before.select(cols))


def designation_variants(feed: DataFrame) -> DataFrame:
    """Designations written in more than one way (case, surrounding spaces).

    Reports compare designations exactly, so "Lead" and "lead " count apart. One row per
    trimmed, lower-cased designation with several spellings: the spellings, sorted, and the
    valid rows carrying them. A designation has a handful of spellings, so the set is small.
    """
    rows = feed.where(is_valid_timeframe() & F.col("designation").isNotNull())
    key = F.lower(F.trim(F.col("designation")))
    out = rows.groupBy(key.alias("designation_key")).agg(
        F.array_sort(F.collect_set("designation")).alias("spellings"),
        F.count(F.lit(1)).alias("rows"))
    return out.where(F.size("spellings") > 1)
