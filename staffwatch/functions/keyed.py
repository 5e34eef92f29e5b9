"""Keyed selection and calendar-bounded broadcasts.

"Last row wins" and "best row per key" are written as ``min`` over an ordering struct, an
aggregate Spark combines map-side before the shuffle, instead of a window that would sort
every row of a key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_key(c: Column, nulls_last: bool = True) -> list[Column]:
    """Struct fields that order a numeric column descending under ``min``."""
    flag = F.when(c.isNull(), F.lit(1 if nulls_last else 0)).otherwise(F.lit(0 if nulls_last else 1))
    return [flag, -c]


def asc_key(c: Column, nulls_last: bool = True) -> list[Column]:
    """Struct fields that order a column ascending under ``min``."""
    flag = F.when(c.isNull(), F.lit(1 if nulls_last else 0)).otherwise(F.lit(0 if nulls_last else 1))
    return [flag, c]


def pick_first(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """One row per key: the values of the row that comes first under ``order``.

    ``order`` is a list of columns compared left to right, smallest first. The aggregate is
    partial (map-side) so a hot key does not gather its rows in one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


# A task of a large shuffle takes about this many rows, so that its sorts fit in memory.
ROWS_PER_TASK = 200_000


def in_bounded_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Hash-partition the about ``rows`` rows of ``df`` by ``keys`` when one round of tasks would hold too many.

    Spark merges shuffle partitions by their compressed size until about one per core is left. The rows of
    a task, and the memory that its sorts take, would then grow with the table.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def calendar_broadcast(dates: DataFrame) -> DataFrame:
    """Broadcast a table with one row per calendar date.

    Its size is bounded by the calendar: Spark dates span years 1 to 9999, so such a table
    holds at most about 3.65 million rows, and real calendars a few hundred per year.
    """
    return F.broadcast(dates)
