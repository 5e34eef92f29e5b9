"""The salary ladder: 10% off the base salary per strike, in exact integer arithmetic.

Expressions are built as SQL text so they use Spark's integral ``div``; a long division
through doubles would lose digits above 2^53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LADDER_STEPS = 9           # strike_1_salary .. strike_9_salary
DEACTIVATION_STRIKES = 10  # the tenth live strike deactivates
LADDER_COLUMNS = [f"strike_{k}_salary" for k in range(1, LADDER_STEPS + 1)]


def ladder_step_sql(salary: str, k: str) -> str:
    """SQL for salary * 0.9^k rounded half up, always from the base salary.

    Exact form (2 * salary * 9^k + 10^k) div (2 * 10^k); fits a long for salaries below
    10^10 and k <= 9. ``salary`` and ``k`` are SQL expressions.
    """
    nine = f"CAST(pow(9, {k}) AS BIGINT)"
    ten = f"CAST(pow(10, {k}) AS BIGINT)"
    return f"((2 * CAST({salary} AS BIGINT) * {nine} + {ten}) div (2 * {ten}))"


def ladder_step(salary: str, k: str | int) -> Column:
    return F.expr(ladder_step_sql(salary, str(k)))


def gross_up_sql(net: str, k: str) -> str:
    """SQL for the base salary behind a salary net of k cuts: net * 10^k div 9^k."""
    return (f"((CAST({net} AS BIGINT) * CAST(pow(10, {k}) AS BIGINT)) "
            f"div CAST(pow(9, {k}) AS BIGINT))")


def ladder_columns(salary: str = "salary", strike_cnt: str = "strike_cnt") -> list[Column]:
    """active_salary and strike_1_salary .. strike_9_salary for a base salary and a count.

    active_salary is step(least(count, 9)); step k is filled once the count reaches k and
    is 0 otherwise. A null base salary gives nulls throughout.
    """
    capped = f"least({strike_cnt}, {LADDER_STEPS})"
    cols = [F.expr(ladder_step_sql(salary, capped)).alias("active_salary")]
    for k in range(1, LADDER_STEPS + 1):
        cols.append(
            F.when(F.col(salary).isNull(), F.lit(None).cast("long"))
             .when(F.col(strike_cnt) >= k, ladder_step(salary, k))
             .otherwise(F.lit(0).cast("long"))
             .alias(f"strike_{k}_salary"))
    return cols


def settle_changes(changes: str, designation: str, salary: str) -> Column:
    """Base salary and designation after a list of salary changes, each applied to the result of the last.

    ``changes`` is an array of structs ``designation, salary, strike_cnt`` in the order they apply;
    ``designation`` and ``salary`` are what holds before the first. A change equal to the salary after
    strikes changes nothing; one for an employee without a salary is the base; any other is net of
    strikes and grossed up. A null salary equals nothing and is stored as null.
    """
    k = f"least(c.strike_cnt, {LADDER_STEPS})"
    return F.expr(f"""aggregate({changes}, struct({designation} AS designation, CAST({salary} AS BIGINT) AS salary),
        (held, c) -> CASE
            WHEN coalesce(c.salary = {ladder_step_sql('held.salary', k)}, false) THEN held
            WHEN held.salary IS NULL THEN struct(c.designation AS designation, c.salary AS salary)
            ELSE struct(c.designation AS designation, {gross_up_sql('c.salary', k)} AS salary) END)""")
