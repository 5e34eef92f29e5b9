"""DuckDB SQL that states what the employee, history and headcount jobs return.

Each constant is a complete query over the stored tables registered as views under their
own names; the tests run it next to the Spark job and compare the rows.
"""

# Valid timeframe rows with UTC day dates.
VALID_PERIODS_CTE = """
valid_periods AS (
  SELECT emp_id, designation, CAST(salary AS BIGINT) AS salary, landed_on, seq,
         DATE '1970-01-01' + CAST(floor(start_date / 86400) AS INTEGER) AS start_day,
         CASE WHEN end_date IS NULL THEN NULL
              ELSE DATE '1970-01-01' + CAST(floor(end_date / 86400) AS INTEGER) END AS end_day
  FROM timeframe_feed
  WHERE emp_id IS NOT NULL AND start_date IS NOT NULL
    AND (end_date IS NULL OR end_date >= start_date)
)"""


def history_cte(landed_until: str | None = None, name: str = "history") -> str:
    """CTEs ending in ``name``: the chained history from files landed up to a day."""
    cut = f"WHERE landed_on <= DATE '{landed_until}'" if landed_until else ""
    return f"""
{name}_picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY emp_id, start_day
      ORDER BY landed_on DESC, salary DESC NULLS LAST, (end_day IS NULL) ASC,
               designation ASC NULLS LAST, end_day ASC NULLS LAST, seq DESC) AS rn
    FROM valid_periods {cut}) WHERE rn = 1
),
{name} AS (
  SELECT emp_id, designation, start_date, end_date, salary,
         CASE WHEN end_date IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status
  FROM (
    SELECT emp_id, designation, start_day AS start_date, salary,
           coalesce(lead(start_day) OVER (PARTITION BY emp_id ORDER BY start_day), end_day)
             AS end_date
    FROM {name}_picked)
)"""


HISTORY_WITH = "WITH " + VALID_PERIODS_CTE + "," + history_cte()

EMPLOYEE_LOAD_SQL = """
SELECT emp_id, emp_name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY landed_on ASC, seq DESC) AS rn
  FROM emp_feed WHERE emp_id IS NOT NULL) WHERE rn = 1
"""

EMPLOYEE_QUARANTINE_SQL = """
SELECT seq, landed_on, file_name, emp_name, age FROM emp_feed WHERE emp_id IS NULL
"""

TIMEFRAME_QUARANTINE_SQL = """
SELECT seq, emp_id, start_date, end_date,
       CASE WHEN emp_id IS NULL THEN 'null_emp_id'
            WHEN start_date IS NULL THEN 'null_start'
            ELSE 'end_before_start' END AS reason
FROM timeframe_feed
WHERE emp_id IS NULL OR start_date IS NULL OR (end_date IS NOT NULL AND end_date < start_date)
"""

TIMEFRAME_NORMALIZE_SQL = "WITH " + VALID_PERIODS_CTE + """
SELECT emp_id, start_day AS start_date, end_day AS end_date, designation, salary,
       CASE WHEN end_day IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY emp_id, start_day, end_day
    ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
  FROM valid_periods WHERE landed_on = DATE '2024-01-01') WHERE rn = 1
"""

TIMEFRAME_HISTORY_LOAD_SQL = HISTORY_WITH + "\nSELECT * FROM history"

TIMEFRAME_HISTORY_CHANGES_SQL = ("WITH " + VALID_PERIODS_CTE + ","
                                 + history_cte("2024-12-31", "before") + ","
                                 + history_cte("2025-01-31", "after") + """
SELECT * FROM after EXCEPT SELECT * FROM before
""")

# The history is rebuilt for every landing day; then equal neighbours are joined.
TIMEFRAME_DAILY_BATCHES_SQL = "WITH " + VALID_PERIODS_CTE + """,
days AS (SELECT DISTINCT landed_on AS d FROM timeframe_feed),
picked AS (
  SELECT * FROM (
    SELECT d, p.*, row_number() OVER (
      PARTITION BY d, emp_id, start_day
      ORDER BY landed_on DESC, salary DESC NULLS LAST, (end_day IS NULL) ASC,
               designation ASC NULLS LAST, end_day ASC NULLS LAST, seq DESC) AS rn
    FROM days JOIN valid_periods p ON landed_on <= d) WHERE rn = 1
),
built AS (
  SELECT d, emp_id, start_day AS start_date, designation, salary,
         coalesce(lead(start_day) OVER (PARTITION BY d, emp_id ORDER BY start_day), end_day) AS end_date
  FROM picked
),
marked AS (
  SELECT *, lag(d) OVER w IS NULL OR designation IS DISTINCT FROM lag(designation) OVER w
            OR salary IS DISTINCT FROM lag(salary) OVER w OR end_date IS DISTINCT FROM lag(end_date) OVER w AS changed
  FROM built WINDOW w AS (PARTITION BY emp_id, start_date ORDER BY d)
)
SELECT emp_id, start_date, d AS stored_from,
       lead(d) OVER (PARTITION BY emp_id, start_date ORDER BY d) AS stored_until,
       designation, end_date, salary, CASE WHEN end_date IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status
FROM marked WHERE changed
"""

OPEN_PERIOD_CONFLICTS_SQL = "WITH " + VALID_PERIODS_CTE + """
SELECT emp_id, landed_on, count(DISTINCT start_day) AS open_periods
FROM valid_periods WHERE end_day IS NULL
GROUP BY emp_id, landed_on HAVING count(DISTINCT start_day) >= 2
"""

SALARY_CHANGES_EXTRACT_SQL = "WITH " + VALID_PERIODS_CTE + """
SELECT landed_on, emp_id, designation, salary FROM (
  SELECT *, row_number() OVER (
    PARTITION BY landed_on, emp_id
    ORDER BY start_day DESC, salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
  FROM valid_periods WHERE end_day IS NULL) WHERE rn = 1
"""

ACTIVE_HEADCOUNT_REPORT_SQL = HISTORY_WITH + """
SELECT designation, count(*) AS no_of_active_emp FROM history WHERE status = 'ACTIVE'
GROUP BY designation
"""

HEADCOUNT_AS_OF_SQL = HISTORY_WITH + """
SELECT designation, count(*) AS headcount FROM history
WHERE start_date <= DATE '2025-01-01' AND (end_date IS NULL OR end_date > DATE '2025-01-01')
GROUP BY designation
"""

HEADCOUNT_BY_MONTH_SQL = HISTORY_WITH + """,
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(m)
)
SELECT month_start, designation, count(*) AS headcount
FROM months JOIN history
  ON start_date <= month_start AND (end_date IS NULL OR end_date > month_start)
GROUP BY month_start, designation
"""

DESIGNATION_TENURE_SQL = HISTORY_WITH + """
SELECT emp_id, designation,
       CAST(sum(greatest(coalesce(end_date, DATE '2025-07-01') - start_date, 0)) AS BIGINT) AS days,
       count(*) AS periods
FROM history GROUP BY emp_id, designation
"""

SALARY_RAISES_CTE = """,
raises AS (
  SELECT emp_id, start_date, prev_salary, salary, designation,
         CASE WHEN prev_salary = 0 THEN NULL
              ELSE (salary - prev_salary) / prev_salary * 100 END AS raise_pct,
         designation <> prev_designation AS promoted
  FROM (
    SELECT *, lag(salary) OVER w AS prev_salary, lag(designation) OVER w AS prev_designation,
           row_number() OVER w AS rn
    FROM history WINDOW w AS (PARTITION BY emp_id ORDER BY start_date))
  WHERE rn > 1
)"""

SALARY_RAISES_SQL = HISTORY_WITH + SALARY_RAISES_CTE + """
SELECT emp_id, start_date, prev_salary, salary, raise_pct, promoted FROM raises
"""

PROMOTIONS_BY_MONTH_SQL = HISTORY_WITH + SALARY_RAISES_CTE + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, designation,
       count(*) AS promotions
FROM raises WHERE promoted GROUP BY 1, 2
"""

DESIGNATION_VARIANTS_SQL = """
SELECT lower(trim(designation)) AS designation_key,
       list(DISTINCT designation ORDER BY designation) AS spellings, count(*) AS rows
FROM timeframe_feed
WHERE emp_id IS NOT NULL AND start_date IS NOT NULL
  AND (end_date IS NULL OR end_date >= start_date) AND designation IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT designation) > 1
"""
