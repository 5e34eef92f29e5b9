"""DuckDB SQL that states what the strike jobs return.

The cooldown ledgers are stated by brute force: the monthly rule replays every strike and
month start of an employee one event at a time in a recursive query, and the rolling rule
counts expired strikes with a correlated subquery. The Spark jobs use closed forms instead.
"""

from staffwatch.plans.messages_sql import FLAGGED_CTE
from staffwatch.plans.workforce_sql import EMPLOYEE_LOAD_SQL, VALID_PERIODS_CTE, history_cte

LEDGER_AS_OF = "TIMESTAMP '2025-07-01 00:00:00'"

STRIKES_CTE = """
strikes AS (
  SELECT msg_partition, msg_offset, sender AS emp_id, (ts AT TIME ZONE 'UTC') AS strike_time,
         CAST(row_number() OVER (PARTITION BY sender ORDER BY ts, msg_partition, msg_offset)
              AS INTEGER) AS strike_no
  FROM flagged WHERE is_flagged = 'Yes'
)"""


LATEST_MESSAGE = "(SELECT max((ts AT TIME ZONE 'UTC')) FROM message_feed)"


def _base(history_until: str | None = None) -> str:
    return "WITH RECURSIVE " + FLAGGED_CTE + "," + STRIKES_CTE + "," + VALID_PERIODS_CTE + "," + history_cte(history_until)


def ladder_select(salary: str = "salary", cnt: str = "strike_cnt") -> str:
    def step(k: str) -> str:
        return (f"((2 * CAST({salary} AS BIGINT) * CAST(pow(9, {k}) AS BIGINT) + CAST(pow(10, {k}) AS BIGINT))"
                f" // (2 * CAST(pow(10, {k}) AS BIGINT)))")
    cols = [f"{step(f'least({cnt}, 9)')} AS active_salary"]
    for k in range(1, 10):
        cols.append(f"CASE WHEN {salary} IS NULL THEN NULL WHEN {cnt} >= {k} THEN {step(str(k))} "
                    f"ELSE 0 END AS strike_{k}_salary")
    return ", ".join(cols)


def members_cte(as_of: str | None) -> str:
    cut = f"AND strike_time <= {as_of}" if as_of else ""
    return f"""
members AS (
  SELECT emp_id, designation, salary FROM history WHERE status = 'ACTIVE'
  UNION ALL
  SELECT DISTINCT emp_id, NULL, NULL FROM strikes
  WHERE emp_id NOT IN (SELECT emp_id FROM history WHERE status = 'ACTIVE') {cut}
)"""


def monthly_trace_cte(as_of: str | None) -> str:
    """Replay strikes (+1) and month starts (-1) per employee, one event at a time."""
    cut = f"WHERE strike_time <= {as_of}" if as_of else ""
    last = as_of if as_of else "(SELECT max(strike_time) FROM strikes)"
    return f"""
s_cut AS (SELECT * FROM strikes {cut}),
firsts AS (SELECT emp_id, min(strike_time) AS first_t FROM s_cut GROUP BY emp_id),
month_starts AS (
  SELECT f.emp_id, CAST(m AS TIMESTAMP) AS t
  FROM firsts f, LATERAL generate_series(date_trunc('month', f.first_t) + INTERVAL 1 MONTH,
                                         {last}, INTERVAL 1 MONTH) g(m)
  WHERE CAST(m AS TIMESTAMP) > f.first_t
),
events AS (
  SELECT emp_id, row_number() OVER (PARTITION BY emp_id ORDER BY t, kind, strike_no) AS i,
         t, delta, strike_no
  FROM (SELECT emp_id, strike_time AS t, 1 AS kind, 1 AS delta, strike_no FROM s_cut
        UNION ALL SELECT emp_id, t, 0, -1, NULL FROM month_starts)
),
trace(emp_id, i, t, cnt, deact, deact_no, deact_t) AS (
  SELECT emp_id, 0, NULL::TIMESTAMP, 0, false, NULL::INTEGER, NULL::TIMESTAMP FROM firsts
  UNION ALL
  SELECT r.emp_id, e.i, e.t,
         CASE WHEN r.deact THEN r.cnt + greatest(e.delta, 0) ELSE greatest(r.cnt + e.delta, 0) END,
         r.deact OR greatest(r.cnt + e.delta, 0) >= 10,
         CASE WHEN NOT r.deact AND greatest(r.cnt + e.delta, 0) >= 10 THEN e.strike_no ELSE r.deact_no END,
         CASE WHEN NOT r.deact AND greatest(r.cnt + e.delta, 0) >= 10 THEN e.t ELSE r.deact_t END
  FROM trace r JOIN events e ON e.emp_id = r.emp_id AND e.i = r.i + 1
),
final AS (
  SELECT emp_id, cnt AS strike_cnt, CASE WHEN deact THEN 'INACTIVE' ELSE 'ACTIVE' END AS status,
         deact_no, deact_t
  FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY i DESC) AS rn FROM trace)
  WHERE rn = 1
)"""


def rolling_cte(as_of: str) -> str:
    return f"""
s_cut AS (SELECT * FROM strikes WHERE strike_time <= {as_of}),
live AS (
  SELECT s.emp_id, s.strike_no,
         s.strike_no - (SELECT count(*) FROM s_cut x WHERE x.emp_id = s.emp_id
                        AND CAST(x.strike_time AS DATE) + 30 <= CAST(s.strike_time AS DATE)) AS live
  FROM s_cut s
),
deact AS (SELECT emp_id, min(strike_no) AS deact_no FROM live WHERE live >= 10 GROUP BY emp_id),
rolled AS (
  SELECT s.emp_id,
         CASE WHEN d.deact_no IS NOT NULL THEN 10 + count(*) - d.deact_no
              ELSE count(*) FILTER (WHERE CAST(s.strike_time AS DATE) + 30 > CAST({as_of} AS DATE)) END
           AS strike_cnt,
         CASE WHEN d.deact_no IS NOT NULL THEN 'INACTIVE' ELSE 'ACTIVE' END AS status
  FROM s_cut s LEFT JOIN deact d USING (emp_id) GROUP BY s.emp_id, d.deact_no
)"""


def ledger_select(counts: str = "final") -> str:
    return f"""
SELECT m.emp_id, m.designation, m.salary, coalesce(c.status, 'ACTIVE') AS status,
       {ladder_select('m.salary', 'coalesce(c.strike_cnt, 0)')},
       CAST(coalesce(c.strike_cnt, 0) AS INTEGER) AS strike_cnt
FROM members m LEFT JOIN {counts} c ON c.emp_id = m.emp_id
"""


MONTHLY_LEDGER_WITH = _base() + "," + members_cte(LEDGER_AS_OF) + "," + monthly_trace_cte(LEDGER_AS_OF)

LEDGER_SEED_SQL = "WITH " + VALID_PERIODS_CTE + "," + history_cte() + """
SELECT * REPLACE (salary AS active_salary) FROM (
SELECT emp_id, designation, salary, 'ACTIVE' AS status, CAST(0 AS INTEGER) AS strike_cnt,
       """ + ladder_select("coalesce(salary, 0)", "0") + """
FROM history WHERE status = 'ACTIVE')
"""

STRIKE_LOG_SQL = "WITH " + FLAGGED_CTE + "," + STRIKES_CTE + "\nSELECT * FROM strikes"

STRIKE_ACCRUAL_SQL = _base() + "," + members_cte(None) + """,
acc AS (SELECT emp_id, count(*) AS strike_cnt,
               CASE WHEN count(*) >= 10 THEN 'INACTIVE' ELSE 'ACTIVE' END AS status
        FROM strikes GROUP BY emp_id)
""" + ledger_select("acc")

STRIKE_LEDGER_MONTHLY_SQL = MONTHLY_LEDGER_WITH + ledger_select()

ROLLING_CTE = rolling_cte(LEDGER_AS_OF)

STRIKE_LEDGER_ROLLING_SQL = (_base() + "," + members_cte(LEDGER_AS_OF) + "," + ROLLING_CTE
                             + ledger_select("rolled"))

STRIKE_DEACTIVATION_SQL = (_base() + "," + monthly_trace_cte(None) + """
SELECT emp_id, deact_t AS deactivated_at, deact_no AS strike_no FROM final WHERE deact_no IS NOT NULL
""")

STRIKE_COUNT_TIMELINE_SQL = (_base() + "," + monthly_trace_cte(LEDGER_AS_OF) + """,
points AS (
  SELECT ms.emp_id, ms.t AS month_start, max(tr.i) AS i
  FROM month_starts ms JOIN trace tr ON tr.emp_id = ms.emp_id AND tr.t <= ms.t
  WHERE ms.t BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY ms.emp_id, ms.t
)
SELECT p.emp_id, CAST(p.month_start AS DATE) AS month_start, tr.cnt AS strike_cnt,
       CASE WHEN tr.deact THEN 'INACTIVE' ELSE 'ACTIVE' END AS status
FROM points p JOIN trace tr ON tr.emp_id = p.emp_id AND tr.i = p.i
""")

LEDGER_SNAPSHOT_DAILY_SQL = (_base() + "," + members_cte("TIMESTAMP '2025-06-30 07:00:00'") + ","
                             + monthly_trace_cte("TIMESTAMP '2025-06-30 07:00:00'") + """,
ledger AS (""" + ledger_select() + """)
SELECT DATE '2025-06-30' AS snapshot_date, emp_id, active_salary, strike_cnt FROM ledger
""")

SALARY_RECONCILIATION_SQL = (_base("2025-01-01") + "," + members_cte("TIMESTAMP '2025-01-02 07:00:00'")
                             + "," + monthly_trace_cte("TIMESTAMP '2025-01-02 07:00:00'") + """,
b AS (""" + ledger_select() + """),
changes AS (
  SELECT emp_id, designation, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY landed_on, emp_id
      ORDER BY start_day DESC, salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
    FROM valid_periods WHERE end_day IS NULL AND landed_on = DATE '2025-01-02') WHERE rn = 1
),
applied AS (
  SELECT coalesce(b.emp_id, c.emp_id) AS emp_id,
         CASE WHEN c.emp_id IS NULL OR c.salary = b.active_salary THEN b.designation
              ELSE c.designation END AS designation,
         CASE WHEN c.emp_id IS NULL OR c.salary = b.active_salary THEN b.salary
              WHEN b.emp_id IS NULL OR b.salary IS NULL THEN c.salary
              ELSE (c.salary * CAST(pow(10, least(b.strike_cnt, 9)) AS BIGINT))
                   // CAST(pow(9, least(b.strike_cnt, 9)) AS BIGINT) END AS salary,
         coalesce(b.status, 'ACTIVE') AS status, coalesce(b.strike_cnt, 0) AS strike_cnt
  FROM b FULL OUTER JOIN changes c ON c.emp_id = b.emp_id
)
SELECT emp_id, designation, salary, status, CAST(strike_cnt AS INTEGER) AS strike_cnt,
       """ + ladder_select("salary", "strike_cnt") + """
FROM applied
""")

# Every change in turn meets the salary that the one before it left.
SALARY_LEDGER_UPKEEP_SQL = (_base() + "," + monthly_trace_cte(LEDGER_AS_OF) + "," + history_cte("2024-01-01", "seed") + """,
changes AS (
  SELECT emp_id, landed_on, designation, salary, row_number() OVER (PARTITION BY emp_id ORDER BY landed_on) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY landed_on, emp_id
          ORDER BY start_day DESC, salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
        FROM valid_periods WHERE end_day IS NULL AND landed_on > DATE '2024-01-01') WHERE rn = 1
),
judged AS (
  SELECT c.emp_id, c.n, any_value(c.designation) AS designation, any_value(c.salary) AS salary,
         least(coalesce(arg_max(t.cnt, t.i), 0), 9) AS k
  FROM changes c LEFT JOIN trace t ON t.emp_id = c.emp_id AND t.t <= c.landed_on + INTERVAL 7 HOUR
  GROUP BY c.emp_id, c.n
),
fold(emp_id, n, designation, salary) AS (
  SELECT emp_id, 0, designation, salary FROM seed WHERE status = 'ACTIVE'
  UNION ALL
  SELECT DISTINCT emp_id, 0, NULL, NULL FROM changes
  WHERE emp_id NOT IN (SELECT emp_id FROM seed WHERE status = 'ACTIVE')
  UNION ALL
  SELECT f.emp_id, j.n, CASE WHEN j.same THEN f.designation ELSE j.designation END,
         CASE WHEN j.same THEN f.salary WHEN f.salary IS NULL THEN j.salary ELSE j.gross END
  FROM fold f JOIN LATERAL (
    SELECT n, designation, salary,
           coalesce(salary = (2 * f.salary * CAST(pow(9, k) AS BIGINT) + CAST(pow(10, k) AS BIGINT))
                             // (2 * CAST(pow(10, k) AS BIGINT)), false) AS same,
           (salary * CAST(pow(10, k) AS BIGINT)) // CAST(pow(9, k) AS BIGINT) AS gross
    FROM judged WHERE judged.emp_id = f.emp_id AND judged.n = f.n + 1) j ON true
),
stored AS (SELECT emp_id, arg_max(struct_pack(d := designation, s := salary), n) AS v FROM fold GROUP BY emp_id),
members AS (
  SELECT emp_id, v.d AS designation, v.s AS salary FROM stored
  UNION ALL
  SELECT emp_id, NULL, NULL FROM firsts WHERE emp_id NOT IN (SELECT emp_id FROM stored)
)
""" + ledger_select())

STRIKE_COUNT_VIEW_SQL = MONTHLY_LEDGER_WITH + ", ledger AS (" + ledger_select() + """)
SELECT emp_id, strike_cnt FROM ledger
"""

SALARY_VIEW_SQL = MONTHLY_LEDGER_WITH + ", ledger AS (" + ledger_select() + """)
SELECT emp_id, designation, salary, active_salary FROM ledger
"""

EMPLOYEE_PROFILE_SQL = MONTHLY_LEDGER_WITH + ", ledger AS (" + ledger_select() + """),
emp AS (""" + EMPLOYEE_LOAD_SQL + """)
SELECT e.emp_id, e.emp_name, e.age, h.designation, h.salary,
       CASE WHEN l.emp_id IS NULL THEN h.salary ELSE l.active_salary END AS active_salary,
       CASE WHEN l.emp_id IS NULL THEN 0 ELSE l.strike_cnt END AS strike_cnt,
       CASE WHEN l.emp_id IS NULL THEN 'ACTIVE' ELSE l.status END AS strike_status
FROM emp e
LEFT JOIN (SELECT * FROM history WHERE status = 'ACTIVE') h ON h.emp_id = e.emp_id
LEFT JOIN ledger l ON l.emp_id = e.emp_id
"""

PAYROLL_DEDUCTION_BY_DESIGNATION_SQL = MONTHLY_LEDGER_WITH + ", ledger AS (" + ledger_select() + """)
SELECT designation, count(*) AS employees, sum(salary) AS base_total,
       sum(active_salary) AS active_total, sum(salary) - sum(active_salary) AS deduction,
       count(*) FILTER (WHERE strike_cnt > 0) AS struck
FROM ledger WHERE salary IS NOT NULL GROUP BY designation
"""

HEADCOUNT_NET_OF_DEACTIVATION_SQL = MONTHLY_LEDGER_WITH + ", ledger AS (" + ledger_select() + """)
SELECT h.designation, count(*) AS no_of_active_emp,
       count(*) FILTER (WHERE l.status = 'INACTIVE') AS deactivated,
       count(*) - count(*) FILTER (WHERE l.status = 'INACTIVE') AS net_active
FROM history h LEFT JOIN ledger l ON l.emp_id = h.emp_id
WHERE h.status = 'ACTIVE' GROUP BY h.designation
"""

PLACEHOLDER_SENDERS_SQL = _base() + """
SELECT emp_id, count(*) AS strikes, min(strike_time) AS first_strike, max(strike_time) AS last_strike
FROM strikes WHERE emp_id NOT IN (SELECT emp_id FROM history WHERE status = 'ACTIVE')
GROUP BY emp_id
"""

STRIKE_STATE_STREAM_SQL = (_base() + "," + members_cte(LATEST_MESSAGE) + ","
                           + monthly_trace_cte(LATEST_MESSAGE) + ledger_select())

STRIKE_EXPIRY_STREAM_SQL = (_base() + "," + members_cte(LATEST_MESSAGE) + ","
                            + rolling_cte(LATEST_MESSAGE) + ledger_select("rolled"))

STRIKES_BY_DESIGNATION_MONTH_SQL = _base() + """
SELECT CAST(date_trunc('month', s.strike_time) AS DATE) AS month_start, h.designation,
       count(*) AS strikes, count(DISTINCT s.emp_id) AS struck_employees
FROM strikes s LEFT JOIN (SELECT * FROM history WHERE status = 'ACTIVE') h ON h.emp_id = s.emp_id
GROUP BY 1, 2
"""

PAYROLL_REGISTER_SQL = (_base() + "," + monthly_trace_cte("TIMESTAMP '2025-06-01 00:00:00'") + """,
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(m)
),
staff AS (
  SELECT month_start, emp_id, designation, salary FROM months JOIN history
    ON start_date <= month_start AND (end_date IS NULL OR end_date > month_start)
),
points AS (
  SELECT s.month_start, s.emp_id, max(tr.i) AS i
  FROM staff s JOIN trace tr ON tr.emp_id = s.emp_id AND tr.t <= CAST(s.month_start AS TIMESTAMP)
  GROUP BY s.month_start, s.emp_id
),
counted AS (
  SELECT s.*, coalesce(tr.cnt, 0) AS strike_cnt, CASE WHEN tr.deact THEN 'INACTIVE' ELSE 'ACTIVE' END AS status
  FROM staff s LEFT JOIN points p ON p.month_start = s.month_start AND p.emp_id = s.emp_id
  LEFT JOIN trace tr ON tr.emp_id = p.emp_id AND tr.i = p.i
)
SELECT *, salary - active_salary AS deduction FROM (SELECT *, """ + ladder_select() + " FROM counted)")
