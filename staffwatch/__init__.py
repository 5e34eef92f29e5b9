"""Workforce analytics on Spark.

Incremental loads of employee, salary-history, leave-quota, holiday and leave feeds; the
headcount and leave reports built on them; and the message screening pipeline that flags
reserved words and keeps a strike ledger with salary deductions, cooldowns and deactivation.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans the whole job.
Dates, thresholds and cooldown policies are arguments; no operator reads the clock.
"""

__version__ = "0.1.0"
