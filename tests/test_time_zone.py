"""Results do not depend on the session time zone: days and months are UTC by arithmetic."""

import os

import pytest

from oracle import rows_of_spark
from staffwatch.plans import leave, messages, runlog, strikes, workforce

JOBS = [messages.daily_flag_rate, strikes.strike_ledger_monthly, strikes.strike_count_timeline,
        strikes.strike_ledger_rolling, runlog.load_status_on_date, workforce.timeframe_history_load,
        leave.quota_breach_notices, runlog.failed_run_recovery]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    utc = rows_of_spark(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = rows_of_spark(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
