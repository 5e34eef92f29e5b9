import pytest

from oracle import assert_same, duck
from staffwatch.plans import runlog, runlog_sql

JOBS = [
    ("next_load_mode", runlog_sql.NEXT_LOAD_MODE_SQL),
    ("load_status_on_date", runlog_sql.LOAD_STATUS_ON_DATE_SQL),
    ("run_failures_by_dataset", runlog_sql.RUN_FAILURES_BY_DATASET_SQL),
    ("failed_run_recovery", runlog_sql.FAILED_RUN_RECOVERY_SQL),
    ("landed_file_audit", runlog_sql.LANDED_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, tables, name, sql):
    assert_same(getattr(runlog, name)(spark, tables), duck(tables), sql)


def test_run_log_append_names_every_ingested_file(spark, tables):
    log = runlog.run_log(spark, tables)
    out = runlog.run_log_append(spark, tables).cache()
    new = out.join(log.select("run_id"), "run_id", "left_anti").collect()
    con = duck(tables)
    for table in runlog.LANDED_FEEDS:
        runs = [r for r in new if r.dataset == table.removesuffix("_feed")]
        files = con.execute(f"SELECT DISTINCT file_name FROM {table} WHERE file_name IS NOT NULL").fetchall()
        assert {f for r in runs for f in r.file_processed.split(",")} == {f for f, in files}
        assert {r.status for r in runs} == {"Success"}
    assert out.count() == log.count() + len(new)
