import os

from staffwatch.__main__ import jobs, main
from staffwatch.plans import workforce


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "active_headcount_report" in names and "strike_ledger_monthly" in names
    assert len(names) == len(jobs())


def test_runs_a_job_and_writes_it(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "report")
    main(["active_headcount_report", root, out])
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(workforce.active_headcount_report(spark, root).collect())
