"""The command line lists jobs and runs one, showing or writing its result."""

import pytest

from wardflow import __main__ as cli


def test_list_names_every_job(capsys):
    cli.main(["list"])
    out = capsys.readouterr().out.splitlines()
    names = [line.split(":")[0] for line in out]
    assert names == cli.job_names()
    assert all(": " in line for line in out)


def test_run_writes_the_result(spark, sf0001, tmp_path):
    target = str(tmp_path / "status")
    cli.main(["run", "bed_status", sf0001, "--as-of", "2025-06-30", "--out", target])
    assert spark.read.parquet(target).count() == 14


def test_run_rejects_a_date_for_jobs_without_one(sf0001):
    with pytest.raises(SystemExit):
        cli.main(["run", "bed_inventory", sf0001, "--as-of", "2025-06-30"])
