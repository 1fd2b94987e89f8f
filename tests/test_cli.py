"""The command line lists, runs and writes jobs."""

import os

from reelytics.__main__ import job_names, main


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(job_names()) >= 60
    assert any(line.startswith("top_revenue_category ") for line in out)


def test_run_writes_parquet(spark, folders, scratch):
    target = os.path.join(scratch, "out")
    main(["run", "films_per_category", "--input", folders["sf0.001"], "--output", target])
    assert spark.read.parquet(target).count() > 0


def test_nightly_writes_every_report(spark, folders, scratch, capsys):
    target = os.path.join(scratch, "nightly")
    main(["nightly", "--input", folders["sf0.001"], "--output", target])
    assert len([d for d in os.listdir(target) if not d.startswith(".")]) == 7
