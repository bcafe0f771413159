"""The command-line entry point."""

import os

from cabstar.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("revenue_by_payment_type", "trip_etl_run", "streaming_daily_kpis"):
        assert name in listed
    assert "trip_star" not in available_jobs()
    assert len(available_jobs()) >= 60


def test_runs_a_job_into_a_file(spark, data_root, scratch):
    out = f"{scratch}/report"
    code = main(["revenue_by_payment_type", os.path.join(data_root, "sf0.001"),
                 "--checkpoint-dir", spark.conf.get("spark.checkpoint.dir"), "--output", out])
    assert code == 0
    assert spark.read.parquet(out).columns == ["payment_type_name", "total_trips",
                                               "total_revenue", "avg_fare"]
