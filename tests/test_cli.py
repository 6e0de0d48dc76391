"""The command-line runner lists the jobs and runs one over a data folder."""

from __future__ import annotations

from headway.__main__ import jobs, main


def test_every_listed_job_takes_a_data_folder():
    registry = jobs()
    assert {"worst_routes", "load_reference_feed", "stream_route_hourly", "compact_cold_partitions"} <= set(registry)
    assert "arrival_stream" not in registry and "build_store" not in registry


def test_runs_a_job_and_writes_its_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "worst")
    assert main(["worst_routes", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
