"""The command-line runner lists the ready-made jobs and writes a job's result."""

from __future__ import annotations

from rowcheck.__main__ import jobs, main


def test_runs_a_job_and_writes_it(spark, small_dir, scratch):
    main(["validation_counts", small_dir, f"{scratch}/counts", "--format", "json"])
    row = spark.read.json(f"{scratch}/counts").collect()[0]
    assert row.n_input == row.n_valid + row.n_invalid
