"""Correction jobs: each equals its SQL statement; replays release rows once; late extracts replace nothing newer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcheck.operators import rows
from rowcheck.plans import corrections, profiles
from rowcheck.plans.contract_rules import record_rules
from tests.compare import diff, spark_rows

JOBS = [
    (corrections.correction_packages, corrections.CORRECTION_PACKAGES_SQL),
    (corrections.quarantine_replay, corrections.QUARANTINE_REPLAY_SQL),
    (corrections.current_contracts, corrections.CURRENT_CONTRACTS_SQL),
    (profiles.contract_column_profile, profiles.CONTRACT_COLUMN_PROFILE_SQL),
    (profiles.record_document_reconciliation, profiles.RECORD_DOCUMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql):
    assert diff(job(spark, odd_dir), odd_dir, sql) is None
    assert diff(job(spark, small_dir), small_dir, sql) is None


def test_replays_release_each_row_once(spark, odd_dir, scratch):
    records = spark.read.parquet(f"{odd_dir}/emp_records.parquet")
    quarantine = rows.invalid_rows(records, record_rules())
    replay = lambda new: corrections.replay_quarantine(new, scratch, corrections.contract_repairs(), record_rules())
    first = replay(quarantine)
    n_held = first.filter("still_broken <> ''").count()
    released = corrections.released_rows(spark, scratch, quarantine.schema)
    n_released = released.count()
    assert n_released > 0 and n_released + n_held == quarantine.count()
    # A run that stopped before its end leaves rows, but no line in the list of finished runs.
    first.write.parquet(f"{scratch}/rows/run=stopped")
    assert replay(quarantine.limit(0)).count() == n_held
    assert corrections.released_rows(spark, scratch, quarantine.schema).count() == n_released
    # Rows quarantined later are replayed together with those still held.
    assert replay(quarantine.limit(5)).count() == n_held + 5


def test_current_rows_do_not_depend_on_the_order_of_loads(spark, odd_dir, scratch):
    valid = rows.valid_rows(spark.read.parquet(f"{odd_dir}/emp_records.parquet"), record_rules())
    middle = valid.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    late, early = valid.filter(F.unix_micros("loaded_at") > middle), valid.filter(F.unix_micros("loaded_at") <= middle)
    merge = lambda landed, name: corrections.merge_current_rows(landed, f"{scratch}/{name}", ["EmpNo"], ["src_file", "line_no"])
    merge(late, "steps")
    merge(early, "steps")
    steps = merge(late, "steps")
    assert sorted(map(str, spark_rows(steps)[1])) == sorted(map(str, spark_rows(merge(valid, "once"))[1]))


def test_profile_of_an_empty_table(spark):
    (row,) = profiles.column_profile(spark.createDataFrame([], "a string"), ["a"]).collect()
    assert tuple(row) == ("a", 0, 0, 0, 0, None, None, None, None)
