"""Approximate jobs meet their stated error bounds against exact computations."""

from __future__ import annotations

import duckdb

from rowcheck.plans import documents, records


def test_distinct_estimate_within_five_percent(spark, mid_dir):
    got = records.approx_distinct_emp_no(spark, mid_dir).collect()[0]
    exact, n = duckdb.sql(
        f"SELECT count(DISTINCT EmpNo), count(*) FROM read_parquet('{mid_dir}/emp_records.parquet')"
    ).fetchall()[0]
    assert got.n_rows == n
    assert abs(got.approx_distinct - exact) <= 0.05 * exact


def test_child_count_quantiles_within_rank_error(spark, odd_dir):
    counts = sorted(
        r[0]
        for r in duckdb.sql(f"SELECT coalesce(len(key), 0) FROM read_parquet('{odd_dir}/emp_documents.parquet')").fetchall()
    )
    n = len(counts)
    for row in documents.approx_child_count_quantiles(spark, odd_dir).collect():
        assert row.value in counts
        # Some rank of the value (ties span a range of ranks) lies within 0.01 * n of p * n.
        first = counts.index(row.value) + 1
        last = n - counts[::-1].index(row.value)
        target = row.p * n
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_frequent_errors_include_every_common_text(spark, mid_dir):
    got = {r.error: r.est_rows for r in records.approx_frequent_errors(spark, mid_dir).collect()}
    exact = dict(duckdb.sql(records.ERROR_COMBINATION_COUNTS_SQL.replace("FROM emp_records", f"FROM read_parquet('{mid_dir}/emp_records.parquet')")).fetchall())
    n = sum(exact.values())
    for error, count in exact.items():
        if count >= 0.01 * n:
            assert error in got
        if error in got:
            assert count > 0.005 * n and abs(got[error] - count) <= 0.001 * n
