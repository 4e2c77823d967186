"""Physical plan shape: row-local validation stays one scan with no shuffle and no Python."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from rowcheck.operators.checks import Check, verify
from rowcheck.operators.rows import annotate, split
from rowcheck.plans import compat
from rowcheck.plans.contract_rules import record_rules
from rowcheck.plans.documents import validate_documents


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_row_local_split_has_no_shuffle_and_no_python(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/emp_records.parquet")
    s = split(df, record_rules())
    for side in (s.valid, s.invalid, annotate(df, record_rules())):
        plan = _plan(side)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_push_down_to_the_scan(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/emp_records.parquet")
    plan = _plan(split(df, record_rules()).valid)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(EmpName)" in pushed[0]


def test_verification_scans_once(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/emp_records.parquet")
    check = Check("c")
    for i, r in enumerate(record_rules()):
        check = check.satisfies(r.predicate(), f"c{i}")
    plan = _plan(verify(df, [check]).counts())
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_document_validation_shuffles_only_for_key_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/emp_documents.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(validate_documents(docs))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One aggregate exchange for the key counts; the join may add its own exchanges or broadcast.
    assert "Python" not in plan
    assert plan.count("HashAggregate") >= 2


def test_cached_verification_gives_the_same_reports(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/emp_records.parquet")
    check = Check("c")
    for i, r in enumerate(record_rules()):
        check = check.satisfies(r.predicate(), f"c{i}")
    plain = verify(df, [check])
    cached = plain.cached()
    for report in ("results", "metrics", "status", "failures"):
        assert sorted(getattr(plain, report)().collect()) == sorted(getattr(cached, report)().collect())


def test_dataset_report_parts_agree(spark, odd_dir):
    from rowcheck.plans.checks import contract_dataset_report

    report = contract_dataset_report(spark, odd_dir)
    rows = report.constraints.collect()
    failed = {r.constraint for r in rows if r.constraint_status != "Success"}
    assert {r.constraint for r in report.failures.collect()} == failed
    status = report.status.collect()[0]
    assert status.n_failed == len(failed) and status.status == ("Success" if not failed else "Error")
    assert all((r.message == "") == (r.constraint_status == "Success") for r in rows)


def test_key_counts_join_only_repeated_keys(spark, small_dir):
    from rowcheck.operators.keys import with_key_count

    docs = spark.read.parquet(f"{small_dir}/emp_documents.parquet")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        with_key_count(docs, ["EmpID"], "n").explain("extended")
    physical = out.getvalue().split("== Physical Plan ==")[1]
    assert "Join" in physical and re.search(r"Filter \(.*> 1\)", physical)
    assert "Window" not in physical


def test_pooled_texts_stay_in_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(compat, "ROWS_PER_TASK", 50)
    # Made-up rows without a name: 20 numbers under each of 30 dates.
    made = spark.range(600).selectExpr(
        "'a.csv' AS src_file", "CAST(id AS int) AS line_no", "TIMESTAMP'2025-07-01' AS loaded_at", "CAST(NULL AS string) AS EmpName",
        "CAST(date_add(DATE'2020-01-01', CAST(id % 30 AS int)) AS string) AS ContractExpDate", "id % 7 + 1000000 AS EmpNo", "IF(id % 30 < id DIV 30, 'ABC', 'X') AS ID", "'ABC' AS Code",
    )
    made.write.parquet(f"{scratch}/emp_records.parquet")
    out = compat.legacy_flat_split(spark, scratch).withColumn("task", F.spark_partition_id()).cache()
    texts = out.select("error").distinct().count()
    assert out.count() == 600 and texts == 20
    assert out.select("error", "task").distinct().count() == texts
    assert out.select("task").distinct().count() > 1


def _shuffled_plan(spark, df) -> str:
    """The plan of ``df`` for sides too large to broadcast."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(df.select("*"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_catalogue_rules_count_children_without_another_shuffle(spark, small_dir):
    from rowcheck.plans.documents import catalog_document_validation

    plan = _shuffled_plan(spark, catalog_document_validation(spark, small_dir))
    # Header keys and their counts, the documents' children, and the documents that take the verdicts.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 4


def test_date_changes_join_each_extract_once(spark, small_dir):
    from rowcheck.plans.records import expiry_date_changes

    plan = _shuffled_plan(spark, expiry_date_changes(spark, small_dir))
    # Twice the numbering of extracts, and the join of each extract to the one before.
    assert len(re.findall(r"^\(\d+\) \w*Join", plan, flags=re.M)) == 3


def test_key_counts_do_not_sort_the_rows(spark, small_dir):
    from rowcheck.operators.keys import with_key_count

    docs = spark.read.parquet(f"{small_dir}/emp_documents.parquet")
    assert "Sort" not in _shuffled_plan(spark, with_key_count(docs, ["EmpID"], "n"))


def test_only_rows_with_a_repeated_hash_are_grouped_in_full(spark, small_dir):
    from rowcheck.operators.keys import duplicate_rows

    records = spark.read.parquet(f"{small_dir}/emp_records.parquet")
    plan = _shuffled_plan(spark, duplicate_rows(records, ["src_file", "line_no"]))
    assert plan.index("LeftSemi") and "Sort" not in plan
    by_hash, in_full = re.findall(r"^Keys \[(\d+)\]: .*\n^Functions \[1\]: \[partial_count", plan, flags=re.M)
    assert {by_hash, in_full} == {"1", "8"}


def test_distinct_counts_do_not_multiply_the_rows(spark, small_dir):
    from rowcheck.operators.keys import conflicting_values

    records = spark.read.parquet(f"{small_dir}/emp_records.parquet")
    counts = conflicting_values(records, "EmpNo", "EmpName", ["ContractExpDate"])
    assert counts.columns == ["EmpNo", "n_rows", "n_EmpName", "n_ContractExpDate"]
    assert "Expand" not in _shuffled_plan(spark, counts)
