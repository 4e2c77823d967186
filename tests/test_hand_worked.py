"""Jobs whose results no SQL states, checked on few rows whose answers were worked out by hand."""

from __future__ import annotations

import pytest

from rowcheck.plans import checks, compat, records

RECORDS = "src_file string, line_no int, loaded_at timestamp, EmpName string, ContractExpDate string, EmpNo bigint, ID string, Code string"
DOCUMENTS = "EmpID bigint, EmpName string, key array<struct<Code: string, Id: string, Ntwk: bigint>>"


@pytest.fixture()
def records_dir(spark, scratch):
    # Made-up contract rows for the test.
    rows = [
        ("a.csv", 2, None, "Ann", "2999-01-01", 12, "ABC", "ABC"),
        ("a.csv", 3, None, "Bob", "2999-01-01", 1234567, "AB", "AB"),
        ("a.csv", 4, None, None, "2000-01-01", 1234567, "ABC", "ABC"),
        ("a.csv", 5, None, "Dan", "2999-01-01", 1234567, "ABC", "ABC"),
        ("a.csv", 6, None, "Eve", "N/A", 1234567, "ABC", None),
    ]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{scratch}/emp_records.parquet")
    return scratch


def test_flat_split_pools_errors_of_equal_numbers(spark, records_dir):
    got = {(r.empname, r.error) for r in compat.legacy_flat_split(spark, records_dir).collect()}
    # Ann is first of her date and the nameless row first of its own, so they share both rows' errors.
    # Eve's results are unknown, not false, so she is in neither output.
    first = "EmpName IS NULL,ContractExpDate Date invalid,EmpNo Length must be in between 6 and 8"
    assert got == {("Ann", first), (None, first), ("Bob", "Id length not 3 or id and code mismatched ")}


def test_nested_validation_pools_children_of_equal_keys(spark, scratch):
    # Made-up documents for the test.
    rows = [
        (1, "good", [("A", "A", 123456)]),
        (2, "two faults in one child", [("B", "A", 12), ("EXP", "TOR", 123456)]),
        (3, "no children", []),
        (4, "shared key", [("A", "A", 123456)]),
        (4, "shared key again", [("A", "A", 123456)]),
    ]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/emp_documents.parquet")
    got = {r.EmpName: r.error for r in compat.legacy_nested_validation(spark, scratch).collect()}
    assert got == {
        "good": " ",
        "two faults in one child": " , Some(!( length(Ntwk) = 6 )),!((CODE = ID OR (ID = 'TOR' AND CODE = 'EXP')))",
        "shared key": "!( count = 1 ) !( count = 1 )",
        "shared key again": "!( count = 1 ) !( count = 1 )",
    }


def test_check_reports(spark, records_dir):
    results = checks.check_results(spark, records_dir).collect()
    assert {(r.check, r.check_level, r.check_status) for r in results} == {("Data Validation Check", "Error", "Error")}
    assert {r.constraint for r in results} == {
        "EmpName is Null",
        "Invalid ContractExpDate",
        "EmpNo length must between 6 and 8",
        "ID length should be 3. ID and Code always same",
    }
    assert all(r.constraint_status == "Failure" and r.constraint_message for r in results)
    failures = {r.constraint: r.compliance for r in checks.failed_constraints(spark, records_dir).collect()}
    # Of five rows: one lacks a name, two lack a valid date, one number is short, two units fail.
    assert failures == {
        "EmpName is Null": 0.8,
        "Invalid ContractExpDate": 0.6,
        "EmpNo length must between 6 and 8": 0.8,
        "ID length should be 3. ID and Code always same": 0.6,
    }


def test_check_reports_of_good_rows(spark, scratch):
    good = [("a.csv", 2, None, "Dan", "2999-01-01", 1234567, "ABC", "ABC")]
    spark.createDataFrame(good, RECORDS).write.parquet(f"{scratch}/emp_records.parquet")
    results = checks.check_results(spark, scratch).collect()
    assert [(r.check_status, r.constraint_status, r.constraint_message) for r in results] == [("Success", "Success", "")] * 4
    assert checks.failed_constraints(spark, scratch).count() == 0


def test_expiry_changes_follow_load_order(spark, scratch):
    # Made-up contract rows for the test: one number in three extracts, loaded as b, a, c.
    rows = [
        ("b.csv", "2025-01-01", "2027-01-01"),
        ("b.csv", "2025-01-01", "2028-01-01"),
        ("a.csv", "2025-01-02", "2027-01-01"),
        ("c.csv", "2025-01-03", "2027-01-01"),
    ]
    table = spark.createDataFrame(rows, "src_file string, day string, ContractExpDate string")
    table.selectExpr(
        "src_file", "1 AS line_no", "CAST(day AS timestamp) AS loaded_at", "'Ann' AS EmpName", "ContractExpDate", "7L AS EmpNo", "'ABC' AS ID", "'ABC' AS Code"
    ).write.parquet(f"{scratch}/emp_records.parquet")
    got = [(r.EmpNo, r.src_file, r.previous_src_file, r.n_added, r.n_removed) for r in records.expiry_date_changes(spark, scratch).collect()]
    assert got == [(7, "a.csv", "b.csv", 0, 1)]
