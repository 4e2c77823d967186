"""Unit tests of the rule model, the null policy and the row operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcheck import Rule, annotate, columns_equal, length_between, length_equals, not_expired, not_null, split, sql, unique
from rowcheck.functions.dates import parse_date
from rowcheck.operators import rows
from rowcheck.operators.rules import all_of
from rowcheck.plans.contract_rules import record_rules

SCHEMA = "EmpName string, ContractExpDate string, EmpNo bigint, ID string, Code string"


def test_parse_date_examples(spark):
    texts = [
        (" 2026-03-01 ", dt.date(2026, 3, 1)),
        ("2026-03-01T00:00:00", dt.date(2026, 3, 1)),
        ("2026-3-1", dt.date(2026, 3, 1)),
        ("2026-03-01 12:00", dt.date(2026, 3, 1)),
        ("01/03/2026", None),
        ("2026-02-30", None),
        ("0000-00-00", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2026-03-01x", None),
        ("2026-03", None),
        ("12026-03-01", None),
    ]
    df = spark.createDataFrame(texts, "t string, expected date")
    got = df.select("expected", parse_date("t").alias("d")).collect()
    assert [r["d"] for r in got] == [r["expected"] for r in got]


def test_length_rules_count_sign_and_code_points(spark):
    df = spark.createDataFrame([(-1234567, "ÅBC"), (123456789, "AB "), (None, None), (123456, "AB")], "n bigint, s string")
    out = df.select(
        length_between("n", 6, 8).predicate().alias("b"), length_equals("s", 3).predicate().alias("e")
    ).collect()
    assert [(r.b, r.e) for r in out] == [(True, True), (False, True), (None, None), (True, False)]


def test_columns_equal_with_directional_exception(spark):
    df = spark.createDataFrame(
        [("TOR", "EXP"), ("EXP", "TOR"), ("ABC", "ABC"), ("abc", "ABC"), (None, "ABC"), ("TOR", None)], "Id string, Code string"
    )
    rule = columns_equal("Code", "Id", exceptions=[("EXP", "TOR")])
    got = [r[0] for r in df.select(rule.predicate()).collect()]
    # Code EXP with Id TOR is allowed, the reverse is not; NULL sides make the result unknown.
    assert got == [True, False, True, False, None, None]


def test_not_null_never_unknown(spark):
    df = spark.createDataFrame([("",), ("  ",), (None,), ("x",)], "EmpName string")
    assert [r[0] for r in df.select(not_null("EmpName").predicate()).collect()] == [True, True, False, True]


def test_not_expired_is_inclusive_and_fixed(spark):
    df = spark.createDataFrame([("2026-01-01",), ("2025-12-31",), ("TBD",)], "d string")
    rule = not_expired("d", dt.date(2026, 1, 1))
    assert [r[0] for r in df.select(rule.predicate()).collect()] == [True, False, None]
    assert rule.rule_text() == "to_date(d) >= DATE '2026-01-01'"


def _rows():
    # Made-up employee rows for the test: valid, broken, unknown-only and exact copies.
    return [
        ("Ann", "2027-01-01", 1234567, "ABC", "ABC"),
        ("Ann", "2027-01-01", 1234567, "ABC", "ABC"),
        (None, "2027-01-01", 1234567, "ABC", "ABC"),
        ("Bob", "TBD", 1234567, "ABC", "ABC"),
        ("Cy", "2020-01-01", 12, "ABCD", "ABC"),
        ("Di", "2027-01-01", None, "ABC", None),
    ]


def test_split_fail_policy_partitions_input(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    s = split(df, record_rules())
    assert s.valid.count() == 2
    errors = sorted(r.error for r in s.invalid.collect())
    assert errors == sorted(
        [
            "EmpName IS NULL",
            "ContractExpDate Date invalid",
            "ContractExpDate Date invalid,EmpNo Length must be in between 6 and 8,Id length not 3 or id and code mismatched",
            "EmpNo Length must be in between 6 and 8,Id length not 3 or id and code mismatched",
        ]
    )
    assert s.valid.count() + s.invalid.count() == df.count()


def test_split_drop_policy_leaves_unknown_rows_out(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    s = split(df, record_rules(), on_null="drop")
    # "Bob" has only an unknown date and "Di" only unknown length and code: neither side.
    assert s.valid.count() == 2
    assert s.invalid.count() == 2
    sides = {r.EmpName: r.side for r in rows.outcome(df, record_rules()).collect() if r.EmpName}
    assert sides["Bob"] == "neither" and sides["Di"] == "neither" and sides["Cy"] == "invalid"


def test_rule_with_or_is_evaluated_alone(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    rules = [sql("x = 1 OR y = 'b'", "first"), sql("x = 2", "second")]
    s = split(df, rules)
    valid = [r.x for r in s.valid.collect()]
    invalid = {r.x: r.error for r in s.invalid.collect()}
    assert valid == [2] and invalid == {1: "second"}


def test_copies_keep_their_own_errors(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "k string, v int")
    s = split(df, [sql("v = 2", "v not 2")])
    assert [r.error for r in s.invalid.collect()] == ["v not 2", "v not 2"]


def test_no_rules_means_every_row_valid(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    s = split(df, [])
    assert s.valid.count() == 2 and s.invalid.count() == 0
    assert [r.error for r in annotate(df, []).collect()] == ["", ""]


def test_existing_error_column_is_rejected(spark):
    df = spark.createDataFrame([(1, "x")], "x int, error string")
    with pytest.raises(ValueError):
        split(df, [sql("x = 1")])


def test_rule_text_labels(spark):
    texts = [r.rule_text() for r in record_rules()]
    assert texts == [
        "EmpName IS NOT NULL",
        "to_date(ContractExpDate) >= DATE '2026-01-01'",
        "length(EmpNo) BETWEEN 6 AND 8",
        "length(ID) = 3 AND ID = Code",
    ]
    assert Rule(F.lit(True), text="x > 1").label() == "!(x > 1)"


def test_unique_counts_before_other_rules_and_fails_every_copy(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, v string")
    out = {r.v: r.error for r in annotate(df, [unique("k", message="k repeated"), sql("v <> 'b'", "v is b")]).collect()}
    assert out == {"a": "k repeated", "b": "k repeated,v is b", "c": "", "d": "k repeated"}


def test_all_of_keeps_three_valued_logic(spark):
    df = spark.createDataFrame([("ABCD", None), ("ABC", None), ("ABC", "ABC")], "ID string, Code string")
    r = all_of(length_equals("ID", 3), columns_equal("ID", "Code"))
    assert [x[0] for x in df.select(r.predicate()).collect()] == [False, None, True]


def test_violations_one_row_per_broken_rule(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).withColumn("row", F.monotonically_increasing_id())
    v = rows.violations(df, record_rules(), ["row"])
    assert v.count() == 1 + 1 + 3 + 2
    assert {r.rule for r in v.collect()} == {"r1", "r2", "r3", "r4"}


def test_persisted_split_gives_the_same_sides(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    rules = [*record_rules(), unique("EmpNo", message="EmpNo repeated")]
    plain = split(df, rules)
    shared = split(df, rules, persist=True)
    assert sorted(plain.valid.collect()) == sorted(shared.valid.collect())
    assert sorted(plain.invalid.collect(), key=str) == sorted(shared.invalid.collect(), key=str)
    shared.unpersist()
