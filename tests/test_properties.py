"""Properties that hold for any input: no row lost or doubled, reports agree with each other."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcheck.operators import nested, rows
from rowcheck.operators.checks import Check, verify
from rowcheck.plans.contract_rules import record_rules
from rowcheck.plans.documents import child_rules, header_rules
from rowcheck.operators.rules import sql, unique
from tests.compare import _norm

SCHEMA = "EmpName string, ContractExpDate string, EmpNo bigint, ID string, Code string"
DOC_SCHEMA = "EmpID bigint, key array<struct<Code:string,Id:string,Ntwk:bigint>>"

names = st.one_of(st.none(), st.sampled_from(["Ann", "", "  ", "Zoë", " Bob ", "ANN"]))
dates = st.one_of(
    st.none(),
    st.sampled_from(["2026-01-01", "2025-12-31", " 2027-03-04 ", "2026-02-30", "N/A", "", "01/02/2026", "2026-1-1T00:00:00"]),
)
numbers = st.one_of(st.none(), st.integers(-(10**9), 10**10), st.sampled_from([4040404, 123456, 12345678]))
codes = st.one_of(st.none(), st.sampled_from(["ABC", "ABCD", "AB", "abc", "ABC ", "XYZ", "TOR", "EXP"]))
record = st.tuples(names, dates, numbers, codes, codes)
records = st.lists(record, max_size=25)

child = st.one_of(st.none(), st.tuples(codes, codes, st.one_of(st.none(), st.sampled_from([123456, 12345, -12345, 1234567]))))
document = st.tuples(st.one_of(st.none(), st.sampled_from([1, 2, 3, 999999999])), st.one_of(st.none(), st.lists(child, max_size=5)))
documents = st.lists(document, max_size=15)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])


def _bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@SLOW
@given(data=records)
def test_split_conserves_rows_and_agrees_with_annotate(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    s = rows.split(df, record_rules())
    annotated = rows.annotate(df, record_rules())
    assert _bag(s.valid) + _bag(s.invalid.drop("error")) == _bag(df)
    assert _bag(s.invalid) == _bag(annotated.filter(F.col("error") != ""))
    assert _bag(s.valid) == _bag(annotated.filter(F.col("error") == "").drop("error"))


@SLOW
@given(data=records, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA)
    rules = [*record_rules(), unique("EmpNo", message="EmpNo repeated")]
    assert _bag(rows.annotate(df, rules)) == _bag(rows.annotate(df.repartition(parts), rules))


@SLOW
@given(data=records)
def test_compliance_is_one_minus_violations_over_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    check = Check("c")
    for r in record_rules():
        check = check.satisfies(r.predicate(), r.name)
    got = {r.constraint: (r.n_rows, r.n_pass, r.compliance) for r in verify(df, [check]).constraints().collect()}
    broken = {r.rule: r.n_broken for r in rows.violation_counts(df, record_rules()).collect()}
    for name, (n_rows, n_pass, compliance) in got.items():
        assert n_pass == n_rows - broken[name]
        assert compliance is None if n_rows == 0 else abs(compliance - n_pass / n_rows) < 1e-12


@SLOW
@given(data=documents)
def test_in_array_and_exploded_paths_agree(spark, data):
    df = spark.createDataFrame(data, DOC_SCHEMA)
    in_array = nested.validate_nested(df, "key", header_rules(), child_rules())
    sql_children = [
        sql("length(Ntwk) = 6", "Ntwk length not 6"),
        sql("Code = Id OR (Id = 'TOR' AND Code = 'EXP')", "Code and Id mismatched"),
        unique("Id", message="Id repeated in document"),
    ]
    exploded = nested.validate_nested_exploded(df, "key", header_rules(), sql_children, ["EmpID"])
    assert _bag(in_array) == _bag(exploded)
