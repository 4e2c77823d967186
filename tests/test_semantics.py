"""Hand-built cases for nested documents and schema contracts, one per behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck.operators import nested
from rowcheck.operators.rules import unique
from rowcheck.plans.documents import child_rules, header_rules, validate_documents

DOC = "EmpID bigint, key array<struct<Code:string,Id:string,Ntwk:bigint>>"
GOOD = ("ABC", "ABC", 123456)


def _errors(spark, docs, **kw):
    df = spark.createDataFrame(docs, DOC)
    return [r.error for r in validate_documents(df, **kw).orderBy(F.monotonically_increasing_id()).collect()]


@pytest.mark.parametrize(
    "children,expected",
    [
        ([GOOD, ("DEF", "DEF", 654321)], ""),
        ([("EXP", "TOR", 123456)], ""),
        ([("TOR", "EXP", 123456)], "Code and Id mismatched"),
        ([("ABC", "ABC", 12345)], "Ntwk length not 6"),
        ([GOOD, ("ABC", "ABC", 654321)], "Id repeated in document"),
        ([GOOD, ("ABC", "ABC", None)], "Id repeated in document, Ntwk length not 6"),
        ([GOOD, ("DEF", "DEF", None)], "Ntwk length not 6"),
        ([GOOD, ("DEF", None, 123456)], "Code and Id mismatched, Id repeated in document"),
        ([GOOD, None], "Code and Id mismatched, Id repeated in document, Ntwk length not 6"),
        ([], ""),
        (None, ""),
    ],
)
def test_child_rule_cases(spark, children, expected):
    assert _errors(spark, [(1, children)]) == [expected]


def test_header_key_cases(spark):
    docs = [(1, [GOOD]), (1, [("DEF", "DEF", 654321)]), (2, [GOOD]), (2, [GOOD]), (None, [GOOD]), (3, [GOOD])]
    # Different documents sharing a key and exact copies both fail; a NULL key fails.
    assert _errors(spark, docs) == ["EmpID repeated"] * 5 + [""]
    collapsed = spark.createDataFrame(docs, DOC)
    out = {(r.EmpID, len(r.key)): r.error for r in validate_documents(collapsed, dedupe=True).collect()}
    assert out[(2, 1)] == "" and out[(1, 1)] == "EmpID repeated" and out[(None, 1)] == "EmpID repeated"


def test_childless_documents_keep_or_drop(spark):
    docs = [(1, []), (2, None), (3, [GOOD]), (3, None)]
    df = spark.createDataFrame(docs, DOC)
    kept = {(r.EmpID, r.key is None): r.error for r in validate_documents(df).collect()}
    assert kept == {(1, False): "", (2, True): "", (3, False): "EmpID repeated", (3, True): "EmpID repeated"}
    dropped = validate_documents(df, childless="drop").collect()
    # Key counts still include the childless copy of 3.
    assert [(r.EmpID, r.error) for r in dropped] == [(3, "EmpID repeated")]


def test_default_unique_message_names_the_keys():
    assert unique("EmpID").message == "EmpID repeated"
    assert unique("EmpID", "Id").message == "EmpID, Id repeated"


def test_dedupe_rejects_map_columns(spark):
    df = spark.createDataFrame([(1, {"a": 1}, [GOOD])], "EmpID bigint, m map<string,int>, key array<struct<Code:string,Id:string,Ntwk:bigint>>")
    with pytest.raises(ValueError):
        nested.validate_nested(df, "key", header_rules(), child_rules(), dedupe=True)


FULL = '{"Code": 1, "ContractExpDate": "2026-01-01", "EmpID": 2, "EmpName": "A", "EmpNo": 3, "key": [{"Code": "X", "Id": "X", "Ntwk": 123456}]}'


def test_sort_by_key_output_is_in_key_order(spark, odd_dir):
    from rowcheck.plans.documents import sort_by_key

    keys = [r.EmpID for r in sort_by_key(spark, odd_dir).collect()]
    nulls = [k for k in keys if k is None]
    assert keys[: len(nulls)] == nulls
    rest = keys[len(nulls):]
    assert rest == sorted(rest)


def _struct(fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


CHILD = T.ArrayType(_struct([("Code", T.StringType()), ("Id", T.StringType()), ("Ntwk", T.LongType())]))
EXPECTED = [
    ("Code", T.LongType()),
    ("ContractExpDate", T.StringType()),
    ("EmpID", T.LongType()),
    ("EmpName", T.StringType()),
    ("EmpNo", T.LongType()),
    ("key", CHILD),
]


def test_combine_errors_joins_non_empty_parts(spark):
    headers = spark.createDataFrame([(1, ""), (2, "EmpID repeated"), (3, "EmpID repeated"), (4, "")], "EmpID bigint, header_error string")
    children = spark.createDataFrame([(1, "Ntwk length not 6"), (2, ""), (3, "Code and Id mismatched")], "EmpID bigint, error string")
    got = {r.EmpID: r.error for r in nested.combine_errors(headers, children, ["EmpID"]).collect()}
    assert got == {1: "Ntwk length not 6", 2: "EmpID repeated", 3: "EmpID repeated, Code and Id mismatched", 4: ""}


def test_rollup_pools_documents_sharing_a_key(spark):
    docs = spark.createDataFrame([(1, [GOOD]), (1, [("ABC", "ABC", 12)]), (2, None)], DOC)
    got = {r.EmpID: (r.n_documents, r.n_children, r.error) for r in nested.rollup_errors(docs, ["EmpID"], "key", child_rules()).collect()}
    assert got == {1: (2, 2, "Ntwk length not 6"), 2: (1, 0, "")}


def test_nested_drop_policy_matches_filtering_on_known_results(spark):
    docs = [(1, [GOOD, ("DEF", "DEF", None)]), (2, [GOOD, ("DEF", None, 123456)]), (None, [GOOD]), (3, [GOOD, None])]
    df = spark.createDataFrame(docs, DOC)
    out = {r.EmpID: r.error for r in nested.validate_nested(df, "key", header_rules(), child_rules(), on_null="drop").collect()}
    # The NULL key is left out; unknown child results break nothing.
    assert out == {1: "", 2: "", 3: ""}
    fail = {r.EmpID: r.error for r in nested.validate_nested(df, "key", header_rules(), child_rules()).collect()}
    assert fail[1] == "Ntwk length not 6" and fail[None] == "EmpID repeated"


def test_repeated_children_are_counted_in_place(spark):
    from rowcheck.operators.nested import child_results, child_unique

    # Made-up arrays for the test: NULL elements and fields, repeats, and one long array.
    arrays = [None, [], [("x",)], [("b",), ("a",), None, ("b",), (None,), ("b",), ("a",), ("c",)], [(str(i % 700),) for i in range(1000)]]
    df = spark.createDataFrame(list(enumerate(arrays)), "doc int, kids array<struct<Id: string>>")
    rule = child_unique("Id", "repeated", "once")
    values = {d: [x and x[0] for x in kids or []] for d, kids in enumerate(arrays)}
    got = [(r.doc, r.pos, r.Id, r.once, r.n_same_once) for r in child_results(df, ["doc"], "kids", [rule], ["Id"]).collect()]
    same = lambda own, v: None if v is None else own.count(v)
    want = [(d, i + 1, v, None if v is None else same(own, v) == 1, same(own, v)) for d, own in values.items() for i, v in enumerate(own)]
    assert sorted(got, key=lambda r: r[:2]) == want
    broken = {r.doc: r.n for r in df.select("doc", rule.broken_count(df["kids"]).alias("n")).collect()}
    assert broken == {d: sum(same(own, v) != 1 for v in own) for d, own in values.items()}
