"""Readers record the file each row came from; the rule catalogue loads in position order."""

from __future__ import annotations

import os

import pytest

from rowcheck.sources.catalog import load_rules
from rowcheck.sources.files import read_csv, read_json


def test_csv_rows_carry_their_file(spark, scratch):
    for name, rows in (("a.csv", ["x,1", "y,2"]), ("b.csv", ["z,3"])):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("name,n\n" + "\n".join(rows) + "\n")
    df = read_csv(spark, scratch, source_col="src_file")
    got = {(r.name, r.n, os.path.basename(r.src_file)) for r in df.collect()}
    assert got == {("x", 1, "a.csv"), ("y", 2, "a.csv"), ("z", 3, "b.csv")}
    assert dict(df.dtypes)["n"] == "int"


def test_json_rows_carry_their_file(spark, scratch):
    with open(os.path.join(scratch, "docs.json"), "w") as f:
        f.write('{"EmpID": 1, "key": [{"Id": "A"}]}\n{"EmpID": 2}\n')
    df = read_json(spark, scratch, source_col="src_file")
    got = {(r.EmpID, None if r.key is None else len(r.key), os.path.basename(r.src_file)) for r in df.collect()}
    assert got == {(1, 1, "docs.json"), (2, None, "docs.json")}


def test_catalogue_rules_in_position_order(spark):
    rows = [
        (2, "t", 2, "sql", "x > 1", "x too small", True),
        (1, "t", 1, "unique", "a, b", "a and b repeated", True),
        (3, "t", 3, "sql", "x < 9", "x too large", False),
        (4, "u", 1, "sql", "y = 1", "other target", True),
    ]
    schema = "rule_id int, target string, position int, kind string, condition string, message string, active boolean"
    rules = load_rules(spark.createDataFrame(rows, schema), "t")
    assert [(r.name, r.keys, r.message) for r in rules] == [("1", ("a", "b"), "a and b repeated"), ("2", (), "x too small")]
    bad = spark.createDataFrame([(1, "t", 1, "regex", "x", "m", True)], schema)
    with pytest.raises(ValueError):
        load_rules(bad, "t")
