"""CSV round trips, refusal to overwrite, and recovery of incremental and gated loads."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rowcheck.operators.rows import split
from rowcheck.plans.contract_rules import record_rules
from rowcheck.sources.files import observe_rows, read_csv, write_split

SCHEMA = "EmpName string, ContractExpDate string, EmpNo bigint, ID string, Code string"

# Made-up rows for the test: quotes, commas, outer spaces, line breaks, empty text and NULLs.
ODD_ROWS = [
    ('He said "hi", twice', "2027-01-01", 1234567, "ABC", "ABC"),
    ("  spaced  ", " 2027-01-01 ", 1234567, "ABC", "ABC"),
    ("", "2027-01-01", 1234567, "ABC", "ABC"),
    ("two\nlines", "2027-01-01", 1234567, "ABC", "ABC"),
    ("three\r\nmore\rlines", "TBD", 1234567, "ABC", "ABC"),
    (None, "2027-01-01", 1234567, "ABC", "ABC"),
    ("Zoë", "TBD", None, "AB", ""),
    ("Zoë", "TBD", None, "AB", ""),
]


def as_text(r):
    return tuple(None if v is None else str(v) for v in r)


def test_split_round_trips_through_csv_and_refuses_overwrite(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    counted, observed = observe_rows(df)
    s = split(counted, record_rules())
    counts = write_split(s, f"{scratch}/valid", f"{scratch}/invalid", observed=observed)
    assert (counts.n_input, counts.n_valid, counts.n_invalid) == (8, 4, 4)
    text = "EmpName string, ContractExpDate string, EmpNo string, ID string, Code string"
    back_valid = read_csv(spark, f"{scratch}/valid", schema=text, multi_line=True).collect()
    back_invalid = read_csv(spark, f"{scratch}/invalid", schema=text + ", error string", multi_line=True).collect()
    assert Counter(tuple(r) for r in back_valid) == Counter(as_text(r) for r in s.valid.collect())
    assert Counter(tuple(r) for r in back_invalid) == Counter(as_text(r) for r in s.invalid.collect())
    with pytest.raises(AnalysisException):
        write_split(s, f"{scratch}/valid", f"{scratch}/other")


def _records(spark):
    # Made-up landed lines for the test: three files, one with a copied line.
    rows = []
    for f, n in (("landing/a.csv", 3), ("landing/b.csv", 4), ("landing/c.csv", 2)):
        for i in range(n):
            name = None if (i == 1 and f.endswith("b.csv")) else f"N{i}"
            rows.append((f, i + 2, name, "2027-01-01" if i % 2 == 0 else "2025-01-01", 1234567, "ABC", "ABC"))
    rows.append(("landing/b.csv", 3, None, "2025-01-01", 1234567, "ABC", "ABC"))
    schema = "src_file string, line_no int, EmpName string, ContractExpDate string, EmpNo bigint, ID string, Code string"
    return spark.createDataFrame(rows, schema)


def _expected(df):
    s = split(df, record_rules())
    return Counter(tuple(r) for r in s.invalid.collect()), s.valid.count()


def test_json_documents_round_trip(spark, scratch, odd_dir):
    from rowcheck.sources.files import read_json

    docs = spark.read.parquet(f"{odd_dir}/emp_documents.parquet")
    fields = ["EmpID", "Code", "ContractExpDate", "EmpName", "EmpNo", "key"]
    docs.select(F.to_json(F.struct(*fields)).alias("value")).write.text(f"{scratch}/json")
    back = read_json(spark, f"{scratch}/json").select(*fields)
    assert _bag(back) == _bag(docs.select(*fields))


def _bag(df):
    from tests.compare import _norm

    return Counter(tuple(_norm(v) for v in r) for r in df.collect())
