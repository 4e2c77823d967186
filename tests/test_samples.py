"""The 20-row employee samples: CSV read with inferred types, split at several run dates.

Sample A has twenty rows, one per day from 2022-07-12; row 18 has another
Code, row 19 a four-character ID and row 20 no name. Sample B is the same with
nine-digit employee numbers on rows 1 and 5.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcheck.operators.checks import Check, verify
from rowcheck.operators.rows import split
from rowcheck.plans.contract_rules import record_rules
from rowcheck.sources.files import read_csv

START = dt.date(2022, 7, 12)


def sample_lines(nine_digit_rows=()):
    """CSV text of a sample: header, then rows 1..20."""
    numbers = {1: 123456, 2: 123456, 3: 1234568, 4: 12345687, 5: 12345688}
    lines = ["EmpName,ContractExpDate,EmpNo,ID,Code"]
    for i in range(1, 21):
        name = "" if i == 20 else f"Test{i}"
        day = START + dt.timedelta(days=i - 1)
        number = 123456789 if i in nine_digit_rows else numbers.get(i, 1234568)
        emp_id = "ABCD" if i == 19 else "ABC"
        code = "ABCE" if i == 18 else "ABC"
        lines.append(f"{name},{day.isoformat()},{number},{emp_id},{code}")
    return "\n".join(lines) + "\n"


def _read(spark, scratch, text):
    path = f"{scratch}/sample.csv"
    with open(path, "w") as f:
        f.write(text)
    df = read_csv(spark, path)
    return df.withColumn("row", F.datediff(F.col("ContractExpDate"), F.lit(START)) + 1)


CASES = [
    ((), "2022-07-12", [19, 20, 20, 18], 17, {18: 1, 19: 1, 20: 1}),
    ((), "2022-07-15", [19, 17, 20, 18], 14, {1: 1, 2: 1, 3: 1, 18: 1, 19: 1, 20: 1}),
    ((1, 5), "2022-07-12", [19, 20, 18, 18], 15, {1: 1, 5: 1, 18: 1, 19: 1, 20: 1}),
    ((1, 5), "2022-07-15", [19, 17, 18, 18], 13, {1: 2, 2: 1, 3: 1, 5: 1, 18: 1, 19: 1, 20: 1}),
    ((), "2022-08-01", [19, 0, 20, 18], 0, None),
    ((1, 5), "2022-08-02", [19, 0, 18, 18], 0, None),
]


@pytest.mark.parametrize("nine,as_of,passing,n_valid,invalid", CASES)
def test_sample_split(spark, scratch, nine, as_of, passing, n_valid, invalid):
    df = _read(spark, scratch, sample_lines(nine))
    assert dict(df.dtypes)["ContractExpDate"] == "date" and dict(df.dtypes)["EmpNo"] == "int"
    rules = record_rules(as_of=dt.date.fromisoformat(as_of))
    check = Check("sample")
    for r in rules:
        check = check.satisfies(r.predicate(), r.name)
    got = [r.n_pass for r in verify(df, [check]).constraints().orderBy("ordinal").collect()]
    assert got == passing
    s = split(df, rules)
    assert s.valid.count() == n_valid
    errors = {r.row: r.error.count(",") + 1 for r in s.invalid.collect()}
    if invalid is None:
        assert len(errors) == 20
    else:
        assert errors == invalid
