"""The employee-contract rule sets used by the ready-made jobs.

Flat contract rows (one per CSV line) are checked by four rules, each with the
message that the validation service reports. The dataset check expresses the
same four conditions as named constraints. Document rules apply to the child
network assignments and to the document key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowcheck.operators.rules import Rule, all_of, columns_equal, length_between, length_equals, not_expired, not_null

# Fixed run date for expiry checks, so results never depend on the day a job runs.
RUN_DATE = dt.date(2026, 1, 1)

# Messages reported for the four contract-row rules, in rule order.
RECORD_MESSAGES = (
    "EmpName IS NULL",
    "ContractExpDate Date invalid",
    "EmpNo Length must be in between 6 and 8",
    "Id length not 3 or id and code mismatched",
)

# The dataset check: its name, level and constraint names, in constraint order.
CHECK_NAME = "Data Validation Check"
CHECK_LEVEL = "Error"
CONSTRAINT_NAMES = (
    "EmpName is Null",
    "Invalid ContractExpDate",
    "EmpNo length must between 6 and 8",
    "ID length should be 3. ID and Code always same",
)

# Messages of the document rules: three child rules and the header key rule.
CHILD_MESSAGES = ("Ntwk length not 6", "Code and Id mismatched", "Id repeated in document")
HEADER_MESSAGE = "EmpID repeated"


def record_rules(as_of: dt.date | None = RUN_DATE, messages: bool = True) -> list[Rule]:
    """The four contract-row rules r1..r4; with ``messages=False`` errors show the negated rule text."""
    msgs = RECORD_MESSAGES if messages else (None,) * 4
    return [
        not_null("EmpName", msgs[0], "r1"),
        not_expired("ContractExpDate", as_of, msgs[1], "r2"),
        length_between("EmpNo", 6, 8, msgs[2], "r3"),
        all_of(length_equals("ID", 3), columns_equal("ID", "Code"), message=msgs[3], name="r4"),
    ]


def utc_today() -> Column:
    """Today's date in UTC, fixed once per query whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.current_timestamp()) / 86400).cast("int"))
