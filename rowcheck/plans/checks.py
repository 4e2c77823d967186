"""Dataset checks over contract rows: one check, four constraints, one scan.

The check mirrors the four contract rules as named constraints; each report
(raw counts, per-constraint results, compliance metrics, overall status,
failures, per-file breakdowns) is a reshape of a single aggregate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators.checks import Check, Verification, verify
from rowcheck.plans.contract_rules import CHECK_LEVEL, CHECK_NAME, CONSTRAINT_NAMES, record_rules
from rowcheck.plans.records import RULE_SQL
from rowcheck.sources.tables import read_table


def contract_check() -> Check:
    """The dataset check: the four contract-row conditions as named constraints."""
    check = Check(CHECK_NAME, CHECK_LEVEL)
    for rule, name in zip(record_rules(), CONSTRAINT_NAMES):
        check = check.satisfies(rule.predicate(), name)
    return check


def run_contract_check(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> Verification:
    return verify(read_table(spark, base_dir, "emp_records"), [contract_check()], by)


def verification_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw counts of all four constraints from a single pass: ``n_rows, pass_1..pass_4``."""
    return run_contract_check(spark, base_dir).counts()


PASS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE coalesce({r}, false))::BIGINT AS pass_{i + 1}" for i, r in enumerate(RULE_SQL)
)
VERIFICATION_RUN_SQL = f"SELECT count(*)::BIGINT AS n_rows, {PASS_COUNTS_SQL} FROM emp_records"


def check_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unit-id constraint alone: counts, compliance and pass flag."""
    rule = record_rules()[3]
    check = Check(CHECK_NAME, CHECK_LEVEL).satisfies(rule.predicate(), CONSTRAINT_NAMES[3])
    v = verify(read_table(spark, base_dir, "emp_records"), [check])
    return v.constraints().select("constraint", "n_rows", "n_pass", "compliance", "passed")


CHECK_COMPLIANCE_SQL = f"""
SELECT 'ID length should be 3. ID and Code always same' AS constraint, n_rows, n_pass,
       CASE WHEN n_rows > 0 THEN n_pass / n_rows END AS compliance, n_rows > 0 AND n_pass = n_rows AS passed
FROM (SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE coalesce({RULE_SQL[3]}, false))::BIGINT AS n_pass FROM emp_records)
"""


def check_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One result row per constraint with check and constraint status."""
    return run_contract_check(spark, base_dir).results()


def check_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compliance metric of every constraint."""
    return run_contract_check(spark, base_dir).metrics()


_CONSTRAINT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ordinal, '{name}' AS constraint, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE coalesce({r}, false))::BIGINT AS n_pass FROM emp_records"
    for i, (name, r) in enumerate(zip(CONSTRAINT_NAMES, RULE_SQL))
)
CHECK_METRICS_SQL = f"""
SELECT 'Column' AS entity, "constraint" AS instance, 'Compliance' AS name,
       CASE WHEN n_rows > 0 THEN n_pass / n_rows END AS value
FROM ({_CONSTRAINT_ROWS_SQL})
"""


def verification_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall verdict and number of failing constraints."""
    return run_contract_check(spark, base_dir).status()


VERIFICATION_STATUS_SQL = f"""
SELECT CASE WHEN count(*) FILTER (WHERE NOT (n_rows > 0 AND n_pass = n_rows)) = 0 THEN 'Success' ELSE 'Error' END AS status,
       count(*) FILTER (WHERE NOT (n_rows > 0 AND n_pass = n_rows))::INTEGER AS n_failed
FROM ({_CONSTRAINT_ROWS_SQL})
"""


def failed_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraints that failed, with compliance and message."""
    return run_contract_check(spark, base_dir).failures()


def compliance_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each constraint measured per landed extract file."""
    v = run_contract_check(spark, base_dir, ("src_file",))
    return v.constraints().select("src_file", "constraint", "n_rows", "n_pass", "compliance")


COMPLIANCE_BY_FILE_SQL = "\nUNION ALL\n".join(
    f"SELECT src_file, '{name}' AS constraint, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE coalesce({r}, false))::BIGINT AS n_pass, "
    f"count(*) FILTER (WHERE coalesce({r}, false)) / count(*) AS compliance FROM emp_records GROUP BY src_file"
    for name, r in zip(CONSTRAINT_NAMES, RULE_SQL)
)


def verification_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The check's verdict per landed extract file."""
    v = run_contract_check(spark, base_dir, ("src_file",))
    c = v.constraints()
    n_failed = F.count_if(~F.col("passed")).cast("int")
    return c.groupBy("src_file").agg(
        F.first("n_rows").alias("n_rows"),
        n_failed.alias("n_failed"),
        F.when(n_failed == 0, F.lit("Success")).otherwise(F.lit("Error")).alias("status"),
    )


VERIFICATION_BY_FILE_SQL = f"""
WITH c AS ({COMPLIANCE_BY_FILE_SQL})
SELECT src_file, first(n_rows)::BIGINT AS n_rows, count(*) FILTER (WHERE n_pass <> n_rows)::INTEGER AS n_failed,
       CASE WHEN count(*) FILTER (WHERE n_pass <> n_rows) = 0 THEN 'Success' ELSE 'Error' END AS status
FROM c GROUP BY src_file
"""


class DatasetReport(NamedTuple):
    """The dataset check's three reports, all from one cached aggregate (one scan of the data)."""

    constraints: DataFrame
    status: DataFrame
    failures: DataFrame


def contract_dataset_report(spark: SparkSession, base_dir: str) -> DatasetReport:
    """One check with a constraint per contract rule: per-constraint results, overall status, failures."""
    rules = record_rules()
    check = Check(CHECK_NAME, CHECK_LEVEL)
    for r in rules:
        check = check.satisfies(r.predicate(), r.name, r.message)
    v = verify(read_table(spark, base_dir, "emp_records"), [check]).cached()
    messages = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.message))])
    message = F.when(F.col("passed"), F.lit("")).otherwise(messages[F.col("constraint")]).alias("message")
    constraints = v.constraints().select("constraint", "compliance", "constraint_status", message)
    failures = v.constraints().filter(~F.col("passed")).select("constraint", "compliance", message)
    return DatasetReport(constraints, v.status(), failures)


def contract_dataset_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule r1..r4 as a constraint: compliance, status and the rule's message on failure."""
    return contract_dataset_report(spark, base_dir).constraints


CONTRACT_DATASET_VERIFICATION_SQL = "\nUNION ALL\n".join(
    f"SELECT 'r{i + 1}' AS constraint, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce({r}, false)) / count(*) END AS compliance, "
    f"CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE coalesce({r}, false)) = count(*) THEN 'Success' ELSE 'Failure' END AS constraint_status, "
    f"CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE coalesce({r}, false)) = count(*) THEN '' ELSE '{msg}' END AS message FROM emp_records"
    for i, (r, msg) in enumerate(
        zip(
            RULE_SQL,
            (
                "EmpName IS NULL",
                "ContractExpDate Date invalid",
                "EmpNo Length must be in between 6 and 8",
                "Id length not 3 or id and code mismatched",
            ),
        )
    )
)
