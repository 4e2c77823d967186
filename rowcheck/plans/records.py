"""Jobs over flat contract rows (``emp_records``: one row per landed CSV line).

The four contract rules (``contract_rules.record_rules``) drive splits,
annotations, counts and per-rule reports. All row-local jobs are one scan and
one projection or filter; grouped reports add one aggregate with map-side
combining. Each ``*_SQL`` constant states the same result in plain SQL over
the table of the same name, as an independent statement of what the job
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.functions.dates import parse_date
from rowcheck.functions.text import decimal_length, join_present, strip_spaces
from rowcheck.operators import rows
from rowcheck.operators.keys import conflicting_values, duplicate_rows, key_counts
from rowcheck.operators.sketches import approx_distinct, frequent_values
from rowcheck.plans.contract_rules import RUN_DATE, record_rules, utc_today
from rowcheck.sources.catalog import load_rules
from rowcheck.sources.tables import read_table

RECORD_COLUMNS = ["src_file", "line_no", "loaded_at", "EmpName", "ContractExpDate", "EmpNo", "ID", "Code"]

# ---------------------------------------------------------------------------
# SQL statements of the four rules and the error text, shared by the SQL below.
# ---------------------------------------------------------------------------
EXPIRY_DATE_SQL = (
    r"CASE WHEN regexp_matches(trim(ContractExpDate), '^\d{4}-\d{1,2}-\d{1,2}([ T]|$)') "
    r"THEN CAST(try_strptime(regexp_extract(trim(ContractExpDate), '^\d{4}-\d{1,2}-\d{1,2}'), '%Y-%m-%d') AS DATE) END"
)
RULE_SQL = (
    "(EmpName IS NOT NULL)",
    f"(({EXPIRY_DATE_SQL}) >= DATE '2026-01-01')",
    "(length(CAST(EmpNo AS VARCHAR)) BETWEEN 6 AND 8)",
    "(length(ID) = 3 AND ID = Code)",
)
ERROR_SQL = (
    "concat_ws(',', "
    f"CASE WHEN {RULE_SQL[0]} THEN NULL ELSE 'EmpName IS NULL' END, "
    f"CASE WHEN {RULE_SQL[1]} THEN NULL ELSE 'ContractExpDate Date invalid' END, "
    f"CASE WHEN {RULE_SQL[2]} THEN NULL ELSE 'EmpNo Length must be in between 6 and 8' END, "
    f"CASE WHEN {RULE_SQL[3]} THEN NULL ELSE 'Id length not 3 or id and code mismatched' END)"
)
ALL_PASS_SQL = " AND ".join(f"coalesce({r}, false)" for r in RULE_SQL)
N_BROKEN_SQL = " + ".join(f"(CASE WHEN {r} THEN 0 ELSE 1 END)" for r in RULE_SQL)
RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "emp_records")


def split_contract_records(spark: SparkSession, base_dir: str, messages: bool = True) -> rows.Split:
    """Both sides of the contract-row validation: valid rows unchanged, invalid rows with ``error``."""
    return rows.split(_records(spark, base_dir), record_rules(messages=messages))


def split_with_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid contract rows, each with the messages of its broken rules joined by ','."""
    return split_contract_records(spark, base_dir).invalid


INVALID_WITH_MESSAGES_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, {ERROR_SQL} AS error FROM emp_records WHERE NOT ({ALL_PASS_SQL})
"""

INVALID_WITH_RULE_TEXT_SQL = rf"""
SELECT {RECORD_COLUMNS_SQL}, concat_ws(',',
  CASE WHEN {RULE_SQL[0]} THEN NULL ELSE '!(EmpName IS NOT NULL)' END,
  CASE WHEN {RULE_SQL[1]} THEN NULL ELSE '!(to_date(ContractExpDate) >= DATE ''2026-01-01'')' END,
  CASE WHEN {RULE_SQL[2]} THEN NULL ELSE '!(length(EmpNo) BETWEEN 6 AND 8)' END,
  CASE WHEN {RULE_SQL[3]} THEN NULL ELSE '!(length(ID) = 3 AND ID = Code)' END) AS error
FROM emp_records WHERE NOT ({ALL_PASS_SQL})
"""


def split_with_rule_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid contract rows, the error listing each broken rule as ``!(rule text)``."""
    return split_contract_records(spark, base_dir, messages=False).invalid


def annotate_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract row with ``contract_error``, ``''`` when valid."""
    return rows.annotate(_records(spark, base_dir), record_rules(), error_col="contract_error")


ANNOTATED_SQL = f"SELECT {RECORD_COLUMNS_SQL}, {ERROR_SQL} AS contract_error FROM emp_records"


def valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract rows passing every rule."""
    return rows.valid_rows(_records(spark, base_dir), record_rules())


VALID_ROWS_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM emp_records WHERE {ALL_PASS_SQL}"


def invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract rows breaking at least one rule (unknown counts as broken)."""
    return rows.invalid_rows(_records(spark, base_dir), record_rules())


INVALID_ROWS_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM emp_records WHERE NOT ({ALL_PASS_SQL})"


def rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (row, broken rule)."""
    return rows.violations(_records(spark, base_dir), record_rules(), ["src_file", "line_no"])


RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT src_file, line_no, 'r{i + 1}' AS rule, '{msg}' AS message FROM emp_records WHERE NOT coalesce({cond}, false)"
    for i, (cond, msg) in enumerate(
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


def validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: input, valid and invalid counts, from a single aggregate."""
    return rows.summary(_records(spark, base_dir), record_rules())


VALIDATION_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS n_input,
       count(*) FILTER (WHERE {ALL_PASS_SQL})::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT ({ALL_PASS_SQL}))::BIGINT AS n_invalid
FROM emp_records
"""


def union_valid_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid side with error ``''`` and invalid side with messages, together."""
    return split_contract_records(spark, base_dir).combined("error")


UNION_VALID_INVALID_SQL = f"SELECT {RECORD_COLUMNS_SQL}, {ERROR_SQL} AS error FROM emp_records"


def split_on_null_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row: ``valid``, ``invalid`` (a rule is FALSE) or ``neither`` (only unknown results)."""
    return rows.outcome(_records(spark, base_dir), record_rules()).select("src_file", "line_no", "side")


SPLIT_ON_NULL_DROP_SQL = f"""
SELECT src_file, line_no,
  CASE WHEN {ALL_PASS_SQL} THEN 'valid'
       WHEN {' OR '.join(f'coalesce(NOT {r}, false)' for r in RULE_SQL)} THEN 'invalid'
       ELSE 'neither' END AS side
FROM emp_records
"""


def violation_counts_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: rows breaking it and, of those, rows breaking it through an unknown result."""
    return rows.violation_counts(_records(spark, base_dir), record_rules())


VIOLATION_COUNTS_BY_RULE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'r{i + 1}' AS rule, '{msg}' AS message, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false))::BIGINT AS n_broken, "
    f"count(*) FILTER (WHERE ({cond}) IS NULL)::BIGINT AS n_unknown FROM emp_records"
    for i, (cond, msg) in enumerate(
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


def violation_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed extract file: rows, invalid rows, first and last load time."""
    df = _records(spark, base_dir)
    n_broken = rows.broken_count(record_rules())
    return df.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(n_broken > 0).alias("n_invalid"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


VIOLATION_COUNTS_BY_FILE_SQL = f"""
SELECT src_file, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE NOT ({ALL_PASS_SQL}))::BIGINT AS n_invalid,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM emp_records GROUP BY src_file
"""


def error_combination_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rows per distinct error text."""
    return rows.error_counts(annotate_errors(spark, base_dir), "contract_error").withColumnRenamed(
        "contract_error", "error"
    )


ERROR_COMBINATION_COUNTS_SQL = f"""
SELECT error, count(*)::BIGINT AS n_rows FROM (SELECT {ERROR_SQL} AS error FROM emp_records)
WHERE error <> '' GROUP BY error
"""


def errors_per_row_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by number of broken rules."""
    return rows.errors_per_row(_records(spark, base_dir), record_rules())


ERRORS_PER_ROW_HISTOGRAM_SQL = f"""
SELECT ({N_BROKEN_SQL})::INTEGER AS n_errors, count(*)::BIGINT AS n_rows FROM emp_records GROUP BY 1
"""


def join_errors_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors computed once per (src_file, line_no) line and attached to every row of that line.

    Rows sharing a file and line are copies of one landed line, so the line's
    error is computed on one representative and joined back by that key; no
    row can receive another line's errors.
    """
    df = _records(spark, base_dir)
    keys = ["src_file", "line_no"]
    lines = df.dropDuplicates(keys)
    errors = rows.split(lines, record_rules()).invalid.select(*keys, "error")
    return rows.attach_errors(df, errors, keys).select(*RECORD_COLUMNS, "error")


def key_counts_by_emp_no(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per employee number, NULL being one group."""
    return key_counts(_records(spark, base_dir), ["EmpNo"], "n_rows")


KEY_COUNTS_SQL = "SELECT EmpNo, count(*)::BIGINT AS n_rows FROM emp_records GROUP BY EmpNo"


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines landed more than once as identical rows, with their number of copies."""
    return duplicate_rows(_records(spark, base_dir), ["src_file", "line_no"], "n_copies")


DUPLICATE_ROW_REPORT_SQL = f"""
SELECT src_file, line_no, count(*)::BIGINT AS n_copies FROM emp_records
GROUP BY {RECORD_COLUMNS_SQL} HAVING count(*) > 1
"""


def conflicting_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee numbers whose rows disagree on the name, with row, name and date-text counts."""
    counts = conflicting_values(_records(spark, base_dir), "EmpNo", "EmpName", ["ContractExpDate"], "n_rows")
    return counts.filter(F.col("n_EmpName") > 1).select(
        "EmpNo",
        "n_rows",
        F.col("n_EmpName").alias("n_names"),
        F.col("n_ContractExpDate").alias("n_dates"),
    )


CONFLICTING_KEY_REPORT_SQL = """
SELECT EmpNo, count(*)::BIGINT AS n_rows, count(DISTINCT EmpName)::BIGINT AS n_names,
       count(DISTINCT ContractExpDate)::BIGINT AS n_dates
FROM emp_records WHERE EmpNo IS NOT NULL GROUP BY EmpNo HAVING count(DISTINCT EmpName) > 1
"""


def row_number_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows numbered within each expiry-date text by name (NULL first), then file and line."""
    df = _records(spark, base_dir).select("src_file", "line_no", "ContractExpDate", "EmpName")
    order = [F.col("EmpName").asc_nulls_first(), F.col("src_file").asc_nulls_first(), F.col("line_no").asc_nulls_first()]
    return rows.number_rows(df, order, ["ContractExpDate"], "rn").withColumn("rn", F.col("rn").cast("int"))


ROW_NUMBER_PARTITIONED_SQL = """
SELECT src_file, line_no, ContractExpDate, EmpName,
       CAST(row_number() OVER (PARTITION BY ContractExpDate ORDER BY EmpName ASC NULLS FIRST,
            src_file ASC NULLS FIRST, line_no ASC NULLS FIRST) AS INTEGER) AS rn
FROM emp_records
"""


def row_number_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rows numbered 1..n in one sequence by name (NULL first), then file and line."""
    invalid = rows.invalid_rows(_records(spark, base_dir), record_rules()).select("src_file", "line_no", "EmpName")
    order = [F.col("EmpName").asc_nulls_first(), F.col("src_file").asc_nulls_first(), F.col("line_no").asc_nulls_first()]
    return rows.number_rows(invalid, order, (), "rn").withColumn("rn", F.col("rn").cast("int"))


ROW_NUMBER_GLOBAL_SQL = f"""
SELECT src_file, line_no, EmpName,
       CAST(row_number() OVER (ORDER BY EmpName ASC NULLS FIRST, src_file ASC NULLS FIRST,
            line_no ASC NULLS FIRST) AS INTEGER) AS rn
FROM emp_records WHERE NOT ({ALL_PASS_SQL})
"""


def row_id_unordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """A unique id per row, copies included, in no set order."""
    return rows.with_row_id(_records(spark, base_dir).select("src_file", "line_no"), "row_id")


def _rule_result(spark: SparkSession, base_dir: str, index: int) -> DataFrame:
    rule = record_rules()[index]
    return _records(spark, base_dir).select("src_file", "line_no", rule.predicate().alias("result"))


def rule_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence of the employee name, per row; never NULL."""
    return _rule_result(spark, base_dir, 0)


def rule_not_expired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expiry date on or after the fixed run date, per row; NULL when the text gives no date."""
    return _rule_result(spark, base_dir, 1)


def rule_length_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee number has 6 to 8 characters, per row."""
    return _rule_result(spark, base_dir, 2)


def rule_length_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit id has exactly three characters, per row."""
    df = _records(spark, base_dir)
    return df.select("src_file", "line_no", (decimal_length("ID") == 3).alias("result"))


def rule_columns_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit id equals unit code exactly, per row."""
    df = _records(spark, base_dir)
    return df.select("src_file", "line_no", (F.col("ID") == F.col("Code")).alias("result"))


RULE_NOT_NULL_SQL = f"SELECT src_file, line_no, {RULE_SQL[0]} AS result FROM emp_records"
RULE_NOT_EXPIRED_SQL = f"SELECT src_file, line_no, {RULE_SQL[1]} AS result FROM emp_records"
RULE_LENGTH_BETWEEN_SQL = f"SELECT src_file, line_no, {RULE_SQL[2]} AS result FROM emp_records"
RULE_LENGTH_EQUALS_SQL = "SELECT src_file, line_no, (length(ID) = 3) AS result FROM emp_records"
RULE_COLUMNS_EQUAL_SQL = "SELECT src_file, line_no, (ID = Code) AS result FROM emp_records"


def _catalog_record_rules(spark: SparkSession, base_dir: str):
    rules = load_rules(read_table(spark, base_dir, "check_rules"), "emp_records")
    return [r for r in rules if not r.is_unique]


def rule_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active catalogue SQL rule evaluated alone: one row per (row, rule)."""
    rules = _catalog_record_rules(spark, base_dir)
    results = F.array(
        *[F.struct(F.lit(int(r.name)).alias("rule_id"), r.predicate().alias("result")) for r in rules]
    )
    return _records(spark, base_dir).select("src_file", "line_no", F.inline(results))


# The catalogue's active row rules are the four contract rules with ids 11..14 (messages as stored).
CATALOG_RULES_SQL = tuple(zip((11, 12, 13, 14), RULE_SQL))
CATALOG_MESSAGES_SQL = (
    "EmpName IS NULL",
    "ContractExpDate Date invalid",
    "EmpNo Length must be in between 6 and 8",
    "Id length not 3 or id and code mismatched ",
)
RULE_SQL_SQL = "\nUNION ALL\n".join(
    f"SELECT src_file, line_no, {rid} AS rule_id, {cond} AS result FROM emp_records" for rid, cond in CATALOG_RULES_SQL
)
CATALOG_RULE_COMPLIANCE_SQL = "\nUNION ALL\n".join(
    f"SELECT {rid} AS rule_id, '{msg}' AS message, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE coalesce({cond}, false))::BIGINT AS n_pass, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce({cond}, false)) / count(*) END AS compliance, "
    f"CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE coalesce({cond}, false)) = count(*) THEN 'Success' ELSE 'Failure' END AS status "
    "FROM emp_records"
    for (rid, cond), msg in zip(CATALOG_RULES_SQL, CATALOG_MESSAGES_SQL)
)
CATALOG_RULE_SPLIT_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, concat_ws(',',
  {", ".join(f"CASE WHEN {cond} THEN NULL ELSE '{msg}' END" for (_, cond), msg in zip(CATALOG_RULES_SQL, CATALOG_MESSAGES_SQL))}) AS error
FROM emp_records WHERE NOT ({ALL_PASS_SQL})
"""


def catalog_rule_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active catalogue rule: rows, passing rows, compliance and status, from one aggregate."""
    rules = _catalog_record_rules(spark, base_dir)
    df = _records(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.coalesce(r.predicate(), F.lit(False))).alias(f"p{i}") for i, r in enumerate(rules)
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(int(r.name)).alias("rule_id"),
                F.lit(r.message).alias("message"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"p{i}").alias("n_pass"),
            )
            for i, r in enumerate(rules)
        ]
    )
    out = df.agg(*aggs).select(F.inline(entries))
    return out.select(
        "rule_id",
        "message",
        "n_rows",
        "n_pass",
        F.try_divide(F.col("n_pass"), F.col("n_rows")).cast("double").alias("compliance"),
        F.when((F.col("n_rows") > 0) & (F.col("n_pass") == F.col("n_rows")), F.lit("Success"))
        .otherwise(F.lit("Failure"))
        .alias("status"),
    )


def catalog_rule_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid contract rows by the catalogue's active rules, with the stored messages."""
    return catalog_rule_split_sides(spark, base_dir).invalid


def catalog_rule_split_sides(spark: SparkSession, base_dir: str) -> rows.Split:
    """Both sides of the split by the catalogue's active rules."""
    return rows.split(_records(spark, base_dir), _catalog_record_rules(spark, base_dir))


def fn_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character lengths that the rules look at."""
    return _records(spark, base_dir).select(
        "src_file",
        "line_no",
        decimal_length("EmpName").alias("name_len"),
        decimal_length("EmpNo").alias("empno_len"),
        decimal_length("ID").alias("id_len"),
    )


FN_LENGTH_SQL = """
SELECT src_file, line_no, length(EmpName)::INTEGER AS name_len,
       length(CAST(EmpNo AS VARCHAR))::INTEGER AS empno_len, length(ID)::INTEGER AS id_len
FROM emp_records
"""


def fn_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and codes without leading and trailing spaces."""
    return _records(spark, base_dir).select(
        "src_file", "line_no", strip_spaces("EmpName").alias("name_trimmed"), strip_spaces("Code").alias("code_trimmed")
    )


FN_TRIM_SQL = "SELECT src_file, line_no, trim(EmpName) AS name_trimmed, trim(Code) AS code_trimmed FROM emp_records"


def fn_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit id and code around a space: NULL-propagating and NULL-skipping."""
    return _records(spark, base_dir).select(
        "src_file",
        "line_no",
        F.concat(F.col("ID"), F.lit(" "), F.col("Code")).alias("label"),
        join_present(" ", "ID", "Code").alias("label_skip"),
    )


FN_CONCAT_SQL = """
SELECT src_file, line_no, CASE WHEN ID IS NULL OR Code IS NULL THEN NULL ELSE ID || ' ' || Code END AS label,
       concat_ws(' ', ID, Code) AS label_skip
FROM emp_records
"""


def fn_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date each expiry text gives, NULL when none; never fails."""
    return _records(spark, base_dir).select(
        "src_file", "line_no", "ContractExpDate", parse_date("ContractExpDate").alias("exp_date")
    )


FN_TO_DATE_SQL = f"SELECT src_file, line_no, ContractExpDate, {EXPIRY_DATE_SQL} AS exp_date FROM emp_records"


def fn_current_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from today (UTC, fixed for the job) to each expiry date."""
    today = utc_today()
    return _records(spark, base_dir).select(
        "src_file",
        "line_no",
        today.alias("run_date"),
        F.datediff(parse_date("ContractExpDate"), today).alias("days_left"),
    )


FN_CURRENT_DATE_SQL = f"""
SELECT src_file, line_no, current_date AS run_date, (({EXPIRY_DATE_SQL}) - current_date)::INTEGER AS days_left
FROM emp_records
"""


def fn_boolean_logic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four rules combined with three-valued AND and OR."""
    preds = [r.predicate() for r in record_rules()]
    passes_all = preds[0] & preds[1] & preds[2] & preds[3]
    fails_any = (~preds[0]) | (~preds[1]) | (~preds[2]) | (~preds[3])
    return _records(spark, base_dir).select(
        "src_file", "line_no", passes_all.alias("passes_all"), fails_any.alias("fails_any")
    )


FN_BOOLEAN_LOGIC_SQL = f"""
SELECT src_file, line_no, ({' AND '.join(RULE_SQL)}) AS passes_all,
       ({' OR '.join(f'NOT {r}' for r in RULE_SQL)}) AS fails_any
FROM emp_records
"""


def sql_over_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rows registered as the view ``invalid_records`` and counted per unit code in SQL."""
    rows.invalid_rows(_records(spark, base_dir), record_rules()).createOrReplaceTempView("invalid_records")
    return spark.sql("SELECT Code, count(*) AS n_invalid FROM invalid_records GROUP BY Code")


SQL_OVER_INVALID_SQL = f"""
SELECT Code, count(*)::BIGINT AS n_invalid FROM emp_records WHERE NOT ({ALL_PASS_SQL}) GROUP BY Code
"""


def late_load_report(spark: SparkSession, base_dir: str, threshold_days: int = 7) -> DataFrame:
    """Per landed extract file: its file date (from the landing path), load times and load delay.

    ``delay_days`` is the first load's UTC date minus the file date; a file is
    late when the delay exceeds ``threshold_days``. Files whose path carries no
    date get NULL dates and are never late.
    """
    df = _records(spark, base_dir)
    per_file = df.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )
    file_date = F.try_to_date(F.regexp_extract("src_file", r"/(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
    first_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("first_loaded")) / 86400).cast("int"))
    delay = F.datediff(first_day, F.col("file_date"))
    return (
        per_file.withColumn("file_date", file_date)
        .withColumn("delay_days", delay)
        .select(
            "src_file", "file_date", "n_rows", "first_loaded", "last_loaded", "delay_days",
            F.coalesce(F.col("delay_days") > threshold_days, F.lit(False)).alias("is_late"),
        )
    )


LATE_LOAD_REPORT_SQL = r"""
WITH f AS (
  SELECT src_file, count(*)::BIGINT AS n_rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
         CAST(try_strptime(regexp_extract(src_file, '/(\d{4}-\d{2}-\d{2})/', 1), '%Y-%m-%d') AS DATE) AS file_date
  FROM emp_records GROUP BY src_file)
SELECT src_file, file_date, n_rows, first_loaded, last_loaded,
       (CAST(first_loaded AS DATE) - file_date)::INTEGER AS delay_days,
       coalesce((CAST(first_loaded AS DATE) - file_date) > 7, false) AS is_late
FROM f
"""


def expiry_date_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee numbers whose set of expiry-date texts differs from their previous extract.

    Extracts of a number are ordered by their first load time (then path).
    For each extract after the first: how many date texts appear that the
    previous extract did not have, and how many disappeared. Only changes are
    reported. A number's date texts are gathered per extract, never per number,
    so a number shared by a tenth of all rows spreads over tasks. The extracts
    of a number are numbered in order and joined to the one before.
    """
    df = _records(spark, base_dir).filter(F.col("EmpNo").isNotNull())
    # A missing path is no extract to compare, so its rows bring no dates.
    date = F.when(F.col("src_file").isNotNull(), F.col("ContractExpDate"))
    loads = df.groupBy("EmpNo", "src_file").agg(F.min("loaded_at").alias("first_loaded"), F.collect_set(date).alias("dates"))
    turns = rows.number_rows(loads, ["first_loaded", "src_file"], ["EmpNo"], "turn")
    before = turns.filter(F.col("src_file").isNotNull()).select(
        "EmpNo", (F.col("turn") + 1).alias("turn"), F.col("src_file").alias("previous_src_file"), F.col("dates").alias("previous_dates")
    )
    changes = turns.join(before, ["EmpNo", "turn"]).select(
        "EmpNo",
        "src_file",
        "first_loaded",
        "previous_src_file",
        F.size(F.array_except("dates", "previous_dates")).cast("bigint").alias("n_added"),
        F.size(F.array_except("previous_dates", "dates")).cast("bigint").alias("n_removed"),
    )
    return changes.filter(F.col("n_added") + F.col("n_removed") > 0)


EXPIRY_DATE_CHANGES_SQL = """
WITH r AS (SELECT * FROM emp_records WHERE EmpNo IS NOT NULL),
d AS (SELECT DISTINCT EmpNo, src_file, ContractExpDate FROM r WHERE ContractExpDate IS NOT NULL),
l AS (SELECT EmpNo, src_file, min(loaded_at) AS first_loaded FROM r GROUP BY EmpNo, src_file),
s AS (SELECT *, lag(src_file) OVER (PARTITION BY EmpNo ORDER BY first_loaded, src_file) AS previous_src_file FROM l),
c AS (
  SELECT s.EmpNo, s.src_file, s.first_loaded, s.previous_src_file,
         (SELECT count(*) FROM d WHERE d.EmpNo = s.EmpNo AND d.src_file = s.src_file
            AND d.ContractExpDate NOT IN (SELECT p.ContractExpDate FROM d p WHERE p.EmpNo = s.EmpNo AND p.src_file = s.previous_src_file))::BIGINT AS n_added,
         (SELECT count(*) FROM d p WHERE p.EmpNo = s.EmpNo AND p.src_file = s.previous_src_file
            AND p.ContractExpDate NOT IN (SELECT d.ContractExpDate FROM d WHERE d.EmpNo = s.EmpNo AND d.src_file = s.src_file))::BIGINT AS n_removed
  FROM s WHERE s.previous_src_file IS NOT NULL)
SELECT * FROM c WHERE n_added + n_removed > 0
"""


def approx_distinct_emp_no(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct employee numbers (HyperLogLog++, 1 % standard error) and the exact row count."""
    df = _records(spark, base_dir)
    return df.agg(
        approx_distinct(F.col("EmpNo"), 0.01).cast("double").alias("approx_distinct"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_frequent_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error texts carried by at least 1 % of invalid rows, with their counts."""
    invalid = rows.invalid_rows(_records(spark, base_dir), record_rules())
    annotated = invalid.select(rows.error_text(record_rules()).alias("error"))
    return frequent_values(annotated, "error", 0.01, "est_rows")


FREQUENT_ERRORS_SQL = f"""
WITH e AS (SELECT {ERROR_SQL} AS error FROM emp_records WHERE NOT ({ALL_PASS_SQL})),
     c AS (SELECT error, count(*) AS n FROM e GROUP BY error)
SELECT error, n::BIGINT AS est_rows FROM c WHERE n >= 0.01 * (SELECT count(*) FROM e)
"""

__all__ = ["RUN_DATE"]
