"""Compatibility jobs: the results of the original validation scripts, for side-by-side migration checks.

Teams moving from the original scripts compare old and new outputs row by row.
These jobs return what the scripts returned, quirks included, but compute it
as distributed Spark jobs: no rows go through the Spark driver, and the
original's final join of documents to per-document error rows (quadratic in
the number of documents sharing a key) is replaced by a join to the one
distinct error row per key, which gives the same rows after the original's
``distinct``.

Flat split quirks reproduced: the four rules are combined with AND / OR of
``!(rule)``, so a row whose only results are unknown is in neither output;
invalid rows are numbered within each expiry-date text by name and errors are
attached through that number alone, so rows with equal numbers under
different dates pool their errors (each broken rule of each such row adds its
message once). Dates are read leniently as Spark's cast does (the scripts ran
without ANSI mode), against today's date.

Nested quirks reproduced: children are pooled by ``EmpID`` across documents;
documents without children, and children or headers with a NULL key, vanish;
a child's second and third errors are appended to the text form of an
optional value (``Some(first),second``); the rolled-up text is the set of
distinct child errors including the blank of passing children, joined by
``', '``, after the header error and a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators.rows import number_rows
from rowcheck.sources.tables import read_table

# Rule texts and messages exactly as the original flat application wrote them.
FLAT_RULE_TEXTS = (
    "EmpName IS NOT NULL",
    "to_date(ContractExpDate) >= CURRENT_DATE",
    "length(EmpNo) BETWEEN 6 AND 8",
    "length(ID) = 3 AND ID = Code ",
)
FLAT_MESSAGES = (
    "EmpName IS NULL",
    "ContractExpDate Date invalid",
    "EmpNo Length must be in between 6 and 8",
    "Id length not 3 or id and code mismatched ",
)

# Pooled texts hold each row's messages once, some 40 bytes a row: together well under a Parquet dictionary's 1 MB.
ROWS_PER_TASK = 12_000

# Child and header rule texts exactly as the original nested validation wrote them.
NESTED_CHILD_TEXTS = (" length(Ntwk) = 6 ", "(CODE = ID OR (ID = 'TOR' AND CODE = 'EXP'))", " count = 1 ")
NESTED_HEADER_TEXT = " count = 1 "


def _lenient(text: str) -> Column:
    """A rule text evaluated as the scripts did, with dates read leniently instead of failing."""
    return F.expr(text.replace("to_date(", "try_to_date("))


def legacy_flat_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original flat application's invalid output: lower-case columns and pooled error text."""
    df = read_table(spark, base_dir, "emp_records")
    preds = [_lenient(t) for t in FLAT_RULE_TEXTS]
    any_false = preds[0] == F.lit(False)
    for p in preds[1:]:
        any_false = any_false | (p == F.lit(False))
    invalid = df.filter(any_false)
    order = [F.col("EmpName").asc_nulls_first(), F.col("src_file").asc_nulls_first(), F.col("line_no").asc_nulls_first()]
    needed = invalid.select("src_file", "line_no", "EmpName", "ContractExpDate", "EmpNo", "ID", "Code")
    numbered = number_rows(needed, order, ["ContractExpDate"], "rnk").withColumn("rnk", F.col("rnk").cast("int"))
    per_number = numbered.groupBy("rnk").agg(*[F.count_if(p == F.lit(False)).alias(f"b{i}") for i, p in enumerate(preds)])
    pooled = F.concat_ws(
        ",",
        *[
            F.when(F.col(f"b{i}") > 0, F.array_join(F.array_repeat(F.lit(m), F.col(f"b{i}").cast("int")), ","))
            for i, m in enumerate(FLAT_MESSAGES)
        ],
    )
    # Rows of one number share a long text. They stay together, few numbers to a task, so that a file
    # written from the result can keep each text once in its dictionary.
    tasks = invalid.count() // ROWS_PER_TASK + 1
    errors = per_number.select("rnk", pooled.alias("error")).repartition(tasks, "rnk")
    return numbered.repartition(tasks, "rnk").join(errors.hint("shuffle_hash"), "rnk", "inner").select(
        F.col("EmpName").alias("empname"),
        F.col("ContractExpDate").alias("contractexpdate"),
        F.col("EmpNo").alias("empno"),
        F.col("ID").alias("id"),
        F.col("Code").alias("code"),
        "error",
    )


def _optional_append(broken: list[Column], texts: list[str]) -> Column:
    """Error text of one invalid row: first text, then ``Some(<so far>),<next>`` for each further one."""
    acc = F.lit(None).cast("string")
    for b, t in zip(broken, texts):
        label = F.lit(f"!({t})")
        acc = F.when(b, F.when(acc.isNull(), label).otherwise(F.concat(F.lit("Some("), acc, F.lit("),"), label))).otherwise(acc)
    return acc


def legacy_nested_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original nested validation's documents with their rolled-up error text."""
    docs = read_table(spark, base_dir, "emp_documents")
    children = docs.select("EmpID", F.explode("key").alias("col")).select(
        "EmpID", F.col("col.Code").alias("Code"), F.col("col.Id").alias("Id"), F.col("col.Ntwk").alias("Ntwk")
    )
    pair_counts = children.groupBy("EmpID", "Id").count()
    child_rows = pair_counts.join(children, ["EmpID", "Id"], "inner")
    results = [
        F.length(F.col("Ntwk").cast("string")) == 6,
        (F.col("Code") == F.col("Id")) | ((F.col("Id") == "TOR") & (F.col("Code") == "EXP")),
        F.col("count") == 1,
    ]
    all_true = results[0] & results[1] & results[2]
    any_false = (results[0] == F.lit(False)) | (results[1] == F.lit(False)) | (results[2] == F.lit(False))
    child_error = F.when(F.coalesce(all_true, F.lit(False)), F.lit("")).when(
        any_false, _optional_append([r == F.lit(False) for r in results], list(NESTED_CHILD_TEXTS))
    )
    child_errors = (
        child_rows.select("EmpID", child_error.alias("error"))
        .filter(F.col("error").isNotNull())
        .groupBy("EmpID")
        .agg(F.array_join(F.array_sort(F.collect_set("error")), ", ").alias("error"))
    )
    header_counts = docs.groupBy("EmpID").count()
    headers = docs.select("EmpID").join(header_counts, "EmpID", "inner")
    header_error = F.when(F.col("count") == 1, F.lit("")).otherwise(F.lit(f"!({NESTED_HEADER_TEXT})"))
    per_key = (
        headers.select("EmpID", header_error.alias("headerError"))
        .distinct()
        .join(child_errors, "EmpID", "inner")
        .select("EmpID", F.concat(F.col("headerError"), F.lit(" "), F.col("error")).alias("error"))
    )
    return docs.join(per_key, "EmpID", "inner").distinct()
