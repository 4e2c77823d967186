"""Jobs that describe the contract rows: a profile of each column, and their agreement with the employee documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.functions.dates import parse_date
from rowcheck.functions.text import strip_spaces
from rowcheck.plans.records import EXPIRY_DATE_SQL
from rowcheck.sources.tables import read_table

VALUE_COLUMNS = ["EmpName", "ContractExpDate", "EmpNo", "ID", "Code"]


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, values occurring once, lengths and the most frequent value.

    Values are counted first, so the second step sees each (column, value) once and a
    frequent value never gathers in one task. An empty table gives zeros and NULLs.
    """
    entry = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
    counts = df.select(F.inline(F.array(*[entry(c) for c in columns]))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    none = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "value")))
    return (
        counts.unionByName(none)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.count_if(present & (F.col("n") == 1)).alias("n_once"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            top.alias("top"),
        )
        .select("column_name", "n_rows", "n_null", "n_distinct", "n_once", "min_length", "max_length", F.col("top.value").alias("top_value"), (-F.col("top.rank")).alias("top_count"))
    )


def contract_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the value columns of the contract rows hold, as a basis for choosing rules."""
    return column_profile(read_table(spark, base_dir, "emp_records"), VALUE_COLUMNS)


CONTRACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null, count(v) AS n_distinct,
       count(*) FILTER (v IS NOT NULL AND n = 1) AS n_once, min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value, max(n) FILTER (v IS NOT NULL) AS top_count
FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM emp_records GROUP BY 1)"""
    for c in VALUE_COLUMNS
)


def record_document_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee number: its contract rows and documents, the names and dates they share, and whether they agree.

    Both tables' rows, names and dates are counted by (number, value) and then by number,
    so no two rows of a shared number ever have to be joined.
    """
    name = F.lower(strip_spaces("EmpName"))
    fact = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    facts = F.array(fact("row", F.lit("")), fact("name", F.when(name != "", name)), fact("date", parse_date("ContractExpDate").cast("string")))

    def side(table: str, in_records: int) -> DataFrame:
        df = read_table(spark, base_dir, table).filter(F.col("EmpNo").isNotNull())
        return df.select("EmpNo", F.inline(facts)).filter(F.col("value").isNotNull()).withColumns({"r": F.lit(in_records), "d": F.lit(1 - in_records)})

    values = side("emp_records", 1).unionByName(side("emp_documents", 0)).groupBy("EmpNo", "kind", "value").agg(F.sum("r").alias("r"), F.sum("d").alias("d"))
    rows_of = lambda c: F.sum(F.when(F.col("kind") == "row", F.col(c)).otherwise(0))
    shared = lambda kind: F.count_if((F.col("kind") == kind) & (F.col("r") > 0) & (F.col("d") > 0))
    counts = values.groupBy("EmpNo").agg(
        rows_of("r").alias("n_records"), rows_of("d").alias("n_documents"), shared("name").alias("n_shared_names"), shared("date").alias("n_shared_dates")
    )
    agree = (F.col("n_shared_names") > 0) & (F.col("n_shared_dates") > 0)
    status = F.when(F.col("n_documents") == 0, "records_only").when(F.col("n_records") == 0, "documents_only").when(agree, "agree").otherwise("conflict")
    return counts.withColumn("status", status)


RECORD_DOCUMENT_RECONCILIATION_SQL = f"""
WITH r AS (SELECT EmpNo, nullif(lower(trim(EmpName)), '') AS name, {EXPIRY_DATE_SQL} AS day FROM emp_records WHERE EmpNo IS NOT NULL),
d AS (SELECT EmpNo, nullif(lower(trim(EmpName)), '') AS name, {EXPIRY_DATE_SQL} AS day FROM emp_documents WHERE EmpNo IS NOT NULL),
names AS (SELECT EmpNo, count(*) AS n FROM (SELECT EmpNo, name FROM r WHERE name IS NOT NULL INTERSECT SELECT EmpNo, name FROM d) GROUP BY EmpNo),
days AS (SELECT EmpNo, count(*) AS n FROM (SELECT EmpNo, day FROM r WHERE day IS NOT NULL INTERSECT SELECT EmpNo, day FROM d) GROUP BY EmpNo),
c AS (
  SELECT EmpNo, coalesce(a.n, 0) AS n_records, coalesce(b.n, 0) AS n_documents, coalesce(names.n, 0) AS n_shared_names, coalesce(days.n, 0) AS n_shared_dates
  FROM (SELECT EmpNo, count(*) AS n FROM r GROUP BY EmpNo) a FULL JOIN (SELECT EmpNo, count(*) AS n FROM d GROUP BY EmpNo) b USING (EmpNo)
  LEFT JOIN names USING (EmpNo) LEFT JOIN days USING (EmpNo))
SELECT *, CASE WHEN n_documents = 0 THEN 'records_only' WHEN n_records = 0 THEN 'documents_only'
               WHEN n_shared_names > 0 AND n_shared_dates > 0 THEN 'agree' ELSE 'conflict' END AS status FROM c
"""
