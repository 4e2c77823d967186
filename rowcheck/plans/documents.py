"""Jobs over nested employee documents (``emp_documents``: header fields plus the ``key`` array).

Child rules: c1 ``Ntwk`` has 6 characters, c2 ``Code`` equals ``Id`` or the
pair is ``Id`` TOR with ``Code`` EXP, c3 ``Id`` occurs once among the
document's own children. Header rule h1: ``EmpID`` occurs in exactly one row.
Every row is its own document, copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.functions.text import decimal_length
from rowcheck.operators import nested
from rowcheck.operators.keys import with_key_count
from rowcheck.operators.rows import Split, split_by_error
from rowcheck.operators.rules import Rule, unique
from rowcheck.operators.sketches import approx_quantiles
from rowcheck.plans.contract_rules import CHILD_MESSAGES, HEADER_MESSAGE
from rowcheck.sources.catalog import load_rules
from rowcheck.sources.tables import read_table

DOCUMENT_COLUMNS = ["EmpID", "Code", "ContractExpDate", "EmpName", "EmpNo", "key", "src_file", "received_at"]
DOCUMENT_COLUMNS_SQL = ", ".join(DOCUMENT_COLUMNS)


def child_rules() -> list[nested.ChildRule]:
    """c1..c3 on each element of ``key``."""
    return [
        nested.child_rule(lambda x: decimal_length(x["Ntwk"]) == 6, CHILD_MESSAGES[0], "c1"),
        nested.child_rule(
            lambda x: (x["Code"] == x["Id"]) | ((x["Id"] == F.lit("TOR")) & (x["Code"] == F.lit("EXP"))),
            CHILD_MESSAGES[1],
            "c2",
        ),
        nested.child_unique("Id", CHILD_MESSAGES[2], "c3"),
    ]


def header_rules() -> list[Rule]:
    """h1: ``EmpID`` unique across the table."""
    return [unique("EmpID", message=HEADER_MESSAGE, name="h1")]


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "emp_documents")


def validate_documents(df: DataFrame, childless: str = "keep", dedupe: bool = False) -> DataFrame:
    """Documents with ``error``: distinct messages of broken header and child rules, sorted."""
    return nested.validate_nested(df, "key", header_rules(), child_rules(), "error", childless, dedupe)


def document_split(spark: SparkSession, base_dir: str, childless: str = "keep", dedupe: bool = False) -> Split:
    """Valid and invalid documents, nested shape intact; both carry ``error`` (``''`` when valid)."""
    return split_by_error(validate_documents(_documents(spark, base_dir), childless, dedupe), "error")


# SQL statements of the document rules over DuckDB lists.
CHILD_BROKEN_SQL = (
    "len(list_filter(key, lambda x: NOT coalesce(length(CAST(x.Ntwk AS VARCHAR)) = 6, false))) > 0",
    "len(list_filter(key, lambda x: NOT coalesce(x.Code = x.Id OR (x.Id = 'TOR' AND x.Code = 'EXP'), false))) > 0",
    "len(list_filter(key, lambda x: x.Id IS NULL OR len(list_filter(key, lambda y: y.Id = x.Id)) > 1)) > 0",
)
HEADER_BROKEN_SQL = "(EmpID IS NULL OR (SELECT count(*) FROM emp_documents d2 WHERE d2.EmpID = d.EmpID) > 1)"
DOCUMENT_ERROR_SQL = (
    "concat_ws(', ', "
    f"CASE WHEN coalesce({CHILD_BROKEN_SQL[1]}, false) THEN 'Code and Id mismatched' END, "
    f"CASE WHEN {HEADER_BROKEN_SQL} THEN 'EmpID repeated' END, "
    f"CASE WHEN coalesce({CHILD_BROKEN_SQL[2]}, false) THEN 'Id repeated in document' END, "
    f"CASE WHEN coalesce({CHILD_BROKEN_SQL[0]}, false) THEN 'Ntwk length not 6' END)"
)


def catalog_document_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its error, the rules read from the rule catalogue at run time.

    Header rules target ``emp_documents``; child rules target
    ``emp_documents.key`` and are SQL over the child fields, so they run on the
    exploded child table (``nested.validate_nested_exploded``).
    """
    catalog = read_table(spark, base_dir, "check_rules")
    headers = load_rules(catalog, "emp_documents")
    children = load_rules(catalog, "emp_documents.key")
    return nested.validate_nested_exploded(_documents(spark, base_dir), "key", headers, children, ["EmpID"])


def nested_document_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its rolled-up ``error``; ``''`` marks a valid document."""
    return validate_documents(_documents(spark, base_dir))


NESTED_DOCUMENT_VALIDATION_SQL = f"SELECT {DOCUMENT_COLUMNS_SQL}, {DOCUMENT_ERROR_SQL} AS error FROM emp_documents d"


def validate_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid documents, nested shape intact, with their errors."""
    return document_split(spark, base_dir).invalid


# The catalogue holds the same document rules, so both paths give the same errors.
CATALOG_DOCUMENT_VALIDATION_SQL = NESTED_DOCUMENT_VALIDATION_SQL

VALIDATE_NESTED_SQL = f"SELECT * FROM ({NESTED_DOCUMENT_VALIDATION_SQL}) WHERE error <> ''"


def validate_nested_childless_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with children only (key uniqueness still counted over all rows), with errors."""
    return validate_documents(_documents(spark, base_dir), childless="drop")


VALIDATE_NESTED_CHILDLESS_DROP_SQL = f"SELECT * FROM ({NESTED_DOCUMENT_VALIDATION_SQL}) WHERE len(key) > 0"


def validate_nested_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents after collapsing exact copies, with errors."""
    return validate_documents(_documents(spark, base_dir), dedupe=True)


VALIDATE_NESTED_DEDUPE_SQL = f"""
WITH emp_documents AS (SELECT DISTINCT * FROM emp_documents)
SELECT {DOCUMENT_COLUMNS_SQL}, {DOCUMENT_ERROR_SQL} AS error FROM emp_documents d
"""


def join_verdict_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Original document rows with ``error`` and ``is_valid``."""
    out = nested_document_validation(spark, base_dir)
    return out.withColumn("is_valid", F.col("error") == "")


JOIN_VERDICT_TO_DOCUMENTS_SQL = f"SELECT *, error = '' AS is_valid FROM ({NESTED_DOCUMENT_VALIDATION_SQL})"


def validate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header fields with ``header_error`` (h1), ``''`` when the key is unique."""
    df = _documents(spark, base_dir).select("Code", "ContractExpDate", "EmpID", "EmpName", "EmpNo", "src_file")
    prepared, helpers = nested.prepare(df, header_rules())
    return prepared.withColumn("header_error", nested.header_error(header_rules())).drop(*helpers)


VALIDATE_HEADERS_SQL = f"""
SELECT Code, ContractExpDate, EmpID, EmpName, EmpNo, src_file,
       CASE WHEN {HEADER_BROKEN_SQL} THEN 'EmpID repeated' ELSE '' END AS header_error
FROM emp_documents d
"""


def join_header_child_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: header error, rolled-up child error and both joined."""
    df = _documents(spark, base_dir).select("EmpID", "src_file", "key")
    prepared, helpers = nested.prepare(df, header_rules())
    h = nested.header_error(header_rules())
    c = nested.child_error(F.col("key"), child_rules())
    return prepared.select(
        "EmpID",
        "src_file",
        h.alias("header_error"),
        c.alias("child_error"),
        F.concat_ws(", ", F.when(h != "", h), F.when(c != "", c)).alias("error"),
    )


JOIN_HEADER_CHILD_ERRORS_SQL = f"""
WITH e AS (
  SELECT EmpID, src_file,
         CASE WHEN {HEADER_BROKEN_SQL} THEN 'EmpID repeated' ELSE '' END AS header_error,
         concat_ws(', ',
           CASE WHEN coalesce({CHILD_BROKEN_SQL[1]}, false) THEN 'Code and Id mismatched' END,
           CASE WHEN coalesce({CHILD_BROKEN_SQL[2]}, false) THEN 'Id repeated in document' END,
           CASE WHEN coalesce({CHILD_BROKEN_SQL[0]}, false) THEN 'Ntwk length not 6' END) AS child_error
  FROM emp_documents d)
SELECT EmpID, src_file, header_error, child_error,
       concat_ws(', ', nullif(header_error, ''), nullif(child_error, '')) AS error
FROM e
"""


def validate_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per child with the messages of its broken rules in rule order."""
    return nested.validate_children(_documents(spark, base_dir), ["EmpID", "src_file"], "key", child_rules(), ["Code", "Id", "Ntwk"])


CHILD_ROWS_SQL = """
SELECT EmpID, src_file, p AS pos, key, key[p] AS x
FROM (SELECT EmpID, src_file, key, unnest(generate_series(1, len(key))) AS p FROM emp_documents WHERE len(key) > 0)
"""

VALIDATE_CHILDREN_SQL = f"""
SELECT EmpID, src_file, pos::INTEGER AS pos, x.Code AS Code, x.Id AS Id, x.Ntwk AS Ntwk,
  concat_ws(',',
    CASE WHEN coalesce(length(CAST(x.Ntwk AS VARCHAR)) = 6, false) THEN NULL ELSE 'Ntwk length not 6' END,
    CASE WHEN coalesce(x.Code = x.Id OR (x.Id = 'TOR' AND x.Code = 'EXP'), false) THEN NULL ELSE 'Code and Id mismatched' END,
    CASE WHEN coalesce(len(list_filter(key, lambda y: y.Id = x.Id)) = 1, false) THEN NULL ELSE 'Id repeated in document' END
  ) AS error
FROM ({CHILD_ROWS_SQL})
"""


def rule_equal_or_exception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per child: ``Code = Id OR (Id = 'TOR' AND Code = 'EXP')`` in three-valued logic."""
    res = nested.child_results(_documents(spark, base_dir), ["EmpID", "src_file"], "key", child_rules()[1:2], [])
    return res.select("EmpID", "src_file", "pos", F.col("c2").alias("result"))


RULE_EQUAL_OR_EXCEPTION_SQL = f"""
SELECT EmpID, src_file, pos::INTEGER AS pos, (x.Code = x.Id OR (x.Id = 'TOR' AND x.Code = 'EXP')) AS result
FROM ({CHILD_ROWS_SQL})
"""


def rule_unique_in_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per child: how many children of its own document share its Id, and whether that is one."""
    res = nested.child_results(_documents(spark, base_dir), ["EmpID", "src_file"], "key", child_rules()[2:3], ["Id"])
    return res.select(
        "EmpID", "src_file", "pos", "Id", F.col("n_same_c3").cast("int").alias("n_same"), F.col("c3").alias("result")
    )


RULE_UNIQUE_IN_PARENT_SQL = f"""
SELECT EmpID, src_file, pos::INTEGER AS pos, x.Id AS Id,
       CASE WHEN x.Id IS NOT NULL THEN len(list_filter(key, lambda y: y.Id = x.Id)) END::INTEGER AS n_same,
       CASE WHEN x.Id IS NOT NULL THEN len(list_filter(key, lambda y: y.Id = x.Id)) = 1 END AS result
FROM ({CHILD_ROWS_SQL})
"""


def rule_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: rows sharing its EmpID, and whether that is exactly one."""
    df = with_key_count(_documents(spark, base_dir).select("EmpID", "src_file"), ["EmpID"], "n_rows")
    return df.select("EmpID", "src_file", "n_rows", (F.col("n_rows") == 1).alias("result"))


RULE_UNIQUE_KEY_SQL = """
SELECT EmpID, src_file, n_rows, n_rows = 1 AS result FROM (
  SELECT EmpID, src_file, CASE WHEN EmpID IS NOT NULL THEN count(*) OVER (PARTITION BY EmpID) END::BIGINT AS n_rows
  FROM emp_documents)
"""


def join_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each header with the number of documents carrying its EmpID."""
    df = _documents(spark, base_dir).select("EmpID", "Code", "EmpName", "src_file")
    return with_key_count(df, ["EmpID"], "n_rows")


JOIN_KEY_COUNT_SQL = """
SELECT EmpID, Code, EmpName, src_file,
       CASE WHEN EmpID IS NOT NULL THEN count(*) OVER (PARTITION BY EmpID) END::BIGINT AS n_rows
FROM emp_documents
"""


def join_composite_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each child with the number of children table-wide sharing its (EmpID, Id)."""
    children = nested.child_results(_documents(spark, base_dir), ["EmpID", "src_file"], "key", [], ["Id"])
    return with_key_count(children, ["EmpID", "Id"], "n_pair").select("EmpID", "src_file", "pos", "Id", "n_pair")


JOIN_COMPOSITE_KEY_COUNT_SQL = f"""
SELECT EmpID, src_file, pos::INTEGER AS pos, x.Id AS Id,
       CASE WHEN EmpID IS NOT NULL AND x.Id IS NOT NULL THEN count(*) OVER (PARTITION BY EmpID, x.Id) END::BIGINT AS n_pair
FROM ({CHILD_ROWS_SQL})
"""


def rollup_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per EmpID: documents, children and the distinct child messages over all its documents."""
    df = _documents(spark, base_dir).filter(F.col("EmpID").isNotNull())
    return nested.rollup_errors(df, ["EmpID"], "key", child_rules())


ROLLUP_ERRORS_SQL = f"""
WITH f AS (
  SELECT EmpID, coalesce(len(key), 0) AS n,
         coalesce({CHILD_BROKEN_SQL[0]}, false) AS c1, coalesce({CHILD_BROKEN_SQL[1]}, false) AS c2,
         coalesce({CHILD_BROKEN_SQL[2]}, false) AS c3
  FROM emp_documents WHERE EmpID IS NOT NULL)
SELECT EmpID, count(*)::BIGINT AS n_documents, sum(n)::BIGINT AS n_children,
       concat_ws(', ', CASE WHEN bool_or(c2) THEN 'Code and Id mismatched' END,
                       CASE WHEN bool_or(c3) THEN 'Id repeated in document' END,
                       CASE WHEN bool_or(c1) THEN 'Ntwk length not 6' END) AS error
FROM f GROUP BY EmpID
"""


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header fields of every document, the child array dropped."""
    return _documents(spark, base_dir).select("Code", "ContractExpDate", "EmpID", "EmpName", "EmpNo")


PROJECT_COLUMNS_SQL = "SELECT Code, ContractExpDate, EmpID, EmpName, EmpNo FROM emp_documents"


def flatten_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child table with the parent key; NULL elements give NULL fields."""
    return nested.flatten_children(_documents(spark, base_dir), ["EmpID", "src_file"], "key")


FLATTEN_CHILDREN_SQL = f"SELECT EmpID, src_file, x.Code AS Code, x.Id AS Id, x.Ntwk AS Ntwk FROM ({CHILD_ROWS_SQL})"


def fn_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Children with 0-based position; a childless document gives one row of NULLs."""
    return nested.explode_with_position(_documents(spark, base_dir), ["EmpID", "src_file"], "key")


FN_EXPLODE_SQL = f"""
SELECT EmpID, src_file, (pos - 1)::INTEGER AS pos, x.Code AS Code, x.Id AS Id, x.Ntwk AS Ntwk FROM ({CHILD_ROWS_SQL})
UNION ALL
SELECT EmpID, src_file, NULL::INTEGER, NULL, NULL, NULL::BIGINT FROM emp_documents WHERE coalesce(len(key), 0) = 0
"""


def fn_struct_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """``key.Ntwk`` read through the array by its dotted path."""
    return _documents(spark, base_dir).select("EmpID", "src_file", F.col("key.Ntwk").alias("ntwks"))


FN_STRUCT_FIELD_SQL = "SELECT EmpID, src_file, list_transform(key, lambda x: x.Ntwk) AS ntwks FROM emp_documents"


def fn_array_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child Ids in array order joined by ', ', NULL Ids skipped."""
    ids = F.array_join(F.transform(F.col("key"), lambda x: x["Id"]), ", ")
    return _documents(spark, base_dir).select("EmpID", "src_file", ids.alias("ids"))


FN_ARRAY_JOIN_SQL = """
SELECT EmpID, src_file,
       CASE WHEN key IS NULL THEN NULL
            ELSE coalesce(array_to_string(list_filter(list_transform(key, lambda x: x.Id), lambda v: v IS NOT NULL), ', '), '') END AS ids
FROM emp_documents
"""


def distinct_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct document, nested arrays compared element by element."""
    return _documents(spark, base_dir).distinct()


DISTINCT_DOCUMENTS_SQL = "SELECT DISTINCT * FROM emp_documents"


def sort_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers sorted by EmpID, NULL first (a distributed range-partitioned sort).

    File and arrival time break ties, so the range partitioner can split a hot
    key over several tasks; the output is still in EmpID order.
    """
    order = [F.col(c).asc_nulls_first() for c in ("EmpID", "src_file", "received_at")]
    return _documents(spark, base_dir).select("EmpID", "src_file", "received_at").orderBy(*order)


SORT_BY_KEY_SQL = "SELECT EmpID, src_file, received_at FROM emp_documents ORDER BY EmpID NULLS FIRST"


def nested_child_violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per child rule: children breaking it and documents with at least one such child."""
    rules = child_rules()
    per_doc = _documents(spark, base_dir).select(*[r.broken_count(F.col("key")).alias(r.name) for r in rules])
    aggs = []
    for r in rules:
        aggs += [F.sum(r.name).cast("bigint").alias(f"{r.name}_c"), F.count_if(F.col(r.name) > 0).alias(f"{r.name}_d")]
    entries = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"{r.name}_c").alias("n_children"), F.col(f"{r.name}_d").alias("n_documents"))
            for r in rules
        ]
    )
    return per_doc.agg(*aggs).select(F.inline(entries))


NESTED_CHILD_VIOLATION_COUNTS_SQL = """
WITH c AS (
  SELECT len(list_filter(key, lambda x: NOT coalesce(length(CAST(x.Ntwk AS VARCHAR)) = 6, false))) AS c1,
         len(list_filter(key, lambda x: NOT coalesce(x.Code = x.Id OR (x.Id = 'TOR' AND x.Code = 'EXP'), false))) AS c2,
         len(list_filter(key, lambda x: x.Id IS NULL OR len(list_filter(key, lambda y: y.Id = x.Id)) > 1)) AS c3
  FROM emp_documents)
SELECT 'c1' AS rule, coalesce(sum(c1), 0)::BIGINT AS n_children, count(*) FILTER (WHERE c1 > 0)::BIGINT AS n_documents FROM c
UNION ALL SELECT 'c2', coalesce(sum(c2), 0)::BIGINT, count(*) FILTER (WHERE c2 > 0)::BIGINT FROM c
UNION ALL SELECT 'c3', coalesce(sum(c3), 0)::BIGINT, count(*) FILTER (WHERE c3 > 0)::BIGINT FROM c
"""


def invalid_documents_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed JSON file: documents, invalid documents and arrival-time range."""
    v = validate_documents(_documents(spark, base_dir))
    return v.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("error") != "").alias("n_invalid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


INVALID_DOCUMENTS_BY_FILE_SQL = f"""
SELECT src_file, count(*)::BIGINT AS n_documents, count(*) FILTER (WHERE error <> '')::BIGINT AS n_invalid,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({NESTED_DOCUMENT_VALIDATION_SQL}) GROUP BY src_file
"""


def document_child_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed JSON file: documents, NULL and empty arrays, children, NULL children, largest array."""
    key = F.col("key")
    size = F.when(key.isNull(), F.lit(0)).otherwise(F.size(key))
    null_children = F.when(key.isNull(), F.lit(0)).otherwise(F.size(F.filter(key, lambda x: x.isNull())))
    return _documents(spark, base_dir).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(key.isNull()).alias("n_null_key"),
        F.count_if(key.isNotNull() & (F.size(key) == 0)).alias("n_empty_key"),
        F.sum(size).cast("bigint").alias("n_children"),
        F.sum(null_children).cast("bigint").alias("n_null_children"),
        F.coalesce(F.max(size), F.lit(0)).cast("int").alias("max_children"),
    )


DOCUMENT_CHILD_PROFILE_SQL = """
SELECT src_file, count(*)::BIGINT AS n_documents, count(*) FILTER (WHERE key IS NULL)::BIGINT AS n_null_key,
       count(*) FILTER (WHERE len(key) = 0)::BIGINT AS n_empty_key,
       coalesce(sum(coalesce(len(key), 0)), 0)::BIGINT AS n_children,
       coalesce(sum(coalesce(len(list_filter(key, lambda x: x IS NULL)), 0)), 0)::BIGINT AS n_null_children,
       coalesce(max(coalesce(len(key), 0)), 0)::INTEGER AS max_children
FROM emp_documents GROUP BY src_file
"""


def approx_child_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Children-per-document quantiles 0.5, 0.9, 0.99 with rank error at most n / 10,000."""
    key = F.col("key")
    counts = _documents(spark, base_dir).select(
        F.when(key.isNull(), F.lit(0)).otherwise(F.size(key)).cast("int").alias("n_children")
    )
    return approx_quantiles(counts, "n_children", [0.5, 0.9, 0.99], 10_000)
