"""Jobs that follow a failed check: packages for correctors, replay of the quarantine, the current contract table.

``replay_quarantine`` and ``merge_current_rows`` keep their tables in runs. A run
writes its rows to a folder of its own and counts once its line in ``finished`` is
written, which happens last. A run that was stopped leaves rows that no reader sees,
and is simply run again. One run at a time may work on a state folder.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck.functions.dates import parse_date
from rowcheck.functions.text import strip_spaces
from rowcheck.operators import rows
from rowcheck.operators.rules import Rule
from rowcheck.plans.contract_rules import record_rules
from rowcheck.plans.records import ALL_PASS_SQL, INVALID_WITH_MESSAGES_SQL, RECORD_COLUMNS, RECORD_COLUMNS_SQL, RULE_SQL, VALID_ROWS_SQL
from rowcheck.session import run_dir
from rowcheck.sources.tables import read_table

log = logging.getLogger(__name__)

PACKAGE_ROWS = 500


def _finished(spark: SparkSession, state_dir: str) -> DataFrame:
    # Empty on first use; an existing state is left as it is.
    spark.createDataFrame([], "turn int, run string").write.mode("ignore").parquet(f"{state_dir}/finished")
    return spark.read.schema("turn int, run string").parquet(f"{state_dir}/finished")


def _rows(spark: SparkSession, state_dir: str, schema: T.StructType, turn: int | None = None) -> DataFrame:
    """The rows of all finished runs, or of the one of that turn."""
    runs = _finished(spark, state_dir)
    if turn is not None:
        runs = runs.filter(F.col("turn") == turn)
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(f"{state_dir}/rows")
    return written.join(runs.select("run"), "run", "left_semi").select(*schema.names)


def _last_turn(spark: SparkSession, state_dir: str) -> int | None:
    return _finished(spark, state_dir).agg(F.max("turn")).first()[0]


def _finish_run(df: DataFrame, state_dir: str, turn: int) -> None:
    run = str(uuid.uuid4())
    df.write.parquet(f"{state_dir}/rows/run={run}")
    df.sparkSession.createDataFrame([(turn, run)], "turn int, run string").coalesce(1).write.mode("append").parquet(f"{state_dir}/finished")


def correction_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All invalid contract rows with their messages, numbered and dealt into packages of 500 for correctors.

    Rows of one employee number follow each other. The counts of input, valid and
    invalid rows are logged and written as JSON to the run's folder.
    """
    records = read_table(spark, base_dir, "emp_records")
    counts = rows.summary(records, record_rules())
    out = run_dir(spark, "correction_packages")
    counts.write.json(f"{out}/counts")
    log.info("counts of the packages' input are in %s/counts", out)
    invalid = rows.split(records, record_rules()).invalid
    numbered = rows.number_rows(invalid, [F.col("EmpNo").asc_nulls_first(), "src_file", "line_no"], rn_col="row_no")
    package = F.floor((F.col("row_no") - 1) / PACKAGE_ROWS).cast("long") + 1
    return numbered.select(package.alias("package_no"), "row_no", *RECORD_COLUMNS, "error")


CORRECTION_PACKAGES_SQL = f"""
SELECT ((row_no - 1) // {PACKAGE_ROWS} + 1)::BIGINT AS package_no, row_no, {RECORD_COLUMNS_SQL}, error
FROM (SELECT *, row_number() OVER (ORDER BY EmpNo NULLS FIRST, src_file, line_no) AS row_no FROM ({INVALID_WITH_MESSAGES_SQL}))
"""


def contract_repairs() -> dict[str, Column]:
    """Repairs of known faults, by column: spaces around and lower case in codes, and dates written dd/mm/yyyy."""
    code = lambda c: F.translate(strip_spaces(c), ascii_lowercase, ascii_uppercase)
    iso = F.regexp_replace(F.regexp_extract(strip_spaces("ContractExpDate"), r"^\d{2}/\d{2}/\d{4}\z", 0), r"(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    return {
        "ContractExpDate": F.when(parse_date(iso).isNotNull(), iso).otherwise(F.col("ContractExpDate")),
        "ID": code("ID"),
        "Code": code("Code"),
    }


def replay_quarantine(quarantine: DataFrame, state_dir: str, repairs: dict[str, Column], rules: Sequence[Rule]) -> DataFrame:
    """Repair all rows held, check them again, and return them with ``still_broken``.

    Held are the rows of ``quarantine``, which came in since the last replay, and those that
    the last replay did not release. ``released_rows`` are thereby released once only.
    ``still_broken`` joins the names of the broken rules by ','; it is '' for a released row.
    """
    spark = quarantine.sparkSession
    schema = T.StructType([*quarantine.schema.fields, T.StructField("still_broken", T.StringType())])
    last = _last_turn(spark, state_dir)
    held = quarantine
    if last is not None:
        held = held.unionByName(_rows(spark, state_dir, schema, last).filter("still_broken <> ''").drop("still_broken"))
    named = [rule.with_message(rule.name) for rule in rules]
    turn = 0 if last is None else last + 1
    _finish_run(held.withColumns(repairs).withColumn("still_broken", rows.error_text(named)), state_dir, turn)
    return _rows(spark, state_dir, schema, turn)


def released_rows(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """All rows that replays have released, repaired: what they add to the valid table."""
    held = T.StructType([*schema.fields, T.StructField("still_broken", T.StringType())])
    return _rows(spark, state_dir, held).filter("still_broken = ''").drop("still_broken")


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quarantined contract row, repaired, with the rules it still breaks ('' for a released row).

    The run's table ``valid`` holds the rows that were valid from the start and those released.
    """
    out = run_dir(spark, "quarantine_replay")
    sides = rows.split(read_table(spark, base_dir, "emp_records").select(*RECORD_COLUMNS), record_rules())
    sides.valid.write.parquet(f"{out}/valid")
    replayed = replay_quarantine(sides.invalid.drop("error"), f"{out}/replays", contract_repairs(), record_rules())
    released_rows(spark, f"{out}/replays", sides.valid.schema).write.mode("append").parquet(f"{out}/valid")
    return replayed


QUARANTINE_REPLAY_SQL = rf"""
WITH q AS (
  SELECT *, CASE WHEN regexp_full_match(trim(ContractExpDate), '\d{{2}}/\d{{2}}/\d{{4}}') THEN trim(ContractExpDate) END AS dmy
  FROM emp_records WHERE NOT ({ALL_PASS_SQL})),
r AS (
  SELECT src_file, line_no, loaded_at, EmpName,
         CASE WHEN try_strptime(dmy, '%d/%m/%Y') IS NOT NULL THEN dmy[7:10] || '-' || dmy[4:5] || '-' || dmy[1:2] ELSE ContractExpDate END AS ContractExpDate,
         EmpNo, translate(trim(ID), '{ascii_lowercase}', '{ascii_uppercase}') AS ID, translate(trim(Code), '{ascii_lowercase}', '{ascii_uppercase}') AS Code
  FROM q)
SELECT *, concat_ws(',', {", ".join(f"CASE WHEN {rule} THEN NULL ELSE 'r{k}' END" for k, rule in enumerate(RULE_SQL, 1))}) AS still_broken FROM r
"""


def merge_current_rows(landed: DataFrame, state_dir: str, keys: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """Merge rows of landed extracts into the stored table of each key's newest row; return that table.

    Newest is the greatest ``newest_by``, whatever was loaded first, so late and repeated
    extracts replace no newer row. Each merge stores only the newest of the landed rows;
    readers take the newest of all merges. The maximum is taken before the shuffle as well,
    so a key with very many rows stays small.
    """
    spark = landed.sparkSession
    others = [c for c in landed.columns if c not in keys and c not in newest_by]

    def newest(df: DataFrame) -> DataFrame:
        found = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.max(F.struct(*newest_by, *others)).alias("newest"))
        return found.select(*[F.col(c) if c in keys else F.col(f"newest.{c}") for c in landed.columns])

    last = _last_turn(spark, state_dir)
    _finish_run(newest(landed), state_dir, 0 if last is None else last + 1)
    return newest(_rows(spark, state_dir, landed.schema))


def current_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee number's valid contract row of the newest extract."""
    valid = rows.valid_rows(read_table(spark, base_dir, "emp_records").select(*RECORD_COLUMNS), record_rules())
    return merge_current_rows(valid, run_dir(spark, "current_contracts"), ["EmpNo"], ["src_file", "line_no"])


CURRENT_CONTRACTS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL} FROM ({VALID_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY EmpNo ORDER BY src_file DESC, line_no DESC) = 1
"""
