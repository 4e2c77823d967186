"""CSV and JSON landing files, and the two-folder split sink.

CSV round trips are lossless here: text is written and read without trimming,
NULL is an unquoted empty field and empty text is a quoted ``""``. Spark's
default reader maps both to NULL, so readers set ``nullValue`` to a sentinel
that never occurs in data; an unquoted empty field still reads as NULL and a
quoted one as ``''``. Text with line breaks needs ``multi_line=True`` on reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck.operators.rows import Split

# Stands for NULL while parsing CSV, so that only unquoted empty fields become NULL.
_NULL_SENTINEL = "\u0000<null>\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": _NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    infer: bool = True,
    source_col: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header line; types inferred from the data unless a schema is given.

    ``multi_line`` reads quoted text that holds line breaks; Spark then reads each
    file in one task, so leave it off for very large files that have none.
    ``source_col`` adds the path of the file each row came from (unless the
    folder layout already supplies that column as a partition).
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if multi_line:
        # A fixed line separator keeps carriage returns inside quoted text as they are.
        reader = reader.option("multiLine", "true").option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    df = reader.csv(path)
    if source_col and source_col not in df.columns:
        df = df.withColumn(source_col, F.col("_metadata.file_path"))
    return df


def read_json(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None, source_col: str | None = None
) -> DataFrame:
    """Read line-delimited JSON, inferring the nested schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if source_col and source_col not in df.columns:
        df = df.withColumn(source_col, F.col("_metadata.file_path"))
    return df


def write_csv(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV with a header; ``mode="error"`` refuses to replace an existing folder."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


@dataclass(frozen=True)
class SplitCounts:
    """Row counts of a split, each counted by itself; ``n_input`` is None if the input was not observed."""

    n_input: int | None
    n_valid: int
    n_invalid: int


def observe_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with its rows counted, as ``n``, by the first job that reads it."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("n")), seen


def write_split(
    split: Split,
    valid_path: str,
    invalid_path: str,
    mode: str = "error",
    valid_cols: Sequence[str] | None = None,
    observed: Observation | None = None,
) -> SplitCounts:
    """Write the valid side and the invalid side (with its error) to two CSV folders.

    Row counts are observed while writing (``DataFrame.observe``), so reporting
    them costs no extra pass over the data. ``observed`` is the observation that
    ``observe_rows`` placed on the split's input.
    """
    valid = split.valid.select(*valid_cols) if valid_cols else split.valid
    ov, oi = Observation("valid"), Observation("invalid")
    write_csv(valid.observe(ov, F.count(F.lit(1)).alias("n")), valid_path, mode)
    write_csv(split.invalid.observe(oi, F.count(F.lit(1)).alias("n")), invalid_path, mode)
    return SplitCounts(observed.get["n"] if observed else None, ov.get["n"], oi.get["n"])
