"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm import jobs, personal_data, quality_rules, simhash_links, source_mixing, template_decontamination
from rowcheck.session import run_dir, use_checkpoints


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    use_checkpoints(spark)
    return simhash_links.keep_first_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    use_checkpoints(spark)
    return template_decontamination.drop_contaminated(docs, jobs.table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with personal data masked."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words it takes of each in ``taken`` (repeats counted)."""
    mixed = source_mixing.mix_sources(docs, keep=docs.columns)
    return mixed.filter("taken > 0").select(*docs.columns, "taken")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixed corpus of the folder's ``documents``."""
    docs = jobs.table(spark, base_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
