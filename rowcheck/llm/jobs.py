"""The corpus operators applied to the tables of a data folder: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm import (
    fill_in_middle,
    html_regions,
    language_svm,
    personal_data,
    quality_rules,
    repeated_spans,
    simhash_links,
    source_mixing,
    suffix_tree_lm,
    template_decontamination,
    token_counts,
    token_files,
)
from rowcheck.session import run_dir, use_checkpoints


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality ledger of all documents, with the verdict of the current policy.

    ``base_failed`` marks documents of fewer than 50 words, or with over half of
    their words in repeated 3-word windows; ``kept`` is false for them and else
    the policy's verdict.
    """
    ledger = quality_rules.quality_ledger(table(spark, base_dir, "documents"))
    basic = ~quality_rules.passes("2024-basic")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", basic.alias("base_failed"), (~basic & quality_rules.passes()).alias("kept"), "failures"
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with other numbers, names or units."""
    use_checkpoints(spark)
    return template_decontamination.contaminated_pairs(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all documents' sources by weights 1, 2, 3 takes from each document."""
    return source_mixing.mix_sources(table(spark, base_dir, "documents"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once bytes of 100-byte strings that start earlier in the corpus are removed."""
    return repeated_spans.remove_repeats(table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suffix-tree and single-word scores of all documents, learned from about six sevenths of them."""
    use_checkpoints(spark)
    return suffix_tree_lm.score_texts(table(spark, base_dir, "documents"), ~language_svm.held_out(F.col("doc_id"), 7, 2))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_regions.extract_pages(table(spark, base_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the languages noted for about four fifths of them."""
    docs = table(spark, base_dir, "documents")
    held_out = language_svm.held_out(F.col("doc_id"), 5, 0)
    model = language_svm.fit_languages(docs.filter(~held_out))
    return language_svm.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, base_dir: str, limit: int = 1024) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds the context of ``limit`` tokens."""
    counts = token_counts.token_counts(table(spark, base_dir, "documents"), token_counts.default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents"))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in ("email", "ip", "card", "phone")], F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id that its near-duplicates lead to."""
    use_checkpoints(spark)
    found = simhash_links.near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of the output and of the text restored from it."""
    return fill_in_middle.rearranged_digests(fill_in_middle.rearranged_pieces(table(spark, base_dir, "documents")))


def document_token_files(spark: SparkSession, base_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Every document's place and length in the token files written for the corpus, and a checksum of its ids, as read back."""
    folder = run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, base_dir, "documents"), folder, tokenizer, end_id)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
