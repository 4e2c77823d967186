"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements the rules looked at, so a policy (a named set of
rules) is one bitwise AND, a new policy needs no second pass over the texts, and
the effect of leaving a rule out is counted from the bits alone.

All expressions are Spark built-ins. NULL text counts as empty. Input columns are
never carried along, so their names cannot clash with the ledger's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.words import SPACE_RUN, word_array

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """``condition`` is a SQL predicate over the measurements that is true for a failing document."""

    name: str
    condition: str


RULES = (
    QualityRule("too_few_words", "n_words < 50"),
    QualityRule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    QualityRule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    QualityRule("symbol_noise", "4 * n_symbols > n_words"),
    QualityRule("repeated_lines", "n_dup_lines > 2 AND 5 * n_dup_lines > 2 * n_lines"),
)

#: Policy versions: the rules each one applies. Versions are only ever added.
POLICIES: Mapping[str, Sequence[str]] = {
    "2024-basic": ("too_few_words", "repeated_windows"),
    "2025-full": tuple(rule.name for rule in RULES),
}
CURRENT_POLICY = "2025-full"


def measure(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and the measurements of each row's whole text.

    ``n_repeat_words`` counts the words inside 3-word windows that occur at least
    twice in the text, the first occurrence included. Windows are compared by a
    64-bit hash. They are sorted with their positions, so a window's repeats are
    neighbours and a text costs n log n, never n squared.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = df.select(
        F.struct(*[F.col(c) for c in keep]).alias("kept"),
        word_array(text).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    word = lambda i: F.get("words", i)
    window = lambda w, i: F.struct(F.xxhash64(w, word(i + 1), word(i + 2)).alias("h"), i.alias("i"))
    counted = staged.select(
        "kept",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
    )
    hash_at = lambda j: F.get("windows", j)["h"]
    repeated = counted.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter("windows", lambda x, j: F.coalesce(x["h"] == hash_at(j - 1), F.lit(False)) | F.coalesce(x["h"] == hash_at(j + 1), F.lit(False))),
                lambda x: x["i"],
            )
        ),
    )
    start = lambda j: F.coalesce(F.get("starts", j), F.lit(-3))
    covered = F.aggregate(
        F.transform("starts", lambda p, j: F.least(p - start(j - 1), F.lit(3))), F.lit(0).cast("long"), lambda total, n: total + n
    )
    return repeated.select(*[F.col(f"kept.`{c}`").alias(c) for c in keep], covered.alias("n_repeat_words"), *[m for m in MEASURES if m != "n_repeat_words"])


def failure_bits(rules: Sequence[QualityRule] = RULES) -> Column:
    """One bit per rule, in rule order, set where the rule's condition is true."""
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return bits


def policy_mask(names: Sequence[str], rules: Sequence[QualityRule] = RULES) -> int:
    """The bits of the named rules."""
    position = {rule.name: k for k, rule in enumerate(rules)}
    return sum(1 << position[name] for name in set(names))


def quality_ledger(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",), rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """One row per input row: ``keep``, the measurements and ``failures``, the bits of the failed rules."""
    # A filter on the ledger must not move below the projections: there the word array would be
    # rebuilt for each of its elements. It stays above an expression that Spark holds to be non-deterministic.
    here = F.spark_partition_id() * 0
    return measure(df, text_col, keep).withColumn("failures", failure_bits(rules) + here)


def passes(policy: str = CURRENT_POLICY, rules: Sequence[QualityRule] = RULES, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policies[policy], rules))) == 0


def ablations(ledger: DataFrame, rules: Sequence[QualityRule] = RULES, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """For each policy and each of its rules: documents rejected, and those that only this rule rejects.

    The ledger is first grouped by its bits, so the second step sees at most one row per combination of rules.
    """
    plan = [(version, name, policy_mask(names, rules), policy_mask([name], rules)) for version, names in policies.items() for name in names]
    wanted = F.explode(F.array(*[F.struct(F.lit(v).alias("policy"), F.lit(n).alias("rule"), F.lit(m).alias("mask"), F.lit(b).alias("bit")) for v, n, m, b in plan]))
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    broken = F.col("failures").bitwiseAND(F.col("p.mask"))
    return (
        counts.select("failures", "n", wanted.alias("p"))
        .groupBy("p.policy", "p.rule")
        .agg(
            F.sum(F.when(broken != 0, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(broken == F.col("p.bit"), F.col("n")).otherwise(0)).alias("rejected_only_by_rule"),
        )
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns unchanged."""
    return quality_ledger(docs, text_col, docs.columns).filter(passes(policy)).select(*[F.col(f"`{c}`") for c in docs.columns])
