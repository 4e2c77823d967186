"""Dataset-level checks: named constraints measured as compliance over the whole table.

A ``Check`` has a name, a level and constraints; each constraint is a
predicate whose compliance is the fraction of rows where it is TRUE (NULL
counts against). A constraint passes only when every row passes, decided on
integer counts rather than the ratio; an empty input gives NULL compliance and
a failure.

``verify`` compiles all constraints of all checks into **one** aggregate, so
the data is scanned once however many constraints there are. The reports
(results, metrics, status, failures) are reshapes of that one-row (or
one-row-per-group) aggregate and never touch the data again once it is cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Constraint:
    condition: Column | str
    name: str
    message: str | None = None

    def predicate(self) -> Column:
        return F.expr(self.condition) if isinstance(self.condition, str) else self.condition


@dataclass(frozen=True, eq=False)
class Check:
    name: str
    level: str = "Error"
    constraints: tuple[Constraint, ...] = field(default=())

    def satisfies(self, condition: Column | str, name: str, message: str | None = None) -> "Check":
        """A new check with one more constraint: ``condition`` must hold on every row."""
        return Check(self.name, self.level, (*self.constraints, Constraint(condition, name, message)))


class Verification:
    """The outcome of ``verify``: lazy reports over one shared aggregate."""

    def __init__(self, counts: DataFrame, checks: Sequence[Check], by: Sequence[str]):
        self._counts = counts
        self.checks = list(checks)
        self.by = list(by)

    def cached(self) -> "Verification":
        """The same reports over an in-memory copy of the aggregate (one row per group).

        Each report is otherwise its own Spark job over the data; after
        ``cached()`` all reports share the one scan that fills the cache.
        """
        return Verification(self._counts.cache(), self.checks, self.by)

    def counts(self) -> DataFrame:
        """``by..., n_rows, pass_1..pass_k`` with constraints numbered across checks in order."""
        return self._counts

    def _entries(self) -> Column:
        structs = []
        k = 0
        for check in self.checks:
            for c in check.constraints:
                k += 1
                structs.append(
                    F.struct(
                        F.lit(check.name).alias("check"),
                        F.lit(check.level).alias("check_level"),
                        F.lit(c.name).alias("constraint"),
                        F.lit(c.message).cast("string").alias("hint"),
                        F.col(f"pass_{k}").alias("n_pass"),
                        F.lit(k).alias("ordinal"),
                    )
                )
        return F.array(*structs)

    def constraints(self) -> DataFrame:
        """One row per constraint: counts, ``compliance`` and ``constraint_status``."""
        rows = self._counts.select(*self.by, "n_rows", F.inline(self._entries()))
        passed = (F.col("n_rows") > 0) & (F.col("n_pass") == F.col("n_rows"))
        compliance = F.try_divide(F.col("n_pass"), F.col("n_rows")).cast("double")
        message = (
            F.when(passed, F.lit(""))
            .when(F.col("n_rows") == 0, F.lit("Empty input: no rows to check"))
            .otherwise(
                F.concat(
                    F.lit("Value: "),
                    compliance.cast("string"),
                    F.lit(" does not meet the constraint requirement! "),
                    F.coalesce(F.col("hint"), F.col("constraint")),
                )
            )
        )
        return rows.select(
            *self.by,
            "check",
            "check_level",
            "constraint",
            "ordinal",
            "n_rows",
            "n_pass",
            compliance.alias("compliance"),
            passed.alias("passed"),
            F.when(passed, F.lit("Success")).otherwise(F.lit("Failure")).alias("constraint_status"),
            message.alias("constraint_message"),
        )

    def results(self) -> DataFrame:
        """One row per constraint with its check's overall status."""
        c = self.constraints()
        part = [*self.by, "check"]
        # The window spans the constraints of one check (a handful of rows), not data rows.
        all_pass = F.bool_and("passed").over(Window.partitionBy(*part))
        return c.select(
            *self.by,
            "check",
            "check_level",
            F.when(all_pass, F.lit("Success")).otherwise(F.col("check_level")).alias("check_status"),
            "constraint",
            "constraint_status",
            "constraint_message",
        )

    def metrics(self) -> DataFrame:
        """One compliance metric per constraint, passed or not."""
        return self.constraints().select(
            *self.by,
            F.lit("Column").alias("entity"),
            F.col("constraint").alias("instance"),
            F.lit("Compliance").alias("name"),
            F.col("compliance").alias("value"),
        )

    def status(self) -> DataFrame:
        """``Success`` when every constraint passes, otherwise ``Error``; with the number failing."""
        c = self.constraints()
        n_failed = F.count_if(~F.col("passed")).cast("int")
        return c.groupBy(*self.by).agg(
            F.when(n_failed == 0, F.lit("Success")).otherwise(F.lit("Error")).alias("status"),
            n_failed.alias("n_failed"),
        )

    def failures(self) -> DataFrame:
        """Failed constraints with compliance and message."""
        return self.constraints().filter(~F.col("passed")).select(
            *self.by, "constraint", "compliance", F.col("constraint_message").alias("message")
        )


def verify(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> Verification:
    """Evaluate every constraint of ``checks`` in one aggregate (per ``by`` group when given)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    k = 0
    for check in checks:
        for c in check.constraints:
            k += 1
            aggs.append(F.count_if(F.coalesce(c.predicate(), F.lit(False))).alias(f"pass_{k}"))
    counts = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return Verification(counts, checks, by)
