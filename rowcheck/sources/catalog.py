"""The rule catalogue: business rules kept as data instead of code.

A catalogue row names its target table, its position, its kind (``sql``: a
Spark SQL predicate; ``unique``: comma-separated key columns), the condition,
the message and whether it is active. Rules are read at run time, so changing
the catalogue changes the next validation without a deployment.

Rules are configuration: turning them into Column expressions has to happen on
the Spark driver, so the active rules of one target are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.operators.rules import Rule, sql, unique


def load_rules(catalog: DataFrame, target: str) -> list[Rule]:
    """Active rules of ``target`` in position order, each named by its ``rule_id``."""
    rows = (
        catalog.filter((F.col("target") == target) & F.col("active"))
        .select("rule_id", "position", "kind", "condition", "message")
        .collect()
    )
    rows = sorted(rows, key=lambda r: (r["position"], r["rule_id"]))
    rules: list[Rule] = []
    for r in rows:
        if r["kind"] == "sql":
            rules.append(sql(r["condition"], r["message"], str(r["rule_id"])))
        elif r["kind"] == "unique":
            keys = [k.strip() for k in r["condition"].split(",") if k.strip()]
            rules.append(unique(*keys, message=r["message"], name=str(r["rule_id"])))
        else:
            raise ValueError(f"unknown rule kind {r['kind']!r} for rule {r['rule_id']}")
    return rules
