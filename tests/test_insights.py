"""Jobs on the history and the faults of contract rows, against SQL or brute force."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowcheck.functions.dates import parse_date
from rowcheck.operators.asof import latest_before
from rowcheck.operators.dependencies import near_dependencies
from rowcheck.operators.rows import broken_count
from rowcheck.operators.variants import single_slips
from rowcheck.plans import insights
from rowcheck.plans.contract_rules import record_rules
from tests.compare import diff

JOBS = [
    (insights.contract_at_arrival, insights.CONTRACT_AT_ARRIVAL_SQL),
    (insights.name_variants, insights.NAME_VARIANTS_SQL),
    (insights.error_explanations, insights.ERROR_EXPLANATIONS_SQL),
    (insights.contract_periods, insights.CONTRACT_PERIODS_SQL),
    (insights.missing_lines, insights.MISSING_LINES_SQL),
    (insights.validation_cube, insights.VALIDATION_CUBE_SQL),
    (insights.compliance_anomalies, insights.COMPLIANCE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql):
    assert diff(job(spark, odd_dir), odd_dir, sql) is None
    assert diff(job(spark, small_dir), small_dir, sql) is None


def test_latest_row_before_an_event_when_one_key_fills_many_tasks(spark):
    rng = random.Random(3)
    key = lambda: rng.choice([None, 1, 2, 7, 7, 7, 7])
    lookups = [(key(), rng.choice([None, *range(300)]), rng.randrange(60), i) for i in range(2000)]
    events = [(i, key(), rng.choice([None, *range(300)])) for i in range(1000)]
    found = latest_before(
        spark.createDataFrame(events, "id int, k int, at int"), spark.createDataFrame(lookups, "k int, loaded int, rank int, line int").repartition(7), "k", "at", "loaded", ["rank", "line"]
    )
    got = {r.id: r.found and r.found.line for r in found.collect()}
    best = lambda k, at: max(((rank, line) for own, loaded, rank, line in lookups if k is not None and own == k and at is not None and loaded is not None and loaded <= at), default=(0, None))[1]
    assert got == {i: best(k, at) for i, k, at in events}


def one_step(a: str, b: str) -> bool:
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    shorter, longer = sorted((a, b), key=len)
    inserted = len(longer) == len(shorter) + 1 and shorter in {longer[:i] + longer[i + 1 :] for i in range(len(longer))}
    return b in swaps or inserted or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_single_slips_match_all_pairs(spark):
    rng = random.Random(5)
    names = sorted({(rng.choice([1, 1, 1, 2]), "".join(rng.choice("abé👩") for _ in range(rng.randint(1, 6)))) for _ in range(500)})
    got = Counter((r.g, r.name_a, r.name_b) for r in single_slips(spark.createDataFrame(names, "g int, name string"), "g", "name").collect())
    assert got == Counter((g, a, b) for (g, a), (h, b) in combinations(names, 2) if g == h and one_step(a, b))


def test_dependencies_match_brute_force(spark):
    rng = random.Random(8)
    columns = list("abcde")
    rows = []
    for _ in range(400):
        a, b, d = rng.randrange(6), rng.choice([None, 1, 2]), rng.randrange(3)
        rows.append((a, b, (a * 7 + (b or 5)) % 11 if rng.random() < 0.97 else 99, d, a // 2 if rng.random() < 0.98 else 5))
    expected = {}
    for size in range(1, 5):
        for x in combinations(range(5), size):
            for a in set(range(5)) - set(x):
                if any(set(y) < set(x) and dependent == a for y, dependent in expected):
                    continue
                groups: dict = {}
                for row in rows:
                    groups.setdefault(tuple(row[i] for i in x), Counter())[row[a]] += 1
                exceptions = len(rows) - sum(max(c.values()) for c in groups.values())
                if exceptions <= 0.05 * len(rows):
                    expected[x, a] = exceptions
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    got = {(tuple(columns.index(c) for c in x), columns.index(a)): n for x, a, n in near_dependencies(df, columns, 0.05)}
    assert got == expected and len(got) > 1
    assert near_dependencies(df.limit(0), columns, 0.05) == []
    # With few rows a task, frequent values (NULL among them) go by other columns or are counted by an aggregate.
    for rows_per_task in (5, 60, 150):
        assert {(tuple(columns.index(c) for c in x), columns.index(a)): n for x, a, n in near_dependencies(df, columns, 0.05, rows_per_task)} == expected


COUNT_SHUFFLED = '''
import json, pathlib, sys
from pyspark.sql import SparkSession
from rowcheck.operators.dependencies import near_dependencies

settings = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false", "spark.eventLog.dir": f"file://{sys.argv[1]}"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
# Made-up rows: a and b are random, a tenth of b is one value, c follows from both, d and e have few values.
df = spark.range(20000).selectExpr("hash(id) % 9000 AS a", "IF(id % 10 = 0, 0, hash(id, 1) % 5000) AS b", "hash(id) % 9000 * 7 + IF(id % 10 = 0, 0, hash(id, 1) % 5000) AS c", "id % 7 AS d", "hash(id, 2) % 5 AS e")
print(sorted(near_dependencies(df, list("abcde"), 0.05, 1000)))
spark.stop()
events = [json.loads(line) for path in pathlib.Path(sys.argv[1]).iterdir() for line in path.read_text().splitlines()]
print(sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for e in events if e["Event"] == "SparkListenerTaskEnd"))
'''


def test_dependencies_shuffle_rows_once_a_column_at_most(scratch):
    run = subprocess.run([sys.executable, "-c", COUNT_SHUFFLED, scratch], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[1])
    found, shuffled = run.stdout.splitlines()[-2:]
    assert "(('a', 'b'), 'c', 0)" in found
    assert int(shuffled) < 5 * 20000


def test_metrics_of_ranges_match_a_full_pass(spark, odd_dir, scratch):
    records = spark.read.parquet(f"{odd_dir}/emp_records.parquet")
    # Extracts are added in two steps; the second never reads those of the first.
    half = F.crc32(F.col("src_file").cast("binary")) % 2 == 0
    insights.store_metrics(records.filter(half), scratch)
    insights.store_metrics(records.filter(~half), scratch)
    got = {(r.from_month, r.to_month): r for r in insights.metrics_by_range(spark.read.parquet(scratch)).collect()}
    table = records.select(F.date_format(insights.file_date(), "yyyy-MM").alias("month"), "EmpNo", parse_date("ContractExpDate").alias("date"), (broken_count(record_rules()) == 0).alias("valid")).toPandas()
    months = sorted(table.month.dropna().unique())
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), row in got.items():
        own = table[(table.month >= a) & (table.month <= b)]
        assert (row.n_rows, row.n_valid) == (len(own), own.valid.sum())
        assert abs(row.n_numbers / own.EmpNo.nunique() - 1) < 0.05
        dates = sorted(own.date.dropna())
        ranks = [i for i, date in enumerate(dates) if date == row.median_expiry]
        assert ranks and min(abs(i - len(dates) / 2) for i in ranks) <= 0.02 * len(dates) + 1


def test_late_extracts_split_periods(spark, scratch):
    # Made-up contract rows; the extract of the second day is loaded last, and twice.
    rows = [(f"landing/contracts/2025-07-0{day}/x.csv", 2, name, "2027-01-01", 1234567, "ABC", "ABC") for day, name in ((1, "A"), (3, "A"), (4, "B"), (2, "C"), (2, "C"))]
    df = spark.createDataFrame(rows, "src_file string, line_no int, EmpName string, ContractExpDate string, EmpNo long, ID string, Code string")
    late = F.col("src_file").contains("07-02")
    names = lambda found: [(r.EmpName, str(r.valid_from), str(r.valid_to)) for r in found.orderBy("valid_from").collect()]
    assert names(insights.merge_periods(df.filter(~late), scratch)) == [("A", "2025-07-01", "2025-07-04"), ("B", "2025-07-04", "None")]
    expected = [("A", "2025-07-01", "2025-07-02"), ("C", "2025-07-02", "2025-07-03"), ("A", "2025-07-03", "2025-07-04"), ("B", "2025-07-04", "None")]
    assert names(insights.merge_periods(df.filter(late), scratch)) == expected
    assert names(insights.merge_periods(df.filter(~late), scratch)) == expected


def test_breaks_of_compliance_are_found_where_they_lie(spark):
    shares = {f"f{i:03}": (0.9 + i * 0.0001, 0.5) for i in range(60)}
    shares["f020"] = (0.7, 0.5)
    found = lambda own: {(r.f, r.rule): r for r in insights.unusual_shares(spark.createDataFrame([(f, *v) for f, v in own.items()], "f string, a double, b double"), "f", ["a", "b"]).collect()}
    before = found(shares)
    assert [key for key, row in before.items() if row.is_anomaly] == [("f020", "a")]
    after = found(shares | {"f040x": (0.1, 0.1)})
    moved = {f for f, rule in before if before[f, rule] != after[f, rule]}
    assert moved and moved <= {f"f{i:03}" for i in range(31, 51)}
    lone = found({"f": (0.2, 1.0)})["f", "a"]
    assert (lone.usual, lone.spread, lone.is_anomaly) == (None, None, False)


def test_small_and_large_groups_give_the_same_slips(spark, monkeypatch):
    from rowcheck.operators import variants

    # Names made up for the test: replacements, insertions, swaps and pairs two steps apart.
    names = ["anna", "anne", "annea", "nana", "anan", "aann", "a", "b", "ab", "ba", "żółw", "żłów"]
    df = spark.createDataFrame([(g, n, len(n)) for g in (1, 2) for n in names] + [(None, "a", 1), (None, "b", 1)], "g int, name string, n int")
    found = []
    for limit in (0, 64):
        monkeypatch.setattr(variants, "SMALL_GROUP", limit)
        found.append(sorted(map(tuple, single_slips(df, "g", "name", ["n"]).collect())))
    assert found[0] == found[1] and (1, "ab", "ba", 2, 2) in found[0] and (2, "żółw", "żłów", 4, 4) in found[0]
