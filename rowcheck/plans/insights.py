"""Jobs that show where contract rows go wrong, and what their history was.

Each ``*_SQL`` constant states the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.functions.dates import parse_date
from rowcheck.functions.text import strip_spaces
from rowcheck.operators import rows
from rowcheck.operators.asof import latest_before
from rowcheck.operators.dependencies import near_dependencies
from rowcheck.operators.variants import single_slips
from rowcheck.plans.contract_rules import record_rules
from rowcheck.plans.corrections import merge_current_rows
from rowcheck.plans.records import ALL_PASS_SQL, RULE_SQL
from rowcheck.session import run_dir
from rowcheck.sources.tables import read_table

CONTRACT_COLUMNS = ["src_file", "line_no", "loaded_at", "EmpName", "ContractExpDate", "ID", "Code"]
DEPENDENCY_COLUMNS = ["EmpName", "ContractExpDate", "EmpNo", "ID", "Code"]


def file_date(src_file: str = "src_file") -> Column:
    """The date of an extract, from the folder it landed in."""
    return F.try_to_date(F.regexp_extract(src_file, r"/(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")


FILE_DATE_SQL = r"try_cast(nullif(regexp_extract(src_file, '/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)"


def contract_at_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its employee number's newest contract row of those loaded before it arrived."""
    documents = read_table(spark, base_dir, "emp_documents").select("EmpID", "EmpNo", "received_at", F.col("src_file").alias("doc_file"))
    contracts = read_table(spark, base_dir, "emp_records").select("EmpNo", *CONTRACT_COLUMNS)
    found = latest_before(documents, contracts, "EmpNo", "received_at", "loaded_at", ["src_file", "line_no"])
    return found.select("EmpID", "EmpNo", "received_at", "doc_file", *[f"found.{c}" for c in CONTRACT_COLUMNS])


CONTRACT_AT_ARRIVAL_SQL = f"""
WITH d AS (SELECT *, row_number() OVER () AS n FROM emp_documents)
SELECT d.EmpID, d.EmpNo, d.received_at, d.src_file AS doc_file, {", ".join(f"r.{c}" for c in CONTRACT_COLUMNS)}
FROM d LEFT JOIN emp_records r ON r.EmpNo = d.EmpNo AND r.loaded_at <= d.received_at
QUALIFY row_number() OVER (PARTITION BY d.n ORDER BY {", ".join(f"r.{c} DESC NULLS LAST" for c in CONTRACT_COLUMNS)}) = 1
"""


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names under one employee number that differ by a single slip of typing, with their numbers of rows."""
    name = strip_spaces(F.lower("EmpName"))
    named = read_table(spark, base_dir, "emp_records").select("EmpNo", name.alias("name")).filter("EmpNo IS NOT NULL AND name <> ''")
    counted = named.groupBy("EmpNo", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    return single_slips(counted, "EmpNo", "name", ["n_rows"])


NAME_VARIANTS_SQL = """
WITH n AS (SELECT EmpNo, lower(trim(EmpName)) AS name, count(*) AS n_rows FROM emp_records WHERE EmpNo IS NOT NULL AND trim(EmpName) <> '' GROUP BY ALL)
SELECT a.EmpNo, a.name AS name_a, b.name AS name_b, a.n_rows AS n_rows_a, b.n_rows AS n_rows_b
FROM n a JOIN n b ON a.EmpNo = b.EmpNo AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE damerau_levenshtein(a.name, b.name) = 1
"""


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest sets of contract columns that determine another column in all but 5 % of the rows."""
    found = near_dependencies(read_table(spark, base_dir, "emp_records").select(*DEPENDENCY_COLUMNS), DEPENDENCY_COLUMNS, 0.05)
    return spark.createDataFrame([(",".join(x), a, n) for x, a, n in found], "determinant string, dependent string, n_exceptions bigint")


def error_explanations(spark: SparkSession, base_dir: str, min_ratio: float = 1.5, min_share: float = 0.001) -> DataFrame:
    """Combinations of unit, file month and late loading whose share of invalid rows is unusually high.

    The rows are counted once by all three; every combination is added up from those counts.
    """
    marked = read_table(spark, base_dir, "emp_records").select(
        F.col("Code").alias("unit"), F.date_format(file_date(), "yyyy-MM").alias("month"),
        (F.unix_micros("loaded_at") > (F.unix_date(file_date()).cast("long") + 7) * 86_400_000_000).alias("is_late"),
        F.when(rows.broken_count(record_rules()) > 0, 1).otherwise(0).alias("broken"),
    )
    parts = ["unit", "month", "is_late"]
    counted = marked.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("broken").alias("n_invalid"))
    cube = counted.cube(*parts).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_invalid").alias("n_invalid"), F.grouping_id().alias("summed"),
        # A missing unit, month or delay is no value to fix.
        *[(F.grouping(c) == 0).alias(f"has_{c}") for c in parts],
    )
    share = F.sum("n_invalid") / F.sum("n_rows")
    whole = counted.agg(F.struct(share.alias("share"), F.sum("n_invalid").alias("n_invalid")).alias("whole")).scalar()
    named = cube.filter("summed < 7").filter(" AND ".join(f"(NOT has_{c} OR {c} IS NOT NULL)" for c in parts))
    with_ratio = named.withColumn("whole", whole).withColumn("ratio", F.try_divide(F.col("n_invalid") / F.col("n_rows"), "whole.share"))
    unusual = (F.col("ratio") >= min_ratio) & (F.col("n_invalid") >= min_share * F.col("whole.n_invalid"))
    return with_ratio.filter(unusual).select(*parts, "n_rows", "n_invalid", "ratio")


ERROR_EXPLANATIONS_SQL = f"""
WITH r AS (
  SELECT Code AS unit, strftime({FILE_DATE_SQL}, '%Y-%m') AS month, loaded_at > ({FILE_DATE_SQL} + INTERVAL 7 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS is_late,
    (NOT ({ALL_PASS_SQL}))::INT AS broken
  FROM emp_records),
t AS (SELECT count(*) AS all_rows, sum(broken) AS all_invalid FROM r),
c AS (
  SELECT unit, month, is_late, count(*) AS n_rows, sum(broken)::BIGINT AS n_invalid, grouping(unit) AS gu, grouping(month) AS gm, grouping(is_late) AS gl
  FROM r GROUP BY CUBE (unit, month, is_late))
SELECT unit, month, is_late, n_rows, n_invalid, (n_invalid / n_rows) / (all_invalid / all_rows) AS ratio FROM c, t
WHERE gu + gm + gl < 3 AND (gu = 1 OR unit IS NOT NULL) AND (gm = 1 OR month IS NOT NULL) AND (gl = 1 OR is_late IS NOT NULL)
  AND (n_invalid / n_rows) / (all_invalid / all_rows) >= 1.5 AND n_invalid >= 0.001 * all_invalid
"""


VERSION = ["EmpName", "ContractExpDate", "ID", "Code"]


def merge_periods(landed: DataFrame, state_dir: str) -> DataFrame:
    """Merge valid rows of landed extracts into the stored history; return the period each version held.

    The history is each employee number's newest row of every file date. An extract that is
    loaded late thereby splits or shortens the periods around it, and a repeated one changes nothing.
    """
    dated = landed.select("EmpNo", file_date().alias("day"), "src_file", "line_no", *VERSION).filter("day IS NOT NULL")
    return periods(merge_current_rows(dated, state_dir, ["EmpNo", "day"], ["src_file", "line_no"]))


def contract_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each valid contract version of an employee number held."""
    valid = rows.valid_rows(read_table(spark, base_dir, "emp_records"), record_rules())
    return merge_periods(valid, run_dir(spark, "contract_periods"))


def periods(days: DataFrame) -> DataFrame:
    """Runs of days with an equal version. A number has at most one row a day here, so its rows fit one task."""
    in_order = Window.partitionBy("EmpNo").orderBy("day")
    version = F.struct(*VERSION)
    begun = days.withColumn("before", F.lag(version).over(in_order)).filter(F.col("before").isNull() | (F.col("before") != version))
    return begun.select("EmpNo", *VERSION, F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"))


CONTRACT_PERIODS_SQL = f"""
WITH d AS (
  SELECT EmpNo, EmpName, ContractExpDate, ID, Code, {FILE_DATE_SQL} AS day FROM emp_records WHERE {ALL_PASS_SQL} AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY EmpNo, day ORDER BY src_file DESC, line_no DESC) = 1),
b AS (
  SELECT * FROM d
  QUALIFY lag((EmpName, ContractExpDate, ID, Code)) OVER (PARTITION BY EmpNo ORDER BY day) IS DISTINCT FROM (EmpName, ContractExpDate, ID, Code))
SELECT EmpNo, EmpName, ContractExpDate, ID, Code, day AS valid_from, lead(day) OVER (PARTITION BY EmpNo ORDER BY day) AS valid_to FROM b
"""


def missing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line ranges of each extract, landed and missing in turn."""
    return line_ranges(read_table(spark, base_dir, "emp_records"), "src_file", "line_no", 2)


def line_ranges(df: DataFrame, file: str, line: str, first: int) -> DataFrame:
    """Longest ranges of lines from ``first`` to the last landed one that are wholly landed or wholly missing, by file.

    Lines less their number in order are equal within a landed range. That numbering is a
    distributed sort, so one huge file is spread over tasks.
    """
    lines = df.filter(F.col(line) >= first).groupBy(file, line).agg(F.count(F.lit(1)).alias("n"))
    numbered = rows.number_rows(lines, [line], [file], "place").withColumn("run", F.col(line) - F.col("place"))
    landed = numbered.groupBy(file, "run").agg(
        F.min(line).alias("from_line"), F.max(line).alias("to_line"), F.sum("n").alias("n_rows"), F.min("place").alias("begin"), F.max("place").alias("end")
    )
    # The range before the one that begins at a place ends one place earlier.
    before = landed.select(F.col(file).alias("f"), (F.col("end") + 1).alias("next"), (F.col("to_line") + 1).alias("gap_from"))
    gaps = landed.join(before, F.col(file).eqNullSafe(F.col("f")) & (F.col("begin") == F.col("next")), "left")
    gap = gaps.select(file, F.coalesce("gap_from", F.lit(first)).alias("from_line"), (F.col("from_line") - 1).alias("to_line"), F.lit(True).alias("is_missing"), F.lit(0).cast("long").alias("n_rows"))
    return landed.select(file, "from_line", "to_line", F.lit(False).alias("is_missing"), "n_rows").unionByName(gap.filter("from_line <= to_line"))


MISSING_LINES_SQL = """
WITH l AS (SELECT src_file, line_no, count(*) AS n FROM emp_records WHERE line_no >= 2 GROUP BY ALL),
every AS (SELECT src_file, unnest(range(2, max(line_no) + 1)) AS line FROM l GROUP BY src_file),
m AS (SELECT e.src_file, e.line, l.n FROM every e LEFT JOIN l ON l.src_file IS NOT DISTINCT FROM e.src_file AND l.line_no = e.line),
g AS (SELECT *, n IS NULL AS is_missing, line - row_number() OVER (PARTITION BY src_file, n IS NULL ORDER BY line) AS run FROM m)
SELECT src_file, min(line)::INT AS from_line, max(line)::INT AS to_line, is_missing, coalesce(sum(n), 0)::BIGINT AS n_rows FROM g GROUP BY src_file, is_missing, run
"""


def validation_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations by file month, unit and rule, with all subtotals.

    Rows are counted once by month, unit and the set of rules they break; all else is added up from those counts.
    """
    rules = record_rules()
    broken = F.array_compact(F.array(*[F.when(rows.broken(rule.predicate(), "fail"), F.lit(rule.name)) for rule in rules]))
    marked = read_table(spark, base_dir, "emp_records").select(F.date_format(file_date(), "yyyy-MM").alias("month"), F.col("Code").alias("unit"), broken.alias("broken"))
    counted = marked.filter(F.size("broken") > 0).groupBy("month", "unit", "broken").agg(F.count(F.lit(1)).alias("n"))
    # One entry for each broken rule, and one for all of them together.
    entry = lambda rule, total, weight: F.struct(rule.alias("rule"), F.lit(total).alias("rule_total"), weight.cast("long").alias("weight"))
    entries = F.concat(F.transform("broken", lambda rule: entry(rule, False, F.lit(1))), F.array(entry(F.lit(None).cast("string"), True, F.size("broken"))))
    by_rule = counted.select("month", "unit", "n", F.inline(entries))
    sums = by_rule.groupBy("month", "unit", "rule", "rule_total").agg(F.sum(F.col("n") * F.col("weight")).alias("v"), F.sum("n").alias("i"))
    totals = F.inline(F.array(*[
        F.struct(
            (F.lit(None).cast("string") if m else F.col("month")).alias("m"), (F.lit(None).cast("string") if u else F.col("unit")).alias("u"),
            F.lit(m).alias("month_total"), F.lit(u).alias("unit_total"),
        )
        for m in (False, True) for u in (False, True)
    ]))
    return (
        sums.select("rule", "rule_total", "v", "i", totals).groupBy("m", "u", "rule", "month_total", "unit_total", "rule_total")
        .agg(F.sum("v").alias("n_violations"), F.sum("i").alias("n_invalid"))
        .select(F.col("m").alias("month"), F.col("u").alias("unit"), "rule", "month_total", "unit_total", "rule_total", "n_violations", "n_invalid")
    )


VALIDATION_CUBE_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS id, strftime({FILE_DATE_SQL}, '%Y-%m') AS month, Code AS unit,
    unnest(list_filter([{", ".join(f"CASE WHEN {rule} THEN NULL ELSE 'r{k}' END" for k, rule in enumerate(RULE_SQL, 1))}], lambda x: x IS NOT NULL)) AS rule
  FROM emp_records)
SELECT month, unit, rule, grouping(month) = 1 AS month_total, grouping(unit) = 1 AS unit_total, grouping(rule) = 1 AS rule_total,
  count(*) AS n_violations, count(DISTINCT id) AS n_invalid
FROM r GROUP BY CUBE (month, unit, rule) HAVING count(*) > 0
"""


def store_metrics(landed: DataFrame, folder: str) -> None:
    """Add the metrics of newly landed extracts, one row for each: counts and mergeable sketches of employee numbers and expiry dates."""
    valid = rows.broken_count(record_rules()) == 0
    by_file = landed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(valid).alias("n_valid"),
        F.hll_sketch_agg("EmpNo", F.lit(SKETCH_BITS)).alias("numbers"),
        F.kll_sketch_agg_bigint(F.unix_date(parse_date("ContractExpDate")).cast("long"), F.lit(SKETCH_ITEMS)).alias("dates"),
    )
    by_file.withColumn("month", F.date_format(file_date(), "yyyy-MM")).write.mode("append").parquet(folder)


#: HyperLogLog sketches of 2**13 registers err by about 1 %, KLL sketches of 800 items by about 0.4 % of the ranks.
SKETCH_BITS, SKETCH_ITEMS = 13, 800


def metrics_by_range(stored: DataFrame) -> DataFrame:
    """The metrics of every range of months, merged from those stored for each extract."""
    merged = [
        F.sum("n_rows").alias("n_rows"), F.sum("n_valid").alias("n_valid"),
        F.hll_union_agg("numbers").alias("numbers"), F.kll_merge_agg_bigint("dates").alias("dates"),
    ]
    monthly = stored.filter("month IS NOT NULL").groupBy("month").agg(*merged)
    months = stored.agg(F.array_sort(F.collect_set("month"))).scalar()
    # A month counts towards every range around it: those that start no later and end no earlier.
    around = monthly.withColumn("months", months).select("*", F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("from_month"))
    around = around.select("*", F.explode(F.filter("months", lambda m: m >= F.col("month"))).alias("to_month"))
    ranges = around.groupBy("from_month", "to_month").agg(*merged)
    middle = F.when(F.kll_sketch_get_n_bigint("dates") > 0, F.kll_sketch_get_quantile_bigint("dates", F.lit(0.5)))
    return ranges.select(
        "from_month", "to_month", "n_rows", "n_valid", F.hll_sketch_estimate("numbers").cast("double").alias("n_numbers"), F.date_from_unix_date(middle.cast("int")).alias("median_expiry")
    )


def check_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, valid rows, employee numbers and the median expiry date for any range of months, from metrics stored for each extract."""
    folder = f"{run_dir(spark, 'check_history')}/metrics"
    store_metrics(read_table(spark, base_dir, "emp_records"), folder)
    return metrics_by_range(spark.read.parquet(folder))


#: Extracts before and after one that show what is usual for it.
NEIGHBOURS = 10


def unusual_shares(shares: DataFrame, file: str, names: list[str], neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per file and name: the file's share, the median of its neighbours' shares, their median distance from it, and whether the file leaves that range.

    ``shares`` has one row per file with one share for each name. Files are numbered by a
    distributed sort and meet only the ``neighbours`` before and after them, so any number
    of files is spread over tasks, and a late file changes its neighbours' rows alone.
    """
    middle = lambda values: (F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2)) + F.get(F.array_sort(values), F.floor(F.size(values) / 2))) / 2
    placed = rows.number_rows(shares.select(file, F.array(*names).alias("own")), [file], [], "place")
    steps = F.array(*[F.lit(k) for k in range(-neighbours, neighbours + 1) if k])
    near = placed.select(F.explode(F.transform(steps, lambda k: F.col("place") + k)).alias("place"), F.col("own").alias("other"))
    around = near.groupBy("place").agg(F.collect_list("other").alias("others"))
    each = F.posexplode(F.array(*[F.lit(name) for name in names])).alias("at", "rule")
    joined = placed.join(around, "place", "left").select("*", each).withColumn("compliance", F.get("own", F.col("at")))
    others = joined.withColumn("others", F.transform("others", lambda other: F.get(other, F.col("at")))).withColumn("usual", middle("others"))
    spread = others.withColumn("spread", middle(F.transform("others", lambda other: F.abs(other - F.col("usual")))))
    is_anomaly = F.coalesce(F.abs(F.col("compliance") - F.col("usual")) > 5 * F.col("spread") + 0.01, F.lit(False))
    return spread.select(file, "rule", "compliance", "usual", "spread", is_anomaly.alias("is_anomaly"))


def compliance_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracts whose share of rows keeping a contract rule leaves the range usual for the extracts around them."""
    rules = record_rules()
    kept = [F.count_if(~rows.broken(rule.predicate(), "fail")) / F.count(F.lit(1)) for rule in rules]
    by_file = read_table(spark, base_dir, "emp_records").groupBy("src_file").agg(*[share.alias(rule.name) for share, rule in zip(kept, rules)])
    return unusual_shares(by_file, "src_file", [rule.name for rule in rules])


COMPLIANCE_ANOMALIES_SQL = f"""
WITH s AS (
  SELECT src_file, row_number() OVER (ORDER BY src_file) AS place, unnest([{", ".join(f"struct_pack(rule := 'r{k}', share := count(*) FILTER (WHERE {rule}) / count(*))" for k, rule in enumerate(RULE_SQL, 1))}], recursive := true)
  FROM emp_records GROUP BY src_file),
u AS (
  SELECT a.src_file, a.rule, a.share, median(b.share) AS usual, list(b.share) AS others
  FROM s a LEFT JOIN s b ON a.rule = b.rule AND a.place <> b.place AND abs(a.place - b.place) <= {NEIGHBOURS} GROUP BY ALL),
d AS (SELECT *, list_median(list_transform(others, lambda x: abs(x - usual))) AS spread FROM u)
SELECT src_file, rule, share AS compliance, usual, spread, coalesce(abs(share - usual) > 5 * spread + 0.01, false) AS is_anomaly FROM d
"""
