"""Benchmark decontamination by question templates.

A benchmark question often leaks with its surface changed: other numbers, other
names, other units. Both sides are therefore turned into templates, in which
numbers, names and units are typed placeholders. Windows of ``size`` template
tokens are matched by hash join; a window of placeholders alone, as lists of numbers
have, matches only with the same values. A match counts only if its slots are
consistent: within one document and item, equal values of the item must stand for
equal values of the document. An item's windows can match at many places of a
document, so places are judged by alignment: the matches that are equally far from
their places in the item belong to one copy, and the best copy decides.

An item shorter than a window is one window of its full length, which must stand in
the document with the same values. In scripts written without spaces, such as Chinese
and Japanese, each character is a token. A long excerpt of an item counts whatever its
share of the item.

All steps are Spark built-ins. NULL and empty texts have no windows and match nothing.
Of rows that repeat an item id or a document id, the best match stands for that id.
Rows whose id is NULL are left out, as a match could not name them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Units of measure and currency that a question can swap without changing its template.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "ton", "tons", "ounce", "ounces", "pound", "pounds",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degrees",
)
#: A capitalised word that continues a sentence.
NAME = r" (?<=[\p{Ll}\p{Nd},;] )\p{Lu}\p{Ll}\p{L}*"
NUMBER = r"[0-9]+"
UNIT = r"(?<=0number)([ -]?)(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")(?![\p{L}\p{Nd}])"
#: What stands between tokens: ASCII and Latin-1 marks, general punctuation and CJK punctuation.
BETWEEN_TOKENS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F\u3000-\u303F]+"
#: A character of a script that puts no spaces between words.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}])"
#: A quick test for texts that may have one.
MAYBE_UNSPACED = r"[\u0E00-\u1FFF\u3040-\x{3FFFF}]"

#: Benchmark windows up to this number (about 64 MB) are sent to every task; more are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000


def template_text(text: Column) -> Column:
    """``text`` in lower case with placeholders; every token stays one token, so positions agree with the original."""
    numbered = F.regexp_replace(text, NUMBER, "0number")
    return F.lower(F.regexp_replace(F.regexp_replace(numbered, UNIT, "$10unit"), NAME, " 0name"))


def _tokens(df: DataFrame, id_col: str, text_col: str, bare: int = 0) -> DataFrame:
    """Rows (id, raw, tokens): the tokens of each text in lower case, and those of its template. ``id`` tells texts of one id apart.

    With ``bare``, ``raw`` is NULL where no such number of placeholders stand in a row.
    """
    # The arrays of tokens begin and end with an empty token, which no window includes.
    column = F.col(text_col)
    may_be_unspaced = (F.octet_length(column) > F.length(column)) & column.rlike(MAYBE_UNSPACED)
    spaced = F.when(may_be_unspaced, F.regexp_replace(column, UNSPACED, " $1 ")).otherwise(column)
    texts = df.filter(F.col(id_col).isNotNull() & column.isNotNull()).select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(column).alias("text")).alias("id"), F.concat(F.lit(" "), spaced, F.lit(" ")).alias("text")
    )
    templates = texts.select("id", "text", template_text(F.col("text")).alias("template"))
    raw = F.split(F.lower("text"), BETWEEN_TOKENS)
    if bare:
        raw = F.when(F.col("template").rlike(f"(?:0[^{BETWEEN_TOKENS[1:-1]}*+{BETWEEN_TOKENS}+){{{bare}}}"), raw)
    return templates.select("id", raw.alias("raw"), F.split("template", BETWEEN_TOKENS).alias("tokens"))


def template_windows(tokens: DataFrame, size: int) -> DataFrame:
    """Rows (id, position, window), one for every window of ``size`` template tokens, as a 64-bit hash."""

    def window(token: Column, i: Column) -> Column:
        bare = token.startswith("0")
        for k in range(1, size):
            bare = bare & F.get("tokens", i + k).startswith("0")
        return F.when(bare, F.xxhash64(*[F.get("raw", i + k) for k in range(size)])).otherwise(F.xxhash64(token, *[F.get("tokens", i + k) for k in range(1, size)]))

    windows = F.slice(F.transform("tokens", window), F.lit(2), F.greatest(F.size("tokens") - (size + 1), F.lit(0)))
    return tokens.select("id", F.posexplode(windows).alias("position", "window"))


def _short_items(doc_tokens: DataFrame, item_tokens: DataFrame, size: int) -> DataFrame:
    """Pairs (doc, item) where all tokens of an item of fewer than ``size`` tokens stand in the document."""
    short = item_tokens.withColumn("n", F.size("raw") - 2).filter(F.col("n").between(1, size - 1))
    lengths = [row["n"] for row in short.select("n").distinct().collect()]
    whole = lambda i, n: F.xxhash64(F.lit(n), *[F.get("raw", i + k) for k in range(n)])
    wanted = [short.filter(F.col("n") == n).select(F.col("id").alias("item"), whole(F.lit(1), n).alias("window")) for n in lengths]
    if not wanted:
        nothing = f"doc {doc_tokens.schema['id'].dataType.simpleString()}, item {item_tokens.schema['id'].dataType.simpleString()}"
        return doc_tokens.sparkSession.createDataFrame([], nothing)
    items = wanted[0]
    for more in wanted[1:]:
        items = items.union(more)
    windows = F.array_distinct(F.flatten(F.transform("raw", lambda _, i: F.array(*[whole(i, n) for n in lengths]))))
    return doc_tokens.select(F.col("id").alias("doc"), F.explode(windows).alias("window")).join(items, "window").select("doc", "item").distinct()


def _slots(tokens: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Rows (id, position, offset, value): the original tokens under the placeholders of the windows ``wanted`` (id, position)."""
    starts = wanted.groupBy("id").agg(F.collect_set("position").alias("starts"))
    slot = lambda p, k: F.when(F.get("tokens", p + k + 1).startswith("0"), F.struct(p.alias("position"), F.lit(k).alias("offset"), F.get("raw", p + k + 1).alias("value")))
    found = F.flatten(F.transform("starts", lambda p: F.array(*[slot(p, k) for k in range(size)])))
    return tokens.join(starts, "id").select("id", F.explode(F.filter(found, lambda s: s.isNotNull())).alias("s")).select("id", "s.*")


def contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
    size: int = 5,
    min_coverage: float = 0.5,
    min_run: int = 50,
) -> DataFrame:
    """Documents that contain a benchmark item's template.

    Returns ``doc_id, item_id, item_windows, matched_windows, coverage,
    changed_slots``: a row where at least ``min_coverage`` of the item's windows
    occur in the document with consistent slots, or ``min_run`` of them in a row.
    An item of fewer than ``size`` tokens has one window. ``changed_slots`` counts the item's
    values that stand with another value in the document (0: a verbatim copy).
    """
    doc_tokens, item_tokens = _tokens(docs, doc_id, text_col), _tokens(benchmark, item_id, text_col)
    items = template_windows(item_tokens, size).select(F.col("id").alias("item"), F.col("position").alias("item_position"), "window")
    totals = items.groupBy("item").agg(F.countDistinct("item_position").alias("item_windows"))
    small = items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    found = template_windows(_tokens(docs, doc_id, text_col, size), size).join(F.broadcast(items) if small else items, "window")
    matches = found.groupBy(F.col("id").alias("doc"), "item", "item_position").agg(F.collect_set("position").alias("positions"))
    candidates = (
        matches.join(totals, "item")
        .withColumn("matched", F.count("*").over(Window.partitionBy("doc", "item")))
        .filter(F.col("matched") >= F.least(min_coverage * F.col("item_windows"), F.lit(min_run)))
        .select("doc", "item", "item_windows", "item_position", F.explode("positions").alias("position"))
        .withColumn("shift", F.col("position") - F.col("item_position"))
        .checkpoint()
    )
    few = candidates.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    in_docs = candidates.select(F.col("doc").alias("id"), "position").distinct()
    item_slots = _slots(item_tokens, candidates.select(F.col("item").alias("id"), F.col("item_position").alias("position")).distinct(), size)
    doc_slots = _slots(doc_tokens, F.broadcast(in_docs) if few else in_docs, size)
    pairs = (
        candidates.join(item_slots.select(F.col("id").alias("item"), F.col("position").alias("item_position"), "offset", F.col("value").alias("item_value")), ["item", "item_position"])
        .join(doc_slots.select(F.col("id").alias("doc"), "position", "offset", F.col("value").alias("doc_value")), ["doc", "position", "offset"])
        .select("doc", "item", "shift", "item_position", "item_value", "doc_value")
        .checkpoint()
    )
    # Within an alignment, the most usual value of the document stands for a value of the item.
    copy = ["doc", "item", "shift"]
    usual = pairs.groupBy(*copy, "item_value").agg(F.mode("doc_value", True).alias("usual"))
    wrong = pairs.join(usual, [*copy, "item_value"]).filter(F.col("doc_value") != F.col("usual")).select(*copy, "item_position").distinct()
    changed = usual.groupBy(*copy).agg(F.count_if(F.col("item_value") != F.col("usual")).alias("changed"))
    right = candidates.join(wrong, [*copy, "item_position"], "left_anti").join(changed, copy, "left")
    rank = F.struct(F.count("*").over(Window.partitionBy(*copy)).alias("n"), (-F.coalesce("changed", F.lit(0))).alias("same"), (-F.col("shift")).alias("first"))
    # A copy with words put in or left out has several alignments. Each window stands at the best one that has it, and values follow the best as well.
    chosen = right.withColumn("rank", rank).groupBy("doc", "item", "item_windows", "item_position").agg(F.max("rank").alias("rank")).withColumn("shift", -F.col("rank.first")).checkpoint()
    values = pairs.join(chosen, [*copy, "item_position"])
    leading = values.groupBy("doc", "item", "item_value").agg(F.max_by("doc_value", "rank").alias("leading"))
    unlike = values.join(leading, ["doc", "item", "item_value"]).filter(F.col("doc_value") != F.col("leading")).select("doc", "item", "item_position").distinct()
    changes = leading.groupBy("doc", "item").agg(F.count_if(F.col("item_value") != F.col("leading")).alias("changed_slots"))
    judged = chosen.join(unlike, ["doc", "item", "item_position"], "left_anti").groupBy("doc", "item", "item_windows").agg(
        F.count("*").alias("matched_windows"), F.sort_array(F.collect_set("item_position")).alias("places")
    )
    in_a_row = F.exists(F.transform("places", lambda p, i: F.get("places", i + (min_run - 1)) - p == min_run - 1), lambda whole: whole)
    long = (
        judged.filter((F.col("matched_windows") >= min_coverage * F.col("item_windows")) | in_a_row).join(changes, ["doc", "item"], "left")
        .select("doc", "item", "item_windows", "matched_windows", F.coalesce("changed_slots", F.lit(0)).cast("long").alias("changed_slots"))
    )
    one = F.lit(1).cast("long")
    short = _short_items(doc_tokens, item_tokens, size).select("doc", "item", one.alias("item_windows"), one.alias("matched_windows"), F.lit(0).cast("long").alias("changed_slots"))
    return _best(long.union(short))


def _best(pairs: DataFrame) -> DataFrame:
    """The best match of each document id and item id."""
    coverage = (F.col("matched_windows") / F.col("item_windows")).alias("coverage")
    result = F.struct(coverage, (-F.col("changed_slots")).alias("same"), "item_windows", "matched_windows", "changed_slots")
    best = pairs.groupBy(F.col("doc.id").alias("doc_id"), F.col("item.id").alias("item_id")).agg(F.max(result).alias("best"))
    return best.select("doc_id", "item_id", "best.item_windows", "best.matched_windows", "best.coverage", "best.changed_slots")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item. Rows that share an id, or have none, are judged each by its own text."""
    row = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text"))
    bad = contaminated_pairs(docs.select(row.alias("row"), F.col(f"`{text_col}`").alias(text_col)), benchmark, "row", text_col=text_col, **options)
    bad = bad.select(F.col("doc_id").alias("bad_row")).distinct()
    return docs.join(bad, row == bad["bad_row"], "left_anti")
