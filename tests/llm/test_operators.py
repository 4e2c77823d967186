"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowcheck.llm import (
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
)
from rowcheck.session import use_checkpoints

SHAPE = "doc_id long, text string, data string, bits string, key string, kept string, copy_row string, source string"


def docs(spark, texts, source="a"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x", source) for i, t in texts], SHAPE)


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    use_checkpoints(spark)


ODD = [(None, "one two three"), (901, None), (902, ""), (903, " \n\t"), (904, "one two three"), (905, "one two three"), (906, "word " * 3000)]


@pytest.mark.parametrize("large", [repeated_spans.LARGE, 300])
def test_repeated_bytes_match_brute_force(spark, large):
    rng = random.Random(3)
    parts = ["".join(rng.choice("abc") for _ in range(70)) for _ in range(5)] + ["a" * 60, "é" * 25]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 5)))) for i in range(80)] + [(901, None), (902, "")]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_spans.remove_repeats(docs(spark, rows), length=40, large=large).collect()}
    seen: set[bytes] = set()
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 39):
            if data[at : at + 40] in seen:
                gone[at : at + 40] = [True] * 40
            seen.add(data[at : at + 40])
        spans = sum(b and not a for a, b in zip([False, *gone], gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert got[i] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_repeated_bytes_of_odd_rows(spark):
    rows = [(1, "ab" * 60), (1, "ab" * 60), (None, "ab" * 60)]
    got = sorted((r.doc_id or 9, r.n_removed) for r in repeated_spans.remove_repeats(docs(spark, rows)).collect())
    assert got == [(1, 118), (1, 118), (9, 120)]
    assert repeated_spans.remove_repeats(docs(spark, [])).count() == 0


def test_templates_find_reworded_questions(spark):
    item = "yesterday in school Tom had 5 apples and gave 2 apples to Ann before the 5 hours ended there"
    changed = "so yesterday in school Bob had 7 apples and gave 3 apples to Eve before the 7 hours ended there ok"
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id int, text string")
    rows = [(1, changed), (2, changed.replace("the 7", "the 8")), (3, item.upper()), (4, "nothing of the kind stands in this text at all"), *ODD]
    found = {r.doc_id: r for r in template_decontamination.contaminated_pairs(docs(spark, rows), bench, min_coverage=0.5).collect()}
    assert found[1].coverage == 1.0 and found[1].changed_slots == 4
    assert found[2].coverage < 1.0
    assert 4 not in found and not set(found) & {i for i, _ in ODD}
    left = template_decontamination.drop_contaminated(docs(spark, rows), bench)
    assert left.columns == docs(spark, []).columns and left.filter("doc_id = 1").count() == 0 and left.filter("doc_id IS NULL OR doc_id = 901").count() == 2
    assert template_decontamination.contaminated_pairs(docs(spark, []), bench).count() == 0


def test_lists_are_matched_where_they_stand(spark):
    item = "Find the median of 12, 47, 5, 88, 31, 9, 64, 20, 71, 3, 55, 18."
    names = "yesterday in school Tom had 5 apples and gave 2 apples to Ann before the bell"
    bench = spark.createDataFrame([(1, item), (2, names)], "item_id int, text string")
    similar = names.replace("5", "7").replace("and gave", "or lost")
    rows = [
        (1, f"first some words. {item} and more"),
        (2, "a table of " + " ".join(str(n) for n in range(100, 160))),
        (3, f"{similar} rang. then {names} rang"),
        (4, names.replace("apples and", "apples at noon and")),
    ]
    found = {(r.doc_id, r.item_id): r for r in template_decontamination.contaminated_pairs(docs(spark, rows), bench).collect()}
    assert set(found) == {(1, 1), (3, 2), (4, 2)}
    assert [(found[k].coverage, found[k].changed_slots) for k in ((1, 1), (3, 2))] == [(1.0, 0), (1.0, 0)]


def test_short_unspaced_and_long_items_are_found(spark):
    rng = random.Random(13)
    passage = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    bench = spark.createDataFrame([(1, "What is 7 * 8?"), (2, "日本の首都はどこですか。"), (3, " ".join(passage))], "item_id int, text string")
    rows = [
        (1, "he asked: what is 7 * 8? nobody knew"),
        (2, "he asked: what is 7 * 9? nobody knew"),
        (3, "問題：日本の首都はどこですか。答えは東京です。"),
        (4, "so " + " ".join(passage[120:220]) + " end"),
        (5, " and ".join(" ".join(passage[k : k + 20]) for k in range(0, 100, 20))),
        *ODD,
    ]
    found = {(r.doc_id, r.item_id) for r in template_decontamination.contaminated_pairs(docs(spark, rows), bench).collect()}
    assert found == {(1, 1), (3, 2), (4, 3)}


def test_single_word_scores_match_counts_and_the_tree_is_a_distribution(spark):
    rng = random.Random(5)
    words = ["the", "cat", "sat", "on", "mat", "Dog", "é"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 40)))) for i in range(60)] + ODD
    is_held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in rows if not is_held(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    scored = suffix_tree_lm.score_texts(docs(spark, rows), ~language_svm.held_out(F.col("doc_id"), 7, 2)).collect()
    assert len(scored) == len(rows)
    by_id = {r.doc_id: r for r in scored}
    for i, text in rows:
        own = tokens(text)
        row = by_id[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.held_out) == (len(own), sum(counts[w] > 0 for w in own), total, is_held(i))
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    tree = suffix_tree_lm.tree_block(suffix_tree_lm.fit_tree(docs(spark, rows), min_count=3))
    for before in (b"the ca", b"\n\n\n\n\n\n", b"zzzzzz"):
        grams = np.array([int.from_bytes(before + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** tree.log10(grams)).sum() == pytest.approx(1.0, abs=1e-6)


def tree_by_hand(texts, min_count, min_gain):
    """A function that gives the log10 probability of a text under the suffix tree of ``texts``."""
    depth, followed = suffix_tree_lm.DEPTH, {}
    places = lambda data: ((b"\n" * depth + data)[i : i + depth + 1] for i in range(len(data)))
    for text in texts:
        for gram in places(suffix_tree_lm.normal_form(text)):
            for k in range(depth + 1):
                followed.setdefault(gram[depth - k : depth], Counter())[gram[depth]] += 1

    def is_state(context):
        own, shorter = followed.get(context, Counter()), followed.get(context[1:], Counter())
        total, parent = sum(own.values()), sum(shorter.values())
        gain = sum(n * np.log(n / total / (shorter[b] / parent)) for b, n in own.items())
        return total >= min_count and gain >= min_gain * len(own)

    def probability(context, byte):
        if not context:
            return (followed[b""][byte] + 1) / (sum(followed[b""].values()) + 256)
        shorter = probability(context[1:], byte)
        if context not in followed or not is_state(context):
            return shorter
        weight = suffix_tree_lm.TRUST * len(followed[context])
        return (followed[context][byte] + weight * shorter) / (sum(followed[context].values()) + weight)

    return lambda text: sum(np.log10(probability(gram[:depth], gram[depth])) for gram in places(suffix_tree_lm.normal_form(text)))


def test_tree_scores_match_a_tree_built_by_hand(spark):
    rng = random.Random(6)
    words = ["the", "cat", "sat", "on", "mat", "matter", "été"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 30)))) for i in range(60)] + [(900, None), (901, "unseen words")]
    by_hand = tree_by_hand([t for i, t in rows if i % 3], 5, 0.3)
    # One pass with the whole tree, and many passes with a few endings each.
    for block in (10_000, 60):
        scored = suffix_tree_lm.score_texts(docs(spark, rows).repartition(3), F.col("doc_id") % 3 > 0, min_count=5, min_gain=0.3, block=block).collect()
        assert {r.doc_id: r.score for r in scored} == pytest.approx({i: by_hand(t) for i, t in rows}, rel=1e-6)
    assert suffix_tree_lm.score_texts(docs(spark, []), F.lit(True)).collect() == []


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choice(["a ", "b ", "c\n", "# ", "dd ", "\n", "\t"]) for _ in range(rng.randint(0, 60)))) for i in range(80)] + ODD[1:]
    ledger = quality_rules.quality_ledger(docs(spark, rows))
    got = {r.doc_id: r for r in ledger.collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    effects = {(r.policy, r.rule): r.rejected for r in quality_rules.ablations(ledger).collect()}
    assert effects["2024-basic", "too_few_words"] == ledger.filter("failures <> 0").count()
    assert quality_rules.keep_good_documents(docs(spark, rows)).columns == docs(spark, []).columns


def test_main_text_of_pages():
    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li>Home</li></ul></nav><div class="ad">Buy now, this is an offer</div>'
        "<article><h1>A  title</h1><p>First &amp; long paragraph with <b>bold</b> words in it.<br>Next<p>Short.</p>"
        '<section class="comments"><p>Reader says no</p></section></article><footer>&copy; us</footer></body></html>'
    )
    assert html_regions.main_text(page) == "A title\nFirst & long paragraph with bold words in it. Next\nShort."
    assert [html_regions.main_text(x) for x in (None, "", "<nav>a</nav>", "plain text")] == ["", "", "", "plain text"]


def test_frames_around_the_main_text_are_kept():
    story = "<h1>Title</h1><p>The first long paragraph of the story.</p><p>The second long paragraph of the story.</p>"
    text = "Title\nThe first long paragraph of the story.\nThe second long paragraph of the story."
    side = '<div class="sidebar"><p>Other things</p></div><div class="site-footer">About us</div>'
    talk = '<div id="comments"><article><p>' + "A reader has very much to say. " * 20 + "</p></article></div>"
    for start, end in (
        ('<div class="layout has-sidebar"><article>', "</article>{}</div>"), ('<div class="no-sidebar"><div>', "</div>{}</div>"), ('<form id="aspnetForm"><div>', "</div>{}</form>"),
        ('<div class="sidebar"><main>', "</main></div>{}"), ('<div class="elementor-widget"><div>', "</div></div>{}"),
    ):
        for beside in ("", side, talk, side + talk):
            assert html_regions.main_text(f"<body>{start}{story}{end.format(beside)}</body>") == text
    assert html_regions.main_text(f'<body><article>{story}</article><form>{"Choose one of these. " * 30}</form></body>') == text


def test_headline_and_lead_beside_the_body_are_kept():
    body = "".join(f"<p>Paragraph {k} of the story goes on for quite some time.</p>" for k in range(30))
    got = html_regions.main_text(f'<body><div id="content"><h1>Title</h1><p>The lead of it.</p><div class="body">{body}</div></div><div class="menu">Home</div></body>')
    assert got.split("\n")[:3] == ["Title", "The lead of it.", "Paragraph 0 of the story goes on for quite some time."] and got.count("\n") == 31


def test_mix_meets_targets(spark):
    rows = docs(spark, [(i, "w " * (i % 9)) for i in range(200)], "a").union(docs(spark, [(i, "w " * 5) for i in range(200, 240)], "b")).union(docs(spark, [(240, "w"), (241, None), (None, "w w")], None))
    mixed = source_mixing.mix_sources(rows, keep=["doc_id", "source"])
    by_source = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()}
    assert sum(r.target for r in by_source.values()) == pytest.approx(sum(r.size for r in by_source.values()))
    for row in by_source.values():
        assert abs(row.taken - row.target) <= 1 and row.target <= 3 * row.size
    assert mixed.filter("taken > 3 * size").count() == 0 and mixed.count() == 243
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_sources(rows.repartition(5), keep=["doc_id", "source"]).collect()))
    assert source_mixing.mix_sources(docs(spark, [])).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and of with that was this from", "de": "der und nicht mit das war eine von", "fr": "le et les avec que dans une pour", "es": "el los con que una para del por"}
    rng = random.Random(9)
    rows = [(code, " ".join(rng.choice(own.split()) for _ in range(20))) for code, own in words.items() for _ in range(40)]
    model = language_svm.fit_languages(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    tests = [(k, " ".join(rng.choice(own.split()) for _ in range(15))) for k, own in enumerate(words.values())] + [(8, None), (9, "12 !?")]
    got = {r.doc_id: r.lang_pred for r in language_svm.predict_languages(docs(spark, tests), model).collect()}
    assert got == {0: "en", 1: "de", 2: "fr", 3: "es", 8: "und", 9: "und"}


def test_token_counts_match_the_library():
    path = token_counts.default_tokenizer()
    texts = ["", "  ", "it's a<|endoftext|>b", "é b\x1c d\x85e", "!" * 40, "a" * 999, " " * 99 + "x", "日本語 １２ ²", "The end.\n\n  Next", "isn't DON'T"]
    library = Tokenizer.from_file(path)
    assert token_counts.BytePairCounter(path).counts(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_personal_data_spans():
    # Made-up personal data.
    text = 'mail a.b@example.com or +1 (212) 555-0100 from 10.0.0.1 card 4539 5787 6362 1486 and 4539578763621487 token = "7be1c04f2d9a86e35b10fd7c48a2e6930c5b1d84" in 1998'
    ((base, spans),) = personal_data.all_spans([text], personal_data.default_model())
    assert [text[a:b] for _, a, b in base] == ["a.b@example.com", "10.0.0.1", "4539 5787 6362 1486", "+1 (212) 555-0100"]
    assert [text[a:b] for _, a, b in sorted(set(spans) - set(base))] == ["4539578763621487", "7be1c04f2d9a86e35b10fd7c48a2e6930c5b1d84"]
    assert personal_data.all_spans(["", "in 1998 there were 250 people"], personal_data.default_model()) == [([], []), ([], [])]
    assert "555" not in personal_data.masked(text, spans) and personal_data.masked(None, []) is None


def test_personal_data_next_to_a_pattern_match():
    # Made-up telephone and card numbers.
    for text, rest in (
        ("call +1 (415) 555-0136, (212) 555-0199 now", "(212) 555-0199"),
        ("cards 4539578763621486, 4539578763621487 were charged", "4539578763621487"),
    ):
        ((base, spans),) = personal_data.all_spans([text], personal_data.default_model())
        assert len(base) == 1 and [text[a:b] for _, a, b in set(spans) - set(base)] == [rest]


def test_long_numbers_that_are_no_personal_data():
    # Made-up numbers, none of them among the examples that the model learns from.
    model = personal_data.default_model()
    for text, expected in (
        ("ring 0171 555 0199 tonight", ["phone"]), ("order 4929123412341239012 shipped today", []), ("fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 last week", []),
        ('token = "5f1d9c27ab3e40d6b8127cfe3490aa516d2be871" x', ["secret"]), ("invoice 202311450098123456", []),
    ):
        ((_, spans),) = personal_data.all_spans([text], model)
        assert [personal_data.KINDS[kind] for kind, *_ in spans] == expected, text


def test_one_row_of_each_group_of_copies_is_kept(spark):
    rng = random.Random(17)
    one, two, three = (" ".join(f"{rng.random():.8f}" for _ in range(60)) for _ in range(3))
    rows = [(1, one), (1, one), (2, one), (None, one), (2, two), (None, three), (None, three), (3, None), (4, "")]
    kept = simhash_links.keep_first_copies(docs(spark, rows))
    assert kept.columns == docs(spark, []).columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (2, two), (None, three), (3, None)])


def test_fingerprint_components_match_brute_force(spark):
    rng = random.Random(11)
    base = [f"{rng.random():.8f}" for _ in range(120)]
    rows = [(1000 - i, " ".join(base[: 118 + i % 3] + [str(i % 5)])) for i in range(20)] + [(i, " ".join(rng.sample(base, 60))) for i in range(40)] + ODD
    bits = [simhash_links.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (bits[a] ^ bits[b]).bit_count() <= 3 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    want = sorted(((i is None, i or 0), min(j for (j, _), h in zip(rows, group) if h == g and j is not None)) for (i, _), g in zip(rows, group))
    got = simhash_links.near_duplicates(docs(spark, rows)).collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.component_id) for r in got) == want
    assert simhash_links.near_duplicates(docs(spark, [])).count() == 0


def test_clean_texts_that_share_an_id_with_a_leak_are_kept(spark):
    item = "yesterday in school Tom had 5 apples and gave 2 apples to Ann before the 5 hours ended there"
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    rows = [(1, item), (1, "a clean text about rivers"), (None, item), (None, "another clean text"), (2, None)]
    table = docs(spark, rows).withColumnRenamed("data", "bad_row")
    kept = template_decontamination.drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[1], rows[3], rows[4]])


def test_equal_texts_count_once_when_languages_are_learned(spark):
    # Made-up texts: one language has a single text, three thousand times.
    rows = [("en", "the heron waits for the tide and the fish")] * 3000 + [("fr", f"le héron attend la marée et le poisson numéro {i}") for i in range(40)]
    model = language_svm.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == {"germanic": ["en"], "romance": ["fr"]}
    asked = spark.createDataFrame([(1, "the fish waits for the heron"), (2, "½ ² ①"), (3, None), (4, "la marée attend le héron")], "doc_id int, text string")
    assert {r.doc_id: r.lang_pred for r in language_svm.predict_languages(asked, model).collect()} == {1: "en", 2: "und", 3: "und", 4: "fr"}
