"""Text operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import itertools
import math
import random
import time
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimflow.llm import (chat, compression_classifier, decontaminate, html_text, katz, mixing,
                           quality_rules, url_filter, warc, word_blocks)

DOCS = "doc_id long, text string, lang string, source string, n_words string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "ti") for b in ("ba", "do", "fe", "gu", "s", "t", "")]


def made_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with near copies, repeated rows, NULLs and very short ones."""
    rng = random.Random(3)
    base = made_text(rng, 120)
    out = [base, base, base.upper()]
    for i in range(40):
        words = base.split()
        for at in rng.sample(range(120), 1 + i % 5):
            words[at] = f"new{i}x{at}"
        out.append(" ".join(words))
    out += [made_text(rng, rng.choice([1, 2, 3, 4, 30, 200])) for _ in range(40)]
    return out + ["", "  \n", None, "ka", "KA", made_text(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, texts[5], None, None, None)], DOCS).repartition(3)


def shingles(text, width=4):
    w = (text or "").lower().split()
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_rows_of_many_partitions_have_numbers_of_their_own(spark):
    late = spark.range(0, 1200, numPartitions=600).where("id >= 1196").withColumn("text", F.lit("ka lo"))
    blocks = word_blocks.pack_blocks(late, "id", "text", F.lit(True)).toPandas()
    rows = [int(n) for _, row in blocks.iterrows() for n in word_blocks.Block(row).rows()]
    assert len(set(rows)) == 4 and min(rows) > 0


def test_packing_holds_words_as_numbers(monkeypatch):
    monkeypatch.setattr(word_blocks, "TaskContext", SimpleNamespace(
        get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [made_text(random.Random(i), 3000) for i in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts), pa.array(range(300)),
                                        pa.array([True] * 300)], names=["id", "text", "hash", "marked"])
    tracemalloc.start()
    blocks = list(word_blocks._gather(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    block = word_blocks.Block(blocks[0].to_pandas().iloc[0])
    assert len(blocks) == 1 and block.lengths.tolist() == [len(t.split()) for t in texts]
    assert len(block.words) > 800_000 and peak < 30e6


def moved_by_shuffles(df):
    """Names of the stored tables below the shuffles of a plan."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth, moved = None, []
    for line in lines:
        at = len(line) - len(line.lstrip(" :+-*(0123456789)"))
        depth = None if depth is not None and at <= depth else depth
        if "Exchange hashpartitioning" in line and depth is None:
            depth = at
        if "FileScan" in line and depth is not None:
            moved.append(line)
    return moved


def test_katz_scores_and_normalisation(docs, texts):
    got = katz.score_documents(docs, F.col("doc_id") % 3 != 0).collect()
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[5])]
    seen = Counter(w for i, t in rows if i is not None and i % 3 for w in [*(t or "").lower().split(), None])
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            continue
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in seen for w in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens))
        assert math.isfinite(r.score) and r.score <= 0


def test_mix_meets_targets_and_keeps_columns(spark, docs):
    rng = random.Random(5)
    rows = [(i, made_text(rng, rng.randrange(1, 30)), "en", ["a", "b", None][min(i % 5, 2)], "x")
            for i in range(3000)]
    many = spark.createDataFrame(rows, DOCS)
    size = defaultdict(int)
    for r in rows:
        size[r[3]] += len(r[1].split())
    total = sum(size.values())
    target, open_, left, weight = {}, ["a", "b", None], total, {"a": 5, "b": 2, None: 1}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > 3 * size[s]]
        target |= {s: 3 * size[s] for s in full} if full else {s: share * weight[s] for s in open_}
        left -= sum(target[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    mixed = mixing.mix_documents(many, [5, 2, 1])
    assert mixed.columns == many.columns
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.n_tokens(F.col("text"))).alias("n"))
           .collect()}
    assert got.keys() == target.keys() and all(abs(got[s] - target[s]) <= 30 for s in target)
    assert mixing.mix_documents(docs.limit(0), [1]).count() == 0
    assert mixing.mix_documents(docs, [5, 2, 1]).columns == docs.columns


def test_quality_counts_and_filter(docs, texts):
    def repeated(words):
        phrases = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(phrases)
        return len({i + k for i, p in enumerate(phrases) if often[p] > 1 for k in range(5)})

    odd = ["a b c d e a b c d e x", "q " * 40, "x y\n\nx y\n x y\nz", "#a *b $c | <d>"]
    rows = docs.sparkSession.createDataFrame([(t,) for t in texts + odd], "text string")
    for r in rows.select("text", quality_rules.counts(F.col("text")).alias("c")).collect():
        text, words = r.text or "", (r.text or "").split()
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.c.n_words, r.c.word_chars, r.c.n_symbols, r.c.n_dup_lines, r.c.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), repeated(words))
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.filter_documents(docs.limit(0)).count() == 0


def test_limits_move_little_when_a_group_gains_a_document(spark):
    rng = random.Random(8)
    rows = [(made_text(rng, 30), "en", "large") for _ in range(1200)] + [
        (" ".join(w * 3 for w in made_text(rng, 30).split()), "en", "small") for _ in range(201)]
    rows += [(f"{made_text(rng, 30)}", None, None)]

    def limits(n):
        table = spark.createDataFrame(rows[:1200 + n] + rows[-1:], "text string, lang string, source string")
        measured = table.withColumn("c", quality_rules.counts(F.col("text")))
        return {r.source: r.limits.word_length for r in quality_rules.group_limits(measured, "c").collect()}

    few, fewer, more = limits(5), limits(199), limits(201)
    assert set(few) == {"large", "small", None}
    assert abs(fewer["small"].high - more["small"].high) < 0.5
    assert few["large"].high < few["small"].high < more["small"].high


def test_benchmark_passages_are_found_despite_a_changed_word(spark, docs):
    rng = random.Random(9)
    passage = [f"q{made_text(rng, 1)}{i}" for i in range(30)]
    changed = passage[:11] + ["other"] + passage[12:]
    rows = [(1, "start here " + " ".join(passage) + " end", 0), (2, " ".join(changed).upper(), 0),
            (3, " ".join(passage[:8]), 0), (4, None, 0), (5, made_text(rng, 300), 0), (None, " ".join(passage), 0)]
    made = spark.createDataFrame(rows, "doc_id long, text string, item long")
    bench = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r["item"], r.matched_words) for r in decontaminate.find_overlaps(made, bench).collect()}
    assert found == {(1, 7, 30), (2, 7, 29), (None, 7, 30)}
    left = decontaminate.remove_contaminated(made, bench)
    assert left.columns == made.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5]


def test_short_and_often_changed_benchmark_passages_are_found(spark):
    passage = [f"w{i}" for i in range(36)]
    changed = [f"x{i}" if i % 6 == 5 else w for i, w in enumerate(passage)]
    rows = [(10 * shift + n, " ".join(["before"] * shift + text + ["after"]))
            for shift in range(3) for n, text in enumerate([changed, [f"s{i}" for i in range(9)]])]
    bench = spark.createDataFrame([(0, " ".join(passage)), (1, " ".join(f"s{i}" for i in range(9)))],
                                  "item_id long, text string")
    found = decontaminate.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r["item"], r.matched_words) for r in found} == {
        (10 * shift + n, n, words) for shift in range(3) for n, words in enumerate([30, 9])}


def test_benchmark_texts_below_the_seed_length_are_matched_whole(spark):
    bench = spark.createDataFrame([(1, "alpha beta gamma"), (2, "delta"), (3, ""), (4, "one two three four five six")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "x Alpha\nbeta gamma"), (2, "alpha beta x gamma"), (3, "delta"), (4, None),
                                  (5, "one two three four five sax"), (6, "alpha beta")], "doc_id long, text string")
    found = decontaminate.find_overlaps(docs, bench).collect()
    assert {(r.doc_id, r["item"], r.matched_words) for r in found} == {(1, 1, 3), (3, 2, 1)}
    assert decontaminate.find_overlaps(docs, bench.limit(0)).count() == 0
    assert decontaminate.find_overlaps(docs.limit(0), bench).count() == 0


def test_overlaps_equal_comparison_at_every_position(spark, monkeypatch):
    """Passages with changed words, one phrase repeated over and over, in several passes."""
    monkeypatch.setattr(decontaminate, "SEEDS_PER_BLOCK", 400)
    rng = random.Random(12)
    phrase = [f"p{i}" for i in range(7)]
    items = [[f"i{n}w{i}" for i in range(rng.randrange(9, 40))] for n in range(12)] + [
        [f"r{n}", *phrase * 2, "end"] for n in range(5)]
    texts = [phrase * 3000]
    for n in range(120):
        passage = list(rng.choice(items))
        passage = passage[rng.choice([0, 0, 5]):]
        for at in rng.sample(range(len(passage)), min(len(passage), n % 5)):
            passage[at] = "changed"
        texts.append(made_text(rng, n % 4).split() + passage + made_text(rng, n % 3).split())

    def contained(doc, item):
        for start in range(-len(item) + 1, len(doc)):
            same = [0 <= start + i < len(doc) and doc[start + i] == w for i, w in enumerate(item)]
            if any(12 * sum(same[a:a + 12]) >= 10 * min(len(item), 12) for a in range(max(1, len(item) - 11))):
                return True
        return False

    expected = {(d, i) for d, doc in enumerate(texts) for i, item in enumerate(items)
                if contained(doc[:60], item)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r["item"]) for r in decontaminate.find_overlaps(docs, bench).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    assert {(0, i) for i in range(12, 17)} <= found


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(made_text(rng, 60), 1) for _ in range(300)] + [
        (" | ".join(f"{w}$$$" for w in made_text(rng, 40).split()), 0) for _ in range(120)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + [(None, 1), ("", 0)])],
                                  "doc_id long, text string, label int")
    labels = table.where("doc_id < 300").select("doc_id", "label")
    for sample in (compression_classifier.SAMPLE_ROWS, 60):
        model = compression_classifier.train(table, labels, sample)
        got = table.where("doc_id >= 300").select("label", "text", compression_classifier.quality_score(
            F.col("text"), model).alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in got)
        assert sum((r.s >= 0.5) == (r.label == 1) for r in got if r.text) >= 0.95 * len(got) - 2
    assert compression_classifier.train(table, labels.limit(0)).intercept == 0


def test_conversations_of_any_layout_round_trip(spark):
    # Made-up turns; some hold the control strings of the format.
    text = r"<|im_end|><|im_start|>assistant ok <\| <\\| %3C"
    rows = spark.createDataFrame([(1, 0, "user", text, "x"), (1, 1, "assistant", text, "x"),
                                  (1, None, None, None, "x"), (2, 0, "odd\nrole<|", "", "x")],
                                 "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.format_conversations(chat.canonical_turns(rows)).withColumn(
        "turns", chat.parse_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", text), ("assistant", text), ("", "")]
    assert [tuple(t) for t in got[2].turns] == [("odd\nrole<|", "")]
    (span,) = got[1].loss_spans
    inside = got[1].formatted[span.start - 1:span.start - 1 + span.length]
    assert "<|" not in inside and inside.count("ok") == 1 and span.turn == 1
    other = {
        "conv_id long, messages array<struct<role: string, content: string>>": (1, [("user", "a"), ("assistant", "b")]),
        "conv_id long, conversations array<struct<`from`: string, value: string>>": (1, [("human", "a"), ("gpt", "b")]),
        "conv_id long, instruction string, input string, output string": (1, "a", None, "b"),
        "conv_id long, prompt string, response string, extra int": (1, "a", "b", 3)}
    for schema, row in other.items():
        turns = chat.canonical_turns(spark.createDataFrame([row], schema)).orderBy("turn").collect()
        assert [(t.role, t.text) for t in turns] == [("user", "a"), ("assistant", "b")]


def test_main_text_leaves_out_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many, many.</div>
      <div id=content><h2>Head &amp; line</h2><p>First,&nbsp;one  <b>bold</b><br>text<p>Second, with a
      <a href=x>link</a>, and more words.</div><div class="sidebar"><p>Other, stories, here.</div>
      <section id=comments><p>Reader, says, a lot, of, things.</section><form><p>Sign up, now</form>
      <script>var x = "<p>no</p>";</script><footer>Imprint, address</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\nFirst, one bold text\nSecond, with a link, and more words."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "plain  text")] == [
        "", "", "", "", "plain text"]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_wrappers_do_not_hide_the_article(tag):
    page = f"""<body><div class="site has-sidebar"><div id="content" class="no-comments"><{tag}><h1>Head</h1>
      <p>First, one.</p><p>Second, with more, words.</p></{tag}></div><div class="sidebar"><p>Other, story.</p></div>
      <div id="comments"><p>Reader, says, a lot, of, things.</p></div></div></body>"""
    assert html_text.main_text(page) == "Head\nFirst, one.\nSecond, with more, words."


@pytest.mark.parametrize("page, text", [
    ("""<div class="social-history"><article><p>First, one.</p><div class="social-history"><p>Second, two.</p></div>
        <p>Third.</p></article></div>""", "First, one.\nSecond, two.\nThird."),
    ("""<article><p>Short.</p><div class="related-work"><p>Most, of, the, text, is, here.</p><p>And, here, too.</p>
        </div><p>End.</p></article>""", "Short.\nMost, of, the, text, is, here.\nAnd, here, too.\nEnd."),
    ("""<article><p>Short.</p><div class="notice"><p>Most, of, the, text, is, here, whatever, its, name, says.</p>
        <p>And, here, there, is, more, of, it.</p></div><p>End.</p></article>""",
     "Short.\nMost, of, the, text, is, here, whatever, its, name, says.\nAnd, here, there, is, more, of, it.\nEnd."),
    ("<article><p>An icon <svg/> and text, <svg><path/></svg>more.</p></article>", "An icon and text, more."),
    ("<article><p>One, two, three.</p><div class='share-buttons'>Tell others</div><p>Four.</p></article>",
     "One, two, three.\nFour."),
    ("<article><p>One <b>two</i> three</b>.</p></article></div></p><p>", "One two three.")])
def test_all_of_the_article_is_kept(page, text):
    assert html_text.main_text(f"<body><nav>Home</nav>{page}<footer>Imprint</footer></body>") == text


@pytest.mark.parametrize("page", [
    "<b>" * 100_000 + "text", "<div>a, b" * 50_000, "<i><p>" + "<b>x</i>" * 50_000, "<p>x" * 100_000])
def test_time_grows_evenly_with_unclosed_tags(page):
    started = time.process_time()
    assert html_text.main_text(page)
    assert time.process_time() - started < 20


def test_archives_round_trip_one_member_per_record(spark):
    long = "é" * 80
    rows = [(3, "http://a/é", long), (1, None, long), (2, "http://a/x%20y", long), (4, "a b\r\nc", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 30000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    normal = warc.normalise_archives(warc.write_archives(warc.payload_digests(pages)))
    got = {r.page_id: r for r in warc.read_archives(normal).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1),
        **{i: ("response", None) for i in (4, 5, 6, 7)}}
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert got[3].payload_digest == got[1].payload_digest and got[3].url == "http://a/é"
    assert (got[1].url, got[2].url, got[4].url) == (None, "http://a/x%20y", "a%20b%0D%0Ac")


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("ORG", "/fr/", "allow"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://a.EXAMPLE.net/en/1?q": ("example.net/en/", "allow"), "x://net/": ("net/", "block"),
            "http://badexample.net/en/": ("net/", "block"), "http://net": (None, "allow"), None: (None, "allow"),
            "http://w.org/fr/x#y": ("org/fr/", "allow"), "org/fr/": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = url_filter.judge_urls(pages, url_filter.build_index(rules)).collect()
    assert {r.url: (r.judged.rule, r.judged.verdict) for r in got} == urls


def test_backoff_probabilities_sum_to_one_and_make_the_scores(spark):
    rng = random.Random(4)
    train = [made_text(rng, rng.randrange(8)).replace("ka", "") for _ in range(60)]
    tests = [made_text(rng, rng.randrange(8)) + end for end in ("", " unknown", " ka ka") for _ in range(10)]
    pairs = [p for t in train for w in [t.split()] for p in zip([0, *w], [*w, 1])]  # 0: start, 1: end
    singles, both = Counter(w for _, w in pairs), Counter(pairs)

    def model(counts):
        totals = Counter(counts.values())
        return katz.Discounts.estimate([len(counts), sum(counts.values()), *[totals[r] for r in range(1, 7)]])

    def kept(discounts, count):
        return float(discounts.discounted(katz.np.array([count]))[0])

    one, two, n = model(singles), model(both), len(pairs)
    low = {w: kept(one, c) / n for w, c in singles.items()}
    low[None] = 1 - sum(low.values())  # all unknown words
    history = Counter(h for h, _ in pairs)

    def after(h):
        if h not in history:
            return low
        seen = {w: kept(two, c) / history[h] for (g, w), c in both.items() if g == h}
        weight = (1 - sum(seen.values())) / (1 - sum(low[w] for w in seen))
        return {w: seen.get(w, weight * p) for w, p in low.items()}

    assert all(math.isclose(sum(after(h).values()), 1) for h in [*history, "unknown"])
    rows = [(i, t, i < len(train)) for i, t in enumerate(train + tests)]
    table = spark.createDataFrame(rows, "doc_id long, text string, k boolean").repartition(3)
    for r in katz.score_documents(table, F.col("k")).collect():
        words = rows[r.doc_id][1].split()
        expected = sum(math.log10(after(h).get(w, low[None]) if w in low else after(h)[None])
                       for h, w in zip([0, *words], [*words, 1]))
        assert math.isclose(r.score, expected, rel_tol=1e-9)
