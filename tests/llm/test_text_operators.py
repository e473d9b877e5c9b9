"""Pages, addresses, languages, personal data and benchmark passages on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from marketlake.llm.contamination import MASKS, benchmark_overlaps, without_benchmark
from marketlake.llm.language import codewords, predict_languages, train_languages
from marketlake.llm.main_text import PageBlocks, main_texts
from marketlake.llm.personal_data import (
    DIGITS,
    LOOSE,
    _mentions,
    _stretches,
    personal_data,
    plain_spans,
    redact,
    spans_text,
)
from marketlake.llm.url_filter import judge_urls


def test_main_text(spark):
    # Made-up pages of one site: a promotion box without a telling name recurs on all of them.
    pages = [
        (i, f"https://a.example/{i}", f"<nav><li>Home</ul></nav><div class='x1'>Buy now</div><div><p>Story {i} &amp;\n more<p>Quoted</div>")
        for i in range(6)
    ]
    pages += [
        (10, "https://b.example/", "<body><div>Loose</div><article><h1>Title</h1><p><b>Bold<br>line <p>Next &lt;tag&gt;<script>var x='<p>'</script><div class='comments'>Nice!</div></article><footer>End"),
        (11, None, None), (12, "odd", ""), (13, "x://", "<p>cut &am"),
    ]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r.text for r in main_texts(spark, rows).collect()}
    assert found == {
        **{i: f"Story {i} & more\nQuoted" for i in range(6)},
        10: "Title\nBold line\nNext <tag>", 11: "", 12: "", 13: "cut &am",
    }
    assert main_texts(spark, rows.limit(0)).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    # Made-up pages: one article under six addresses with other adverts, a notice on every
    # page of a second site, and a quoted box on few pages of a large third one.
    story, notice = "<div><p>The whole story, told at length.</div>", "<div>All rights in every text here are reserved.</div>"
    pages = [("a", f"<div>Offer {i}</div>{story}") for i in range(6)]
    pages += [("b", f"<div><p>News {i}</div>{notice}") for i in range(20)]
    pages += [("c", f"<div><p>A long report with the number {i}</div>" + "<div>Quoted</div>" * (i < 5)) for i in range(600)]
    rows = [(i, f"https://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)]
    found = {r.page_id: r.text for r in main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Offer {i}\nThe whole story, told at length." for i in range(6))
    assert all(found[6 + i] == f"News {i}" for i in range(20))
    assert all(found[26 + i] == f"A long report with the number {i}" + "\nQuoted" * (i < 5) for i in range(600))


def test_names_of_layout_wrappers():
    # Made-up pages whose wrappers carry names of other parts.
    def text(html):
        return [text for text, _, marked, _ in PageBlocks(html).blocks if not marked]

    story = "<p>A story that is longer than everything around it.</p>"
    side = "<div class='sidebar'>Links</div>"
    kept = ["A story that is longer than everything around it."]
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "comments-open", "elementor-widget"):
        assert text(f"<div class='{name}'><div>{story}</div>{side}</div>") == kept
        assert text(f"<div class='{name}'><article>{story}</article>{side}</div><div class='ad'>{story * 3}</div>") == kept
    assert text(f"<form><div>{story}</div>{side}</form>") == kept
    assert text(f"<div>{story}</div><form>Your name</form>") == kept
    assert text("<main>" + f"<div class='elementor-widget'>{story}</div>" * 4 + f"{side}</main>") == kept * 4
    assert text(f"<main><article>{story}</article><div class='comments'>{story * 5}</div></main>") == kept


def test_urls(spark):
    cases = {
        "https://EXAMPLE.org/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://a.example.org/en/12#t": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "https://www.bad.net/p/?utm_source=a&q=1": ("www.bad.net", "/p/", None, "block"),
        "http://bad.net/p?q=2": ("bad.net", "/p", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    listed = spark.createDataFrame([("http://bad.net/p?q=1",), (None,), ("https://x.com/fr/1",)], "url string")
    found = [tuple(r)[1:] for r in judge_urls(pages, listed).orderBy("page_id").collect()]
    assert found == list(cases.values())
    assert {r.verdict for r in judge_urls(pages.where("page_id > 3"), listed.limit(0)).collect()} == {"allow"}


def test_languages(spark):
    # Made-up languages, each with syllables of its own.
    rnd = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "rund", "ei"], "cc": ["ção", "lhe", "no"]}

    def text(lang):
        return " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(20))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 30)]
    known = spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    model = train_languages(known)
    new = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 10)]
    asked = spark.createDataFrame([*new, (90, None, "und"), (91, "", "und"), (92, "12 !", "und")], known.schema)
    found = predict_languages(asked, model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    nothing = predict_languages(asked, train_languages(known.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    for n in (1, 2, 5, 6, 40):
        assert len({tuple(word) for word in codewords(n)}) == n


def _by_pattern(text):
    """The plain forms as their regular expressions state them."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m)]


def test_plain_personal_data():
    rnd = random.Random(1)
    for _ in range(20_000):
        text = "".join(rnd.choices("a@.1-+ (25b_", k=rnd.randint(0, 30)))
        assert plain_spans(text) == _by_pattern(text)
    assert plain_spans("é 4111 1111 1111 1111") == [("card", 2, 21)]
    assert plain_spans("1" * 100_000 + "a" * 100_000 + "@") == []


def test_unusual_forms_are_those_in_the_whole_text():
    # Made-up identifiers between pieces that join, cut or surround them.
    parts = ["555-010-9999", "4111.1111.1111.1111", "10[.]0[.]0[.]1", "10 (dot) 0 (DOT) 0 (dot) 1", "2001:db8::7", "::", "me (at) a.org"]
    parts += [*"0147.-+():_af\né²٣–", " ", " [at] ", " " * 7, " " * 13, " some words between them "]
    rnd, kinds = random.Random(2), set()
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 20)))
        found = [(m["kind"], m["start"], m["end"]) for m in _mentions(text, [], _stretches(DIGITS, text))]
        assert found == [(kind, m.start(), m.end()) for kind, rule, valid in LOOSE for m in rule.finditer(text) if valid(m[0])]
        kinds |= {kind for kind, _, _ in found}
    assert kinds == {"email", "ip", "card", "phone"}


def test_prose_around_a_number_is_passed_over():
    prose = "No number stands in this part. " * 50
    [(start, end)] = _stretches(DIGITS, f"{prose}555-010-9999 {prose}")
    assert start <= len(prose) and len(prose) + 12 <= end and end - start < 30
    assert _stretches(DIGITS, "Only 1 or 22 of them.") == []


def test_personal_data_of_odd_rows(spark):
    # Made-up addresses in rows without an id, with a repeated one, or that come twice.
    rows = [
        (1, "from 10.0.0.1", "ip:5:13"), (1, "from 10.0.0.1", "ip:5:13"), (1, "to a@b.example", "email:3:14"),
        (None, "at 10.0.0.2", "ip:3:11"), (None, None, ""), (2, "", ""), (3, "0" * 9, ""),
    ]
    found = personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string, other string"))
    spans = found.select("doc_id", spans_text(F.col("base")), spans_text(F.col("spans"))).collect()
    assert Counter(map(tuple, spans)) == Counter((doc_id, want, want) for doc_id, _, want in rows)


def test_discovered_personal_data_and_redaction(spark):
    # Made-up contacts: plain numbers teach the context in which another writing stands.
    texts = [f"please call me +1 555 010 20{i}0 today" for i in range(6)]
    texts += ["please call me 555-010-9999 today", "order number 555-010-8888 shipped", None, "", "mail a@b.example now"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = personal_data(spark, rows)
    spans = {r[0]: r[1] for r in found.select("doc_id", spans_text(F.col("spans"))).collect()}
    assert spans == {**dict.fromkeys(range(6), "phone:15:30"), 6: "phone:15:27", 7: "", 8: "", 9: "", 10: "email:5:16"}
    clean = {r.doc_id: r.text for r in redact(rows, found).collect()}
    assert clean[6] == "please call me [PHONE] today" and clean[7] == texts[7] and clean[8] is None
    assert clean[10] == "mail [EMAIL] now"
    assert personal_data(spark, rows.limit(0)).count() == 0


def test_unusual_cards_and_addresses(spark):
    # Made-up numbers: plain forms teach the contexts, the others stand in them.
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "6011 0000 0000 0004"]
    texts = [f"paid with card {card} today" for card in cards] + [f"login came from 10.0.0.{i} today" for i in range(4)]
    unusual = {
        "paid with card 4111.1111.1111.1111 today": "card", "paid with card 4111/1111/1111/1111 today": "card",
        "paid with card 4111.1111.1111.1112 today": None, "login came from 10[.]0[.]0[.]1 today": "ip",
        "login came from 10(dot)0(dot)0(dot)1 today": "ip", "login came from 2001:db8::7 today": "ip",
        "login came from 10[.]0[.]0[.]999 today": None, "the ratio was 2001:db8::8 there": None,
    }
    rows = spark.createDataFrame(list(enumerate([*texts, *unusual])), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data(spark, rows).collect()}
    assert [found[len(texts) + i] for i in range(len(unusual))] == [[kind] if kind else [] for kind in unusual.values()]


def test_benchmark_passages(spark):
    rnd = random.Random(8)
    item = [f"w{n}" for n in range(30)]
    other = [f"x{rnd.randint(0, 999)}" for _ in range(200)]
    changed = [w if i not in (5, 14, 22) else "other" for i, w in enumerate(item)]
    texts = {
        0: other[:50] + item + other[50:], 1: other + changed, 2: other, 3: item[:8] + other, 4: item[3:18] + other,
        5: [w for i, w in enumerate(item) if i % 2] + other,
    }
    rows = [(i, " ".join(t).upper() + ".", 7) for i, t in texts.items()] + [(8, None, 7), (9, "", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlaps(documents, benchmark).collect()}
    assert set(found) == {0, 1, 4} and {r.item_id for r in found.values()} == {1}
    assert (found[0].overlap_words, found[0].equal_words, found[1].overlap_words) == (30, 30, 30)
    assert found[1].equal_words == 27
    assert {r.doc_id for r in without_benchmark(documents, benchmark).collect()} == {2, 3, 5, 8, 9}
    assert benchmark_overlaps(documents, benchmark.limit(0)).count() == 0


def test_separate_passages_of_one_item(spark):
    item = [f"w{n}" for n in range(100)]
    gap = [f"x{n}" for n in range(40)]
    texts = {0: item[:30] + gap + item[70:], 1: item[:14] + gap[:10] + item[24:39], 2: item[:9] + gap[:20] + item[29:38]}
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.overlap_words, r.equal_words) for r in benchmark_overlaps(documents, benchmark).collect()}
    assert found == {0: (30, 30), 1: (15, 15)}


def test_passages_with_changed_words(spark):
    # Every way to change two of 13 words, and some to change three of 20 and 15 of 100.
    rnd = random.Random(3)
    changes = [(13, c) for c in combinations(range(13), 2)]
    changes += [(n, rnd.sample(range(n), k)) for n, k in ((20, 3), (20, 4), (100, 15)) for _ in range(40)]
    texts = [" ".join(f"new{i}" if i in c else f"w{n}x{i}" for i in range(n)) for n, c in changes]
    # A changed word at either end is not part of the overlap.
    inner = [i for i, (n, c) in enumerate(changes) if n > 13 or not {0, 12} & set(c)]
    documents = spark.createDataFrame([(i, f"before {texts[i]} after") for i in inner], "doc_id long, text string")
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in (13, 20, 100)]
    found = benchmark_overlaps(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {r.doc_id: (r.overlap_words, r.equal_words) for r in found}
    assert set(found) == set(inner)
    for i in inner:
        kept = sorted(set(range(changes[i][0])) - set(changes[i][1]))
        assert found[i] == (kept[-1] - kept[0] + 1, len(kept))


def test_masks_find_every_allowed_change():
    # Longer passages hold a shorter one that agrees as well.
    for n in range(12, 26):
        runs = [sum(1 << (at + i) for i, c in enumerate(mask) if c == "1") for mask in MASKS for at in range(n - len(mask) + 1)]
        assert all(any(not run & changed for run in runs) for changed in (sum(1 << i for i in c) for c in combinations(range(n), n // 5)))
