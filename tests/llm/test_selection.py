"""Quality rules, URL rules, main texts, grades and vector search on small made-up tables."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from cohortlens.llm import host_rules, page_text, quality_grades, url_rules, vector_graph
from tests.llm.conftest import sentence, table


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_and_own_verdicts(spark, odd_texts):
    texts = [*odd_texts, (11, "a\nb\na\n\n \n \n" + sentence(4, 9) + " #*$ " + sentence(4, 9))]
    want = []
    for i, text in texts:
        m = brute_measures(text)
        want.append((i, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]))
    docs = table(spark, texts)
    assert sorted(str(tuple(r)[:-1]) for r in host_rules.judge(docs).collect()) == sorted(map(str, want))
    kept = host_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(w[0]) for w in want if not w[-1])


def test_hosts_are_judged_by_shrunk_rates(spark):
    good, bad = sentence(5, 40), "too short"
    rows = [(i, good if i < 50 else bad, f"host{i % 50}") for i in range(52)]  # two hosts with one of two failing
    rows += [(100 + i, bad if i < 195 else good, "farm") for i in range(200)]
    rows += [(400, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in host_rules.judge(docs).collect()}
    assert all(kept[i] for i in range(50)) and kept[400]
    assert not any(kept[100 + i] for i in range(200))
    assert host_rules.judge(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {
        1: (None, "", "", None, "allow"),
        2: ("no scheme", "", "", None, "allow"),
        3: ("http://A.NET", "a.net", "", None, "allow"),
        4: ("http://a.net/x?q#f", "a.net", "/x", "net/", "block"),
        5: ("s://w.Example.net/en/1", "w.example.net", "/en/1", "example.net/en/", "allow"),
        6: ("s://example.net/en", "example.net", "/en", "net/", "block"),
        7: ("s://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        8: ("s://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        9: ("s://free-bets.org/fr/", "free-bets.org", "/fr/", "org/fr/", "allow"),
        10: ("s://free-bets.org/en/", "free-bets.org", "/en/", None, "block"),
        11: ("s://freebetsy.org/casinos", "freebetsy.org", "/casinos", None, "allow"),
    }
    rows = [(i, url, "x") for i, (url, *_) in urls.items()] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = url_rules.judge(pages).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *want)) for i, (_, *want) in urls.items() for _ in "ab")
    assert url_rules.judge(pages.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu, with commas, and words</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everyone does, to follow you around.</p></div>
%s
<div id="comments"><p>First! This comment is long, has commas, and says nothing at all.</p></div>
<aside><p>Related, interesting, and quite long text about other things.</p></aside>
<form><label>Name</label><input></form><script>var a = "</p>";</script><footer>Footer</footer></body></html>"""
ARTICLE = """<h1>Head&amp;line</h1><p><b>Some  text&nbsp;here, long enough, to pass points on.<br>More<p>Short.</p>
<ul><li>one<li>two</ul><p>Last paragraph, again with commas, and <a href=/x>a link</a>.</p>"""
TEXT = "Head&line Some text here, long enough, to pass points on. More Short. one two Last paragraph, again with commas, and a link."


def test_url_patterns_equal_running_every_rule_on_every_url(spark):
    """Made-up addresses and rules with wildcards, anchors, separators and exceptions."""
    pick, words = random.Random(12), ["ads", "ad", "shop", "news", "track", "img", "x1", "casino", "blog", "en"]
    texts = set()
    for _ in range(1500):
        body = "".join(pick.choice(words) + pick.choice(["/", ".", "*", "^", "-", ""]) for _ in range(pick.randint(1, 4)))
        texts.add(pick.choice(["", "|", "^", "*", "/"]) + body + pick.choice(["", "|", "^", "*"]))
    rules = [url_rules.UrlPattern(text, "allow" if pick.random() < 0.2 else "block") for text in sorted(texts)]
    urls = [
        f"https://{pick.choice(words)}.{pick.choice(words)}{pick.randint(1, 99)}.example/" + "/".join(pick.choices(words, k=pick.randint(0, 3)))
        for _ in range(300)
    ]
    some = rules[::20]
    for chosen in (some, rules):
        want = {}
        for i, url in enumerate(urls):
            target = re.sub("^https://([^/]*)", "\\1\n", url)
            verdicts = {rule.verdict for rule in chosen if re.search(rule.regex, target)}
            want[i] = "block" if verdicts == {"block"} else "allow"
        got = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), sites=(), patterns=chosen)
        assert {r.page_id: r.verdict for r in got.collect()} == want
        assert chosen is rules or len(set(want.values())) == 2


def test_main_text(spark):
    cases = {
        1: (PAGE % f"<article>{ARTICLE}</article>", TEXT),
        2: (PAGE % f"<div class=story>{ARTICLE}</div>", TEXT),
        3: (None, ""),
        4: ("", ""),
        5: ("<p>cut off</", "cut off"),
        6: ("<b>" * 5000 + "deep", "deep"),
        7: ("plain text", "plain text"),
    }
    pages = spark.createDataFrame([(i, "u", html, "x") for i, (html, _) in cases.items()], "page_id long, url string, html string, text string")
    assert {r.page_id: (r.text, r.n_chars) for r in page_text.extract(pages).collect()} == {
        i: (text, len(text)) for i, (_, text) in cases.items()
    }


def test_wrappers_named_like_asides_keep_the_article():
    wrappers = [
        '<div class="has-sidebar">%s</div>',
        '<div class="elementor-widget-container">%s</div>',
        "<form id=aspnetForm action=/page.aspx>%s</form>",
        '<div class="page search-results">%s</div>',
        '<div class="page comments-open">%s</div>',
    ]
    inner = '<div class="sidebar"><p>Beside it, a made-up text, with commas.</p></div><div class="share">Share this</div>'
    for wrapper in wrappers:
        for story in (f"<article>{ARTICLE}</article>", f"<main>{ARTICLE}</main>", f"<div class=story>{ARTICLE}</div>"):
            assert page_text.main_text(PAGE % (wrapper % (story + inner))) == TEXT, (wrapper, story)
            whole = "<html><body>" + wrapper % (PAGE.split("<body>")[1].split("</body>")[0] % story) + "</body></html>"
            assert page_text.main_text(whole) == TEXT, (wrapper, story)


def test_names_made_from_an_articles_words_are_kept():
    story = (
        '<header class="entry-header"><h1 id="search">Made-up title</h1></header>'
        '<h2 id="related-work">Related work</h2><p class="share-price">The price of a share, as told.</p>'
        '<section id="related-work"><h3 id="social-security">Social security</h3><p>It is, after all, text.</p></section>'
    )
    around = '<div id="comments"><p>First!</p></div><p class="ad">Buy this</p><div class="related-posts">Read on</div>'
    want = " ".join(re.sub("<[^>]*>", " ", story).split())
    assert page_text.main_text(PAGE % f"<article>{story}{around}</article>") == want


def test_article_split_over_containers_is_whole():
    long, short = "A made-up sentence, that goes on. " * 6, "Two hundred characters, once more " * 6
    parts = [f"<p>{long}</p>" * 6, "<blockquote>Quoted</blockquote><h3>Part two</h3>", f"<p>{short}</p>" * 2, "<pre>x = 1</pre>"]
    links = "<div><a href=/1>Another page</a> <a href=/2>One more page</a></div>"
    want = " ".join(re.sub("<[^>]*>", " ", "".join(parts)).split())
    flat = f"<div>{parts[0]}</div>{parts[1]}<div>{parts[2]}</div>{links}{parts[3]}"
    nested = f"<div><div>{parts[0]}</div></div>{parts[1]}<section><div>{parts[2]}</div></section>{links}{parts[3]}"
    for story in (flat, nested, f"<div>{nested}</div>"):
        assert page_text.main_text(PAGE % story) == want
    assert page_text.main_text(f"<div><p>{long}</p></div>Then <i>plain</i> text <a href=/>a</a>.") == f"{long}Then plain text a."


def test_long_comments_do_not_pass_for_the_article():
    """Made-up comments, each an article of its own."""
    comment = "<li class=comment><article><p>Well, this comment, like the others, is long, and says nothing.</p></article></li>"
    comments = f"<ol class=comment-list>{comment * 50}</ol>"
    for story in (f"<main><article>{ARTICLE}</article>{comments}</main>", f"<div class=story>{ARTICLE}</div>{comments}"):
        assert page_text.main_text(PAGE % story) == TEXT


def test_grades_on_held_out_texts(spark):
    """Made-up grades: each of two bad words takes a point."""
    pick, rows, grades = random.Random(3), [], []
    for i in range(900):
        bad = [pick.random() < 0.3, pick.random() < 0.3]
        words = [*sentence(i, 30).split(), *(["the", "of", "and"] * 3), *(["vile"] * bad[0]), *(["###"] * bad[1])]
        pick.shuffle(words)
        rows.append((i, " ".join(words)))
        grades.append((i, 2 - sum(bad)))
    docs = table(spark, rows)
    ratings = spark.createDataFrame(grades, "doc_id long, grade int")
    model = quality_grades.fit(docs, ratings.where("doc_id < 600"))
    assert model.grades == (0, 1, 2) and model.thresholds[0] < model.thresholds[1]
    got = {r.doc_id: r for r in quality_grades.grade(docs.where("doc_id >= 600"), model, wanted=2).collect()}
    hits = sum((got[i].tail_probability >= 0.5) == (grade == 2) for i, grade in grades[600:])
    assert hits >= 0.97 * 300
    assert np.mean([abs(got[i].expected_grade - grade) for i, grade in grades[600:]]) < 0.4


def test_grades_of_odd_rows(odd, spark):
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = quality_grades.fit(odd, none)
    kept = quality_grades.select(odd, model, 2, 0.5)
    assert kept.columns == odd.columns and kept.count() == odd.count()  # nothing is known, so nothing goes
    assert quality_grades.grade(odd.limit(0), model, 2).count() == 0


def test_nearest_vectors_reach_recall_and_break_ties(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[1000:1500] = vectors[7]  # a third of the table could be one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (None, rows[0][1]), rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in vector_graph.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:5]
        hits += len(set(best) & set(got[q]))
    assert hits >= 0.9 * 5 * 60
    assert got[1000] == [7, 1001, 1002, 1003, 1004] and set(got) == set(range(0, 3000, 50))
    assert vector_graph.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_within_a_large_group_of_near_copies(spark):
    """Half the table is one vector: scaled, and embedded again with small differences."""
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(3000, 24))
    vectors[1000:1700] = vectors[7] * pick.uniform(0.1, 10, size=(700, 1))
    vectors[1700:2500] = vectors[7] * (1 + 1e-5 * pick.normal(size=(800, 24)))
    vectors[2500:2600] = vectors[8] * 2.0 ** pick.integers(-9, 9, size=(100, 1))  # ties to the last bit
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in vector_graph.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(1000, 2500, 50):
        # Squared distances tell cosines apart that differ by less than a rounding error.
        apart = ((unit - unit[q]) ** 2).sum(axis=1) / 2
        apart[q] = np.inf
        assert len(got[q]) == 5 and apart[got[q]].max() <= np.sort(apart)[4] + 1e-14
    assert got[2500] == [8, 2501, 2502, 2503, 2504] and got[2550] == [8, 2500, 2501, 2502, 2503]


def test_few_rejected_hosts_are_sent_to_the_texts(spark, odd, capsys):
    host_rules.keep_good(odd).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
