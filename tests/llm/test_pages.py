"""Page text extraction: marginals against enumeration, held-out labelled pages, and made-up pages in full."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from armature.llm import pages
from armature.llm.labelled_pages import labelled_pages

#: Made-up pages and their main texts.
NEWS = """<!doctype html><html><head><title>Bridge opens | Daily</title><style>p{}</style><script>if (a < b) "</p>"</script></head>
<body class="home"><div id="cookie-consent"><p>We use cookies to improve this site. By going on you agree to that.</p><button>OK</button></div>
<header class="site-header"><a href="/">Daily</a><nav><ul><li><a href="/a">World</a><li><a href="/b">Sport</a></ul></nav></header>
<div class="wrapper"><article class="article"><h1>Bridge &amp; road open</h1><p>The new bridge <b>over</b> the&nbsp;river opened
 on  Monday.<p>Cars may use it from <a href="/t">Tuesday</a> on, the town said, and trucks will follow in the spring.
<div class="advertisement">Buy tyres now, cheaper than ever before!</div><p>It cost 3 &lt; 4 million.</p></article>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Storm hits coast</a></li><li><a href="/2">Team wins cup</a></li></ul></aside></div>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I have waited for this bridge for ten years, well done to all.</p></div></section>
<form class="newsletter"><label>Get our news by mail</label><input><button>Send</button></form>
<footer><p>&copy; 2026 Daily. All rights reserved.</p></footer></body></html>"""
NEWS_TEXT = (
    "Bridge & road open The new bridge over the river opened on Monday. Cars may use it from Tuesday on, the town said, "
    "and trucks will follow in the spring. It cost 3 < 4 million."
)
BLOG = """<div id="header"><h1>My notes</h1></div><div class="navbar"><a href=/>Home</a> <a href=/about>About</a></div>
<div id="content"><h2>On tea</h2>Water should be hot, but it must not boil any more.<br><br>Then wait for three minutes.<ul><li>Milk<li>Sugar</ul></div>
<div class="sidebar">About me: I write notes on tea.</div><div id="footer">Made by hand</div>"""
BLOG_TEXT = "On tea Water should be hot, but it must not boil any more. Then wait for three minutes. Milk Sugar"


def test_whole_pages(spark):
    given = {0: (None, ""), 1: ("", ""), 2: (NEWS, NEWS_TEXT), 3: (BLOG, BLOG_TEXT), 4: (NEWS, NEWS_TEXT), 5: ("<article><p>Cut off in a wo", "Cut off in a wo"),
             6: ("<!-- <p>", ""), 7: ("</p></div><br/><", None), 8: ("<div>" * 3000 + "deep", None), 9: ("<article>" + "<p>A long text goes on.</p>" * 20000, "A long text goes on. " * 20000)}
    rows = spark.createDataFrame([(i, h, "old", None) for i, (h, _) in given.items()], "page_id int, html string, text string, page string")
    found = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    assert found.keys() == given.keys()
    for i, (_, text) in given.items():
        assert text is None or found[i] == text.strip()
    assert pages.extract_text(rows.where("false")).collect() == []


def test_held_out_pages():
    tree = pages.Tree()
    for page in labelled_pages(200, seed=7):
        tree.read(page)
    model = pages.default_model()
    scores = np.array([sum(model.weights.get(x, 0) for x in own) for own in tree.features])
    blocks = [i for i, _ in tree.texts]
    found, wanted = pages.Levels(tree).marginals(scores, model.ties)[0][blocks] >= 0.5, np.array(tree.label)[blocks]
    assert (found == wanted).mean() > 0.97


def test_marginals_equal_those_of_all_labellings():
    tree = pages.Tree()
    tree.read("<div><p>a<p>b</div><ul><li>c</ul>")
    tree.read("<p>d")
    random = np.random.default_rng(1)
    scores, ties = random.normal(size=len(tree.parent)), random.normal(size=(pages.KINDS, 2, 2))
    chance, total = np.zeros(len(scores)), 0
    for labels in itertools.product((0, 1), repeat=len(scores)):
        value = np.dot(scores, labels) + sum(
            ties[k, labels[p], own] for k, p, own in zip(tree.kind, tree.parent, labels, strict=True) if p >= 0
        )
        total += np.exp(value)
        chance += np.exp(value) * np.array(labels)
    assert pages.Levels(tree).marginals(scores, ties)[0] == pytest.approx(chance / total)


def test_articles_of_the_tables_are_found_whole(spark, tables_root):
    import html
    import re

    table = spark.read.parquet(f"{tables_root}/sf0.01/pages.parquet")
    found = {r.page_id: r.text for r in pages.page_texts(spark, f"{tables_root}/sf0.01").collect()}
    for row in table.collect():
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        wanted = html.unescape(re.sub("<[^>]*>", "", re.sub("</?(p|h1|br)>", " ", article)))
        assert found[row.page_id] == " ".join(wanted.split())
