"""Page extraction on small pages with their expected text; vector search against all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderdeck.llm.pages import extract_pages, main_text
from orderdeck.llm.vectors import nearest_vectors

PAGES = {
    '<html><head><title>T</title><script>x("</p>")</script></head><body><nav><a>Home</a></nav><!-- <p>no</p> --><div class="ad">Buy this. Now, and here!</div>'
    "<article><h1>A &amp; B</h1><p><b>One,\n  two.<br>Three<p>Four <i>f</i>ive &lt;6</p><ul><li>x<li>y</ul></article><footer>&copy; me</footer></body></html>": "A & B\n\nOne, two. Three\n\nFour five <6\n\nx\n\ny",
    "<div id=side-menu><p>Menu, menu, menu and a lot more of the menu.</p></div><div><p>It rained, all day.</p><p>Then it stopped.</p></div><div class='comments'><p>Great read, really!</p></div>": "It rained, all day.\n\nThen it stopped.",
    "<main><p>Yes.</p><form><p>Your name, please, and your address:</p></form><aside>Other</aside></main>": "Yes.",
    "<div class='has-sidebar'><article><p>One <b>fine</b> day.</p><div class='share'>Share!</div></article><div class='sidebar'>Read on, please.</div></div><p>Bye, all.</p>": "One fine day.",
    "<article class='post comments-open'><p>Two.</p><div class='comments'><article>Great, really!</article></div></article>": "Two.",
    "<article><p>Short.</p></article><div class='comments'><article>A comment that is longer, by far, than the text.</article></div>": "Short.",
    "<p>Hello, you.</p><form><nav>Menu</nav><div><p>It rained, all day.</p><p>Then it stopped, at last.</p></div></form>": "It rained, all day.\n\nThen it stopped, at last.",
    "<div class='no-sidebar'><p>It rained, all day.</p><p>Then it stopped.</p><p class='ad'>Buy!</p></div>": "It rained, all day.\n\nThen it stopped.",
    "just text": "just text",
    "<p>a &am b": "a &am b",
    "<nav>only a menu</nav>": "",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_article_text(html):
    assert main_text(html) == PAGES[html]


def test_pages_keep_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "u", "<p>a<p>b")], "page_id long, url string, html string")
    got = sorted(map(tuple, extract_pages(pages).collect()), key=str)
    assert got == [(1, None, "", 0), (1, None, "", 0), (None, "u", "a\n\nb", 4)]
    assert main_text("<div>" * 3000 + "deep" + "<p class='" * 50) != "x"


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_best_partners_match_all_pairs(spark, size, monkeypatch):
    import orderdeck.llm.vectors as module

    monkeypatch.setattr(module, "SHARD", 150)
    rng = random.Random(2)
    rows = [(k * 5, [rng.choice([0.0, 0.5, rng.gauss(0, 1)]) * size for _ in range(6)], "extra") for k in range(500)]
    rows += [(10_001, None, ""), (10_050, [1.0, None], ""), (10_100, [math.nan], ""), (10_150, [math.inf], ""), (None, [1.0], ""), (10_200, [], ""), (0, rows[0][1], "again")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    want = {q: sorted(((i, dot(whole[q], v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in whole if q % 50 == 0}
    assert got == want
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0
