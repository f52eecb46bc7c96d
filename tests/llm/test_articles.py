"""Main text of pages made up for the test, and shared runs against brute force."""

import random

import numpy as np

from kestrel.llm import articles

SCHEMA = "page_id long, url string, html string, text string, row long, open int"

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p > b {}</style><script>var a = "</p><p>no";</script></head>
<body class="post page"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home<li>Sport</ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We bake.</div><article id=a1><header><h1>A &lt;big&gt; day</h1></header>
<p>First <b>bold</b>ly&nbsp; said,<br>then
 &amp more.<p title="a > b">Second &quot;one&quot;.<div class='ad box'><p>Buy!</div><ul><li>x<li>y</ul>
<form><input name=q><label>Search</label></form><section id="comments"><p>Nice read!</p></section></article>
<aside>Related</aside><footer>&copy; Site</footer></body></html>"""


def test_marked_articles():
    assert [t for kind, t in articles.blocks_of(PAGE) if kind == articles.ARTICLE] == [
        "A <big> day", "First boldly said, then & more.", 'Second "one".', "x", "y"]
    assert articles.blocks_of("") == [] and articles.blocks_of("a < b") == [("open", "a < b")]
    assert articles.blocks_of("<p>cut <b") == [("open", "cut")]


def test_shared_runs_rank_equal_words_equally():
    rng = random.Random(3)
    words = np.array([rng.choice([0, 1, 2]) if i % 9 == 0 else rng.choice([1, 2]) for i in range(3000)])
    rank, seen = articles.shared_runs(words), {}
    for i, r in enumerate(rank):
        run = tuple(words[i:i + articles.RUN])
        assert (r < 0) == (len(run) < articles.RUN or 0 in run)
        assert r < 0 or seen.setdefault(run, r) == r
    assert len(set(seen.values())) == len(seen)


def test_pages_without_marks_lose_what_their_site_repeats(spark, monkeypatch):
    monkeypatch.setattr(articles, "WORDS_AT_ONCE", 40)  # so that runs meet only after the tasks
    template = "this site has a long notice that stands on every page of it"
    own = {i: f"story {i} " + " ".join(f"w{i}x{k}" for k in range(12)) for i in range(1, 8)}
    rows = [(i, "https://a.example.com/" + str(i), f"<div>{template}</div><p>{text}</p>") for i, text in own.items()]
    rows += [(20, "https://b.example.com/", f"<div>{template}</div>"), (21, None, None), (22, "http://[bad", ""), (23, "https://a.example.com/23", PAGE),
             (24, "https://c.example.com/1", f"<p>{own[1]}</p>"), (25, "https://c.example.com/2", f"<p>{own[1]}</p>"), (1, rows[0][1], rows[0][2])]
    got = sorted((r["page_id"], r["text"]) for r in articles.extract_articles(
        spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(4), spark).collect())
    marked = 'A <big> day First boldly said, then & more. Second "one". x y'
    assert got == sorted([*own.items(), (1, own[1]), (20, template), (21, ""), (22, ""), (23, marked), (24, own[1]), (25, own[1])])
    assert articles.extract_articles(spark.createDataFrame([], SCHEMA), spark).count() == 0
