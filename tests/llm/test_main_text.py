"""Main text of hand-made pages in several styles, and the tree on its own table. All pages are made up."""

from __future__ import annotations

import numpy as np
import pytest

from screenloop.llm.main_text import extract_main_text, fit_block_tree, labelled_blocks

LONG = "The river rose again in spring and the ferry stayed tied to its post for most of the week, as it often does."
LINKED = 'Last year <a href="/a">the old bridge</a> was closed twice, once for a flood and <a href=/b>once for repairs</a>.'
LINKED_TEXT = "Last year the old bridge was closed twice, once for a flood and once for repairs."
MENU = '<li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a>'

PAGES = [
    (  # marked article with side matter inside and outside
        f"""<!doctype html><HTML class="has-sidebar"><head><title>Ferry - Town</title><style>p > a {{}}</style>
        <script>if (a < b) document.write("<p>{LONG}</p>")</script></head><body><header><h2>Town Gazette</h2>
        <nav><ul>{MENU}</ul></nav></header><div id="cookieNotice"><p>{LONG}</p></div>
        <main class="with-sidebar"><article><header><h1>Ferry &amp; flood&nbsp;&#x2014; again</h1></header><p>{LONG}
        <p>Yes.<aside>{LONG}</aside><p>No&hellip;</p><div class="ad-slot">{LONG}</div><p>{LINKED}</p>
        <form action=/vote><p>{LONG}</p><button>Vote</button></form></article></main>
        <section id=comments><article class=comment><p>{LONG}</p></article></section>
        <footer>&copy; Town Gazette</footer></body></html>""",
        f"Ferry & flood — again\n{LONG}\nYes.\nNo…\n{LINKED_TEXT}",
    ),
    (  # no element or name tells what is what
        f"""<body><div>{MENU.replace("<li>", " | ")}</div><div><b>High water</b></div><div>{LONG}</div><div>{LINKED}</div>
        <div>{LONG}<!-- <div>hidden</div> --> More<br>text.</div><div><a href=/c>Contact</a> <a href=/i>Imprint</a></div>""",
        f"High water\n{LONG}\n{LINKED_TEXT}\n{LONG} More text.",
    ),
    (f"<article><p>One <i>two</i>three &lt;p&gt; 5 < 6<table><tr><td>a<td>b</table><p hidden>{LONG}", "One twothree <p> 5 < 6\na\nb"),
    (f"<nav>{MENU}</nav><footer>{LONG}</footer>", ""),
    ("<p>unfinished <script>var x = 1; </p>" + LONG, ""),
    (f"<article><h1>Cut off</h1><p>{LONG}</p><p>{LONG} <a href='", f"Cut off\n{LONG}\n{LONG} <a href='"),
    (None, ""),
    ("", ""),
    (" \n ", ""),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(labelled_blocks(spark))


def test_pages_of_several_styles(spark, tree):
    rows = [(i, f"http://x/{i}", html, "x") for i, (html, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages, tree, carried=["url"]).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["text"] == PAGES[row["page_id"]][1], row["page_id"]
        assert row["url"] == f"http://x/{row['page_id']}"


def test_long_page_comes_back_whole(spark, tree):
    paragraphs = [f"{i} {LONG}" for i in range(20_000)]
    html = "<article>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</article>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert extract_main_text(pages, tree).first()["text"] == "\n".join(paragraphs)


def test_tree_agrees_with_its_table(spark, tree):
    rows = labelled_blocks(spark).toPandas()
    found = tree.margin(np.array(rows["features"].tolist())) > 0
    assert (found == rows["label"].astype(bool)).mean() > 0.97


def test_empty_table(spark, tree):
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string"), tree).count() == 0
