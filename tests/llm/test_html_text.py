"""Main text of made-up pages in several layouts, cut off and badly nested ones included."""

import html
import re

import pytest

from lakebatch.llm.html_text import extract_text, main_text

LONG = "The river rose over night, and by morning, the lower town stood under water, as the old maps had warned."
NEXT = "Nobody was hurt, though the bridge, the mill and two barns were lost, which the council regrets."

PAGES = {
    "frames around": (f"""<body class="has-sidebar"><div id="page"><header class="site-header"><h2>Daily News</h2><a href=/>Home</a></header>
        <div class="cookie-notice">We use cookies, as everyone does, to serve you better, faster and longer. {LONG}</div>
        <main><article class="post comments-open"><header><h1>Flood</h1></header><p>{LONG}</p><aside>Buy boats, oars, and pumps</aside>
        <section><h2>Losses</h2><p>{NEXT}</p><ul><li>one barn<li>one mill</ul></section><footer>Filed under: water</footer></article>
        <section id="comments"><article class="comment"><p>{LONG} {LONG} I saw it, too, really, I did.</p></article></section></main>
        <div class="sidebar-2"><p>{LONG}</p></div></div></body>""",
        f"Flood {LONG} Losses {NEXT} one barn one mill"),
    "no article element": (f"""<div class="menu"><a href=1>A</a></div><div><div class="story"><h1>Flood</h1><p>{LONG}</p><p>{NEXT}</p></div>
        <div><a href=1>{LONG}</a><a href=2>{NEXT}</a></div></div>""", f"Flood {LONG} {NEXT}"),
    "sections side by side": (f"<div><h1>Flood</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{NEXT}</p></div><p><a href=1>More</a></p></div>",
                              f"Flood {LONG} {LONG} {NEXT}"),
    "text without paragraphs": (f"<body><div>{LONG}<br>{NEXT}</div><form>Name, street, town <input value=x><button>Send</button></form></body>", f"{LONG} {NEXT}"),
    "page inside a form": (f"<form id=aspnet><article><p>{LONG}</p></article></form>", LONG),
    "references and inline marks": ("<article><p>caf&eacute;&nbsp;&amp;  t<b>e</b>a &lt;p&gt; &#8364;5&amp\n</p><p hidden>no</p><p style='display:none'>no</p></article>", "café & tea <p> €5&"),
    "nothing closed": (f"<article><h1>Flood<p><b>{LONG}<br><p>{NEXT}<p>End<div cla", f"Flood {LONG} {NEXT} End"),
    "script with tags": (f"<script>var t='</p><article>no';</script><article><p>{LONG}</p></article><style>p{{}}</style><!-- <p>no</p> -->", LONG),
    "stray end tags": (f"</div></b><article><b></p><p>{LONG}</b></i></p></article></article>", LONG),
    "one word": ("<nav><a href=1>Home, sweet, home</a></nav><div class=ad>Buy, buy, buy now.</div><article><p>Ti.</p></article>", "Ti."),
    "plain text": ("Just a line, no tags.", "Just a line, no tags."),
    "only links": ("<div><a href=1>One</a> <a href=2>Two</a></div>", ""),
    "empty article": ("<article> </article><footer>(c)</footer>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    page, want = PAGES[name]
    assert main_text(page) == want


def test_deep_and_long_pages():
    deep = "<div><b>" * 20_000 + f"<p>{LONG}</p>"
    assert main_text(deep) == LONG
    assert main_text(f"<article>{'<p>word, word</p>' * 50_000}</article>") == " ".join(["word, word"] * 50_000)
    assert main_text("</p>" * 50_000 + "<p><i>" * 5_000 + "x" + "</b>" * 5_000) == "x"


def test_every_page_keeps_its_row(spark):
    rows = [(1, None, "old", "u"), (2, "", None, None), (None, "<p>Hello, world", "old", "u"), (2, "", None, None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string, url string"))
    assert got.columns == ["page_id", "html", "text", "url"]
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, "Hello, world"), (1, ""), (2, ""), (2, "")]
    assert extract_text(spark.createDataFrame([], "html string")).count() == 0


def test_given_pages_keep_all_of_their_article(spark, sf001):
    pages = extract_text(spark.read.parquet(f"{sf001}/pages.parquet")).select("html", "text").collect()
    assert len(pages) > 100
    for r in pages:
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", r.html, re.S)[1]
        assert r.text == " ".join(html.unescape(re.sub("</?b>", "", re.sub("</?(?:p|h1|br)>", " ", article))).split())
