"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from roadlens.llm import extract

_NAV = "<nav><ul><li><a>Home</a></li><li><a>News</a></li><li><a>About</a></li></ul></nav>"
PAGES = {
    "usual parts": (
        f"""<html><head><title>T</title><script>var a = "</p>";</script><style>p {{}}</style></head><body>{_NAV}<div class="cookie-notice">OK?</div>
        <article><h1>Caf&eacute; &amp;  bar</h1><p>First<br>line <b>bold<p>Second</article><div id="comments"><p>Nice</p></div><aside><p>More</p></aside><footer>(c)</footer>""",
        "Café & bar\nFirst line bold\nSecond"),
    "comments in the article": (f'{_NAV}<article><h1>T</h1><p>One.</p><section class="comments"><p>Nice</p></section></article>', "T\nOne."),
    "comments in main": ('<main><h1>T</h1><p>One.</p><div id="comments"><p>Nice</p><div>more</div></div></main>', "T\nOne."),
    "comments as articles": ('<article><p>One.</p></article><div class="comments"><article class="comment"><p>First!</p></article></div>', "One."),
    "advert in the article": ('<article><p>One.</p><div class="ad">Buy now</div><p>Two.</p></article>', "One.\nTwo."),
    "notices": ('<main><p>One.</p><div class="cookie-notice">OK?</div><div class="notice">Mind</div></main>', "One."),
    "one paragraph": ("<body><p>Just text and more</p></body>", "Just text and more"),
    "no tags": ("just text &amp; more", "just text & more"),
    "mostly one link": ('<article><h1>T</h1><p>Short.</p><p><a href="/x">A very long linked sentence, most of it all</a></p></article>', "T\nShort.\nA very long linked sentence, most of it all"),
    "list of sources": ("<article><p>One.</p><ul><li><a>s1</a></li><li><a>s2</a></li><li><a>s3</a></li></ul></article>", "One.\ns1\ns2\ns3"),
    "unclosed button": ("<article><p>One.</p><button>Share<p>Two.</p><p>Three.</p></article>", "One.\nTwo.\nThree."),
    "unclosed button before another": ("<article><p>One.</p><button>Share<p>Two.</p><button><div>x</div></button><p>Three.</p></article>", "One.\nTwo.\nThree."),
    "nothing but div": ('<div>Text</div><div class="menu"><a>a</a><a>b</a><a>c</a></div><div><a>a</a> <a>b</a> <a>c</a></div><div class="footer">c</div>', "Text"),
    "list in nested div": (f'<div id="wrap">{_NAV}<div><h1>T</h1><div>Text<br>more</div><ul><li>point</li></ul></div></div>', "T\nText more\npoint"),
    "long menu": (f"<div>{'<div><p><a>Entry</a></p></div>' * 400}</div><p>One.</p><div>{'<div>' * 40}Two.", "One.\nTwo."),
    "form and sidebar": ('<div class="post"><h2>T</h2><p>One.</p></div><div id="sidebar"><p>About me</p></div><form><p>Mail</p></form>', "T\nOne."),
    "empty": ("", ""),
    "missing": (None, ""),
}


@pytest.fixture(scope="module", params=["given pages without articles", "given pages of one template"])
def potentials(spark, request):
    """Learned from a table, as the job does it."""
    page = f'<html><body>{_NAV}<div class="ad">Buy</div>%s<footer>(c)</footer></body></html>'
    body = "<p>Text</p>" * 9
    body = body if "without" in request.param else f"<article><h1>T</h1>{body}</article>"
    return extract.learn(spark.createDataFrame([(page % body,)] * 300 + [(None,)], "html string"))


@pytest.mark.parametrize("name", PAGES)
def test_main_text(potentials, name):
    html, expected = PAGES[name]
    assert extract.main_text(html, potentials) == expected


def test_very_deep_page(potentials):
    assert extract.main_text("<div>" * 3000 + "deep", potentials) == "deep"


def test_rows_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "clash"), (1, "<p>a</p>", "clash"), (None, None, None)], "page_id int, html string, text string")
    got = extract.extract_text(pages, extract.learn(pages))
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, ""), (1, "a"), (1, "a")]
    assert extract.extract_text(pages.limit(0), extract.learn(pages.limit(0))).count() == 0
