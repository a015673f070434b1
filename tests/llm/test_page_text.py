"""Main text of web pages: what belongs to the article stays, what stands beside it goes."""

import time

import pytest

from orderlake.llm import page_text
from orderlake.llm.page_blocks import is_aside_name, read_blocks

STORY = "<h1>Title</h1><p>A first paragraph of the story.</p><p>And a second one.</p>"
TEXTS = ["Title", "A first paragraph of the story.", "And a second one."]


def _texts(html):
    return [b.text for b in read_blocks(html)[0]]


@pytest.mark.parametrize(
    "html",
    [
        f"<body><article>{STORY}</article></body>",
        f'<body><div class="social-policy story">{STORY}</div></body>',
        f'<body><div class="notice-of-award">{STORY}</div></body>',
        f'<body><div class="has-sidebar"><nav>Home</nav>{STORY}</div></body>',
        f'<body><div class="notice">{STORY}</div><footer>Imprint</footer></body>',
        f'<body><form action="/page"><header><a href=/>Site</a></header><div class=text>{STORY}</div></form></body>',
        f"<body><nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul><div class=text>{STORY}</div></body>",
        f"<body><aside>Weather<article>{STORY}</article></body>",
        f'<body><article>{STORY}</article><ol class="commentlist"><li><p>First!</p></ol></body>',
        f'<body><article>{STORY}<form><p>Mail us</p></form></article><div id="comments-section">Me too</div></body>',
        f'<body><article>{STORY.replace("first", "<span class=ad>Buy <span>now</span>!</span>first")}</article></body>',
        f'<head><title>T</title><body><div class="siteFooter">Imprint</div><main>{STORY}</main>',
    ],
)
def test_the_story_and_nothing_else(html):
    assert _texts(html) == TEXTS


def test_pages_without_a_story():
    for html in (None, "", "<nav>Home</nav>", "<form>Mail <input></form>", "<div class=cookie-banner><p>We use cookies.</p></div>", "</p></div>"):
        assert _texts(html) == []
    assert _texts("a<p>b<div>c</span></div></div>d &lt;e&gt;<pre>f <i class=comment># g</i></pre>") == ["a", "b", "c", "d <e>", "f # g"]


def test_names_of_page_parts():
    beside = ["ad", "ad-300x250", "comment-list", "siteFooter", "newsletter-signup", "main-nav", "cookie_banner", "related-posts"]
    assert all(map(is_aside_name, beside))
    assert not any(map(is_aside_name, ["", "story", "no-sidebar", "social-policy", "notice-of-award", "shadow", "download", "content"]))


def test_deep_and_unclosed_elements_take_linear_time():
    start = time.monotonic()
    assert len(_texts("<div>" * 50_000 + "x" + "<nav><aside>" * 20_000)) == 1
    assert len(_texts("<table>" + "<tr><td><b><a>y" * 50_000)) == 50_000
    assert time.monotonic() - start < 20


def _extract(spark, rows, **options):
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), **options)
    return {r["page_id"]: r["text"].split("\n\n") for r in found.collect()}


def test_fixed_headings_stay_with_the_text_they_name(spark):
    page = (
        "<body><div class=top><h2>Our kitchen</h2></div><div class=recipe><p>Soup {0}</p><h2>Ingredients</h2><ul><li>{0} onions</ul>"
        "<table><tr><td>Time<td>{0} min</table><h2>Season</h2><p>Winter sale ends soon.</p></div></body>"
    )
    rows = [(i, f"http://a.b/{i}", page.format(i)) for i in range(1, 6)]
    want = {i: [f"Soup {i}", "Ingredients", f"{i} onions", "Time", f"{i} min"] for i in range(1, 6)}
    assert _extract(spark, rows) == want
    assert _extract(spark, rows, broadcast_bytes=0) == want


def test_pages_without_a_host_share_no_template(spark):
    page = "<body><p>Own {0}</p><p>Same words</p></body>"
    rows = [(i, url, page.format(i)) for i, url in enumerate([None, "", "page.html", None, "/a", "/b"])]
    assert _extract(spark, rows) == {i: [f"Own {i}", "Same words"] for i in range(6)}
