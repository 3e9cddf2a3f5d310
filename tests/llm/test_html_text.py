"""Main text of made-up pages with known articles."""

from __future__ import annotations

import time

from emporium.llm.html_text import extract_articles, main_text

LONG = "This paragraph has a number of words, with commas, and says something that people may want to read."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{x:1}}</style><script>var a="<p>no</p>";</script></head>
    <body class="page"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
    <div class="cookie-notice"><p>{LONG} We use cookies.</p></div>
    <div id="main"><h1>Title &amp; more</h1><p>{LONG}</p><p>Short.</p><ul><li>First</li><li>Second &lt;b&gt;</li></ul>
    <div class="ad">Buy, buy, buy</div><p>a<br>b &nbsp; c</p><blockquote>{LONG}</blockquote><form><p>Mail</p></form></div>
    <aside><p>{LONG}</p></aside><div id="comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["Title & more", LONG, "Short.", "First", "Second <b>", "a b c", LONG]


def test_unclosed_elements_and_cut_pages():
    page = f'<body><div class="ad">no</div><article><h1>Head</h1><p><b>{LONG}<br><p>Next<p>Last</article><footer>f</footer>'
    assert main_text(page) == f"Head\n\n{LONG}\n\nNext\n\nLast"
    assert main_text(f"<article><p>{LONG}</p><p>cut &am") == f"{LONG}\n\ncut &am"
    assert main_text(f"<article><p>{LONG}</p><a href='x") == LONG


def test_sections_of_one_article_stay_together():
    page = f"<main><section><p>{LONG}</p><p>{LONG}</p></section><section><p>Small end.</p></section></main><div><p>Else</p></div>"
    assert main_text(page) == f"{LONG}\n\n{LONG}\n\nSmall end."


def test_odd_pages(spark):
    deep = "<div>" * 5000 + LONG + "</div>" * 5000
    pages = [None, "", "plain text", "<", "<nav>x</nav>", "<p>" * 3000, deep, "a < b <3 & c", "<!-- open"]
    want = ["", "", "plain text", "<", "", "", LONG, "a < b <3 & c", ""]
    frame = spark.createDataFrame([(k, h, "u") for k, h in enumerate(pages)], "page_id long, html string, text string")
    assert [r["text"] for r in extract_articles(frame).orderBy("page_id").collect()] == want
    assert extract_articles(frame.limit(0)).count() == 0


def test_short_parts_beside_the_longest_block_stay():
    page = (f"<body><p>Short start.</p><div class='content has-sidebar'><p>{LONG}</p><p>{LONG}</p></div>"
            "<table><tr><td>1</td><td>2</td></tr></table><div><h2>End</h2><p>Short end.</p></div><div><a href=x>More</a></div>")
    assert main_text(page).split("\n\n") == ["Short start.", LONG, LONG, "1", "2", "End", "Short end."]


def test_quotes_in_tags():
    assert main_text(f"<article><p title=don't>{LONG}</p><p>It's <a href=\"x\"\">here</a>.</p></article>") == f"{LONG}\n\nIt's here."
    assert main_text(f"<article><p title='a > b'>{LONG}</p></article>") == LONG


def test_time_grows_with_the_length_of_broken_pages():
    for part in ("<a <a ", "<b>", "<li><ul>", "<b x='", '<a x=">" '):
        took = []
        for n in (5_000, 40_000):
            start = time.perf_counter()
            main_text(part * n)
            took.append(time.perf_counter() - start)
        assert took[1] < 24 * took[0] + 0.5  # eight times as long a page; 64 would be its square
