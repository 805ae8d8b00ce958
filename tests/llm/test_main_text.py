"""Main texts of pages that each test builds; all pages are made up for the tests."""

import html
import random

import pytest

from cinespark.llm.main_text import extract_main_text, main_text

MENU = '<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>'
SENTENCE = "The boats came home late in the evening and the harbour was full of people."


def test_furniture_goes_and_short_paragraphs_stay():
    page = f"""<html><head><title>Boats</title><style>p{{}}</style></head><body class="has-sidebar">{MENU}
    <div class="cookieNotice">We use cookies.</div><article><header><h1>Boats</h1></header><p>{SENTENCE}<p>So it is.
    <script>var t = "</p>";</script><div class="ad box">Buy now</div><p>Fish &amp; chips &lt;3&gt;</article>
    <aside>Weather</aside><section id="comments"><p>{SENTENCE}</p></section><form>Name <input></form>
    <footer>&copy; Paper</footer></body></html>"""
    assert main_text(page) == f"Boats {SENTENCE} So it is. Fish & chips <3>"


def test_page_without_article_element():
    links = "".join(f'<li><a href="/{n}">Story number {n}</a></li>' for n in range(9))
    page = f"""<body><div><ul>{links}</ul></div><div><h2>Boats</h2><p>{SENTENCE}</p><p>{SENTENCE}</p><p>Ends.</p></div>
    <div>Printed in town</div></body>"""
    assert main_text(page) == f"Boats {SENTENCE} {SENTENCE} Ends."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (" \n ", ""),
        (MENU, ""),
        ("plain text", "plain text"),
        ("<p>one<b> two</b>three<br>four", "one twothree four"),
        ("<article><p>cut &amp off <a href='x", "cut & off <a href='x"),
        ("a<![odd[mark]]>b</p></div></b>c", "ab c"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_odd_markup(page, text):
    assert main_text(page) == text


def test_article_equals_its_blocks():
    pick = random.Random(5)
    for _ in range(100):
        blocks = [" ".join(pick.choices(["sea", "<b>", "é", "&", "wind", "ship."], k=pick.choice([1, 4, 60]))) for _ in range(pick.randint(1, 9))]
        body = "".join(f"<p>{html.escape(block)}" + pick.choice(["", "</p>", "\n"]) for block in blocks)
        page = f"<body>{MENU}<div class='ad'>{SENTENCE}</div><article>{body}</article><footer>{SENTENCE}</footer>"
        assert main_text(page) == " ".join(blocks)


def test_rows_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "u", f"<p>{SENTENCE}", "x"), (1, "u", f"<p>{SENTENCE}", "y"), (None, None, None, None), (3, "w", "<p>" + "long " * 300_000, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    result = {(row.page_id, row.url, row.text, row.n_chars) for row in extract_main_text(pages).collect()}
    long = ("long " * 300_000).strip()
    assert result == {(1, "u", SENTENCE, len(SENTENCE)), (None, None, "", 0), (3, "w", long, len(long))}
    assert extract_main_text(pages).count() == 4
    assert extract_main_text(pages.limit(0)).collect() == []
