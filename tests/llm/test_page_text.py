"""The main text of pages made up for the tests."""

import pytest

from forkyard.llm import page_text

PROSE = "The river runs past the old mill, and every spring the whole village walks down to watch the water rise. "


def _text(page):
    return page_text.main_text(page, page_text.fit_on())


def test_tree_learns_its_table():
    tree = page_text.fit_on()
    assert not isinstance(tree, bool)
    rows, labels = [[0, 1], [0, 5], [1, 1], [1, 5]], [False, True, True, True]
    grown = page_text.grow_tree(page_text.np.array(rows), page_text.np.array(labels))
    for row, label in zip(rows, labels):
        node = grown
        while not isinstance(node, bool):
            node = node[2] if row[node[0]] < node[1] else node[3]
        assert node == label


@pytest.mark.parametrize("around", [
    "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>",
    "<header class=top><p>Daily paper, founded long ago</p></header>",
    "<div class='site-sidebar'><p>" + PROSE * 3 + "</p></div>",
    "<div id='cookieNotice'>We use cookies to make this page better for you.</div>",
    "<form action='/s'><label>Your name</label><input name=q><button>Send</button></form>",
    "<section class='comments'><article class='comment'><p>" + PROSE * 4 + "</p></article></section>",
    "<script>var a = '<p>" + PROSE + "</p>';</script><style>p { margin: 0 }</style>",
    "<!-- <p>" + PROSE + "</p> -->",
    "<footer>&copy; the paper <a href='/terms'>Terms</a></footer>",
])
def test_what_surrounds_an_article_goes(around):
    article = f"<article><h1>High water</h1><p>{PROSE * 2}</p><p>Yes.</p><p>{PROSE}</p></article>"
    want = " ".join(["High water", *[PROSE.strip()] * 2, "Yes.", PROSE.strip()])
    assert _text(f"<html><head><title>T</title></head><body>{around}{article}{around}</body></html>") == want


def test_adverts_inside_an_article_go_and_one_in_a_form_stays():
    page = f"<form id=page><article><p>{PROSE}</p><div class=ad><p>Buy {PROSE}</p></div><p>{PROSE}</p></article></form>"
    assert _text(page) == " ".join([PROSE.strip()] * 2)


def test_pages_without_named_elements():
    menu = "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(5))
    page = f"<ul>{menu}</ul><h1>High water</h1><p>{PROSE * 4}</p><p>{PROSE * 5}</p><p>All rights reserved</p>"
    assert _text(page) == " ".join(["High water", *[PROSE.strip()] * 9])


def test_markup_details():
    page = "<main><p>a&amp;b&nbsp;&#233;\n\t c<b>d</b>e<br>f <p title='x>y'>g <!-- no --> h</p>&lt;i&gt;" + PROSE
    assert _text(page) == "a&b é cde f g h <i>" + PROSE.strip()


def test_odd_rows(spark):
    long = "<article>" + f"<p>{PROSE}</p>" * 20_000
    rows = [(1, "u", None, "x"), (2, "u", "", "x"), (None, None, "<p>&am", "x"), (3, "u", long, "x"), (3, "u", long, "x"),
            (4, "u", "<" * 100_000 + "<!--" * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.page_id or 0, r.n_chars, len(r.text)) for r in page_text.extract_text(pages).collect())
    size = len(PROSE) * 20_000 - 1
    assert found[1:5] == [(1, 0, 0), (2, 0, 0), (3, size, size), (3, size, size)]
    empty = page_text.extract_text(pages.limit(0))
    assert empty.columns == ["page_id", "url", "text", "n_chars"] and empty.count() == 0
