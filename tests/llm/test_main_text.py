"""Main text of pages of several layouts, with and without an article element, and odd pages."""

import time

import pytest

from tokolens.llm.main_text import extract_main_text, main_text

AROUND = (
    '<header><h1>Site</h1></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>'
    '<div class="ad banner">Buy this now, it is really very cheap today, and tomorrow too.</div>'
)
AFTER = (
    '<aside>Other reading, of some length, which is not the text.</aside><div id="comments"><p>I read this, and liked it.</p></div>'
    '<form><label>Mail</label><input name=x><button>Send</button></form><footer>&copy; Site &middot; All rights.</footer>'
)


WANTED = "A title\nFirst & longest paragraph, with some bold words.\nShort.\nLast one, with commas, and an end."
BODY = "<h1>A title</h1><p>First &amp; longest paragraph, with  some <b>bold</b>\n words.<p>Short.<script>x='</p>'</script><p>Last one, with commas, and an end."


@pytest.mark.parametrize("before,after", [("<article>", "</article>"), ("<main id=m>", "</main>"), ("<div class=text>", "</div>"), ("<div><div>", "</div></div>")])
def test_layouts(before, after):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{AROUND}{before}{BODY}{after}{AFTER}</body></html>"
    assert main_text(page) == WANTED


def test_short_article_beats_long_surroundings():
    page = f"<body>{AROUND}<div>Some words about this site, its readers, and its makers.</div><article><h1>Be.</h1><p><b>Be.<br><p>It.</article>{AFTER}"
    assert main_text(page) == "Be.\nBe.\nIt."


@pytest.mark.parametrize("before,after", [
    ('<div class="content-sidebar-wrap"><main>', "</main><div class=sidebar><p>Other things, to read.</div></div>"),
    ('<div class="site has-sidebar"><div>', "</div></div>"),
    ('<form id=aspnetForm action="/"><div>', "</div></form>"),
    ('<div id=page><div class="elementor-widget-container">', "</div></div>"),
])
def test_wrappers_named_like_surroundings(before, after):
    assert main_text(f"<body>{AROUND}{before}{BODY}{after}{AFTER}") == WANTED


def test_text_after_an_advert():
    assert main_text("<body><div class=ad>Buy.</div><b>Some text, which is long enough.<p>And more of it.</p></b>") == "Some text, which is long enough.\nAnd more of it."


def test_text_in_many_widgets():
    parts = [f"Part {i} of the text, which has a widget of its own, as all have." for i in range(9)]
    page = "".join(f'<div class="widget w{i}"><p>{part}</p></div>' for i, part in enumerate(parts))
    assert main_text(f"<body>{AROUND}<div>{page}</div>{AFTER}") == "\n".join(parts)


def test_long_comments_in_an_article_are_left_out():
    comments = "<p>I read this, and liked it, and so on.</p>" * 9
    assert main_text(f"<article>{BODY}<div id=comments>{comments}</div></article>") == WANTED


@pytest.mark.parametrize("name", ["werbung", "kommentare", "commentaires", "menú principal", "anuncio-3", "relatedPosts", "cookie-hinweis", "page-header"])
def test_surroundings_in_an_article(name):
    assert main_text(f'<article>{BODY}<div class="{name}"><p>Something else, which is not of the text.</p></div></article>') == WANTED


@pytest.mark.parametrize("name", ["notice-of-recipe", "related-work", "menu-of-the-day", "adscript", "social-history"])
def test_sections_named_after_what_they_tell(name):
    assert main_text(f'<article>{BODY}<section class="{name}"><p>More of the text.</p></section></article>') == f"{WANTED}\nMore of the text."


@pytest.mark.parametrize("first,second", [("a", "a"), ("a", "b"), ("part one", "part two")])
def test_all_articles_of_a_page(first, second):
    page = f'<article class="{first}">{BODY}</article><div>Between.</div><article class="{second}"><p>A second text, which is as good.</p></article>'
    teaser = '<article class="card"><a href="/x">Another page, of which this is the title</a></article>'
    assert main_text(f"<body>{AROUND}{page}{teaser}{AFTER}") == f"{WANTED}\nA second text, which is as good."


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<b>", "<li><ul>", "<a href=x>", "<article>", "<div></section></i>"])
def test_time_grows_with_the_page(tag):
    start = time.process_time()
    assert main_text(f"{tag}Some text, and more. " * 100_000)
    assert time.process_time() - start < 30


def test_title_and_short_sections_beside_the_text():
    long = "Words of the text, and more of them, up to its end. " * 8
    page = f"<div class=post><h1>Title</h1><div class=entry><p>{long}</p><p>{long}</p></div><div class=end><p>Short.</p></div></div>"
    assert main_text(f"<body>{AROUND}{page}{AFTER}") == "\n".join(["Title", long.strip(), long.strip(), "Short."])


def test_rows(spark):
    pages = [(1, "u", None, "clash"), (2, None, "", "clash"), (3, "u", "<p>é &lt;x&gt;</p>" * 20_000, "clash"), (4, "u", "plain & text", ""), (5, "u", "<nav>x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_main_text(df).collect()}
    long = "\n".join(["é <x>"] * 20_000)
    assert got == {1: ("u", "", 0), 2: (None, "", 0), 3: ("u", long, len(long)), 4: ("u", "plain & text", 12), 5: ("u", "", 0)}
    assert extract_main_text(df.limit(0)).count() == 0
