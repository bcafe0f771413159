"""Main text of small made-up pages, and of pages built around known articles."""

import random

from cabstar.llm.main_text import extract_main_text, main_text

LONG = "Rain fell on the harbour all morning, and the ferries stayed in port until noon."
BESIDE = [
    '<nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>',
    "<header><h1>The Daily Example</h1><p>All the news from the harbour and its many boats, every day of the week.</p></header>",
    '<div class="ad-box"><p>Buy two umbrellas now and get a third one for half the price, today only.</p></div>',
    '<div id="cookie-notice">We use cookies to improve this page for you. <button>Fine</button></div>',
    '<aside><h2>Read next</h2><p>The story of the old lighthouse and the people who kept its light.</p></aside>',
    '<form action="/s"><label>Your name</label><input name="q"><textarea>Write here</textarea></form>',
    '<script>if (a < b) document.write("<p>not text</p>");</script><style>p > b { color: red }</style>',
    f'<section class="comments"><article><p>{LONG} I saw it too, said a reader.</p></article></section>',
    '<div class="siteFooter"><p>Printed in the harbour. All rights reserved by the people of the harbour.</p></div>',
    "<footer><p>&copy; The Daily Example</p></footer><!-- <p>old</p> -->",
]
ARTICLE = (f"<h1>Ferries &amp; rain</h1><p>{LONG}<p>  Caf&eacute;s\n were <b>fu</b>ll.&nbsp; <span class='ad'>Buy!</span> Yes.</p>"
           f"<ul><li>one<li><a href='x'>two</a></ul><p>{LONG}<br>Then<br/>it stopped.</p><p>End.")
EXPECTED = f"Ferries & rain\n{LONG}\nCafés were full. Yes.\none\ntwo\n{LONG} Then it stopped.\nEnd."


def test_articles_are_found_among_everything_else():
    shuffled = random.Random(4)
    for opening, closing in (("<article>", "</article>"), ("<main class='with-sidebar'><article>", "</article></main>"),
                             ("<div id=page class=menu-open><main>", "</main></div>"), ("<div class=story>", "</div>"),
                             ("<form><article>", "</article></form>")):
        for _ in range(12):
            parts = shuffled.sample(BESIDE, shuffled.randint(0, len(BESIDE)))
            at = shuffled.randint(0, len(parts))
            page = "".join([*parts[:at], opening, ARTICLE, closing, *parts[at:]])
            assert main_text(f"<!DOCTYPE html><html><head><title>T</title></head><body class='has-sidebar'>{page}") == EXPECTED
    title, rest = ARTICLE.split("</h1>")
    inside = f"<article><header class='entry'>{title}</h1></header>{rest}{''.join(BESIDE[2:])}</article>"
    assert main_text(inside) == EXPECTED


def test_unmarked_menus_are_told_by_their_links():
    menu = "<div>" + "".join(f'<div><a href="/{i}">Part {i}</a></div>' for i in range(9)) + "</div>"
    assert main_text(f"<body>{menu}<h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>{menu}") == \
        f"Title\n{LONG}\nShort.\n{LONG}"


def test_odd_pages(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "no markup at all", 5), (3, "no markup at all", 5), (4, "<p>a &lt;b&gt; &#8364;</p><p></p>", 5),
            (5, "<div>" * 5000 + "deep", 5), (6, "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>", 5), (7, "<nav>x</nav><", 5)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text int"))
    assert found.columns == ["page_id", "text", "n_chars"]
    texts = [row.text for row in found.orderBy("page_id").collect()]
    assert texts == ["", "", "no markup at all", "no markup at all", "a <b> €", "deep", "\n".join([LONG] * 20_000), "<"]
    assert extract_main_text(spark.createDataFrame([], "html string")).isEmpty()
