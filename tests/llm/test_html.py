from __future__ import annotations

import random
import time

from salesmart.llm.html import best_region, extract_pages, learn_weights, main_text

ARTICLE = ("<h1>Über&nbsp;uns &amp; more</h1><p>First <b>bold</b>er\n words,<br>next line &lt;p&gt;.<p>Second &copy; one"
           "<ul><li>item one</li><li><a href='/x?a>b'>item</a> two</li></ul>")
TEXT = "Über uns & more\nFirst bolder words, next line <p>.\nSecond © one\nitem one\nitem two"
PAGE = ("<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>if (a<b) '</p>'</script></head><body>"
        "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News of the day</a></li></ul></nav><!-- <p>hidden</p> -->"
        "<div class=\"cookie-notice\"><p>We use cookies on this page.</p></div>{}"
        "<section id=comments><p>Nice post, I agree with all of it!</p></section>"
        "<aside><p>Related: other things to read</p></aside><footer>&copy; example.com</footer></body></html>")


def weights():
    return learn_weights([PAGE.format(f"<article>{ARTICLE}</article>")] * 3)


def test_article_with_and_without_its_element():
    for element in ("article", "main", "div", "section"):
        page = PAGE.format(f"<{element}>{ARTICLE}</{element}>")
        assert main_text(page, weights()) == TEXT
        assert main_text(page, learn_weights([])) == TEXT


def test_adverts_forms_and_comments_inside_the_article_are_left_out():
    inner = "<p>One two three four.</p>{}<p>Five six seven eight nine.</p>"
    extra = "".join((
        "<div class='ad'>Buy this now, it is really very cheap</div>", "<form><label>Your name</label><input name=n></form>",
        "<div class='user comments'><p>first!</p></div>", "<script>x('<p>no</p>')</script>"))
    assert main_text(PAGE.format(f"<article>{inner.format(extra)}</article>"), weights()) == "One two three four.\nFive six seven eight nine."


def test_page_wide_elements_named_like_asides():
    page = PAGE.format(f"<article>{ARTICLE}</article>")
    plain = PAGE.format(f"<div>{ARTICLE}<p>{'more words ' * 40}</p></div>")
    for given, text in ((page, TEXT), (plain, TEXT + "\n" + " ".join(["more words"] * 40))):
        inside = given.replace("<body>", "<body>{}").replace("</body>", "{}</body>").replace("{{}}", "").replace("p{}", "p")
        for odd in (given.replace("<body>", "<body class='no-sidebar'>"), given.replace("</head>", ""),
                    given.replace("</head><body>", ""), inside.format("<div class='has-sidebar'>", "</div>"),
                    inside.format("<form action='/'>", "</form>")):
            assert main_text(odd, weights()) == text
    assert main_text(page.replace("<article>", "<article class='post category-social'>"), weights()) == TEXT
    comment = "<section id=comments><article>" + "I do not agree at all. " * 50 + "</article>"
    assert main_text(page.replace("<section id=comments>", comment), weights()) == TEXT


def test_text_outside_paragraphs_is_kept_whatever_the_sample_holds(spark):
    byline = "<div>" + "by some author under many tags " * 20 + "</div>"
    sample = PAGE.format(byline + "<article><h1>Title</h1><p>Some words of text.</p></article>")
    blocks = ("<h2>Part one</h2><p>Some words of text here.</p><ul><li>item one</li></ul><blockquote>A quote</blockquote>"
              "<table><tr><td>cell</td></tr></table><pre>last line</pre>")
    text = "Part one\nSome words of text here.\nitem one\nA quote\ncell\nlast line"
    plain = "".join(f"<div>{'plain words ' * 30}</div>" for _ in range(3))
    rows = [(i, "u", sample) for i in range(600)] + [(600, "u", PAGE.format(f"<article>{blocks}</article>")), (601, "u", PAGE.format(plain))]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[600] == text
    assert found[601] == "\n".join([" ".join(["plain words"] * 30)] * 3)


def test_odd_pages(spark):
    long_page = PAGE.format("<article>" + "<p>many words here</p>" * 30_000 + "</article>")
    cut_page = PAGE.format(f"<article>{ARTICLE}</article>")[:-40]
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<<>< </p></b>"), (4, "u", long_page), (5, "u", cut_page), (5, "u", cut_page),
            (None, "u", PAGE.format(f"<article>{ARTICLE}</article>")), (7, "u", "<p>" + "<div " * 2000 + "\"" * 501)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS n_chars")
    found = sorted(((r.page_id or 0, r.text, r.n_chars) for r in extract_pages(pages).collect()))
    texts = {i: t for i, t, _ in found}
    assert len(found) == len(rows) and all(n == len(t) for _, t, n in found)
    assert texts[0] == texts[5] == TEXT and texts[1] == texts[2] == ""
    assert texts[4] == "\n".join(["many words here"] * 30_000)
    assert extract_pages(pages.limit(0)).count() == 0


def test_best_region_equals_trying_every_region():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -0.25, 0, 0.5, 2]) for _ in range(rng.randrange(0, 25))]
        start, end = best_region(scores)
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *sums])


def test_names_that_only_contain_an_aside_word_are_text():
    for name in ("market-share", "ad-hoc", "related-work", "form_of_government"):
        page = PAGE.format(f"<article><p>First line here.</p><div class='{name}'><p>Second line here.</p></div></article>")
        assert main_text(page, weights()) == "First line here.\nSecond line here."
    for name in ("ad-slot-3", "share-buttons", "related-articles", "site-footer", "sidebar_left"):
        page = PAGE.format(f"<article><p>First line here.</p><div class='{name}'><p>Second line here.</p></div></article>")
        assert main_text(page, weights()) == "First line here."


def test_elements_without_closing_tags_end_where_the_next_begins():
    inner = ("<p>One two three.<p class='ad'>Buy now<p>Four five.<ul><li class=ad>Cheap<li>Six<li>Seven <ul><li>Eight</ul></ul>"
             "<table><tr><td class=ad>No<td>Nine<tr><td>Ten</table><dl><dt class=ad>No<dd>Eleven</dl>")
    assert main_text(PAGE.format(f"<article>{inner}</article>"), weights()) == "One two three.\nFour five.\nSix\nSeven\nEight\nNine\nTen\nEleven"


def test_text_on_both_sides_of_a_long_sidebar_is_kept():
    part = "<p>" + "some words of the article " * 6 + "</p>"
    page = PAGE.format(f"<div><h1>Title</h1>{part}<div class='sidebar'><ul>{'<li>other things to read on this site</li>' * 200}</ul></div>{part}</div>")
    assert main_text(page, weights()).split("\n") == ["Title", *[" ".join(["some words of the article"] * 6)] * 2]


def test_the_title_in_an_articles_header_is_kept():
    page = PAGE.format("<article><header><h1>The title</h1><p>By somebody</p></header><p>Text of the article.</p></article>")
    assert main_text(page, weights()) == "The title\nText of the article."


def test_badly_nested_long_pages_are_read_in_linear_time():
    began = time.time()
    main_text("<div>" * 20_000 + "word </b>" * 20_000, weights())
    assert main_text(PAGE.format("<article>" + "<p><b>two words " * 60_000), weights()).count("two words") == 60_000
    assert main_text("<td><b>x<button>" * 60_000 + "<p>y", weights()) is not None
    assert time.time() - began < 30
