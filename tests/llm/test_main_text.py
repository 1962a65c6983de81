"""Main text of small pages that hold every kind of frame."""

import re

from eventflow.llm.main_text import extract_main_text, main_text

# A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; C</title><style>p{}</style><script>var t="</p><p>x";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a></li><li>News</li></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for you and for all of our other readers.</div>
<!-- <p>hidden</p> --><div class="ad">Buy this now.</div>
<article><h1>A  short\ntitle</h1><p>First &lt;b&gt; paragraph<br>of the article, with <b>bold</b> text and a <a href="x">link</a> in it.
<p>Yes.</p><p class="share">Share this</p><ul><li>one</li><li>two &copy;</li></ul>
<form><p>Sign up for the letter</p><input></form></article>
<aside><p>Other things that you may like to read, and that are in the paper of today or of the day before.</p></aside>
<section id="comments"><p>I was the first to say this, and it is what all of the others say as well in the end.</p></section>
<footer>&copy; 2026</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE).split("\n") == [
        "A short title", "First <b> paragraph of the article, with bold text and a link in it.", "Yes.", "one", "two ©"]


def test_short_blocks_follow_their_neighbours_without_an_article_element():
    text = "This is the text of a page that has no article element, and it is long enough to be judged by its words."
    html = f"<div><h1>Title</h1><p>{text}</p><p>Short.</p></div><div><a href='/'>a</a> <a href='/'>b</a></div><div>Legal</div>"
    assert main_text(html).split("\n")[:3] == ["Title", text, "Short."]
    assert "a b" not in main_text(html)


def test_cut_off_markup():
    assert main_text("<article><p>one</p><p>two &am") == "one\ntwo &am"
    assert main_text('<article><p>one</p><a href="x') == "one"
    assert main_text("<p>1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"
    assert main_text("<script>never closed <p>x") == ""


def test_frames_and_columns(spark):
    rows = [(1, "u", PAGE, "old"), (1, "u", PAGE, "old"), (2, None, None, None), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "url", "text"]
    assert sorted(len(r.text) for r in out.collect()) == [0, 0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_state_names_and_a_form_around_the_page_frame_nothing():
    text = "This is the text of a page, and it is long enough to be judged by the words that it has in it."
    for start in ('<body class="no-sidebar comments-open">', '<body class="sidebar">', '<article class="post has-sidebar comments-open">',
                  '<main id="search">', '<div class="has-sidebar">', "<form action='/'><div>"):
        assert main_text(f"{start}<p>{text}</p><div class='site-footer'>{text}</div>") == text


def test_anchors_and_apostrophes_hide_nothing():
    text = "This is the text of a page, and it is long enough to be judged by the words that it has in it."
    for start in ('<a id="top"><p>', '<a name=top>', "<p title=it's>", '<p><a href="/">Home<p>', '<p data-x="a>b" title=\'c>d\'>'):
        assert main_text(f"{start}{text}</p><p>{text}</p>").endswith(f"{text}\n{text}" if "Home" not in start else text)


def test_other_languages_and_lists_of_results():
    # Made-up sentences.
    swedish = "Hunden sprang genom skogen medan barnen lekte vid sjön, och solen sken hela dagen över byn."
    chinese = "今天早上我們一起去了河邊的市場買了很多新鮮的水果和蔬菜" * 4
    menu = "<ul><li><a href='/a'>Start</a></li><li><a href='/b'>Nyheter från hela landet</a></li></ul>"
    for text in (swedish, chinese):
        assert main_text(f"{menu}<div><h1>Rubrik</h1><p>{text}</p></div>").split("\n")[-1] == text
    english = "This is the text of a page, and it is long enough to be judged by the words that it has in it."
    results = "<ul>" + "<li>Smith 10.31 Jones 10.42 Brown 10.57 Miller 10.60 Davis 10.71 Wilson 10.85 Moore 10.99</li>" * 3 + "</ul>"
    assert len(main_text(f"<div><p>{english}</p>{results}<p>{english}</p></div>{menu}").split("\n")) == 5


def test_rules_find_the_article_without_its_element(spark, data_root):
    pages = [r.html for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect() if r.html]
    for html in pages:
        bare = re.sub(r"<(/?)(?:article|main)\b[^>]*>", r"<\1div>", html)
        assert main_text(bare) == main_text(html)
