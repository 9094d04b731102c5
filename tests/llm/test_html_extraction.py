from functools import reduce

import pyarrow as pa

from salescope.llm import html_extraction
from salescope.llm.html_extraction import (
    extract_main_text,
    fixed_texts,
    main_blocks,
    main_text,
    merge_wrappers,
    page_blocks,
    page_wrapper,
)

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div>
<article><h1>Title &amp;  more</h1><p><b>One{0}<br>two<p>Three</p><div class="comments"><p>Nice!</p></div></article>
<footer>&copy; me</footer></body></html>"""
PLAIN = '<html><body><div id=top>Site name</div><div class="box"><p>Body {0} &lt;b&gt;</p></div>{1}<form>Mail</form></body></html>'


def texts(spark, rows):
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    return {r.page_id: r.text for r in found.collect()}


def test_article_without_its_surroundings(spark):
    rows = [(i, "http://a.example/x", PAGE.format(i), "h") for i in range(3)]
    assert texts(spark, rows) == {i: f"Title & more\nOne{i} two\nThree" for i in range(3)}


def test_slots_decide_where_no_article_is_marked(spark):
    rows = [(i, "http://b.example", PLAIN.format(i, "<section><p>Extra %d</p></section>" % i if i == 2 else ""), "h") for i in range(3)]
    assert texts(spark, rows)[0] == "Body 0 <b>"


def test_pages_without_article_beside_pages_with_one(spark):
    pages = ["<article><p>Marked</p></article>", "<div><p>Plain one</p></div>", "<div><p>Plain two</p></div>"]
    for url in ("http://e.example/x", "/relative", None):
        assert texts(spark, [(i, url, page, "h") for i, page in enumerate(pages)]) == {0: "Marked", 1: "Plain one", 2: "Plain two"}


def test_single_pages_and_copies_keep_all_text(spark):
    page = "<div><h1>Title</h1><p>a</p><p>b</p><pre>c</pre></div>"
    rows = [(1, "http://f.example", page, ""), (2, "http://g.example", page, ""), (3, "http://g.example/copy", page, "")]
    assert texts(spark, rows) == dict.fromkeys((1, 2, 3), "Title\na\nb\nc")


def test_fixed_text_inside_the_article_goes(spark):
    # Made-up pages; the notice stands among the paragraphs and has no telling class.
    pages = [f"<article><h1>Title {i}</h1><p>Text {i}</p>{'<h2>More</h2>' * (i == 1)}<p>Read our terms.</p>"
             f"<div class='terms-box'>All rights reserved</div></article>" for i in range(3)]
    found = texts(spark, [(i, "http://i.example", page, "") for i, page in enumerate(pages)])
    assert found == {0: "Title 0\nText 0", 1: "Title 1\nText 1\nMore", 2: "Title 2\nText 2"}


def test_versions_of_one_article_stay_whole(spark):
    pages = [f"<article><h1>Title</h1><p>One</p><p>Two</p><p>Three {i}</p></article>" for i in range(2)]
    found = texts(spark, [(i, "http://j.example", page, "") for i, page in enumerate(pages)])
    assert found == {i: f"Title\nOne\nTwo\nThree {i}" for i in range(2)}


def test_many_pages_tell_notices_from_short_articles():
    pages = [f"<article><p>Text {i}</p><p>Our terms.</p><p>Our prices.</p></article>" for i in range(12)]
    merged = reduce(merge_wrappers, [page_wrapper(main_blocks(page_blocks(page))) for page in pages])
    assert [main_text(page, fixed_texts(merged)) for page in pages] == [f"Text {i}" for i in range(12)]


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "no url", "", ""), (3, "http://c.example", "<<>< <p", None), (4, "http://d.example", "plain text", "")]
    found = texts(spark, rows)
    assert (found[1], found[2], found[4]) == ("", "", "plain text") and 3 in found
    assert texts(spark, []) == {}


def clean_texts(page):
    return [text for _, text in main_blocks(page_blocks(page))]


def test_class_names_do_not_condemn_the_article():
    body = "<h1 class='article-header'>Title</h1><p data-id=share>Body</p>"
    for page in (f"<body class='no-sidebar'><article>{body}</article>", f"<div class='content with-sidebar'>{body}</div>",
                 f"<article class='post has-comments'>{body}</article>", f"<html class=menu><body class=popup><main id=widget>{body}",
                 f"<div class='widget'><section id=social><article class=sponsored>{body}</article></section></div>"):
        assert clean_texts(page) == ["Title", "Body"], page
    comments = "<div class='comments'><article><p>Nice</p></article></div><article class='comment'>Good</article>"
    assert clean_texts(f"<article>{body}{comments}</article>") == ["Title", "Body"]


def test_text_after_a_marked_inline_element():
    page = ("<article><p>One <a class='share' href='/s'>Share</a> two <a href='/x'>three</a></p><span class=ad>Buy <span>now</span> or"
            " never</span>Four<p>Five</p><p>Six <em class=promo>Sale<p>Seven</p></article>")
    assert clean_texts(page) == ["One", "two three", "Four", "Five", "Six", "Seven"]


def test_merging_marks_optional_repeated_and_slots():
    a = page_wrapper(page_blocks("<h1>A</h1><p>x</p><p>y</p><pre>same</pre>"))
    b = page_wrapper(page_blocks("<h1>B</h1><pre>same</pre>"))
    merged = {n[0]: n[1:3] + [n[3] is None] for n in merge_wrappers(a, b)}
    assert merged == {"h1": [False, False, True], "p": [True, True, True], "pre": [False, False, False]}


def test_one_wrapper_per_host_beyond_the_number_held(monkeypatch):
    monkeypatch.setattr(html_extraction, "MAX_HOSTS_HELD", 2)
    hosts = [f"h{i}" for i in range(7) for _ in range(3)]
    pages = [f"<p>{i}</p>" for i in range(len(hosts))]
    batches = [pa.RecordBatch.from_arrays([pa.array(hosts[i:i + 4]), pa.array(pages[i:i + 4])], ["host", "html"])
               for i in range(0, len(hosts), 4)]
    merged = html_extraction._merged(batches, lambda page: page_wrapper(page_blocks(page)))
    assert [host for batch in merged for host in batch.column(0).to_pylist()] == sorted(set(hosts))


def test_shared_headings_of_articles_stay(spark):
    pages = [f"<article><h1>Title {i}</h1><p>Text {i}</p><h2>Summary</h2><p>Short {i}</p></article>" for i in range(12)]
    found = texts(spark, [(i, "http://k.example", page, "") for i, page in enumerate(pages)])
    assert found == {i: f"Title {i}\nText {i}\nSummary\nShort {i}" for i in range(12)}


def test_self_closed_drawings_and_compound_names():
    page = ("<article class='has-comments'><h1>Title</h1><svg viewBox='0 0 1 1'/><p>One <svg/>two</p><svg><text>no</text></svg>"
            "<div class='with-sidebar'><p>Three</p></div><div class='ad-slot'>Buy</div><ul class='comment-list'><li>Nice!</li></ul>"
            "<div class='newsletter-signup'>Mail</div><h2 class='social-history'>Past</h2></article>")
    assert main_text(page, {}) == "Title\nOne two\nThree\nPast"
