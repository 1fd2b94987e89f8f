import base64
import hashlib

from reelytics.llm import content_region, web_archive

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Heading</h1><p>First <b>bo</b>ld &amp; plain\n text.</p><div class="ad">Buy now</div><p>One.</p>
<script>var t="</p>";</script><form>Name <input></form><p>Last&nbsp;words<br>here, at the end of the text.</p></article>
<aside>More stories</aside><section id="comments"><p>Nice article, thanks for all of it!</p></section>
<footer>&copy; Site</footer></body></html>"""


def test_only_the_article_is_left(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (1, "u", PAGE, "x"),
                                   (4, "u", "<article>cut off <b", "x")], "page_id long, url string, html string, text string")
    got = content_region.extracted_pages(pages).collect()
    want = "Heading First bold & plain text. One. Last words here, at the end of the text."
    assert [(r.page_id, r.text) for r in sorted(got, key=lambda r: r.page_id)] == [
        (1, want), (1, want), (2, ""), (3, ""), (4, "cut off")]
    assert all(r.n_chars == len(r.text) for r in got)
    assert content_region.extracted_pages(pages.limit(0)).count() == 0


def test_an_article_is_kept_whatever_its_classes_mention():
    # made-up article and reader comments
    text = "These are the words of the article. " * 20
    comments = '<div id="comments"><article class="comment-body">Nice, thanks!</article></div>'
    for page in (f'<article class="post comments-open"><p>{text}</p></article>{comments}',
                 f'<h1>Site</h1><div class="content has-sidebar"><p>{text}</p><div class="sidebar">More</div></div>',
                 f'<div class="has-sidebar"><div class="share-target"><p>{text}</p></div>{comments}</div>',
                 f'<div class="has-sidebar"><article class="comments-open"><p>{text}</p></article>{comments}</div>',
                 f'<div class="post"><p>{text}</p></div><div class="comments"><p>{"I agree with it. " * 60}</p></div>'):
        assert content_region.main_text(page, {"p": 0.01, "/p": 0.01}) == text.strip(), page


def test_nothing_of_an_article_is_lost():
    # made-up article texts; tags cost as much as on pages that have them in menus only
    costs = dict.fromkeys(["a", "/a", "ul", "/ul", "li", "/li", "table", "/table", "tr", "td", "figure", "/figure", "img"], 9.0)
    for inside, want in {
        '<h1>Short</h1><figure><img src="x"><figcaption>A dog</figcaption></figure><p>Text.</p>': "Short A dog Text.",
        '<p>See <a href="/x">this</a> one.</p><ul><li>One<li>Two</ul><p>End.</p>': "See this one. One Two End.",
        '<table><tr><td>A<td>B<tr><td>C</table>Z': "A B C Z",
        '<p class="notice">We use cookies<p>First.</p><p>Second.</p>': "First. Second.",
        '<p class="notice">We use <b>cookies</b><div>First.</div>': "First.",
        '<ul><li class="ad">Buy<ul><li>now</ul><li>Keep</ul>this': "Keep this",
        '<table><tr><td class="ad">Buy<table><tr><td>now</table><td>Keep</table>this': "Keep this",
        '<div><p class="ad">Buy</div>Keep': "Keep",
        '<a title="a > b" href=x>One</a> <img alt=\'x <p> y\'>two': "One two",
        '1 < 2 and <b title="it\'s">3</b> > 2': "1 < 2 and 3 > 2",
    }.items():
        page = f"<body><nav>Menu</nav><article>{inside}</article><div>Other stories.</div></body>"
        assert content_region.main_text(page, costs) == want


def test_archived_pages_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    rows = [(i, f"http://host{i % 3}.example.com/p?q={i % 4}", f"<p>page {i % 7}\r\n\r\n</p>") for i in range(40)]
    rows += [(50, None, None), (51, "not a url [", ""), (0, *rows[0][1:])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, key string")
    got = web_archive.archived_pages(spark, pages).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    payloads = {i: (html or "").encode() for i, _, html in rows}
    for r in got:
        first = min(i for i, p in payloads.items() if p == payloads[r.page_id])
        assert r.payload_bytes == len(payloads[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payloads[r.page_id]).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.html is None or r.html.encode() == payloads[r.page_id]
    assert web_archive.archived_pages(spark, pages.limit(0)).count() == 0


def test_a_url_finds_all_its_captures(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)  # one URL's captures reach over many blocks
    urls = ["http://a.example.com/", "http://a.example.com/x", "http://a.example.com/x?y", "http://b.example.com/x y"]
    pages = spark.createDataFrame([(i, urls[i % 4], f"page {i}") for i in range(80)], "page_id long, url string, html string")
    places = f"{tmp_path}/index", f"{tmp_path}/warc"
    index = web_archive.write_index(web_archive.write_archives(pages, places[1]), places[0])
    for i, url in enumerate(urls):
        asked = spark.createDataFrame([(url.upper(),), (url,), (None,), ("http://a.example.com/un",)], "url string")
        got = web_archive.captures_of(asked, index, *places).collect()
        assert sorted((r.page_id, r.html) for r in got) == [(n, f"page {n}") for n in range(i, 80, 4)]
