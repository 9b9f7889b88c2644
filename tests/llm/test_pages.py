"""Main text of web pages, and archives read back; all pages are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest

from connwatch.llm.main_text import main_text, with_main_text
from connwatch.llm.warc import EMPTY_FRAME, page_of, read_archives, record_uri, write_archives

LONG = "This paragraph is long enough, with commas, to look like the text of an article about nothing in particular."
PAGES = "page_id long, url string, html string, text string, length string"


@pytest.mark.parametrize("html, text", [
    ("", ""), (None, ""), ("just text", "just text"), ("a &lt;b&gt; &amp;amp; &#233;&nbsp;c", "a <b> &amp; é c"),
    (f"<body><nav><p>Menu, menu, menu</p></nav><article><h1>Title</h1><p>One<br>two <b>th</b>ree<p>{LONG}</article>"
     "<footer>foot</footer>", f"Title\n\nOne two three\n\n{LONG}"),
    (f"<div id=top class='site-header'>x</div><div class=content><p>{LONG}</p><p>Short.</p><div class=ad-box><p>{LONG}</p></div>"
     f"<ul><li>first<li>second</ul></div><div id=comments><p>{LONG} {LONG} {LONG}</p></div>", f"{LONG}\n\nShort.\n\nfirst\n\nsecond"),
    (f"<main><div class=cookie-notice>We use cookies</div><section><p>{LONG}</p></section><section><h2>B</h2><p>Tiny</p></section>"
     f"<form>Sign up <input></form></main><aside><p>{LONG}{LONG}</p></aside>", f"{LONG}\n\nB\n\nTiny"),
    (f"<article><p>{LONG}</p><script>var a = '<p>no</p>';</script><!-- <p>no</p> --><style>p {{}}</style><p>End</p>"
     f"<section class=comments><article class=comment><p>{LONG}</p></article></section></article>", f"{LONG}\n\nEnd"),
    ("<article><p>Cut off <b>he", "Cut off he"), ("<article><p>Cut off <a hre", "Cut off"), ("<p>1 < 2 and <> 3", "1 < 2 and <> 3"),
    (f"<table><tr><td>{LONG}</td><td>cell</td></tr><tr><td>row</td></tr></table>", f"{LONG} cell\n\nrow"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (f"<form id=aspnetForm><div><p>{LONG}</p><p>End</p></div></form><footer>foot</footer>", f"{LONG}\n\nEnd"),
    (f"<form action=x><div class=menu>Home</div><article><p>{LONG}</p></article></form>", LONG),
    (f"<div class='page has-sidebar'><div><p>{LONG}</p></div><div class=sidebar><p>Side</p></div></div>", LONG),
    (f"<main><div class=with-menu><p>{LONG}</p></div></main>", LONG),
    (f"<div><p>{LONG}</p></div><div class=comments><p>{LONG * 5}</p></div><form><p>Search</p></form>", LONG),
])
def test_what_holds_most_of_the_page_is_no_side_part(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (f"<div><div class=text><p>{LONG}</p><p>{LONG}</p></div><div>Short closing words.</div></div>", f"{LONG}\n\n{LONG}\n\nShort closing words."),
    (f"<div><div>{LONG}</div><div><a href=x>More</a> <a href=y>Next</a></div><div class=share>Share</div></div>", LONG),
    (f"<article><p>{LONG}</p><div class=social-history><p>The guilds met, and voted.</p></div></article>", f"{LONG}\n\nThe guilds met, and voted."),
    (f"<article><p>{LONG}</p><div class=social-links-below><a href=x>Post it</a></div><div class='newsletter-box x'>Join us</div></article>", LONG),
    (f"<main><section id=ad-campaigns-of-1920><h2>Posters</h2><p>{LONG}</p></section><div class=ad-box>Buy</div></main>", f"Posters\n\n{LONG}"),
    (f"<table><tr><td><div>{LONG}</div><div>End</div></td></tr></table>", f"{LONG}\n\nEnd"),
])
def test_short_parts_and_telling_classes_stay(html, text):
    assert main_text(html) == text


def test_articles_keep_what_stands_beside_them():
    parts = f"<article><p>{LONG * 3}</p></article><article><p>Second</p></article><article class=comment><p>{LONG}</p></article>"
    assert main_text(f"<main><header><h1>Title</h1></header><p>Lead</p>{parts}</main>") == f"Title\n\nLead\n\n{LONG * 3}\n\nSecond"


def test_deep_and_long_pages():
    assert main_text("<div>" * 50_000 + "<p>deep</p>") == "deep"
    assert len(main_text("<article>" + f"<p>{LONG}</p>" * 20_000)) == 20_000 * (len(LONG) + 2) - 2
    assert main_text("<" * 100_000).count("<") == 100_000


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, None, None, "x", "y"), (None, "u", "<p>a", "x", "y"), (1, None, None, "x", "y")], PAGES)
    assert sorted(map(str, with_main_text(pages).collect())) == sorted([
        "Row(page_id=1, url=None, text='', n_chars=0)"] * 2 + ["Row(page_id=None, url='u', text='a', n_chars=1)"])
    assert with_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("copies", [0, 1, 60])
def test_archives_return_every_page(spark, work, copies):
    """With few pages there is no dictionary; with more there is one."""
    bodies = [None, "", "short", "short", "é" * 50, "é" * 50, "é" * 49, "é" * 49, LONG + "\r\n\r\n" + EMPTY_FRAME, "x" * 3_000_000]
    bodies += [f"<p>{LONG} {i * i}</p>" * (i % 9 + 1) for i in range(copies * 10)]
    rows = [(5 * i - 7, None if i % 3 else f"http://a.example/ {i}\n", html, "x", "y") for i, html in enumerate(bodies)] if copies else []
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{work}/archives")
    got = {r.page_id: r for r in read_archives(spark, f"{work}/archives", payloads=True).collect()}
    assert len(got) == len(rows)
    first: dict[str, int] = {}
    for page_id, url, html, *_ in rows:
        r, body = got[page_id], (html or "").encode()
        original = first.setdefault(html, page_id) if len(body) >= 100 else page_id
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert r.payload == (body if original == page_id else None)
        assert r.url == (url and url.replace(" ", "%20").replace("\n", "%0A"))


@pytest.mark.parametrize("page_id", [0, 1, -1, 2**63 - 1, -2**63, 2**52, 2**52 - 1])
def test_record_uris_hold_page_ids(page_id):
    assert page_of(record_uri(page_id)) == page_id
