"""Main texts of made-up pages and verdicts about made-up urls."""

import pytest

from gasaudit.llm import html_text
from gasaudit.llm.html_text import Page, extract_text
from gasaudit.llm.url_filters import judge_urls


def test_article_text_without_templates(spark):
    box = "<div><p>Follow us everywhere</p></div>"
    pages = [(i, f"http://a.example/{i}", f"<body>{box}<p>Own text {i} &amp; more</p></body>", i) for i in range(30)]
    pages += [
        (100, "http://b.example/", "<header>Top</header><article><h1>A</h1><p>one <i>two</i>\n three<p>x<br>y<div class='ad'>buy</div></article><p>out", 0),
        (101, None, "<nav>menu</nav>plain &lt; text<script>var t='</p>';</script><div id='comments'>me too</div><foot", 0),
        (102, "no scheme", None, 0),
        (102, "no scheme", "", 0),
    ]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, main_text long")).collect()
    text = {r["page_id"]: r["main_text_"] for r in rows}
    assert len(rows) == len(pages)
    assert all(text[i] == f"Own text {i} & more" for i in range(30))
    assert text[100] == "A\none two three\nx y" and text[101] == "plain < text" and text[102] == ""


def test_whole_parts_stay_whatever_their_class():
    assert Page('<body class="right-sidebar"><p>Story</p><div class="right-sidebar">Links</div></body>').text(set()) == "Story"
    assert Page('<body><article class="post no-comments"><p>Story</p></article></body>').text(set()) == "Story"
    assert Page('<p>Story</p><div id="comments"><article class="post">Me too</article></div>').text(set()) == "Story"


def test_story_beside_marked_teasers_stays():
    story, card = "A long story. " * 20, "<article><h3>Teaser</h3></article>"
    for page in (f"<main><p>{story}</p>{card}</main><p>out</p>", f"<div><p>{story}</p></div>{card}"):
        assert Page(page).text(set()) == f"{story.strip()}\nTeaser"
    assert Page(f"<main><p>Date</p><article><p>{story}</p></article></main>").text(set()) == story.strip()


def test_an_element_that_holds_the_article_stays_whatever_its_class():
    story = "A long story. " * 20
    links, cards = "<a href='/x'>Another story</a>", "<article>Card</article>"
    for page in (
        f'<div class="content-sidebar-wrap"><main><article><p>{story}</p></article></main><div class="sidebar">{cards}</div></div>',
        f"<form action='/'><div><p>{story}</p></div><p class='cookie-notice'>We use cookies.</p></form>",
        f'<div class="has-sidebar"><p>{story}</p></div><div id="comments"><article>{story * 3}</article></div>',
        f'<main><p>{story}</p><form>Your name</form><div class="comments"><p>{story * 3}</p></div></main>',
        f'<p>{story}</p><div class="sidebar">{cards}</div>',
        f'<article><p>{story}</p><div class="related-posts">{links * 3}</div><div class="related ads"><p>Buy this</p></div></article>',
    ):
        assert Page(page).text(set()) == story.strip(), page
    page = f'<article><p>{story}</p><div class="related-work"><h2>Related work</h2><p>Others wrote, as {links} says.</p></div></article>'
    assert Page(page).text(set()) == f"{story.strip()}\nRelated work\nOthers wrote, as Another story says."


def test_an_empty_table_of_pages(spark):
    assert extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string"), [("block", "a.org", "/")]).count() == 0


@pytest.mark.parametrize("host_digests", [1000, 0])
def test_templates_of_small_and_large_hosts(spark, monkeypatch, host_digests):
    monkeypatch.setattr(html_text, "HOST_DIGESTS", host_digests)
    monkeypatch.setattr(html_text, "MANY_PAGES", 30)
    box, cell = "<div><p>Follow us everywhere</p></div>", "<table><tr><td>Yes</td><td>{}</td></tr></table>"
    pages = [(f"http://small.example/{i}", f"{box}<p>Own text {i}</p>", f"Own text {i}") for i in range(5)]
    pages += [
        (f"http://large.example/{i}", (box if i < 40 else "") + f"<p>Text {i}</p>" + (cell.format(i) if i < 40 else ""),
         f"Text {i}" + (f"\nYes\n{i}" if i < 40 else ""))
        for i in range(300)
    ]
    rows = extract_text(spark.createDataFrame(pages, "url string, html string, digests string")).collect()
    assert len(rows) == len(pages)
    assert all(r["main_text"] == r["digests"] for r in rows)


def test_longest_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/")]
    urls = {
        "http://BAD.com/x/1?q": ("bad.com/x/", "block"), "http://www.bad.com/x/": ("www.bad.com/x/", "allow"),
        "http://notbad.com/x/": ("com/", "allow"), "http://bad.com": (None, "block"), "bad.com/x/": (None, "block"),
        None: (None, "block"), "http://a.org/com/": (None, "block"),
    }
    rows = [(u, i) for i, u in enumerate(urls)] + [(f"http://h{i}.org/{i}/", i) for i in range(500)]
    judged = judge_urls(spark.createDataFrame(rows, "url string, host int"), rules, otherwise="block").collect()
    assert len(judged) == len(rows)
    for r in judged:
        assert (r["rule"], r["verdict"]) == urls.get(r["url"], (None, "block")), r
