"""Article text from whole pages; the markup is made up for the test."""

import re
from html import unescape

from visitflow.llm.page_text import extract_pages, page_texts
from visitflow.sources.tables import read_table


def test_pages_with_an_article_element(spark, sf001):
    pages = {r.page_id: r.html for r in read_table(spark, sf001, "pages").collect()}
    got = extract_pages(spark, sf001).collect()
    assert len(got) == len(pages)
    for r in got:
        inner = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " " if "br" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


def page(n, body, left="Home About", extra=""):
    return f"""<html><head><title>T{n}</title></head><body><div class="top-menu">{left}</div><div id=c1>Short {n}</div>
    <div class='text'>{body}<div class="comments"><p>First!</p></div>{extra}</div><div class="cookie-notice">We use cookies</div></body></html>"""


def test_templates_without_an_article_element(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"<p>Body &lt;{i}&gt;  of\n the <i>page</i></p><ul><li>one<li>two</ul>" + "long text " * 20), "x") for i in range(5)]
    rows += [(10, None, None, "x"), (11, "nohost", "", "x"), (12, "http://b.example", "plain &amp; simple", "x"), (13, "http://b.example/x", "<p>open <b>bold<br>line<script>var a='</p>';", "x")]
    rows += [(14, "http://c.example", "<main>kept</main> dropped", "x"), (14, "http://c.example", "<main>kept</main> dropped", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.text) for r in page_texts(df).collect())
    long = " ".join(["long text"] * 20)
    assert got[:5] == [(i, f"Body <{i}> of the page\n\none\n\ntwo\n\n{long}") for i in range(5)]
    assert got[5:] == [(10, ""), (11, ""), (12, "plain & simple"), (13, "open bold line"), (14, "kept"), (14, "kept")]
    assert page_texts(df.limit(0)).count() == 0


def test_furniture_words_in_the_names_of_whole_pages(spark):
    text = "<p>" + "kept text " * 9 + "</p>"
    bodies = [
        f'<html class="nav-open"><body class="home has-sidebar"><article class="post comments-open">{text}</article></body></html>',
        f'<body><div class="page has-sidebar"><main class="menu">{text}<div class="share">cut</div></main></div>end</body>',
        f'<body><div id="menu-page"><div class="related"><article>{text}</article></div></div>end</body>',
        f'<body><div class="has-sidebar"><div class="text share-on">{text}</div><div class="sidebar">cut</div></div></body>',
        f'<body><div class="text">{text}</div><div class="comments">{"cut " * 900}</div></body>',
        f'<body><article>{text}</article><div class="related"><article>{"cut " * 900}</article></div></body>',
    ]
    df = spark.createDataFrame([(i, f"http://{i}.example/", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(df).collect()} == dict.fromkeys(range(6), ("kept text " * 9).strip())


def test_text_that_a_host_repeats(spark):
    legal = '<div class="legal"><p>All rights belong to us, whatever you read here.</p><div class="more">'
    rows = [(i, f"http://a.example/{i}", f"<body><article><p>Story {i}</p>{legal}<p>Part two of {i}</p></div></div></article></body>") for i in range(4)]
    # One page at several addresses is no template.
    rows += [(i, f"http://b.example/{i}", "<body><article><div class='text'>One story</div></article></body>") for i in range(4, 8)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\n\nPart two of {i}" if i < 4 else "One story" for i in range(8)}


def test_headers_quotes_and_tags_without_end(spark):
    bodies = {
        "<body><header>My Site</header><p>Story</p></body>": "Story",
        "<header>Site</header><article><header><h1>Title</h1></header><p>Story</p></article>": "Title\n\nStory",
        "<p title=Bob's>One</p><p title=\"a > b\">Two</p><p title = 'it\">'>Three</p>": "One\n\nTwo\n\nThree",
        "<p>Story</p>" + "<a " * 100_000: "Story",
        "<p>Story</p>" + "<!" * 100_000: "Story",
        "<p>1 < 2</p><p class=\"x>Open</p>": "1 < 2\n\nOpen",
    }
    df = spark.createDataFrame([(i, f"http://{i}.example/", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert [r.text for r in page_texts(df).orderBy("page_id").collect()] == list(bodies.values())
