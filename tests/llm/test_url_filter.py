"""Verdicts against plain Python, on made-up URLs."""

from pyspark.sql import functions as F

from visitflow.llm import url_filter as U

URLS = [
    None, "", "no scheme", "http://", "http://a.net", "http://a.net/", "HTTP://A.NET/en/", "https://www.example.net/en/1?x=1",
    "https://example.net/de/", "http://notexample.com/de/1", "http://example.com/de/1", "http://x.example.com/de", "http://a.org/fr/#x",
    "http://ÄB.Example.org/FR/", "http://a.b?c://d/e", "ftp://h/p//q/?a=1#f?g", "x://y://z/1", "http://bad.info/p/?b=2&utm_source=q&a=1#top",
    "https://www.bad.info:443/p?a=1&b=2", "http://bad.info/p?a=1", "http://bad.info/P?a=1&b=2", "http://evil.example.net/en/7",
]
LISTED = ["http://bad.info/p?a=1&b=2", "http://evil.example.net/en/7", None, "http://unseen.info/", "http://bad.info/p?b=2&a=1"]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    head = rest.split("#")[0].split("?")[0]
    host, slash, path = head.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h + p), h + p, v) for v, h, p in U.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if "bad.info" in host and path.rstrip("/") == "/p" and "b=2" in url else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    pages = pages.union(pages.where("page_id = 1"))
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    got = sorted(tuple(r) for r in U.judge_urls(pages, listed).select("page_id", "host", "path", F.coalesce("rule", F.lit("-")), "verdict").collect())
    want = [(i, *(x or ("-" if n == 2 else x) for n, x in enumerate(expected(u)))) for i, u in enumerate(URLS)]
    assert got == sorted(want + [want[1]])


def test_full_filter_stays_exact(spark, monkeypatch):
    """With one word for all URLs every page passes the filter; the join still tells them apart."""
    monkeypatch.setattr(U, "MAX_WORDS", 1)
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.info/", F.col("id") % 1000).alias("url"))
    verdicts = U.judge_urls(pages, pages.where("page_id < 500"))
    assert {(r.page_id % 1000 < 500, r.verdict) for r in verdicts.collect()} == {(True, "block"), (False, "allow")}
    assert verdicts.count() == 3000


def test_nothing_listed_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.info/")], "page_id long, url string")
    assert [r.verdict for r in U.judge_urls(pages, pages.limit(0)).collect()] == ["allow"]
    assert U.judge_urls(pages.limit(0), pages).count() == 0
