"""HTML extraction rules on made-up pages, latest fetches and joins against SQL, chain walks and exports."""

from __future__ import annotations

from bramble.functions import html as H
from bramble.plans import scraping as S
from tests.oracle import assert_matches

# A made-up listing page with an unclosed paragraph, entities, a script holding '</p>' and two pagination navs.
LISTING = """<html><head><script>var s = '</p>'; if (a < b) {}</script></head><body>
<article class="post"><h2><a href="/blog/one-1/"> Fish &amp; Chips </a></h2><p>teaser
<footer class="post-meta"><a href="/author/x/">X</a> <a href="/tag/python/">Python</a>
<a href="/tag/data/">Data &amp; More</a></footer></article>
<article class="post other"><a href="/blog/two-2/">Two</a></article>
<article class="draft"><a href="/blog/no/">No</a></article>
<nav class="pagination"><a class="newer-posts" href="/p/1/">newer</a><a class="older-posts" href="/p/3/">older</a></nav>
<nav class="pagination"><a class="older-posts" href="/p/99/">older</a></nav>
</body></html>"""

BODY = """<html><body><div class="post-content"><p>First <b>bold</b></p><script>x = '</p>'</script>
<p>Second &eacute;</p></div><div class="post-content">later</div></body></html>"""


def test_listing_blocks():
    root = H.parse(LISTING)
    assert H.listing_blocks(root) == [("Fish & Chips", "/blog/one-1/", ["Python", "Data & More"]),
                                      ("Two", "/blog/two-2/", [])]
    assert H.older_posts_link(root) == "/p/3/"
    assert H.older_posts_link(H.parse("<nav class='pagination'><a href='/x'>x</a></nav>")) is None
    assert H.older_posts_link(H.parse("<p>no nav</p>")) is None


def test_post_body():
    html, text = H.post_body(BODY, H.parse(BODY))
    assert html.startswith("<p>First <b>bold</b></p><script>") and html.endswith("<p>Second &eacute;</p>")
    assert text == "First bold Second é"
    assert H.post_body("<p>none</p>", H.parse("<p>none</p>")) == (None, None)


def test_latest_pages_and_attach_match_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_matches(S.crawl_latest_pages(spark, data_dir), S.CRAWL_LATEST_PAGES_SQL, data_dir)
        assert_matches(S.article_body_attach(spark, data_dir), S.ARTICLE_BODY_ATTACH_SQL, data_dir)


def test_chain_walk_handles_loops_and_merges(spark):
    links = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", None), ("x", "b"), ("p", "q"), ("q", "r"), ("r", "q"), ("s", "gone"),
         ("l1", "l2"), ("l2", "l1")], "url string, next_url string")
    got = sorted(tuple(r) for r in S.chain_order_of(links, checkpoint_every=2).collect())
    assert got == sorted([("a", 0, "a"), ("a", 1, "b"), ("a", 2, "c"), ("x", 0, "x"), ("x", 1, "b"), ("x", 2, "c"),
                          ("p", 0, "p"), ("p", 1, "q"), ("p", 2, "r"), ("s", 0, "s")])


def test_chain_doubling_matches_walking(spark):
    # made-up pages: a long chain, a one-page chain, a link to an uncrawled page, and a pure cycle
    chain = [(f"c{i}", f"c{i + 1}") for i in range(37)] + [("c37", None)]
    rows = chain + [("solo", None), ("s", "gone"), ("l1", "l2"), ("l2", "l1")]
    links = spark.createDataFrame(rows, "url string, next_url string")
    got = sorted(tuple(r) for r in S.chain_order_of(links).collect())
    walked = sorted(tuple(r) for r in S._chain_order_by_walking(links, 4).collect())
    assert got == walked
    assert ("c0", 37, "c37") in got and ("solo", 0, "solo") in got and ("s", 0, "s") in got
    assert not any(r[2] in ("l1", "l2") for r in got)


def test_chain_order_matches_walking_on_crawl(spark, sf001):
    links = S.pagination_links(spark, sf001)
    assert sorted(map(tuple, S.chain_order_of(links).collect())) == sorted(
        map(tuple, S._chain_order_by_walking(links, 8).collect()))


def test_extraction_covers_every_listing(spark, sf001):
    pages = S.crawl_latest_pages(spark, sf001)
    listings = S.listings_of(pages).toPandas()
    n_blocks = sum(h.count('<article class="post"') for h in pages.toPandas()["html"])
    assert len(listings) == n_blocks
    table = S.scraped_article_table(spark, sf001).toPandas()
    assert table["link"].is_unique
    assert sorted(table["id"]) == list(range(1, len(table) + 1))
    assert set(table["link"]) == set(listings["link"].dropna())


def test_catalogue_export_reads_back(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_matches(S.article_catalogue_export(spark, data_dir), S.ARTICLE_CATALOGUE_EXPORT_SQL, data_dir)
