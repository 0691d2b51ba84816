"""Article extraction from a crawl log: which articles, tags and text do these pages hold?

The crawl log is a table of fetches.  The latest successful fetch per URL is
chosen with a grouped maximum on (fetched_at, page_id) and joined back by
page_id, so each page's HTML crosses the network once.  Pages are parsed in
executor tasks (``mapInPandas``) by the lenient tree of
:mod:`bramble.functions.html`; listing blocks, pagination links and post
bodies are table columns from then on.  Following older-posts links is a
frontier walk of joins, one step per page of the longest chain, carrying
each chain's visited pages so that a loop ends the chain.
"""

from __future__ import annotations

import math

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.functions import html as H
from bramble.operators.ranking import global_row_number
from bramble.session import checkpoint_root, scratch_path
from bramble.sources.delimited import read_delimited, write_delimited
from bramble.sources.tables import read_table

# Origin of the blog whose article links the catalogue stores as paths.
DEFAULT_HOST = "https://blog.lumora.example"

LISTING_SCHEMA = "url string, position int, title string, link string, tags array<string>"
BODY_SCHEMA = "url string, page_id long, content_html string, content_text string"


def latest_pages_of(fetches: DataFrame) -> DataFrame:
    """Latest successful fetch per URL (ties by greater page_id) and the URL's fetch count."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    best = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_best"))
    winners = best.where(F.col("_best").isNotNull()).select("url", F.col("_best.page_id").alias("page_id"),
                                                           "n_fetches")
    pages = fetches.where(ok).select("page_id", "fetched_at", "html")
    return winners.join(pages, "page_id").select("url", "page_id", "fetched_at", "html", "n_fetches")


def crawl_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_pages_of(read_table(spark, data_dir, "crawled_pages"))


def _parse_listings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for url, source in zip(pdf["url"], pdf["html"]):
            for pos, (title, link, tags) in enumerate(H.listing_blocks(H.parse(source)), start=1):
                rows.append((url, pos, title, link, tags))
        yield pd.DataFrame(rows, columns=["url", "position", "title", "link", "tags"])


def _parse_pagination(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"url": pdf["url"], "next_url": [H.older_posts_link(H.parse(s)) for s in pdf["html"]]})


def _parse_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        bodies = [H.post_body(s, H.parse(s)) for s in pdf["html"]]
        yield pd.DataFrame({"url": pdf["url"], "page_id": pdf["page_id"], "content_html": [b[0] for b in bodies],
                            "content_text": [b[1] for b in bodies]})


def listings_of(pages: DataFrame) -> DataFrame:
    return pages.select("url", "html").mapInPandas(_parse_listings, LISTING_SCHEMA)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings_of(crawl_latest_pages(spark, data_dir))


def pagination_of(pages: DataFrame) -> DataFrame:
    return pages.select("url", "html").mapInPandas(_parse_pagination, "url string, next_url string")


def pagination_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagination_of(crawl_latest_pages(spark, data_dir))


def bodies_of(pages: DataFrame) -> DataFrame:
    return pages.select("url", "page_id", "html").mapInPandas(_parse_bodies, BODY_SCHEMA)


def extract_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner HTML and whitespace-collapsed visible text of the first post-content element per page."""
    return bodies_of(crawl_latest_pages(spark, data_dir)).where(F.col("content_html").isNotNull())


def chain_order_of(links: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """(start_url, depth, url) for every page reached from each chain start.

    When no page is the older-posts target of two pages, chains never merge
    and are ordered by pointer doubling in about log2(chain length) join
    rounds; otherwise the chains are walked one step per round.
    """
    links = links.select("url", "next_url").cache()
    known = links.select(F.col("url").alias("next_url"))
    edges = (links.join(known.withColumn("_known", F.lit(True)), "next_url", "left")
             .select("url", F.when(F.col("_known"), F.col("next_url")).alias("next_url")))
    merges = edges.where(F.col("next_url").isNotNull()).groupBy("next_url").count().where(F.col("count") > 1)
    if merges.isEmpty():
        return _chain_order_by_doubling(edges)
    return _chain_order_by_walking(links, checkpoint_every)


def _chain_order_by_doubling(edges: DataFrame) -> DataFrame:
    """Chain order when every page has at most one predecessor.

    Each page holds (anc, dist): the page ``dist`` steps ahead.  A round
    replaces it with its ancestor's ancestor, so after r rounds every page
    sees 2^r steps ahead or the chain's last page.  A chain is then the pages
    sharing a last page, ordered by their distance to it.  Pages on a cycle
    never reach a last page and, having no chain start, are not reported.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_pages = edges.count()
    state = edges.select("url", F.coalesce("next_url", "url").alias("anc"),
                         F.when(F.col("next_url").isNotNull(), 1).otherwise(0).alias("dist"),
                         F.col("next_url").isNull().alias("done"))
    for _ in range(max(1, math.ceil(math.log2(max(n_pages, 2)))) + 1):
        ahead = state.select(F.col("url").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2"),
                             F.col("done").alias("done2"))
        state = (state.join(ahead, "anc", "left")
                 .select("url",
                         F.when(F.col("done"), F.col("anc")).otherwise(F.col("anc2")).alias("anc"),
                         F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("dist2")).alias("dist"),
                         (F.col("done") | F.col("done2")).alias("done")))
        state = state.checkpoint(eager=True)
        if state.where(~F.col("done")).isEmpty():
            break
    ended = state.where(F.col("done")).select("url", F.col("anc").alias("last"), "dist")
    targets = edges.where(F.col("next_url").isNotNull()).select(F.col("next_url").alias("url"))
    starts = ended.join(targets, "url", "left_anti").select(F.col("url").alias("start_url"), "last",
                                                           F.col("dist").alias("start_dist"))
    return (ended.join(starts, "last")
            .select("start_url", (F.col("start_dist") - F.col("dist")).cast("int").alias("depth"), "url"))


def _chain_order_by_walking(links: DataFrame, checkpoint_every: int) -> DataFrame:
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.select("url", "next_url").cache()
    targets = links.where(F.col("next_url").isNotNull()).select(F.col("next_url").alias("url")).distinct()
    starts = links.select("url").join(targets, "url", "left_anti")
    frontier = starts.select(F.col("url").alias("start_url"), F.lit(0).alias("depth"), "url",
                             F.array("url").alias("seen"))
    out = frontier.select("start_url", "depth", "url")
    step = 0
    while True:
        nxt = (frontier.join(links, "url")
               .where(F.col("next_url").isNotNull() & ~F.array_contains("seen", F.col("next_url")))
               .join(links.select(F.col("url").alias("next_url")), "next_url", "left_semi")
               .select("start_url", (F.col("depth") + 1).alias("depth"), F.col("next_url").alias("url"),
                       F.concat("seen", F.array("next_url")).alias("seen")))
        step += 1
        if step % checkpoint_every == 0:
            nxt = nxt.checkpoint(eager=True)
            out = out.checkpoint(eager=True)
        else:
            nxt = nxt.cache()
        if nxt.isEmpty():
            break
        out = out.unionByName(nxt.select("start_url", "depth", "url"))
        frontier = nxt
    return out.select("start_url", F.col("depth").cast("int").alias("depth"), "url")


def pagination_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain_order_of(pagination_links(spark, data_dir))


def site_origin(url) -> F.Column:
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)


def article_body_attach(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Each catalogue row with the latest crawled page at host + link (null when not crawled)."""
    pages = crawl_latest_pages(spark, data_dir).select("url", "page_id", "fetched_at")
    arts = read_table(spark, data_dir, "article_catalogue").select(
        "article_id", "link", F.concat(F.lit(host), F.col("link")).alias("url"))
    return arts.join(pages, "url", "left").select("article_id", "link", "page_id", "fetched_at")


def article_table_of(pages: DataFrame) -> DataFrame:
    """One row per distinct listed link, numbered in (listing url, position) order, with its body."""
    pages = pages.cache()
    listed = listings_of(pages).where(F.col("link").isNotNull())
    first = (listed.groupBy("link")
             .agg(F.min(F.struct("url", "position", "title", "tags")).alias("_f"))
             .select("link", F.col("_f.url").alias("listing_url"), F.col("_f.position").alias("position"),
                     F.col("_f.title").alias("title"), F.col("_f.tags").alias("tags")))
    numbered = global_row_number(first, ["listing_url", "position"], "id")
    bodies = bodies_of(pages).select(F.col("url").alias("body_url"), "content_html", "content_text")
    matched = numbered.withColumn("body_url", F.concat(site_origin(F.col("listing_url")), F.col("link")))
    return (matched.join(bodies, "body_url", "left")
            .select(F.col("id").cast("bigint").alias("id"), "title", "link", "tags", "content_html", "content_text"))


def scraped_article_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the extracted article table as delimited text (tags as JSON arrays) and return it as read back."""
    table = article_table_of(crawl_latest_pages(spark, data_dir))
    path = out_path or scratch_path(spark, "scraped-articles")
    write_delimited(table.withColumn("tags", F.to_json("tags")), path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("link", T.StringType()), T.StructField("tags", T.StringType()),
                           T.StructField("content_html", T.StringType()),
                           T.StructField("content_text", T.StringType())])
    back = read_delimited(spark, path, schema)
    return back.withColumn("tags", F.from_json("tags", "array<string>"))


CATALOGUE_EXPORT_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("tags_json", T.StringType()),
    T.StructField("content_text", T.StringType())])


def catalogue_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = read_table(spark, data_dir, "article_catalogue")
    return arts.select("article_id", "title", "link", F.to_json("tags").alias("tags_json"), "content_text")


def article_catalogue_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the catalogue as UTF-8 delimited text and check that reading it back yields the same rows."""
    rows = catalogue_export_rows(spark, data_dir)
    path = out_path or scratch_path(spark, "catalogue-export")
    write_delimited(rows, os.path.join(path, "catalogue"))
    back = read_delimited(spark, os.path.join(path, "catalogue"), CATALOGUE_EXPORT_SCHEMA)
    missing = rows.exceptAll(back).limit(1).count() + back.exceptAll(rows).limit(1).count()
    if missing:
        raise ValueError("the exported catalogue does not read back unchanged")
    return back


CRAWL_LATEST_PAGES_SQL = """
WITH ok AS (SELECT * FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok),
n AS (SELECT url, count(*) AS n_fetches FROM crawled_pages GROUP BY url)
SELECT r.url, r.page_id, r.fetched_at, r.html, n.n_fetches FROM r JOIN n USING (url) WHERE rn = 1
"""

ARTICLE_BODY_ATTACH_SQL = """
WITH l AS (""" + CRAWL_LATEST_PAGES_SQL + """)
SELECT a.article_id, a.link, l.page_id, l.fetched_at
FROM article_catalogue a LEFT JOIN l ON l.url = 'https://blog.lumora.example' || a.link
"""

ARTICLE_CATALOGUE_EXPORT_SQL = """
SELECT article_id, title, link, CAST(to_json(tags) AS VARCHAR) AS tags_json, content_text FROM article_catalogue
"""
