"""Small landed-feed tables built inside tests."""

import datetime as dt

from retail_star.sources.tables import CRAWL_RUNS, PRODUCT_FEED, STORE_FEED

START = dt.datetime(2024, 3, 1, 12, 0, 0)


def crawl_runs(spark, runs):
    """runs: (crawl_id, feed, max_pages, categories[, started_at])."""
    rows = []
    for r in runs:
        started = r[4] if len(r) > 4 else START
        rows.append((r[0], r[1], started, 35.7, 51.4, r[2], 20, r[3]))
    return spark.createDataFrame(rows, CRAWL_RUNS)


def store_feed(spark, crawl_id, pages):
    """pages: (page, status, body)."""
    rows = [(1000 * crawl_id + i, crawl_id, p, s, START, b) for i, (p, s, b) in enumerate(pages)]
    return spark.createDataFrame(rows, STORE_FEED)


def product_feed(spark, crawl_id, pages):
    """pages: (category, page, status, body)."""
    rows = [(1000 * crawl_id + i, crawl_id, c, p, s, START, b) for i, (c, p, s, b) in enumerate(pages)]
    return spark.createDataFrame(rows, PRODUCT_FEED)
