"""Landed feed pages: selection, parsing, stop rules and kept elements.

A *feed* is what one crawl run read in order: the whole store list of a store
run, or one requested category of a product run. Pages are read from 0 up to
the run's budget, and reading stops at the first page that is missing or
failed, or at the first malformed element before it. Read page by page that
is a sequential loop; here every stop is a position ``(page, pos)`` and a feed
keeps what lies before its smallest stop, so the whole computation is
set-based:

1. ``select_pages``   joins responses to their runs' feeds (budget, category).
2. ``parse_pages``    parses each body once, per row, into a narrow page record
                      with its elements already extracted; bodies are never
                      shuffled.
3. ``page_records``   removes re-sent copies, spread evenly by page.
4. ``with_stops``     finds each feed's stop from page marks alone: numbers and
                      reasons, never elements. Only these come together per feed,
                      so a run with very many pages is still a small group.
5. ``kept_elements``  explodes the elements before the stop, page by page;
   ``feed_stops``     reports the stop and kept counts per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions import json_values as J
from retail_star.session import written

STORES = "stores"
PRODUCTS = "products"

# Where each feed's record list sits inside a response body.
LIST_PATH = {STORES: "$.data.finalResult", PRODUCTS: "$.items"}
# Columns that identify one feed of a run.
FEED_KEYS = {STORES: ["crawl_id"], PRODUCTS: ["crawl_id", "category"]}
# What the stop rules look at.
PAGE_MARKS = ["page", "fetch_id", "max_pages", "reason", "bad_pos", "list_length"]

def feeds(crawl_runs: DataFrame, feed: str) -> DataFrame:
    """One row per feed of the runs of one kind.

    Store runs have one feed (category NULL, rank 0). Product runs have one
    feed per distinct requested category, ranked by its first position in the
    run's list (1-based; case and spaces count).
    """
    runs = crawl_runs.where(F.col("feed") == feed)
    base = ["crawl_id", "started_at", "max_pages"]
    if feed == STORES:
        return runs.select(*base, F.lit(None).cast("string").alias("category"),
                           F.lit(0).alias("category_rank"))
    listed = runs.select(*base, "categories", F.explode(F.array_distinct("categories")).alias("category"))
    return listed.select(*base, "category",
                         F.array_position("categories", F.col("category")).cast("int").alias("category_rank"))


def select_pages(feed_rows: DataFrame, crawl_runs: DataFrame, feed: str) -> DataFrame:
    """Responses each run asked for: its own feed, pages 0..max_pages-1, requested categories.

    Responses of unknown runs, of runs of the other kind, of unrequested
    categories or beyond the budget are dropped. Re-sent copies are still here.
    """
    if feed == STORES:
        feed_rows = feed_rows.withColumn("category", F.lit(None).cast("string"))
    f = feeds(crawl_runs, feed)
    keys = FEED_KEYS[feed]
    return (feed_rows.join(f.select(*keys, "category_rank", "max_pages", "started_at"), keys)
            .where((F.col("page") >= 0) & (F.col("page") < F.col("max_pages"))))


def _store_element(e: Column, i: Column) -> Column:
    data = J.get(e, "$.data")
    malformed = ~J.is_object(e) | (data.isNotNull() & ~J.is_object(data))
    return F.struct(
        i.cast("int").alias("pos"),
        malformed.alias("malformed"),
        J.id_text(J.get(data, "$.id")).alias("storeId"),
        J.text(J.get(data, "$.title")).alias("storeName"),
        J.number_or_numeric_text(J.get(data, "$.lat")).alias("lat"),
        J.number_or_numeric_text(J.get(data, "$.long")).alias("lon"),
        J.text(J.get(data, "$.vendor_type")).alias("vendor_type"),
    )


def _product_element(e: Column, i: Column) -> Column:
    price, discount = J.get(e, "$.price"), J.get(e, "$.discount_percent")
    percent = F.try_variant_get(discount, "$", "bigint")
    return F.struct(
        i.cast("int").alias("pos"),
        (~J.is_object(e)).alias("malformed"),
        J.id_text(J.get(e, "$.id")).alias("productId"),
        J.text(J.get(e, "$.title")).alias("name"),
        J.coerce_price(price).alias("price"),
        J.is_present(price).alias("has_price"),
        F.when((J.kind(discount) == "BIGINT") & percent.between(1, 100), percent).cast("int").alias("advertised_percent"),
    )


ELEMENT = {STORES: _store_element, PRODUCTS: _product_element}


def parse_pages(pages: DataFrame, feed: str, with_elements: bool = True) -> DataFrame:
    """Classify every response and extract its elements; row by row, never failing.

    Adds ``is_json`` (exactly one JSON value), ``list_length`` (elements when
    the list is an array), ``reason`` (why the page fails: status, not_json,
    no_list or empty, checked in that order; NULL when usable), and with
    ``with_elements`` an array of narrow element structs plus ``bad_pos``, the
    position of the first malformed element. The body column is dropped.
    """
    doc = J.parse_body(F.col("body"))
    staged = pages.withColumn("_doc", doc)
    lst = F.try_variant_get(F.col("_doc"), LIST_PATH[feed], "array<variant>")
    is_json = F.col("_doc").isNotNull()
    staged = (staged
              .withColumn("is_json", is_json)
              .withColumn("_list", F.when(F.col("is_json"), lst))
              .withColumn("list_length", F.when(F.col("_list").isNotNull(), F.size("_list")).cast("int"))
              .withColumn("reason",
                          F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
                          .when(~F.col("is_json"), F.lit("not_json"))
                          .when(F.col("_list").isNull(), F.lit("no_list"))
                          .when(F.col("list_length") == 0, F.lit("empty"))))
    if with_elements:
        staged = staged.withColumn(
            "elements", F.when(F.col("reason").isNull(), F.transform("_list", ELEMENT[feed])))
        first_bad = F.array_position(F.transform("elements", lambda x: x["malformed"]), True)
        staged = staged.withColumn("bad_pos", F.when(first_bad > 0, (first_bad - 1).cast("int")))
    return staged.drop("_doc", "_list", "body")


def flatten_pages(feed_rows: DataFrame, feed: str) -> DataFrame:
    """Every element of every response's list, one row each, with no stop rule applied.

    Columns: fetch_id, crawl_id, category, page, pos, malformed and the
    element fields of the feed (store or product).
    """
    if feed == STORES and "category" not in feed_rows.columns:
        feed_rows = feed_rows.withColumn("category", F.lit(None).cast("string"))
    parsed = parse_pages(feed_rows, feed)
    return parsed.select("fetch_id", "crawl_id", "category", "page", F.explode("elements").alias("e")).select(
        "fetch_id", "crawl_id", "category", "page", "e.*")


def flatten_store_pages(store_feed: DataFrame) -> DataFrame:
    return flatten_pages(store_feed, STORES)


def flatten_product_pages(product_feed: DataFrame) -> DataFrame:
    return flatten_pages(product_feed, PRODUCTS)


def page_records(feed_rows: DataFrame, crawl_runs: DataFrame, feed: str) -> DataFrame:
    """Selected and parsed responses without copies."""
    return distinct_pages(parse_pages(select_pages(feed_rows, crawl_runs, feed), feed), feed)


def distinct_pages(parsed: DataFrame, feed: str) -> DataFrame:
    """Parsed responses without copies, hash-partitioned by feed and page."""
    keys = [*FEED_KEYS[feed], "page"]
    return parsed.repartition(*keys).dropDuplicates([*keys, "fetch_id"])


def with_stops(records: DataFrame, feed: str) -> DataFrame:
    """The marks of every page with its feed's stop and the number of elements kept from it.

    The stop is the first, in (page, pos) order, of: a missing page (the first
    gap in 0..max_pages-1), a failed page (pos 0) or a malformed element.
    Elements are left behind before pages are brought together by feed. Adds
    ``stop_page``, ``stop_pos``, ``stop_reason`` (all NULL when the feed reads to its budget)
    and ``kept`` (elements of this page before the stop).
    """
    keys = FEED_KEYS[feed]
    by_page = Window.partitionBy(*keys).orderBy("page")
    whole = Window.partitionBy(*keys)
    failed = F.when(F.col("reason").isNotNull(),
                    F.struct(F.col("page").alias("p"), F.lit(0).alias("q"), F.col("reason").alias("r")))
    bad = F.when(F.col("reason").isNull() & F.col("bad_pos").isNotNull(),
                 F.struct(F.col("page").alias("p"), F.col("bad_pos").alias("q"), F.lit("malformed").alias("r")))
    marks = records.select(*keys, *PAGE_MARKS)
    ranked = marks.withColumn("_n", F.dense_rank().over(by_page))
    gap = F.when(F.col("page") != F.col("_n") - 1, F.col("_n") - 1)
    staged = (ranked.withColumn("_failed", F.min(failed).over(whole))
              .withColumn("_bad", F.min(bad).over(whole))
              .withColumn("_gap", F.min(gap).over(whole))
              .withColumn("_landed", F.max("_n").over(whole)))
    missing_page = F.coalesce(F.col("_gap").cast("int"),
                              F.when(F.col("_landed") < F.col("max_pages"), F.col("_landed").cast("int")))
    missing = F.when(missing_page.isNotNull(),
                     F.struct(missing_page.alias("p"), F.lit(0).alias("q"), F.lit("missing").alias("r")))
    stopped = staged.withColumn("_stop", F.least(F.col("_failed"), F.col("_bad"), missing))
    stop_page, stop_pos = F.col("_stop.p").cast("int"), F.col("_stop.q").cast("int")
    kept = (F.when(stop_page.isNull() | (F.col("page") < stop_page), F.coalesce("list_length", F.lit(0)))
            .when(F.col("page") == stop_page, stop_pos)
            .otherwise(F.lit(0)))
    return (stopped.withColumn("stop_page", stop_page).withColumn("stop_pos", stop_pos)
            .withColumn("stop_reason", F.col("_stop.r"))
            .withColumn("kept", F.greatest(kept, F.lit(0)).cast("int"))
            .drop("_n", "_failed", "_bad", "_gap", "_landed", "_stop"))


def feed_stops(records: DataFrame, crawl_runs: DataFrame, feed: str) -> DataFrame:
    """Where each feed stops and what it kept; one row per feed, including feeds with no page.

    Columns: feed keys, category_rank, max_pages, started_at, stop_page,
    stop_pos, reason (stop_pos 0 for page-level reasons), kept_pages and
    kept_elements. A feed with no landed page stops at page 0 as missing.
    """
    keys = FEED_KEYS[feed]
    per_feed = with_stops(records, feed).groupBy(*keys).agg(
        F.first("stop_page").alias("stop_page"), F.first("stop_pos").alias("stop_pos"),
        F.first("stop_reason").alias("reason"),
        F.count(F.when(F.col("kept") > 0, 1)).cast("int").alias("kept_pages"),
        F.sum("kept").cast("bigint").alias("kept_elements"))
    all_feeds = feeds(crawl_runs, feed).select(*keys, "category_rank", "max_pages", "started_at")
    joined = all_feeds.join(per_feed, keys, "left")
    empty = F.col("kept_pages").isNull()
    no_pages = empty & (F.col("max_pages") > 0)
    out = joined.select(
        *keys, "category_rank", "max_pages", "started_at",
        F.when(no_pages, F.lit(0)).otherwise(F.col("stop_page")).alias("stop_page"),
        F.when(no_pages, F.lit(0)).otherwise(F.col("stop_pos")).alias("stop_pos"),
        F.when(no_pages, F.lit("missing")).otherwise(F.col("reason")).alias("reason"),
        F.coalesce("kept_pages", F.lit(0)).alias("kept_pages"),
        F.coalesce("kept_elements", F.lit(0)).cast("bigint").alias("kept_elements"))
    if feed == STORES:
        out = out.withColumn("category", F.lit(None).cast("string"))
    return out


def kept_elements(records: DataFrame, feed: str) -> DataFrame:
    """One row per element read before its feed's stop, with its page and position.

    Elements of the stop page that precede a malformed element are kept.
    Columns: crawl_id, category, category_rank, started_at, page, fetch_id and
    the element fields.
    """
    page = [*FEED_KEYS[feed], "page", "fetch_id"]
    pages = records.join(with_stops(records, feed).where(F.col("kept") > 0).select(*page, "kept"), page)
    rows = pages.select("crawl_id", "category", "category_rank", "started_at", "page", "fetch_id",
                        F.explode(F.slice("elements", 1, F.col("kept"))).alias("e"))
    return rows.select("crawl_id", "category", "category_rank", "started_at", "page", "fetch_id",
                       "e.*").drop("malformed")


def kept_store_elements(store_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Elements of all store runs; the parsed pages are written first, so that each body is parsed once."""
    return kept_elements(written(page_records(store_feed, crawl_runs, STORES), "store_pages"), STORES)


def kept_product_elements(product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Elements of all product runs, as ``kept_store_elements``."""
    return kept_elements(written(page_records(product_feed, crawl_runs, PRODUCTS), "product_pages"), PRODUCTS)
