"""Store and product dimensions built from landed feed pages, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.functions import json_values as J
from retail_star.operators import pages as P
from retail_star.operators.dedup import distinct_by_key, keep_first
from retail_star.session import written

STORE_DIM_COLUMNS = ["crawl_id", "storeId", "storeName", "lat", "lon", "vendor_type"]
PRODUCT_DIM_COLUMNS = ["crawl_id", "productId", "name", "price", "category"]


# ---------------------------------------------------------------- elements

def store_page_elements(store_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Kept store elements, one row per element in arrival order, before de-duplication."""
    kept = P.kept_store_elements(store_feed, crawl_runs)
    return kept.select("crawl_id", "page", "pos", "storeId", "storeName", "lat", "lon", "vendor_type")


def product_page_elements(product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Kept product elements tagged with the requested category, before de-duplication."""
    kept = P.kept_product_elements(product_feed, crawl_runs)
    return kept.select("crawl_id", "category", "category_rank", "page", "pos",
                       "productId", "name", "price")


# ---------------------------------------------------------------- dimensions

def dim_stores_from_elements(kept: DataFrame) -> DataFrame:
    """First row per (run, storeId) in (page, pos) order; null ids form one key."""
    first = keep_first(kept, ["crawl_id", "storeId"], ["page", "pos"],
                       ["storeName", "lat", "lon", "vendor_type", "started_at"])
    return first.select(*STORE_DIM_COLUMNS, "started_at")


def dim_stores(store_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The store dimension of every store run."""
    return dim_stores_from_elements(P.kept_store_elements(store_feed, crawl_runs)).select(*STORE_DIM_COLUMNS)


def product_winners(kept: DataFrame) -> DataFrame:
    """First row per (run, productId) in (category_rank, page, pos) order, before the null filter."""
    return keep_first(kept, ["crawl_id", "productId"], ["category_rank", "page", "pos"],
                      ["name", "price", "has_price", "category", "started_at", "advertised_percent"])


def product_listings(kept: DataFrame) -> DataFrame:
    """Winners with an id and a price, with the discount they advertised.

    The filter follows the keep-first, so a product whose first listing lacks a
    price is dropped even when a later listing has one.
    """
    winners = product_winners(kept)
    return (winners.where(F.col("productId").isNotNull() & F.col("has_price"))
            .select(*PRODUCT_DIM_COLUMNS, "started_at", "advertised_percent"))


def dim_products_from_elements(kept: DataFrame) -> DataFrame:
    """The product dimension's rows with their run's started_at."""
    return product_listings(kept).drop("advertised_percent")


def dim_products(product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The product dimension of every product run."""
    kept = P.kept_product_elements(product_feed, crawl_runs)
    return dim_products_from_elements(kept).select(*PRODUCT_DIM_COLUMNS)


def products_incomplete(product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Winners the product dimension drops, with the reason: no_id or no_price."""
    winners = product_winners(P.kept_product_elements(product_feed, crawl_runs))
    reason = (F.when(F.col("productId").isNull(), F.lit("no_id"))
              .when(~F.col("has_price"), F.lit("no_price")))
    return (winners.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("crawl_id", "productId", "name", "category", "page", "pos", "reason"))


# ---------------------------------------------------------------- page audits

def landed_page_scan(store_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Every distinct landed response of both feeds, classified as usable or failed."""
    cols = ["feed", "fetch_id", "crawl_id", "category", "page", "status", "fetched_at",
            "is_json", "list_length", "failed"]

    def scan(rows: DataFrame, feed: str) -> DataFrame:
        if feed == P.STORES:
            rows = rows.withColumn("category", F.lit(None).cast("string"))
        parsed = P.parse_pages(distinct_by_key(rows, "fetch_id"), feed, with_elements=False)
        return parsed.select(F.lit(feed).alias("feed"), *cols[1:-1],
                             F.col("reason").isNotNull().alias("failed"))

    return scan(store_feed, P.STORES).unionByName(scan(product_feed, P.PRODUCTS))


def selected_pages(store_feed: DataFrame, product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Distinct responses each run asked for, with the category's list rank."""
    cols = ["crawl_id", "category", "category_rank", "page", "fetch_id", "status"]
    # fetch_id is unique only within a feed
    stores = distinct_by_key(P.select_pages(store_feed, crawl_runs, P.STORES).select(*cols), "fetch_id")
    products = distinct_by_key(P.select_pages(product_feed, crawl_runs, P.PRODUCTS).select(*cols), "fetch_id")
    return stores.unionByName(products)


def _stop_report(records: DataFrame, crawl_runs: DataFrame, feed: str) -> DataFrame:
    stops = P.feed_stops(records, crawl_runs, feed)
    return stops.select(
        "crawl_id", "category", "stop_page",
        F.when(F.col("reason") == "malformed", F.col("stop_pos")).alias("stop_pos"),
        "reason", "kept_pages", "kept_elements")


def feed_stop_report(store_feed: DataFrame, product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """For every feed of every run, where reading stops and what it kept."""
    stores = _stop_report(P.page_records(store_feed, crawl_runs, P.STORES), crawl_runs, P.STORES)
    products = _stop_report(P.page_records(product_feed, crawl_runs, P.PRODUCTS), crawl_runs, P.PRODUCTS)
    return stores.unionByName(products)


def price_coercion(product_feed: DataFrame) -> DataFrame:
    """Every distinct raw price value of all product pages and the price it becomes.

    No stop rules apply. Numbers keep their text as written in the body, which
    the Variant type would normalise, so elements are taken as raw JSON text.
    """
    pages = distinct_by_key(product_feed, "fetch_id").select("body")
    usable = pages.where(F.try_variant_get(J.parse_body(F.col("body")), "$.items", "array<variant>").isNotNull())
    elems = usable.select(F.explode(F.from_json("body", "struct<items: array<string>>")["items"]).alias("raw"))
    v = J.get(J.parse_body(F.col("raw")), "$.price")
    k = J.kind(v)
    raw_kind = (F.when(k == "STRING", F.lit("string"))
                .when(k.rlike(J.NUMBER_KIND), F.lit("number"))
                .otherwise(F.lit("other")))
    raw_text = F.when(k == "STRING", F.try_variant_get(v, "$", "string")).otherwise(
        F.from_json("raw", "struct<price: string>")["price"])
    values = (elems.where(J.is_object(J.parse_body(F.col("raw"))))
              .select(v.alias("_v"), raw_kind.alias("raw_kind"), raw_text.alias("raw_text"))
              .where(J.is_present(F.col("_v")))
              .select("raw_text", "raw_kind")
              .distinct())
    return values.select("raw_text", "raw_kind", J.coerce_price_text(F.col("raw_text"), F.col("raw_kind")).alias("price"))


def product_multi_category(product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Products one run listed under several requested categories, and the winning one."""
    kept = P.kept_product_elements(product_feed, crawl_runs).where(F.col("productId").isNotNull())
    grouped = kept.groupBy("crawl_id", "productId").agg(
        F.sort_array(F.collect_set(F.struct("category_rank", "category"))).alias("_cats"),
        F.min(F.struct("category_rank", "page", "pos", "category")).alias("_first"),
        F.count(F.lit(1)).cast("int").alias("listings"))
    return (grouped.where(F.size("_cats") >= 2)
            .select("crawl_id", "productId",
                    F.transform("_cats", lambda c: c["category"]).alias("categories"),
                    F.col("_first.category").alias("first_category"), "listings"))


def store_first_seen(store_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The first sighting of every store across all store runs, by run start then position."""
    kept = P.kept_store_elements(store_feed, crawl_runs).where(F.col("storeId").isNotNull())
    first = keep_first(kept, ["storeId"], ["started_at", "crawl_id", "page", "pos"],
                       ["storeName", "lat", "lon", "vendor_type"])
    return first.select("storeId", "crawl_id", "page", "pos", "storeName", "lat", "lon", "vendor_type",
                        F.col("started_at").alias("first_seen_at"))


# ---------------------------------------------------------------- run-level checks

def _run_counts(records: DataFrame, kept: DataFrame, dims: DataFrame, id_col: str) -> DataFrame:
    landed = records.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages_landed"))
    # A page is one (category, page) of the run; the store feed has a single null category.
    used = kept.groupBy("crawl_id").agg(
        F.count_distinct(F.coalesce("category", F.lit("")), "page").alias("pages_kept"),
        F.count(F.lit(1)).alias("elements_kept"),
        F.countDistinct(id_col).alias("distinct_ids"))
    rows = dims.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    return landed.join(used, "crawl_id", "full").join(rows, "crawl_id", "full")


def load_counts(store_feed: DataFrame, product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per run: pages landed and used, elements kept, distinct ids and dimension size."""
    # The records feed three counts; writing them parses every body once.
    s_rec = written(P.page_records(store_feed, crawl_runs, P.STORES), "store_pages")
    s_kept = P.kept_elements(s_rec, P.STORES)
    p_rec = written(P.page_records(product_feed, crawl_runs, P.PRODUCTS), "product_pages")
    p_kept = P.kept_elements(p_rec, P.PRODUCTS)
    counts = _run_counts(s_rec, s_kept, dim_stores_from_elements(s_kept), "storeId").unionByName(
        _run_counts(p_rec, p_kept, dim_products_from_elements(p_kept), "productId"))
    metrics = ["pages_landed", "pages_kept", "elements_kept", "distinct_ids", "dim_rows"]
    return (crawl_runs.select("crawl_id", "feed").join(counts, "crawl_id", "left")
            .select("crawl_id", "feed", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in metrics]))


def dimension_readiness(store_feed: DataFrame, product_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per run: rows of its dimension and whether fact building may use it."""
    rows = (dim_stores(store_feed, crawl_runs).select("crawl_id")
            .unionByName(dim_products(product_feed, crawl_runs).select("crawl_id"))
            .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("dim_rows")))
    out = crawl_runs.select("crawl_id", "feed").join(rows, "crawl_id", "left")
    dim_rows = F.coalesce("dim_rows", F.lit(0)).cast("bigint")
    return out.select("crawl_id", "feed", dim_rows.alias("dim_rows"), (dim_rows > 0).alias("ready"))


def store_coordinate_check(store_feed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Store dimension rows whose coordinates are missing, impossible or 0/0."""
    dims = dim_stores(store_feed, crawl_runs)
    lat, lon = F.col("lat"), F.col("lon")
    issue = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
             .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
             .when((lat == 0) & (lon == 0), F.lit("zero")))
    return (dims.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("crawl_id", "storeId", "lat", "lon", "issue"))


def feed_landing_latency(store_feed: DataFrame, product_feed: DataFrame, crawl_runs: DataFrame,
                         late_after_hours: int = 24) -> DataFrame:
    """Per crawl run: distinct responses landed for it, first and last landing, and late landings.

    ``span_hours`` runs from the run's start to its last landing; a response is
    late when it landed more than ``late_after_hours`` after the run started.
    Responses of every page and category the run's feed landed count.
    """
    landed = (distinct_by_key(store_feed, "fetch_id").select("crawl_id", "fetched_at")
              .unionByName(distinct_by_key(product_feed, "fetch_id").select("crawl_id", "fetched_at")))
    runs = crawl_runs.select("crawl_id", "feed", "started_at")
    late = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("fetched_at")) > late_after_hours * 3_600_000_000
    per_run = landed.join(runs, "crawl_id").groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"), F.count(F.when(late, 1)).alias("late_pages"))
    out = runs.join(per_run, "crawl_id", "left")
    span = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("last_fetched_at")).cast("double") / 3.6e9
    return out.select("crawl_id", "feed", F.coalesce("pages", F.lit(0)).alias("pages"), "first_fetched_at",
                      "last_fetched_at", span.alias("span_hours"),
                      F.coalesce("late_pages", F.lit(0)).alias("late_pages"))
