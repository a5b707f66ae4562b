"""Checks of the product catalogue against itself and against recorded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.operators import sales as S
from retail_star.operators.asof import value_in_force
from retail_star.operators.dedup import last_by
from retail_star.session import cut_lineage, written

# Arabic letters and both sets of eastern digits, and the characters they count as.
SPELLED = "يك۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩"
COUNTS_AS = "یک01234567890123456789"
# Any Unicode white space, and the zero-width non-joiner.
SPACING = r"(?U)[\s‌]+"


def catalogue_dropouts(tickets: DataFrame, lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Products that sold after product runs had stopped listing them.

    ``elements`` are the kept product elements of all runs. A product is dropped
    at the first run after its last listing that read anything of its category.
    """
    listed = cut_lineage(elements.select("crawl_id", "started_at", "category", "category_rank", "page", "pos",
                                         "productId", "name"))
    # Negated positions make the latest run's first listing the largest struct.
    last = listed.where(F.col("productId").isNotNull()).groupBy("productId").agg(F.max(F.struct(
        "started_at", "crawl_id", -F.col("category_rank"), -F.col("page"), -F.col("pos"), "name", "category")).alias("l"))
    last = last.select("productId", "l.name", "l.category", F.col("l.crawl_id").alias("last_crawl_id"),
                       F.col("l.started_at").alias("last_listed_at"))
    later = F.lead("started_at").over(Window.partitionBy("category").orderBy("started_at", "crawl_id"))
    runs = listed.select("category", "crawl_id", "started_at").distinct().select(
        "category", F.col("crawl_id").alias("last_crawl_id"), later.alias("dropped_at"))
    # written, so that Spark knows their size: lines meet a few products without being gathered by product
    dropped = written(last.join(runs, ["category", "last_crawl_id"]).where(F.col("dropped_at").isNotNull()), "dropped_products")

    sold = S.lines_with_header(S.distinct_lines(lines, "product_id", "quantity"), S.distinct_tickets(tickets), ["sold_at"])
    after = sold.where(F.col("quantity") > 0).join(
        dropped.select("productId", "dropped_at"),
        (F.col("product_id") == F.col("productId")) & (F.col("sold_at") >= F.col("dropped_at")))
    sales = after.groupBy("productId").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.max("sold_at").alias("last_sold_at"))
    return dropped.join(sales, "productId").select(
        "productId", "name", "category", "last_crawl_id", "last_listed_at", "dropped_at", "lines", "units", "last_sold_at")


def catalogue_duplicates(catalogue: DataFrame) -> DataFrame:
    """Catalogue products of one category whose names differ only in spelling variants.

    Letter case, Arabic and Persian forms of ye, kaf and digits, and the kind and
    length of white space make no difference; blank names match nothing.
    """
    spelled = F.translate(F.lower("name"), SPELLED, COUNTS_AS)
    named = catalogue.withColumn("spelling", F.trim(F.regexp_replace(spelled, SPACING, " "))).where(F.col("spelling") != "")
    groups = named.groupBy("category", "spelling").agg(
        F.min("productId").alias("group_id"), F.count(F.lit(1)).alias("products")).where(F.col("products") > 1)
    return named.join(groups, ["category", "spelling"]).select(
        "productId", "group_id", "name", "category", "price", "products")


def promotion_reconciliation(tickets: DataFrame, lines: DataFrame, discounts: DataFrame, listings: DataFrame) -> DataFrame:
    """Per advertised discount: lines sold under it, lines charged too much and the amount overcharged.

    ``listings`` are the product dimension's rows of every run with started_at and
    advertised_percent, null where no whole percentage from 1 to 100 was
    advertised. A sale falls under the latest listing before it. Lines without a
    record in ``discounts`` were sold at their list price.
    """
    promotion = F.struct("crawl_id", "advertised_percent").alias("promotion")
    promotions = listings.select("productId", "started_at", "crawl_id", promotion)
    headers = S.distinct_tickets(tickets)
    sold = S.lines_with_header(S.distinct_lines(lines, "product_id", "quantity", "price"), headers, ["sold_at"]).where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull())
    promoted = value_in_force(sold, "product_id", "sold_at", promotions, "productId", ["started_at", "crawl_id"], "promotion", None)
    promoted = promoted.select("*", "promotion.*").where(F.col("advertised_percent").isNotNull())
    recorded = discounts.select("line_id", "list_price").distinct()
    # In hundredths of a cent, so that nothing is rounded before the sum.
    excess = F.col("price") * 100 - F.coalesce("list_price", "price") * (100 - F.col("advertised_percent"))
    over = promoted.join(recorded, "line_id", "left").withColumn("excess", excess)
    total = F.sum(F.when(F.col("excess") > 0, F.col("excess") * F.col("quantity")))
    return over.groupBy("crawl_id", "product_id", "advertised_percent").agg(
        F.count(F.lit(1)).alias("lines"), F.count("list_price").alias("discounted_lines"),
        F.count(F.when(F.col("excess") > 0, 1)).alias("overcharged_lines"),
        F.coalesce(F.round(total.cast("decimal(34,2)") * F.expr("0.01BD"), 2), F.lit(0)).cast("decimal(38,2)").alias("overcharge"))
