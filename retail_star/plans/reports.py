"""Reports over recorded sales: revenue cuts, baskets, customers, sketches, samples.

Every report first reduces lines to per-ticket or per-product figures with
map-side combining aggregates, then joins the (much smaller) result to store
or product attributes. Hot stores, products and accounts therefore never
reach a join or a single task as raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions.draws import uniform_unit
from retail_star.functions.sales import money_sum, priced_amount, sale_date
from retail_star.operators import sales as S
from retail_star.operators.asof import value_in_force
from retail_star.plans.history import product_price_history
from retail_star.session import cut_lineage


def _headers(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    return S.headers_with_totals(S.distinct_tickets(tickets), S.distinct_lines(lines, "quantity", "price"))


def daily_store_revenue(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (store_id, sale date): sales, lines, distinct customers and revenue."""
    h = _headers(tickets, lines)
    return h.groupBy("store_id", sale_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("line_count").cast("bigint").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        money_sum(F.col("total_paid")).alias("revenue"))


def top_products_by_revenue(tickets: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The k products with the most revenue (ties by product_id), ranked 1..k."""
    l = S.lines_having_header(S.distinct_lines(lines, "product_id", "quantity", "price"), S.distinct_tickets(tickets))
    l = l.where(F.col("product_id").isNotNull())
    per_product = l.groupBy("product_id").agg(
        money_sum(priced_amount()).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("ticket_id").alias("tickets"))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "revenue", "units", "tickets")


def category_revenue(tickets: DataFrame, lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines, units and revenue per current catalogue category (NULL for unknown products)."""
    l = S.lines_having_header(S.distinct_lines(lines, "product_id", "quantity", "price"), S.distinct_tickets(tickets))
    per_product = l.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum(priced_amount()).alias("revenue"))
    cat = catalogue.select(F.col("productId").alias("product_id"), "category")
    joined = per_product.join(cat, "product_id", "left")
    return joined.groupBy("category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"))


def basket_size_distribution(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """How many sales have each number of distinct lines, and their share of all sales."""
    h = _headers(tickets, lines)
    hist = h.groupBy("line_count").agg(F.count(F.lit(1)).alias("tickets")).cache()
    total = hist.agg(F.sum("tickets")).first()[0] or 0
    return hist.select(F.col("line_count").cast("bigint"), "tickets",
                       (F.col("tickets") / F.lit(total)).cast("double").alias("share"))


def hourly_sales_profile(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales, revenue and average ticket per hour of day over the whole period."""
    h = _headers(tickets, lines)
    agg = h.groupBy(F.hour("sold_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("tickets"), money_sum(F.col("total_paid")).alias("revenue"))
    return agg.select(F.col("hour").cast("int"), "tickets", "revenue",
                      (F.col("revenue").cast("double") / F.col("tickets")).alias("avg_ticket"))


def customer_purchase_summary(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: sales, spend, distinct stores, first and last purchase."""
    h = _headers(tickets, lines).where(F.col("customer_id").isNotNull())
    return h.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"), money_sum(F.col("total_paid")).alias("revenue"),
        F.countDistinct("store_id").alias("stores"),
        F.min("sold_at").alias("first_purchase"), F.max("sold_at").alias("last_purchase"))


def store_customer_retention(tickets: DataFrame) -> DataFrame:
    """Per store: distinct customers and how many bought there at least twice."""
    t = S.distinct_tickets(tickets).where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
    per_pair = t.groupBy("store_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_pair.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
    return agg.select("store_id", "customers", "repeat_customers",
                      (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_share"))


def store_ticket_value_quantiles_approx(tickets: DataFrame, lines: DataFrame,
                                        accuracy: int = 1000) -> DataFrame:
    """Per store: exact ticket count and approximate p50/p90/p99 of ticket value.

    ``percentile_approx`` keeps a mergeable quantile sketch per store, built
    map-side, with rank error at most n / accuracy.
    """
    h = (_headers(tickets, lines).where(F.col("store_id").isNotNull() & (F.col("line_count") > 0)))
    q = F.percentile_approx("total_paid", [0.5, 0.9, 0.99], accuracy)
    agg = h.groupBy("store_id").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
    return agg.select("store_id", "tickets", *[F.col("_q")[i].cast("decimal(38,2)").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_customers_approx(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (store, sale date): exact sales and a HyperLogLog estimate of distinct customers.

    The sketches grow with the customers they have seen. Most stores have few a day, and
    full-sized registers for every store and day would take kilobytes each.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two, for a standard error of ``rsd``
    t = S.distinct_tickets(tickets)
    return t.groupBy("store_id", sale_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", registers)).alias("customers_est"))


def heavy_hitter_products_approx(lines: DataFrame, phi: float = 0.01) -> DataFrame:
    """Products on at least phi of all distinct lines with a product, with their line counts.

    Counts per product are combined map-side, so each task ships at most one
    row per product; the counts are exact, well inside the allowed error.
    """
    d = S.distinct_lines(lines, "product_id").where(F.col("product_id").isNotNull())
    counts = d.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")).cache()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(phi * total)).select("product_id", "est_lines")


def ticket_audit_sample(tickets: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each distinct header independently with probability ``fraction``, decided by (seed, ticket_id)."""
    t = S.distinct_tickets(tickets)
    return t.where(uniform_unit(seed, [F.col("ticket_id")], tag="audit") < F.lit(fraction)).select(
        "ticket_id", "customer_id", "store_id", "sold_at", "landed_at")


def store_type_revenue_rollup(tickets: DataFrame, lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Revenue per store, subtotalled per current store type, and the grand total."""
    h = _headers(tickets, lines)
    per_store = h.groupBy("store_id").agg(F.count(F.lit(1)).alias("tickets"),
                                          F.sum("total_paid").alias("revenue"))
    types = directory.select(F.col("storeId").alias("store_id"), "vendor_type")
    joined = per_store.join(types, "store_id", "left")
    rolled = joined.rollup("vendor_type", "store_id").agg(
        F.sum("tickets").cast("bigint").alias("tickets"), money_sum(F.col("revenue")).alias("revenue"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "vendor_type").otherwise("all")
    return rolled.select(level.alias("level"), "vendor_type", "store_id", "tickets", "revenue")


def product_pair_affinity(tickets: DataFrame, lines: DataFrame, min_tickets: int = 50) -> DataFrame:
    """Pairs of products bought in at least ``min_tickets`` common sales.

    A pair is never more frequent than its rarer product, so only products in
    at least ``min_tickets`` sales are paired (their number is bounded by
    sales x products / min_tickets and checked before broadcasting). Pairs are
    formed within each sale over its distinct frequent products, on the
    ticket_id partitioning the lines already have, and counted with map-side
    combining.
    """
    l = S.lines_having_header(S.distinct_lines(lines, "product_id"), S.distinct_tickets(tickets))
    # Read the line table once: the baskets feed the support count and both sides
    # of the pairing, and keep their ticket_id partitioning through the checkpoint.
    baskets = cut_lineage(l.where(F.col("product_id").isNotNull()).select("ticket_id", "product_id").distinct())
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_tickets)
    kept = S.by_ticket(baskets.join(frequent.select("product_id"), "product_id", "left_semi"), baskets.count())
    a = kept.select("ticket_id", F.col("product_id").alias("product_a"))
    b = kept.select("ticket_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "ticket_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("tickets")).where(
        F.col("tickets") >= min_tickets)
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("tickets_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("tickets_b"))
    return (counted.join(sa, "product_a").join(sb, "product_b")
            .select("product_a", "product_b", "tickets", "tickets_a", "tickets_b",
                    (F.col("tickets") / F.col("tickets_a")).cast("double").alias("confidence")))


def price_deviation_lines(tickets: DataFrame, lines: DataFrame, product_dims: DataFrame) -> DataFrame:
    """Lines charged a price different from the catalogue price in force at the sale.

    The price in force is the one of the latest product run (started_at, then
    crawl_id) at or before the sale whose dimension kept the product.
    ``product_dims`` holds every run's dimension rows with the run's started_at.
    """
    listed = product_price_history(product_dims).withColumnRenamed("price", "catalogue_price")
    priced = F.col("product_id").isNotNull() & F.col("price").isNotNull()
    events = S.lines_with_header(S.distinct_lines(lines, "product_id", "price").where(priced), S.distinct_tickets(tickets), ["sold_at"])
    joined = value_in_force(events, "product_id", "sold_at", listed, "productId", ["observed_at", "crawl_id"], "catalogue_price", None)
    return (joined.where(F.col("price") != F.col("catalogue_price"))
            .select("line_id", "product_id", "sold_at", "price", "catalogue_price",
                    (F.col("price") - F.col("catalogue_price")).cast("decimal(19,2)").alias("deviation")))


def store_weekly_revenue(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per store and calendar week (Monday start): sales, revenue and change against the week before.

    ``previous_revenue`` is the same store's revenue in the immediately
    preceding week, NULL when it had no sale then. The window runs per store
    over its weeks only.
    """
    h = _headers(tickets, lines)
    day = sale_date("sold_at")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = h.groupBy("store_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets"), money_sum(F.col("total_paid")).alias("revenue"))
    order = Window.partitionBy("store_id").orderBy("week_start")
    prev_week, prev_revenue = F.lag("week_start").over(order), F.lag("revenue").over(order)
    previous = F.when(F.date_diff("week_start", prev_week) == 7, prev_revenue)
    return weekly.select("store_id", "week_start", "tickets", "revenue", previous.alias("previous_revenue"),
                         (F.col("revenue") - previous).cast("decimal(38,2)").alias("change"))


def store_visit_gaps(tickets: DataFrame) -> DataFrame:
    """Per store and returning customer: visits, first and last sale, mean gap and days since the last sale.

    The mean of consecutive gaps telescopes to (last - first) / (visits - 1), so
    the whole report is plain aggregates combined map-side; a very frequent
    account never becomes one sorted window group. ``days_since_last`` is
    measured to the latest sale in the data.
    """
    t = S.distinct_tickets(tickets).where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
    latest = t.agg(F.max("sold_at")).first()[0]
    # As text: a Python datetime literal would be read in the session time zone.
    end = latest.isoformat(sep=" ") if latest else None
    per_pair = t.groupBy("store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("sold_at").alias("first_purchase"),
        F.max("sold_at").alias("last_purchase"))
    day_us = 86_400_000_000
    span = F.timestamp_diff("MICROSECOND", F.col("first_purchase"), F.col("last_purchase")).cast("double")
    since = F.timestamp_diff("MICROSECOND", F.col("last_purchase"), F.lit(end).cast("timestamp_ntz")).cast("double")
    return per_pair.where(F.col("visits") >= 2).select(
        "store_id", "customer_id", "visits", "first_purchase", "last_purchase",
        (span / day_us / (F.col("visits") - 1)).alias("avg_gap_days"), (since / day_us).alias("days_since_last"))


def price_change_impact(tickets: DataFrame, lines: DataFrame, price_changes: DataFrame,
                        window_days: int = 7) -> DataFrame:
    """Units and lines of a product sold in the days before and after each catalogue price change.

    ``price_changes`` has productId, crawl_id, observed_at, price and
    previous_price (first appearances, with no previous price, are skipped).
    Each change's window [observed_at - n days, observed_at + n days) is cut
    into the calendar days it touches, and sale lines join on (product, day)
    with the exact time check inside the day, so a line only meets the changes
    whose windows cover its day.
    """
    changes = price_changes.where(F.col("previous_price").isNotNull())
    span = F.make_dt_interval(F.lit(window_days), F.lit(0), F.lit(0), F.lit(0))
    start, end = F.col("observed_at") - span, F.col("observed_at") + span
    days = changes.withColumn("_day", F.explode(F.sequence(start.cast("date"), end.cast("date"))))
    sold = S.lines_with_header(S.distinct_lines(lines, "product_id", "quantity"), S.distinct_tickets(tickets), ["sold_at"]).where(
        F.col("product_id").isNotNull()).select("product_id", "sold_at", "quantity",
                                                 F.col("sold_at").cast("date").alias("_day"))
    cond = ((sold["product_id"] == days["productId"]) & (sold["_day"] == days["_day"])
            & (sold["sold_at"] >= days["observed_at"] - span) & (sold["sold_at"] < days["observed_at"] + span))
    matched = sold.join(days, cond).select("productId", "crawl_id", "sold_at", "quantity", "observed_at")
    before = F.col("sold_at") < F.col("observed_at")
    counted = matched.groupBy("productId", "crawl_id").agg(
        F.sum(F.when(before, F.col("quantity"))).alias("units_before"),
        F.sum(F.when(~before, F.col("quantity"))).alias("units_after"),
        F.count(F.when(before, 1)).alias("lines_before"), F.count(F.when(~before, 1)).alias("lines_after"))
    out = changes.join(counted, ["productId", "crawl_id"], "left")
    return out.select("productId", "crawl_id", "observed_at", "previous_price", "price",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["units_before", "units_after", "lines_before", "lines_after"]])


def customer_cohort_retention(tickets: DataFrame) -> DataFrame:
    """Customers by the week (Monday start) of their first sale, and how many buy again in each later week.

    One row per (cohort_week, week_offset) with at least one active customer:
    ``customers`` active in week cohort_week + week_offset, ``cohort_size``
    and their ratio. Everything is aggregates over (customer, week) rows, so a
    very frequent account contributes one row per week it bought in.
    """
    t = S.distinct_tickets(tickets).where(F.col("customer_id").isNotNull())
    day = sale_date("sold_at")
    active = t.select("customer_id", F.date_sub(day, (F.dayofweek(day) + 5) % 7).alias("week")).distinct()
    first = active.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    offsets = (active.join(first, "customer_id")
               .withColumn("week_offset", (F.date_diff("week", "cohort_week") / 7).cast("int")))
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("customers"))
    # One row per cohort week and offset: a window per cohort holds only its offsets.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week_offset", "customers", size.alias("cohort_size"),
                         (F.col("customers") / size).cast("double").alias("retention"))
