"""Catalogue checks and nearby rivals on hand-built rows with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_star.operators.pages import kept_product_elements
from retail_star.plans import catalogue as C
from retail_star.plans.competition import in_cubes, rivals, store_competition, visits_around
from retail_star.plans.dimensions import product_listings
from retail_star.sources.tables import LINE_DISCOUNTS, TICKET_LINES, TICKETS

from feeds_builder import START, crawl_runs, product_feed

DAY = dt.timedelta(days=1)


def sales(spark, rows):
    """One ticket for each (product_id, days after the first run, quantity, price)."""
    tickets = [(i, 1, "s", START + d * DAY, START) for i, (_, d, _, _) in enumerate(rows)]
    lines = [(i, i, p, q, Decimal(price), START) for i, (p, _, q, price) in enumerate(rows)]
    return spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(lines + lines[:1], TICKET_LINES)


def test_dropout_starts_with_the_next_run_that_read_its_category(spark):
    runs = crawl_runs(spark, [(i, "products", 1, ["dairy", "snacks"], START + i * DAY) for i in range(3)])
    both = '{"items":[{"id":1,"title":"Milk","price":1},{"id":2,"title":"Butter","price":1}]}'
    feed = product_feed(spark, 0, [("dairy", 0, 200, both), ("snacks", 0, 200, '{"items":[{"id":3,"title":"Nuts"}]}')])
    feed = feed.union(product_feed(spark, 1, [("dairy", 0, 500, None), ("snacks", 0, 500, None)]))
    feed = feed.union(product_feed(spark, 2, [("dairy", 0, 200, '{"items":[{"id":2,"title":"Butter","price":1}]}')]))
    t, l = sales(spark, [("1", 3, 2, "1"), ("1", 1.5, 9, "1"), ("1", 4, -1, "1"), ("1", 2, 3, "1"), ("2", 3, 1, "1"), ("3", 3, 1, "1")])
    rows = C.catalogue_dropouts(t, l, kept_product_elements(feed, runs)).collect()
    assert [tuple(r) for r in rows] == [("1", "Milk", "dairy", 0, START, START + 2 * DAY, 2, 5, START + 3 * DAY)]


def test_names_that_differ_in_spelling_only_form_a_group(spark):
    names = [("10", "ماست كاله ۲", "dairy"), ("9", " ماست‌کاله  2 ", "dairy"), ("8", "ماست کاله 2", "snacks"),
             ("7", "Café", "dairy"), ("6", "CAFÉ", "dairy"), ("5", "Cafe", "dairy"), ("4", " ", "dairy"), ("3", " ", "dairy"),
             ("2", None, "dairy"), ("1", None, "dairy")]
    table = spark.createDataFrame(names, "productId string, name string, category string").selectExpr("*", "1.00BD as price")
    got = {r["productId"]: (r["group_id"], r["products"]) for r in C.catalogue_duplicates(table).collect()}
    assert got == {"10": ("10", 2), "9": ("10", 2), "7": ("6", 2), "6": ("6", 2)}


def test_overcharge_follows_the_latest_listing_and_counts_returns_negative(spark):
    runs = crawl_runs(spark, [(i, "products", 1, ["dairy"], START + i * DAY) for i in range(2)])
    item = '{"items":[{"id":1,"price":10,"discount_percent":%s},{"id":2,"price":10,"discount_percent":"10"}]}'
    feed = product_feed(spark, 0, [("dairy", 0, 200, item % 15)]).union(product_feed(spark, 1, [("dairy", 0, 200, item % 0)]))
    t, l = sales(spark, [("1", 0.5, 3, "9.99"), ("1", 0.5, -1, "9.99"), ("1", 0, 1, "8.49"), ("1", 0.7, 1, "5"),
                         ("1", 1, 1, "10"), ("2", 0.5, 1, "10"), ("1", -1, 1, "10")])
    recorded = spark.createDataFrame([(i, Decimal("9.99"), 15) for i in (0, 1, 2, 2)], LINE_DISCOUNTS)
    rows = C.promotion_reconciliation(t, l, recorded, product_listings(kept_product_elements(feed, runs))).collect()
    # 2 x (9.99 - 8.4915) at the till's discount, 8.49 is within it, and 5.00 without a record is 15 % too much
    assert [tuple(r) for r in rows] == [(0, "1", 15, 4, 3, 3, Decimal("3.75"))]


def test_rivals_are_found_across_the_date_line_and_at_the_pole(spark):
    stores = [("a", "x", 0.0, 179.995), ("b", "x", 0.0, -179.995), ("c", "y", 0.0, 179.995), ("d", "x", 89.995, 0.0),
              ("e", "x", 89.995, 180.0), ("f", "x", 0.0, 0.0), ("g", None, 0.0, 180.0), ("h", "x", 0.0, 179.95)]
    directory = spark.createDataFrame(stores, "storeId string, vendor_type string, lat double, lon double")
    visits = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 3), ("c", 2), ("h", 2), ("a", None)]
    tickets = spark.createDataFrame([(i, c, s, START, START) for i, (s, c) in enumerate(visits)], TICKETS)
    got = {r["storeId"]: (r["rivals"], r["nearest_rival"], r["customers"], r["shared_customers"])
           for r in store_competition(tickets, directory).collect()}
    assert got == {"a": (1, "b", 2, 1), "b": (1, "a", 2, 1), "c": (0, None, 1, 0), "d": (1, "e", 0, 0), "e": (1, "d", 0, 0),
                   "h": (0, None, 1, 0)}


def test_visits_do_not_multiply_with_the_rivals_around_a_store(spark):
    stores = in_cubes(spark.range(30).selectExpr("string(id) AS storeId", "'x' AS vendor_type", "35.7D AS lat", "51.4D AS lon"), 2.0)
    pairs = rivals(stores, 2.0)
    assert pairs.count() == 30 * 29
    assert visits_around(stores.withColumn("customer_id", F.lit(1)), pairs).count() == 30
