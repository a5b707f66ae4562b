"""Stop rules, keep-first and field mapping on hand-built pages with known answers."""

from decimal import Decimal

from retail_star.plans import dimensions as D

from feeds_builder import crawl_runs, product_feed, store_feed

# Made-up landed pages for these tests, several of them deliberately broken.
STORE_PAGES = [
    (0, 200, '{"data":{"finalResult":[{"data":{"id":101,"title":"فروشگاه یک","lat":35.75,"long":51.5,'
             '"vendor_type":"market"}},{"data":{"id":102,"title":"Shop B","lat":"35.5","long":51.25}},{}]}}'),
    (1, 200, '{"data":{"finalResult":[{"data":{"id":101,"title":"later copy"}},{"data":{"title":"no id"}},'
             '{"data":{"id":103,"title":"Shop C"}},{"data":null},{"data":{"id":104}}]}}'),
    (2, 200, '{"data":{"finalResult":[{"data":{"id":105}}]}}'),
]


def test_store_dimension_follows_stop_and_keep_first(spark):
    runs = crawl_runs(spark, [(1, "stores", 5, None)])
    rows = D.dim_stores(store_feed(spark, 1, STORE_PAGES), runs).drop("crawl_id").collect()
    got = {r["storeId"]: tuple(r) for r in rows}
    assert got == {
        "101": ("101", "فروشگاه یک", 35.75, 51.5, "market"),
        "102": ("102", "Shop B", 35.5, 51.25, None),
        None: (None, None, None, None, None),
        "103": ("103", "Shop C", None, None, None),
    }


def test_store_stop_report_points_at_null_data(spark):
    runs = crawl_runs(spark, [(1, "stores", 5, None)])
    (row,) = D.feed_stop_report(store_feed(spark, 1, STORE_PAGES),
                                product_feed(spark, 9, []).limit(0), runs).collect()
    assert (row["stop_page"], row["stop_pos"], row["reason"], row["kept_pages"], row["kept_elements"]) == \
        (1, 3, "malformed", 2, 6)


CATEGORIES = ["dairy", "beverages", "junk-food", "meat-egg", "groceries-bread", "fruits-vegetables"]
PRODUCT_PAGES = [
    ("dairy", 0, 200, '{"items":[{"id":1,"title":"شیر","price":12000},{"id":2,"title":"Yogurt","price":null},'
                      '{"id":3,"title":"Cheese","price":"N/A"}]}'),
    ("dairy", 1, 200, '{"items":[{"id":4,"title":"Butter","price":"8500"},{"title":"no id","price":5}]}'),
    ("dairy", 2, 200, '{"items":[{"id":5,"title":"Cream","price":9000.5}]}'),
    ("dairy", 3, 200, '{"items":[{"id":90,"price":1}]}'),
    ("beverages", 0, 200, '{"items":[{"id":1,"title":"later copy","price":1},{"id":2,"title":"Yogurt","price":7000},'
                          '{"id":6,"title":"Tea","price":30000}]}'),
    ("beverages", 1, 429, '{"items":[{"id":91,"price":1}]}'),
    ("beverages", 2, 200, '{"items":[{"id":92,"price":1}]}'),
    ("junk-food", 0, 200, '{"items":[]}'),
    ("junk-food", 1, 200, '{"items":[{"id":93,"price":1}]}'),
    ("meat-egg", 0, 200, '{"items":[{"id":7,"title":"Eggs","price":"۱۲۰۰"},null,{"id":94,"price":1}]}'),
    ("meat-egg", 1, 200, '{"items":[{"id":95,"price":1}]}'),
    ("groceries-bread", 0, 200, "<html>busy</html>"),
    ("groceries-bread", 1, 200, '{"items":[{"id":96,"price":1}]}'),
    ("fruits-vegetables", 0, 200, '{"items":[{"id":8,"title":"Apple","price":4000}]}'),
    ("fruits-vegetables", 2, 200, '{"items":[{"id":97,"price":1}]}'),
    ("health-beauty", 0, 200, '{"items":[{"id":98,"price":1}]}'),
]


def test_product_dimension_follows_category_rank_and_stops(spark):
    runs = crawl_runs(spark, [(2, "products", 3, CATEGORIES)])
    rows = D.dim_products(product_feed(spark, 2, PRODUCT_PAGES), runs).drop("crawl_id").collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("1", "شیر", Decimal("12000.00"), "dairy"),
        ("3", "Cheese", Decimal("0.00"), "dairy"),
        ("4", "Butter", Decimal("8500.00"), "dairy"),
        ("5", "Cream", Decimal("9000.50"), "dairy"),
        ("6", "Tea", Decimal("30000.00"), "beverages"),
        ("7", "Eggs", Decimal("0.00"), "meat-egg"),
        ("8", "Apple", Decimal("4000.00"), "fruits-vegetables"),
    ]


def test_product_whose_first_listing_lacks_a_price_is_quarantined(spark):
    runs = crawl_runs(spark, [(2, "products", 3, CATEGORIES)])
    rows = D.products_incomplete(product_feed(spark, 2, PRODUCT_PAGES), runs).collect()
    assert {(r["productId"], r["reason"]) for r in rows} == {("2", "no_price"), (None, "no_id")}


def test_bodies_that_are_not_exactly_one_json_value_fail_their_page(spark):
    # Made-up bodies: a trailing word, a bare NaN token, and a valid page with a repeated key.
    pages = [
        ("dairy", 0, 200, '{"items":[{"id":1,"price":1}]} trailing'),
        ("beverages", 0, 200, '{"items":[NaN]}'),
        ("snacks", 0, 200, '{"items":[{"id":3,"price":1,"price":2}]}'),
    ]
    runs = crawl_runs(spark, [(3, "products", 1, ["dairy", "beverages", "snacks"])])
    scan = {r["category"]: (r["is_json"], r["failed"]) for r in
            D.landed_page_scan(store_feed(spark, 9, []).limit(0), product_feed(spark, 3, pages)).collect()}
    assert scan == {"dairy": (False, True), "beverages": (False, True), "snacks": (True, False)}
    dims = D.dim_products(product_feed(spark, 3, pages), runs).collect()
    assert [(r["productId"], r["price"]) for r in dims] == [("3", Decimal("2.00"))]


def test_missing_page_ends_the_feed_and_other_categories_carry_on(spark):
    pages = [("dairy", 0, 200, '{"items":[{"id":1,"price":1}]}'), ("dairy", 2, 200, '{"items":[{"id":2,"price":1}]}'),
             ("snacks", 0, None, None), ("snacks", 1, 200, '{"items":[{"id":3,"price":1}]}')]
    runs = crawl_runs(spark, [(4, "products", 3, ["dairy", "snacks", "bakery"])])
    report = {r["category"]: (r["stop_page"], r["reason"], r["kept_elements"]) for r in
              D.feed_stop_report(store_feed(spark, 9, []).limit(0), product_feed(spark, 4, pages), runs).collect()}
    assert report == {"dairy": (1, "missing", 1), "snacks": (0, "status", 0), "bakery": (0, "missing", 0)}


def test_flatten_keeps_every_element_and_scan_reads_landed_files(spark, tmp_path):
    from retail_star.operators.pages import flatten_store_pages
    from retail_star.sources.landed import scan_landed_pages

    feed = store_feed(spark, 1, STORE_PAGES)
    flat = flatten_store_pages(feed).collect()
    assert len(flat) == 9 and sum(r["malformed"] for r in flat) == 1
    path = str(tmp_path / "landed")
    feed.write.parquet(path)
    scanned = {r["page"]: (r["is_json"], r["list_length"], r["reason"]) for r in
               scan_landed_pages(spark, path, "stores").collect()}
    assert scanned == {0: (True, 3, None), 1: (True, 5, None), 2: (True, 1, None)}
