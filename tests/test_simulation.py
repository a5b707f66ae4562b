"""Simulated facts: repeatable under any partitioning, consistent, within their laws."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from retail_star.plans import simulate as SIM

PARAMS = SIM.SimulationParams(num_tickets=20_000, num_customers=500, seed=7, anchor="2024-03-01 12:00:30")

from oracle_compare import normalized


@pytest.fixture(scope="module")
def dims(spark):
    stores = spark.createDataFrame(
        [("101", "فروشگاه یک", 35.75, 51.5), ("102", "Shop B", 35.5, 51.25), (None, None, None, None),
         ("103", "Shop C", None, None)], "storeId string, storeName string, lat double, lon double")
    products = spark.createDataFrame(
        [(str(i), None, (i * 1000 + 500) / 100.0, "c") for i in range(1, 40)],
        "productId string, name string, price double, category string").withColumn(
        "price", F.col("price").cast("decimal(18,2)"))
    return stores, products


def test_same_parameters_give_same_rows_for_any_partitioning(spark, dims):
    stores, products = dims
    t1, i1 = SIM.simulate_facts(spark, stores, products, PARAMS)
    t2, i2 = SIM.simulate_facts(spark, stores.repartition(3), products.repartition(5), PARAMS)
    assert normalized(t1.collect()) == normalized(t2.collect())
    assert normalized(i1.collect()) == normalized(i2.collect())


def test_invariants_hold(spark, dims):
    stores, products = dims
    t, i = SIM.simulate_facts(spark, stores, products, PARAMS)
    checks = {r["check_name"]: r["violations"] for r in
              SIM.simulated_fact_invariants(t, i, stores, products, PARAMS).collect()}
    assert checks == {k: 0 for k in ["ticket_ids_dense", "item_ids_dense", "line_count", "header_copy", "store_row",
                                     "product_price", "line_amount", "ticket_total", "ranges"]}


def test_draws_follow_their_uniform_laws(spark, dims):
    stores, products = dims
    t, i = SIM.simulate_facts(spark, stores, products, PARAMS)
    stats = {r["stat"]: r for r in SIM.simulated_distribution_check(t, i, 4, 39, PARAMS).collect()}
    for name in ["mean_lines", "mean_quantity", "mean_customer", "mean_minutes_back",
                 "min_lines", "max_lines", "min_quantity", "max_quantity", "min_customer", "max_customer"]:
        assert stats[name]["within"], stats[name]


def test_an_empty_dimension_gives_empty_facts_or_raises_when_strict(spark, dims):
    stores, products = dims
    t, i = SIM.simulate_facts(spark, stores.limit(0), products, PARAMS)
    assert t.count() == 0 and i.count() == 0
    with pytest.raises(SIM.EmptyDimensionError):
        SIM.simulate_facts(spark, stores, products.limit(0), PARAMS, strict=True)


def test_expand_lines_repeats_each_header_by_its_count(spark, dims):
    stores, products = dims
    t, _ = SIM.simulate_facts(spark, stores, products, replace(PARAMS, num_tickets=300))
    lines = SIM.expand_lines(t)
    want = t.agg(F.sum("numProducts")).first()[0]
    assert lines.count() == want
    assert lines.groupBy("ticketId").agg(F.max("lineNo").alias("m")).join(t, "ticketId").where(
        F.col("m") != F.col("numProducts")).count() == 0


def test_sample_dimension_reaches_every_row_evenly(spark, dims):
    stores, _ = dims
    sample = SIM.sample_dimension(spark, stores, 8000, seed=3)
    shares = [r["count"] / 8000 for r in sample.groupBy("storeId").count().collect()]
    assert len(shares) == 4 and all(abs(s - 0.25) < 0.03 for s in shares)


def test_pinned_rows_for_fixed_parameters(spark):
    """Regression pin: these rows change only if the keyed draws change."""
    import datetime as dt
    from decimal import Decimal

    stores = spark.createDataFrame([("101", "Shop A", 35.75, 51.5), ("102", "Shop B", 35.5, 51.25),
                                    (None, None, None, None)], "storeId string, storeName string, lat double, lon double")
    products = spark.createDataFrame([("1", 12000.0), ("3", 0.0), ("4", 8500.0), ("5", 9000.5)],
                                     "productId string, price double").withColumn(
        "price", F.col("price").cast("decimal(18,2)"))
    params = SIM.SimulationParams(num_tickets=3, num_customers=500, seed=42, anchor="2024-03-01 12:00:30")
    t, i = SIM.simulate_facts(spark, stores, products, params)
    assert [tuple(r) for r in t.orderBy("ticketId").collect()] == [
        (1, 424, "102", "Shop B", 35.5, 51.25, dt.datetime(2024, 1, 27, 18, 47, 30), 6, Decimal("130004.00")),
        (2, 8, "101", "Shop A", 35.75, 51.5, dt.datetime(2024, 2, 2, 10, 28, 30), 4, Decimal("123504.50")),
        (3, 426, "102", "Shop B", 35.5, 51.25, dt.datetime(2024, 2, 28, 6, 47, 30), 7, Decimal("103000.50")),
    ]
    first = [tuple(r) for r in i.orderBy("ticketItemId").limit(3).collect()]
    assert first == [
        (1, 1, 424, dt.datetime(2024, 1, 27, 18, 47, 30), "1", 2, Decimal("12000.00"), Decimal("24000.00")),
        (2, 1, 424, dt.datetime(2024, 1, 27, 18, 47, 30), "5", 1, Decimal("9000.50"), Decimal("9000.50")),
        (3, 1, 424, dt.datetime(2024, 1, 27, 18, 47, 30), "3", 5, Decimal("0.00"), Decimal("0.00")),
    ]
    assert i.count() == 17
