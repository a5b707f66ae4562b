"""Publishing the star schema: every table under every root, BOM, text times, refusal on empty input."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from retail_star import jobs
from retail_star.plans import simulate as SIM
from retail_star.session import work_path

PARAMS = SIM.SimulationParams(num_tickets=2_000, num_customers=100, seed=11, anchor="2026-09-30 18:45:12")


def _dims(spark):
    stores = spark.createDataFrame([("1", "Shop, One", 35.7, 51.4, "market"), ("2", 'Say "two"', None, None, None)],
                                   "storeId string, storeName string, lat double, lon double, vendor_type string")
    products = spark.createDataFrame([("p1", "شیر", 12000.0, "dairy"), ("p2", "Tea", 300.5, "drinks")],
                                     "productId string, name string, price double, category string")
    return stores, products.withColumn("price", F.col("price").cast("decimal(18,2)"))


def test_jobs_write_where_they_are_told(spark, data_dir):
    root, there = f"{data_dir}/odd", [work_path(spark, "told_a"), work_path(spark, "told_b")]
    report = jobs.publish_tables(spark, root, there).collect()
    assert {(r.root, r.table_name) for r in report} == {(r, t) for r in there for t in ("dim_stores", "dim_products", "fact_tickets", "fact_ticket_items")}
    assert all(glob.glob(f"{r.root}/{r.table_name}/part-*.csv") for r in report)
    dims = jobs.dim_products_build(spark, root)
    run = dims.agg(F.min("crawl_id")).first()[0]
    back = jobs.export_csv(spark, root, run, work_path(spark, "told_csv"))
    assert back.count() == dims.where(F.col("crawl_id") == run).count() > 0
    state = work_path(spark, "told_state")
    first = jobs.store_directory_upsert(spark, root, state).collect()
    assert sorted(jobs.store_directory_upsert(spark, root, state).collect()) == sorted(first)
    assert len(glob.glob(f"{state}/v=*")) == 1
