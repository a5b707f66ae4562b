"""CSV bytes and round trip; plan shape of the heavy jobs."""

import glob
import re

import pytest
from decimal import Decimal
from pyspark.sql import functions as F

from retail_star import jobs
from retail_star.operators import pages as P
from retail_star.operators import sales
from retail_star.plans import reports as R
from retail_star.plans import sales as S
from retail_star.session import written
from retail_star.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_work_in_any_heavy_plan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["daily_store_revenue", "pos_fact_tickets", "price_deviation_lines", "product_pair_affinity",
                 "dim_products_build", "feed_stop_report", "simulate_fact_ticket_items"]:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scans_read_only_needed_columns(spark, data_dir):
    t = read_table(spark, f"{data_dir}/sf0.001", "tickets")
    plan = _plan(R.store_customer_retention(t))
    assert "ReadSchema: struct<ticket_id:bigint,customer_id:bigint,store_id:string>" in plan


def test_line_table_is_shuffled_once_for_header_joins(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t, l = read_table(spark, root, "tickets"), read_table(spark, root, "ticket_lines")
    df = S.pos_fact_ticket_items(S.lines_and_headers(t, l))
    df.explain()
    plan = df._jdf.queryExecution().executedPlan().toString()
    line_scans = plan.count("line_id:bigint")
    exchanges = plan.count("Exchange hashpartitioning")
    assert line_scans == 1 and exchanges == 2, plan


@pytest.mark.parametrize("job", [
    jobs.line_amount, jobs.top_products_by_revenue, jobs.ticket_totals, jobs.attach_ticket_totals, jobs.daily_store_revenue,
    jobs.category_revenue, jobs.heavy_hitter_products_approx, jobs.price_deviation_lines, jobs.unknown_product_lines, jobs.price_elasticity])
def test_lines_are_not_sorted_to_remove_copies(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/odd"))
    assert not re.search(r"SortAggregate\(key=\[[^]]*line_id", plan)


def test_partitions_of_headers_and_lines_follow_their_rows(spark, monkeypatch):
    monkeypatch.setattr(sales, "TASK_ROWS", 10)
    rows = spark.range(200).select(F.col("id").alias("line_id"), (F.col("id") % 100).alias("ticket_id"))
    lines, headers = sales.distinct_lines(rows), sales.distinct_tickets(rows.select("ticket_id"))
    assert lines.rdd.getNumPartitions() == headers.rdd.getNumPartitions() == 20
    assert lines.count() == 200 and headers.count() == 100


@pytest.mark.parametrize("feed", [P.STORES, P.PRODUCTS])
def test_stop_rules_bring_only_page_marks_together(spark, data_dir, feed):
    """Whatever is dealt by feed for the stop rules has numbers and reasons, and no element."""
    raw, runs = (read_table(spark, f"{data_dir}/odd", n) for n in ("store_feed" if feed == P.STORES else "product_feed", "crawl_runs"))
    records = written(P.page_records(raw, runs, feed), "pages_test")
    stops = P.with_stops(records, feed)
    assert not any(re.search(r"\belements#", _plan(df)) for df in (stops, P.feed_stops(records, runs, feed)))
    assert {f.dataType.simpleString() for f in stops.schema} <= {"bigint", "int", "string"}


def test_lines_are_not_gathered_by_product_to_find_unknown_ones(spark):
    lines = spark.range(1000).select(F.col("id").alias("line_id"), (F.col("id") % 100).alias("ticket_id"),
                                     F.when(F.col("id") % 10 > 0, F.format_string("p%d", F.col("id") % 10)).alias("product_id"))
    known = spark.createDataFrame([(f"p{i}",) for i in range(2, 10)], "productId string")
    found = S.unknown_product_lines(written(lines, "lines_test"), known)
    assert not re.search(r"hashpartitioning\(product_id", _plan(found))
    assert {(r["product_id"], r["reason"]): r["count"] for r in found.groupBy("product_id", "reason").count().collect()} == {
        (None, "null_product"): 100, ("p1", "unknown_product"): 100}


def test_lines_are_numbered_in_partitions_that_follow_their_rows(spark, monkeypatch):
    monkeypatch.setattr(sales, "TASK_ROWS", 10)
    lines = spark.range(200).select(F.col("id").alias("line_id"), (F.col("id") % 100).alias("ticket_id"))
    numbered = S.dense_line_ids(lines).groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.max("ticketItemId").alias("last"))
    parts = numbered.collect()
    assert len(parts) > 8 and sum(p["n"] for p in parts) == max(p["last"] for p in parts) == 200


def test_lines_are_not_gathered_by_product_to_find_dropouts(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")  # small next to the catalogue, as with large tables
    try:
        plan = _plan(jobs.catalogue_dropouts(spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"hashpartitioning\(product_id", plan)
