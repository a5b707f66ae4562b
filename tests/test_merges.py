"""Upserts and the landing-day merge: order-independent, idempotent, resumable."""

from pyspark.sql import functions as F

from retail_star import jobs
from retail_star.plans import history as H
from retail_star.plans import sales as S
from retail_star.plans.incremental import LineFactMerge
from retail_star.session import work_path
from retail_star.sources.tables import read_table

from oracle_compare import normalized


def test_store_directory_upsert_run_by_run_equals_all_at_once(spark, data_dir):
    dims = jobs._store_dims(spark, f"{data_dir}/odd")
    runs = [r["crawl_id"] for r in dims.select("crawl_id", "started_at").distinct()
            .orderBy(F.col("started_at").desc()).collect()]
    path = work_path(spark, "directory_test")
    for run in runs:
        H.upsert_store_directory(spark, path, dims.where(F.col("crawl_id") == run))
    again = H.upsert_store_directory(spark, path, dims)
    at_once = H.store_directory(dims)
    assert normalized(again.collect()) == normalized(at_once.select(*again.columns).collect())


def test_catalogue_upsert_is_idempotent(spark, data_dir):
    dims = jobs._product_dims(spark, f"{data_dir}/odd")
    path = work_path(spark, "catalogue_test")
    first = normalized(H.upsert_product_catalogue(spark, path, dims).collect())
    assert normalized(H.upsert_product_catalogue(spark, path, dims).collect()) == first


def test_line_fact_merge_loses_nothing_whatever_lands_when(spark, data_dir):
    root = f"{data_dir}/odd"
    t, l = read_table(spark, root, "tickets"), read_table(spark, root, "ticket_lines")
    day = F.col("landed_at").cast("date")
    days = sorted(r["d"] for r in t.select(day.alias("d")).distinct().collect())
    half = F.pmod(F.xxhash64("ticket_id"), F.lit(2)) == 0
    path = work_path(spark, "merge_test")

    def merged_equals_fact(tickets, lines):
        merge = LineFactMerge(spark, path)
        merge.apply_all(tickets, lines)
        joined = S.lines_and_headers(tickets, lines)
        want = S.pos_fact_ticket_items(joined)
        assert normalized(merge.fact().collect()) == normalized(want.select(*merge.fact().columns).collect())
        assert normalized(merge.held().select("line_id").collect()) == normalized(
            S.orphan_lines(joined).select("line_id").collect())

    early = day <= F.lit(days[5])
    merged_equals_fact(t.where(early & half), l.where(early))
    merged_equals_fact(t.where(early), l.where(early))  # an applied day gains headers
    late = early | (day == F.lit(days[9]))
    merged_equals_fact(t.where(late), l.where(late))
    # a run that stopped before its ledger entry leaves files that do not count
    merge = LineFactMerge(spark, path)
    merge.fact().limit(1).withColumn("batch", F.lit(days[0])).write.partitionBy("batch").parquet(f"{path}/fact/apply=4")
    merged_equals_fact(t, l)  # days arrive after a newer one
