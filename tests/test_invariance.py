"""Results do not depend on the session time zone or on how many partitions shuffles use."""

import pytest

from retail_star import jobs

from oracle_compare import normalized


@pytest.mark.parametrize("name", ["daily_store_revenue", "hourly_sales_profile", "late_arrivals",
                                  "format_datetime", "dense_line_ids", "price_deviation_lines",
                                  "store_weekly_revenue", "customer_cohort_retention", "store_visit_gaps",
                                  "feed_landing_latency", "price_change_impact", "store_history_scd2",
                                  "customer_purchase_summary", "simulate_fact_tickets", "pos_incremental_merge"])
def test_same_rows_under_other_zone_and_partitioning(spark, data_dir, name):
    root = f"{data_dir}/odd"
    base = normalized(getattr(jobs, name)(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = normalized(getattr(jobs, name)(spark, root).collect())
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert other == base
