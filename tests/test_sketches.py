"""Approximate and sampled jobs checked against exact answers computed in DuckDB."""

import math

import duckdb

from retail_star import jobs
from retail_star.plans.reports import distinct_customers_approx


def _con(root):
    con = duckdb.connect()
    for name in ["tickets", "ticket_lines"]:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    return con


def test_ticket_value_quantiles_are_within_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    values = {}
    rows = _con(root).sql("""
        with t as (select distinct * from tickets where store_id is not null),
             l as (select distinct * from ticket_lines)
        select t.store_id, coalesce(sum(l.price * l.quantity), 0)::double as v
        from t join l on l.ticket_id = t.ticket_id group by t.ticket_id, t.store_id""").fetchall()
    for store, v in rows:
        values.setdefault(store, []).append(v)
    got = jobs.store_ticket_value_quantiles_approx(spark, root).collect()
    assert {r["store_id"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["store_id"]])
        n = len(vs)
        assert r["tickets"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = float(r[col])
            lo = sum(1 for v in vs if v < x) + 1
            hi = sum(1 for v in vs if v <= x)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r["store_id"], col, x)


def test_distinct_customer_estimates_are_within_error(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = {(s, d): (n, c) for s, d, n, c in _con(root).sql("""
        select store_id, cast(sold_at as date), count(*), count(distinct customer_id)
        from (select distinct * from tickets) group by all""").fetchall()}
    got = {(r["store_id"], r["sale_date"]): (r["tickets"], r["customers_est"])
           for r in jobs.distinct_customers_approx(spark, root).collect()}
    assert set(got) == set(exact)
    bad = 0
    for k, (n, est) in got.items():
        assert n == exact[k][0]
        c = exact[k][1]
        allowed = max(0.05 * c, 1 if c < 20 else 0)
        bad += abs(est - c) > allowed
    assert bad <= 0.01 * len(got)


def test_customer_sketches_are_small_for_stores_with_few_customers(spark):
    sales = spark.range(3000).selectExpr("id ticket_id", "id % 7 customer_id", "string(id % 1000) store_id", "timestamp_ntz'2026-08-01 10:00:00' sold_at")
    got = distinct_customers_approx(sales)
    assert {(r["tickets"], r["customers_est"]) for r in got.collect()} == {(3, 3)}
    # registers of a fixed size would take 13 kB in each of a thousand groups
    assert "approx_count_distinct" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_audit_sample_is_repeatable_and_binomial(spark, data_dir):
    root = f"{data_dir}/odd"
    a = {r["ticket_id"] for r in jobs.ticket_audit_sample(spark, root).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["ticket_id"] for r in jobs.ticket_audit_sample(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    n = _con(root).sql("select count(distinct ticket_id) from tickets").fetchall()[0][0]
    f = jobs.AUDIT_FRACTION
    assert abs(len(a) - n * f) <= 5 * math.sqrt(n * f * (1 - f))
