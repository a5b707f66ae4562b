"""The sales warehouse, customer summaries and store silences, loaded once and in parts."""

from collections import defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plain_sales import plain_sales
from retail_star import jobs
from retail_star.plans import overlap, warehouse
from retail_star.session import work_path
from retail_star.sources.tables import read_table, stream_path
from retail_star.sources.versioned import VersionedTable
from retail_star.streaming import silence


@pytest.fixture(scope="module")
def sales(data_dir):
    return plain_sales(f"{data_dir}/odd")


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return [read_table(spark, f"{data_dir}/odd", n) for n in ("tickets", "ticket_lines")]


@pytest.fixture(scope="module")
def histories(spark, data_dir):
    return [job(spark, f"{data_dir}/odd") for job in (jobs.store_history_scd2, jobs.product_price_history)]


def _in_force(points, time):
    past = [number for t, number in points if t <= time]
    return past[-1] if past else 0


def test_facts_point_to_what_was_in_force(spark, data_dir, sales, histories):
    stores, prices = defaultdict(list), defaultdict(list)
    for r in histories[0].collect():
        stores[r.storeId].append((r.valid_from, r.version))
    for r in histories[1].collect():
        prices[r.productId].append((r.observed_at, r.crawl_id))
    for points in (*stores.values(), *prices.values()):
        points.sort()
    expected = {}
    for r in sales[1].itertuples():
        at = r.sold_at.to_pydatetime()
        expected[r.line_id] = (int(f"{r.date:%Y%m%d}"), _in_force(stores.get(r.store_id, []), at), _in_force(prices.get(r.product_id, []), at),
                               None if pd.isna(r.price) else round(r.amount, 2))
    facts = jobs.sales_warehouse_load(spark, f"{data_dir}/odd")
    assert facts.columns == warehouse.COLUMNS
    rows = facts.collect()
    assert len(rows) == len(expected)
    assert all((r.date_key, r.store_version, r.price_crawl_id) == expected[r.line_id][:3] for r in rows)
    assert all((None if r.line_amount is None else float(r.line_amount)) == pytest.approx(expected[r.line_id][3]) for r in rows)
    assert {r.store_version == 0 for r in rows} == {True, False} == {r.price_crawl_id == 0 for r in rows}


def test_loading_in_parts_and_again_adds_each_line_once(spark, raw, histories):
    tickets, lines = raw
    path = work_path(spark, "warehouse_test")
    early = tickets.where("sold_at < '2026-09-01'")
    first = warehouse.load_sales(spark, path, early, lines, *histories)
    held = {tuple(r) for r in first.collect()}
    # a later run gives sales already loaded no other version
    later = histories[0].withColumn("version", F.col("version") + 100)
    whole = {tuple(r) for r in warehouse.load_sales(spark, path, tickets, lines, later, histories[1]).collect()}
    assert held < whole and len({r[0] for r in whole}) == len(whole)
    assert {tuple(r) for r in warehouse.load_sales(spark, path, tickets, lines, *histories).collect()} == whole
    assert {r[0] for r in whole} == {r.line_id for r in lines.join(tickets, "ticket_id", "left_semi").select("line_id").collect()}
    stores = VersionedTable(spark, f"{path}/dim_store_versions", warehouse.STORES).current()
    assert stores.where("store_version = 0").count() == 1
    assert warehouse.load_sales(spark, path, tickets.limit(0), lines, *histories).count() == len(whole)


def test_dates_have_no_holes(raw):
    days = [r.date for r in warehouse.date_dimension(raw[0]).orderBy("date").collect()]
    assert days == [days[0] + timedelta(i) for i in range(len(days))]
    row = warehouse.date_dimension(raw[0]).where("date_key = 20260902").first()
    assert (row.date, row.week_start, row.weekday) == (date(2026, 9, 2), date(2026, 8, 31), 3)


def test_shared_customers_are_close_and_summaries_add_up(spark, data_dir, sales, raw):
    directory = jobs.store_directory_upsert(spark, f"{data_dir}/odd")
    kinds = {r.storeId: r.vendor_type for r in directory.collect() if r.vendor_type}

    def exact(first, last):
        seen = defaultdict(set)
        for r in sales[0].itertuples():
            if r.store_id in kinds and not pd.isna(r.customer_id) and first <= str(r.date)[:10] <= last:
                seen[kinds[r.store_id]].add(r.customer_id)
        return {(a, b): (len(seen[a]), len(seen[b]), len(seen[a] & seen[b])) for a in seen for b in seen if a < b}

    once, parts = work_path(spark, "summaries"), work_path(spark, "summaries")
    overlap.add_daily_summaries(spark, once, raw[0])
    for part in ("sold_at < '2026-08-20'", "sold_at >= '2026-08-20'", "sold_at > '2026-09-10'"):
        overlap.add_daily_summaries(spark, parts, raw[0].where(part))
    for span in (("2026-01-01", "2027-01-01"), ("2026-08-15", "2026-08-25")):
        found = {tuple(r)[:2]: tuple(r)[2:] for r in overlap.customer_overlap(spark, once, directory, *span).collect()}
        assert found == {tuple(r)[:2]: tuple(r)[2:] for r in overlap.customer_overlap(spark, parts, directory, *span).collect()}
        for pair, (a, b, both) in exact(*span).items():
            bounds = [max(1, 0.05 * n) for n in (a, b, a + b - both)]
            assert all(abs(x - y) <= bound for x, y, bound in zip(found.pop(pair), (a, b, both), bounds, strict=True))
        assert not found


def _silences(tickets):
    """Silences of over a day between successive sales of a store, and those that last."""
    good = tickets[tickets.store_id.notna() & (tickets.landed_at - tickets.sold_at <= timedelta(10))]
    out, gap = set(), timedelta(1)
    for store, own in good.groupby("store_id"):
        times = sorted(own.sold_at)
        out |= {(store, a.to_pydatetime(), b.to_pydatetime()) for a, b in zip(times, times[1:], strict=False) if b - a > gap}
        if good.sold_at.max() - times[-1] > gap:
            out.add((store, times[-1].to_pydatetime(), None))
    return out


def test_silences_after_a_restart_with_late_sales(spark, data_dir, sales, tmp_path):
    tickets = sales[0].drop(columns="date").sort_values("landed_at")
    # made up: one header that landed eleven days after its sale
    late = tickets.iloc[:1].assign(ticket_id=-1, landed_at=tickets.sold_at.iloc[0] + timedelta(11))
    whole = pd.concat([tickets, late, tickets.iloc[:50]]).sort_values("landed_at").astype({"customer_id": "Int64"})
    inbox, path, size = tmp_path / "inbox", work_path(spark, "silence_test"), -(-len(whole) // 4)
    inbox.mkdir()
    for n in range(4):
        whole[n * size:(n + 1) * size].to_parquet(inbox / f"{n}.parquet", coerce_timestamps="us", index=False)
        if n % 2:
            silence.store_silence_stream(stream_path(spark, str(inbox), "tickets", 1), path, f"{path}/checkpoint")
    assert {tuple(r) for r in silence.store_silences(spark, path).collect()} == _silences(tickets)
    assert [r.ticket_id for r in silence.late_headers(spark, path).where("ticket_id < 0").collect()] == [-1]
    running = spark.read.parquet(f"{path}/running")
    settled = spark.read.parquet(f"{path}/settled")
    assert settled.count() > 0 and running.where(running.batch_id == 3).agg(F.min("last")).first()[0] >= whole.landed_at.max() - timedelta(11)


def test_silences_of_the_whole_table(spark, data_dir, sales):
    assert {tuple(r) for r in jobs.store_silence_stream(spark, f"{data_dir}/odd").collect()} == _silences(sales[0])
