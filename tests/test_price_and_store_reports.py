"""Elasticity, price index and unusual days against plain recomputation of the odd sample."""

import numpy as np
import pytest

from plain_sales import plain_sales
from retail_star import jobs
from retail_star.plans import prices, store_days


@pytest.fixture(scope="module")
def sales(data_dir):
    return plain_sales(f"{data_dir}/odd")


def test_elasticity_is_the_least_squares_slope(spark, data_dir, sales):
    lines = sales[1]
    good = lines[lines.product_id.notna() & (lines.quantity > 0) & (lines.price > 0)]
    days = good.groupby(["product_id", "date"]).agg(units=("quantity", "sum"), amount=("amount", "sum")).reset_index()
    days["price"] = days.amount / days.units
    expected = {}
    for product, d in days.groupby("product_id"):
        if len(d) < 3 or np.ptp(d.price) < 1e-9 * d.price.max():
            continue
        x, y = np.log(d.price.to_numpy()), np.log(d.units.to_numpy(float))
        slope, start = np.polyfit(x, y, 1)
        rest = ((y - start - slope * x) ** 2).sum()
        expected[product] = (len(d), *((0, 0) if np.ptp(y) == 0 else (slope, np.sqrt(rest / (len(d) - 2) / ((x - x.mean()) ** 2).sum()))))
    got = {r.product_id: tuple(r)[1:] for r in jobs.price_elasticity(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    assert all(got[p] == pytest.approx(expected[p], rel=1e-5, abs=1e-7) for p in got)


def test_units_that_never_vary_have_no_elasticity(spark):
    tickets = spark.sql("select id ticket_id, 1L customer_id, 'a' store_id, timestamp_ntz'2026-08-01' + make_dt_interval(int(id)) sold_at, "
                        "timestamp_ntz'2026-08-20' landed_at from range(4)")
    lines = spark.sql("select id line_id, id ticket_id, 'p' product_id, 2 quantity, cast(1 + id as decimal(18,2)) price from range(4)")
    assert [tuple(r) for r in prices.price_elasticity(tickets, lines).collect()] == [("p", 4, 0.0, 0.0)]
    assert prices.price_elasticity(tickets.limit(0), lines).count() == 0


def test_price_index_links_weeks_over_common_products(spark, data_dir, sales):
    root, lines = f"{data_dir}/odd", sales[1]
    category = {r.productId: r.category for r in jobs.product_catalog_upsert(spark, root).collect()}
    good = lines[lines.product_id.notna() & (lines.quantity > 0) & (lines.price > 0)].copy()
    good["week"] = (good.date - good.date.dt.weekday * np.timedelta64(1, "D")).dt.date
    sold: dict = {}
    for (product, week), d in good.groupby(["product_id", "week"]):
        sold.setdefault(category.get(product), {}).setdefault(week, {})[product] = (int(d.quantity.sum()), d.amount.sum() / d.quantity.sum())
    expected = {}
    for kind, weeks in sold.items():
        index, before = 100.0, None
        for week in sorted(weeks):
            now, both = weeks[week], set(before or ()) & set(weeks[week])
            if both:
                old_basket = sum(before[p][0] * now[p][1] for p in both) / sum(before[p][0] * before[p][1] for p in both)
                new_basket = sum(now[p][0] * now[p][1] for p in both) / sum(now[p][0] * before[p][1] for p in both)
                index *= (old_basket * new_basket) ** 0.5
            expected[kind, week], before = (index, len(both)), now
    got = {(r.category, r.week_start): (r.price_index, r.products) for r in jobs.price_index(spark, root).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_unusual_days_stand_out_from_their_weekday(spark, data_dir, sales):
    tickets, lines = sales
    revenue = lines.groupby(["store_id", "date"]).amount.sum()
    expected, last = {}, tickets.date.max()
    for store, first in tickets[tickets.store_id.notna()].groupby("store_id").date.min().items():
        days = np.arange(first.to_datetime64(), last.to_datetime64() + np.timedelta64(1, "D"), np.timedelta64(1, "D"))
        earned = np.array([revenue.get((store, d), 0.0) for d in days])
        usual = np.array([np.median(earned[i % 7::7]) for i in range(len(days))])
        spread = 1.4826 * np.median(np.abs(earned - usual))
        if spread:
            scores = (earned - usual) / spread
            expected |= {(store, str(days[i])[:10]): (earned[i], usual[i], scores[i]) for i in np.flatnonzero(np.abs(scores) > 3.5)}
    got = {(r.store_id, str(r.sale_date)): (float(r.revenue), r.expected, r.score) for r in jobs.unusual_sales_days(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == expected.keys() and got
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_planted_outage_is_found_and_normal_days_are_not(spark):
    # made up: a store earning about 100 a day, more on one weekday, with one day's till off and one day's amounts a hundredfold
    amount = "case id when 20 then 0 when 33 then 10000 else 100 + id % 3 + if(id % 7 = 5, 50, 0) end"
    tickets = spark.sql("select id ticket_id, 1L customer_id, 'a' store_id, timestamp_ntz'2026-08-01' + make_dt_interval(int(id)) sold_at from range(56)")
    lines = spark.sql(f"select id line_id, id ticket_id, 'p' product_id, 1 quantity, cast({amount} as decimal(18,2)) price from range(56)")
    found = store_days.unusual_sales_days(tickets, lines, 10).collect()
    assert sorted(str(r.sale_date) for r in found) == ["2026-08-21", "2026-09-03"]
    assert store_days.unusual_sales_days(tickets.limit(0), lines).count() == 0
