"""Survival, sequences, segments, recommendations and forecasts against plain versions of what they promise."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from plain_sales import plain_sales
from retail_star import jobs
from retail_star.plans import customers, forecast, recommendations
from retail_star.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(data_dir):
    return plain_sales(f"{data_dir}/odd")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [read_table(spark, f"{data_dir}/sf0.01", n) for n in ("tickets", "ticket_lines")]


def test_survival_counts_those_still_active(spark, data_dir, sales):
    tickets = sales[0]
    end, stores = tickets.date.max(), defaultdict(list)
    for _, own in tickets[tickets.customer_id.notna()].sort_values(["sold_at", "ticket_id"]).groupby("customer_id"):
        days = sorted(set(own.date))
        lapses = [d + timedelta(28) for d, after in zip(days, [*days[1:], None], strict=True) if after is None or after > d + timedelta(28)]
        lapsed = bool(lapses) and lapses[0] <= end
        stores[own.store_id.iloc[0]].append((((lapses[0] if lapsed else end) - days[0]).days, lapsed))
    expected = {}
    for store, ages in stores.items():
        stay = 1.0
        for age in sorted({a for a, lapsed in ages if lapsed}):
            gone, at_risk = ages.count((age, True)), sum(a >= age for a, _ in ages)
            stay *= 1 - gone / at_risk
            expected[store, age] = (at_risk, gone, stay)
    got = {(r.store_id, r.age): (r.at_risk, r.lapsed, r.survival) for r in jobs.customer_survival(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == expected.keys() and got
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def _follows(history, sequence):
    """Whether a history, a list of product sets in time order, holds the sequence."""
    at = 0
    for products in history:
        at += at < len(sequence) and sequence[at] in products
    return at == len(sequence)


def test_sequences_equal_a_plain_search(spark):
    draw = np.random.default_rng(8)
    tickets, lines = [], []
    for customer in range(40):
        for sale in range(draw.integers(1, 7)):
            number = len(tickets)
            tickets.append((number, customer if customer else None, sale // 2 * 2 if customer % 9 == 0 else sale))
            lines += [(number * 10 + i, number, str(p)) for i, p in enumerate(draw.choice(5, draw.integers(1, 4)))]
    histories = defaultdict(lambda: defaultdict(set))
    for number, customer, day in tickets:
        if customer is not None:
            histories[customer][day] |= {p for _, n, p in lines if n == number}
    histories = [[own[d] for d in sorted(own)] for own in histories.values()]
    count = lambda s: sum(_follows(h, s) for h in histories)
    expected, level = {}, [(str(p),) for p in range(5)]
    while level := [s for s in level if count(s) >= 8]:
        expected |= {s: (count(s), count(s) / count(s[:-1])) for s in level if len(s) > 1}
        level = [(*s, str(p)) for s in level for p in range(5)]
    t = spark.createDataFrame(tickets + tickets[:5], "ticket_id long, customer_id long, day int").selectExpr(
        "ticket_id", "customer_id", "timestamp_ntz'2026-08-01' + make_dt_interval(day) sold_at")
    l = spark.createDataFrame(lines + lines[:9], "line_id long, ticket_id long, product_id string")
    got = customers.purchase_sequences(t, l, min_share=0.2, min_customers=3).collect()
    assert len(got) == len(expected) > 20
    assert {tuple(r.products): (r.customers, r.confidence) for r in got} == expected
    assert customers.purchase_sequences(t, l, min_customers=1000).count() == 0
    assert customers.purchase_sequences(t.limit(0), l).count() == 0


def _positions(rows):
    x = np.array([(r.recency_days, np.log1p(r.tickets), np.log1p(max(float(r.revenue), 0))) for r in rows])
    return x / x.std(axis=0)


def test_segments_are_tight_and_do_not_depend_on_partitions(spark, tables):
    rows = customers.customer_segments(*tables).collect()
    x, segment = _positions(rows), np.array([r.segment for r in rows])
    means = np.array([x[segment == s].mean(axis=0) for s in range(1, 6)])
    far = ((x[:, None] - means) ** 2).sum(axis=2)
    assert (far.argmin(axis=1) + 1 == segment).mean() >= 0.99
    cost = far[np.arange(len(x)), segment - 1].sum()
    draw = np.random.default_rng(0)
    for _ in range(30):
        centres = x[draw.choice(len(x), 5, replace=False)]
        for _ in range(50):
            nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(5)])
        assert cost <= 1.1 * ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
    revenue = [np.mean([float(r.revenue) for r in rows if r.segment == s]) for s in range(1, 6)]
    assert revenue == sorted(revenue, reverse=True)
    again = customers.customer_segments(*(t.repartition(13) for t in tables)).collect()
    assert {r.customer_id: r.segment for r in again} == {r.customer_id: r.segment for r in rows}


def test_fewer_different_customers_than_segments(spark):
    tickets = spark.sql("select id ticket_id, id customer_id, timestamp_ntz'2026-08-01' + make_dt_interval(int(id % 3) * 9) sold_at from range(12)")
    lines = spark.sql("select id line_id, id ticket_id, 1 quantity, cast(5 as decimal(18,2)) price from range(12)")
    rows = customers.customer_segments(tickets, lines).collect()
    assert len(rows) == 12 and len({r.segment for r in rows}) == len({(r.recency_days, r.segment) for r in rows}) == 3
    assert customers.customer_segments(tickets.limit(0), lines).count() == 0
    assert {r.segment for r in customers.customer_segments(tickets.where("customer_id % 3 = 0"), lines).collect()} == {1}


def test_recommendations_are_new_and_complete(spark, data_dir, sales):
    lines = sales[1]
    known = lines[lines.customer_id.notna() & lines.product_id.notna()]
    bought, products = known.groupby("customer_id").product_id.agg(set), set(known.product_id)
    lists = defaultdict(dict)
    for r in jobs.product_recommendations(spark, f"{data_dir}/odd").collect():
        lists[r.customer_id][r.rank] = r.product_id
    assert set(lists) == {c for c, own in bought.items() if len(own) < len(products)}
    for customer, found in lists.items():
        assert sorted(found) == list(range(1, min(10, len(products - bought[customer])) + 1))
        assert len(set(found.values())) == len(found) and not bought[customer] & set(found.values())


def test_recommendations_meet_withheld_sales_and_follow_taste(spark, tables):
    tickets, lines = tables[0].dropDuplicates(["ticket_id"]), tables[1]
    sold = lines.where("product_id is not null").join(tickets.where("customer_id is not null"), "ticket_id").select(
        "customer_id", "sold_at", "ticket_id", "product_id").distinct().toPandas()
    last = tickets.where("customer_id is not null").groupBy("customer_id").agg(F.max(F.struct("sold_at", "ticket_id"))["ticket_id"].alias("ticket_id"), F.count("*").alias("n")).where("n > 1")
    withheld = set(last.toPandas().ticket_id)
    offers = recommendations.product_recommendations(tickets.join(last, "ticket_id", "left_anti"), lines).toPandas()
    offered, hidden, open_ = offers.groupby("customer_id").product_id.agg(set), sold[sold.ticket_id.isin(withheld)], sold[~sold.ticket_id.isin(withheld)]
    popular = [p for p, _ in Counter(open_[["ticket_id", "product_id"]].drop_duplicates().product_id).most_common()]
    own, hits, plain = open_.groupby("customer_id").product_id.agg(set), 0, 0
    for customer, products in hidden.groupby("customer_id").product_id.agg(set).items():
        hits += bool(products & offered.get(customer, set()))
        plain += bool(products & set([p for p in popular if p not in own.get(customer, set())][:10]))
    assert hits >= 0.8 * plain > 0


def test_customers_of_different_taste_get_different_offers(spark):
    # made up: two kinds of customers, each buying 12 of the 20 products of its kind
    rows = [(c, f"{'ab'[c % 2]}{p}") for c in range(400) for p in np.random.default_rng(c).choice(20, 12, replace=False)]
    lines = spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(rows)], "line_id long, ticket_id long, product_id string")
    tickets = spark.range(400).selectExpr("id ticket_id", "id customer_id")
    offers = recommendations.product_recommendations(tickets, lines, 5).collect()
    assert np.mean([r.product_id[0] == "ab"[r.customer_id % 2] for r in offers]) > 0.95
    assert recommendations.product_recommendations(tickets.limit(0), lines).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, tables):
    tickets, lines = tables
    end = tickets.agg(F.max("sold_at").cast("date")).first()[0]
    earlier = tickets.where(F.col("sold_at").cast("date") <= F.lit(end - timedelta(7)))
    found, _ = forecast.product_demand_forecast(earlier, lines)
    units = {(r.product_id, r.date): r.units for r in forecast.daily_units(tickets, lines).collect()}
    rows = found.collect()
    assert len(rows) == 7 * len({r.product_id for r in rows}) and all(r.units >= 0 and np.isfinite(r.units) for r in rows)
    assert {r.forecast_date for r in rows} == {end - timedelta(d) for d in range(7)}
    actual = lambda r: units.get((r.product_id, r.forecast_date), 0)
    assert sum(abs(r.units - actual(r)) for r in rows) <= sum(abs(units.get((r.product_id, r.forecast_date - timedelta(7)), 0) - actual(r)) for r in rows)


def test_forecast_of_a_steady_weekly_pattern_is_that_pattern(spark):
    tickets = spark.sql("select id ticket_id, timestamp_ntz'2026-08-03' + make_dt_interval(int(id)) sold_at from range(70)")
    lines = spark.sql("select id line_id, id ticket_id, 'p' product_id, int(1 + id % 7) quantity from range(70)")
    found, errors = forecast.product_demand_forecast(tickets, lines, 9)
    assert [r.units for r in found.orderBy("forecast_date").collect()] == pytest.approx([1, 2, 3, 4, 5, 6, 7, 1, 2])
    assert errors.where("chosen").first().error == pytest.approx(0, abs=1e-6)
    assert forecast.product_demand_forecast(tickets.limit(0), lines)[0].count() == 0
    assert [r.units for r in forecast.product_demand_forecast(tickets.limit(1), lines, 2)[0].collect()] == pytest.approx([1, 1], abs=0.2)
