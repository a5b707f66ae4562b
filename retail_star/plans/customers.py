"""Customers over time: how long they stay, what they buy next, and who is like whom."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions.sales import money_sum, sale_date
from retail_star.operators import sales as S
from retail_star.session import cut_lineage

CELLS = 20000  # groups of alike customers that segment centres are searched on, at most
STARTS = 12
STEPS = 1000  # parts that one standard deviation is cut into
SEQUENCE = "products array<string>, customers bigint, confidence double"


# ---------------------------------------------------------------- survival

def customer_survival(tickets: DataFrame, lapse_days: int = 28) -> DataFrame:
    """Per store, the share of the customers it won that is still active at each age at which some lapse.

    A customer belongs to the store of their first sale and lapses once ``lapse_days``
    pass without another. Those still active when the records end count as at risk up
    to then (the Kaplan-Meier estimate).
    """
    known = S.distinct_tickets(tickets).where(F.col("customer_id").isNotNull())
    # a day's sales are one visit, so even a shared account is no more rows than there are days
    visits = known.groupBy("customer_id", sale_date("sold_at").alias("date")).agg(F.min(F.struct("sold_at", "ticket_id", "store_id")).alias("sale"))
    end = tickets.agg(F.max(sale_date("sold_at")).alias("end"))
    order = Window.partitionBy("customer_id").orderBy("date")
    lapse = F.date_add("date", lapse_days)
    gaps = visits.join(F.broadcast(end)).withColumn("next", F.lead("date").over(order))
    lapsed = F.when((lapse <= F.col("end")) & (F.col("next").isNull() | (F.col("next") > lapse)), lapse)
    spells = gaps.groupBy("customer_id").agg(F.min("sale").alias("first"), F.min("date").alias("start"), F.min(lapsed).alias("lapse"), F.min("end").alias("end"))
    ages = spells.groupBy(F.col("first.store_id").alias("store_id"), F.date_diff(F.coalesce("lapse", "end"), "start").alias("age")).agg(
        F.count("lapse").alias("lapsed"), F.count("*").alias("left"))
    store = Window.partitionBy("store_id")
    at_risk = ages.withColumn("at_risk", F.sum("left").over(store.orderBy(F.desc("age"))))
    stay = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(store.orderBy("age"))
    return at_risk.where("lapsed > 0").select("store_id", "age", "at_risk", "lapsed", stay.alias("survival"))


# ---------------------------------------------------------------- sequences

def purchase_sequences(tickets: DataFrame, lines: DataFrame, min_share: float = 0.15, min_customers: int = 20) -> DataFrame:
    """Products that many customers buy one after another, each in a later sale than the one before.

    ``confidence`` is the share of those who got as far as the last but one product and
    went on to the last. Sales at the same moment have no order and count as one.
    """
    headers = S.distinct_tickets(tickets).where(F.col("customer_id").isNotNull()).select("ticket_id", "customer_id", "sold_at")
    sold = S.distinct_lines(lines, "product_id").where(F.col("product_id").isNotNull()).join(headers, "ticket_id")
    bought = cut_lineage(sold.select("customer_id", "sold_at", "product_id").distinct())
    customers = bought.select("customer_id").distinct().count()
    least = max(min_customers, int((Decimal(str(min_share)) * customers).to_integral_value(ROUND_CEILING)), 1)
    if customers < least:
        return bought.sparkSession.createDataFrame([], SEQUENCE)

    # a sequence of rare products is rare, so sales are cut down to what many customers buy
    common = bought.groupBy("product_id").agg(F.countDistinct("customer_id").alias("buyers")).where(F.col("buyers") >= least)
    sales = bought.join(common.select("product_id"), "product_id", "left_semi").groupBy("customer_id", "sold_at").agg(
        F.collect_list("product_id").alias("products"))
    history = F.transform(F.sort_array(F.collect_list(F.struct("sold_at", "products"))), lambda s: s["products"])
    histories = cut_lineage(sales.groupBy("customer_id").agg(history.alias("sequence")))
    followed = histories.count()
    if not followed:
        return bought.sparkSession.createDataFrame([], SEQUENCE)
    found = PrefixSpan(minSupport=(least - 0.5) / followed, maxPatternLength=1 << 20).findFrequentSequentialPatterns(histories)
    # one product at a time; what is bought in the same sale is no sequence
    single = cut_lineage(found.where(F.forall("sequence", lambda s: F.size(s) == 1)).select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")))
    shorter = single.select(F.col("products").alias("prefix"), F.col("customers").alias("before"))
    prefix = F.slice("products", 1, F.size("products") - 1)
    return single.where(F.size("products") > 1).withColumn("prefix", prefix).join(shorter, "prefix").select(
        "products", "customers", (F.col("customers") / F.col("before")).alias("confidence"))


# ---------------------------------------------------------------- segments

def _sum_of_squares(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    far = ((points[:, None] - centres) ** 2).sum(axis=2)
    nearest = far.argmin(axis=1)
    return float((far[np.arange(len(points)), nearest] * weights).sum()), nearest


def segment_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The best centres of several well-spread starts, each moved to its members' mean until nothing changes."""
    draw, best = np.random.default_rng(1), (np.inf, points[:0])
    k = min(k, len(points))
    for _ in range(STARTS):
        centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1) * weights
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        before = None
        while True:
            cost, nearest = _sum_of_squares(points, weights, centres)
            if before is not None and cost >= before * (1 - 1e-9):
                break
            before = cost
            for c in range(k):
                if (own := nearest == c).any():
                    centres[c] = np.average(points[own], axis=0, weights=weights[own])
        if cost < best[0]:
            best = (cost, centres)
    return best[1]


def _nearest(places: list[Column], centres: np.ndarray) -> Column:
    """Number of the nearest centre; of equally near ones the first."""
    far = [F.struct(sum((p - float(x)) * (p - float(x)) for p, x in zip(places, c, strict=True)), F.lit(i)) for i, c in enumerate(centres)]
    return F.array_min(F.array(*far))["col2"]


def customer_segments(tickets: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """Customers in ``k`` groups alike in how recently, how often and for how much they buy, numbered by falling revenue.

    Centres are searched on a bounded summary of all customers: cells of a grid, as
    fine as their number allows, with the customers in each. Positions are whole
    numbers, so sums and segments do not depend on how rows are spread over tasks.
    """
    last = S.last_sale_day(tickets)
    headers = S.headers_with_totals(S.distinct_tickets(tickets).where(F.col("customer_id").isNotNull()), S.distinct_lines(lines, "quantity", "price"))
    people = cut_lineage(headers.groupBy("customer_id").agg(
        F.date_diff(F.lit(last).cast("date"), F.max(sale_date("sold_at"))).alias("recency_days"), F.count("*").alias("tickets"),
        money_sum(F.col("total_paid")).alias("revenue")))
    spent = F.greatest(F.col("revenue"), F.lit(0)).cast("double")
    measures = {"r": F.col("recency_days").cast("double"), "f": F.log1p(F.col("tickets").cast("double")), "m": F.log1p(spent)}
    if not (n := people.count()):
        return people.withColumn("segment", F.lit(1))
    # rounded, as the last digits depend on the order of adding
    spread = {name: float(f"{value:.9g}") for name, value in people.agg(*(F.stddev_pop(x).alias(c) for c, x in measures.items())).first().asDict().items()}
    used = [c for c in measures if spread[c] > 1e-9]
    placed = people.withColumns({c: F.round(measures[c] / spread[c] * STEPS).cast("long") for c in used})
    if not used:
        return people.withColumn("segment", F.lit(1))

    widths = [1 << b for b in range(0, 14)]
    cell = lambda w: F.struct(*(F.floor(F.col(c) / w) for c in used))
    counts = placed.agg(*(F.approx_count_distinct(cell(w)).alias(str(w)) for w in widths)).first()
    width = next((w for w in widths if counts[str(w)] <= CELLS), widths[-1])
    cells = placed.groupBy(cell(width).alias("cell")).agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in used)).orderBy("cell").toPandas()
    weights = cells["n"].to_numpy(float)
    centres = segment_centres(cells[used].to_numpy(float) / weights[:, None], weights, k)

    places = [F.col(c) for c in used]
    for _ in range(3):  # from cells to customers: the means hardly move any more
        means = placed.groupBy(_nearest(places, centres).alias("s")).agg(*((F.sum(c) / F.count("*")).alias(c) for c in used)).orderBy("s").collect()
        centres = np.array([[r[c] for c in used] for r in means])
    grouped = cut_lineage(placed.withColumn("s", _nearest(places, centres)))
    rank = Window.orderBy(F.desc("mean"), "s")  # k rows
    names = grouped.groupBy("s").agg((F.sum("revenue").cast("double") / F.count("*")).alias("mean")).select("s", F.row_number().over(rank).alias("segment"))
    return grouped.join(F.broadcast(names), "s").select("customer_id", "recency_days", "tickets", "revenue", "segment")
