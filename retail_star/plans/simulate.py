"""Repeatable simulated sales over store and product dimensions.

Headers are generated from ``spark.range`` (ticketId 1..N in parallel), every
random value is a keyed draw of (seed, tag, ticketId[, lineNo]), and lines come
from repeating each header ``numProducts`` times. The same parameters give the
same rows under any partitioning, on retries and in both fact tables.

Dimension rows are numbered 0..n-1 in key order (nulls last) and a draw picks
a number, so all columns of a drawn row come from the same row. The numbered
dimension is broadcast only when its counted size allows; larger dimensions
join by number with a shuffle, which is even because draws are uniform.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.functions.draws import MINUTES_BACK, trailing_timestamp, uniform_int
from retail_star.functions.sales import line_amount, money_sum
from retail_star.operators.dense_ids import dense_ids

# Tickets per bucket of the two-level prefix sum that numbers the lines.
LINE_ID_BUCKET = 1 << 16

HEADER_COLUMNS = ["ticketId", "customerId", "storeId", "storeName", "lat", "lon", "datetime",
                  "numProducts", "total_paid"]
ITEM_COLUMNS = ["ticketItemId", "ticketId", "customerId", "datetime", "productId", "quantity", "price",
                "lineAmount"]


@dataclass(frozen=True)
class SimulationParams:
    num_tickets: int = 500_000
    num_customers: int = 50_000
    seed: int = 42
    anchor: str = "2026-10-01 00:00:00"
    max_lines: int = 10
    max_quantity: int = 5


class EmptyDimensionError(RuntimeError):
    """A fact table was requested over an empty store or product dimension."""


def key_range(spark: SparkSession, n: int, name: str = "ticketId") -> DataFrame:
    """Dense keys 1..n, generated in parallel."""
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def indexed_dimension(dim: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The dimension with ``_idx`` 0..n-1 in key order (nulls last), and n."""
    numbered = dense_ids(dim, [F.col(key).asc_nulls_last()], "_idx", start=0)
    n = numbered.count()
    return numbered, n


def _attach(rows: DataFrame, dim: DataFrame, idx_col: str) -> DataFrame:
    return rows.join(dim, rows[idx_col] == dim["_idx"]).drop("_idx", idx_col)


def simulate_facts(spark: SparkSession, stores: DataFrame, products: DataFrame,
                   params: SimulationParams = SimulationParams(), strict: bool = False,
                   ) -> tuple[DataFrame, DataFrame]:
    """Simulated (fact_tickets, fact_ticket_items) over the two dimensions.

    ``stores`` needs storeId, storeName, lat, lon; ``products`` productId and
    price. An empty dimension gives empty facts, or raises when ``strict``.
    """
    p = params
    s_idx, n_s = indexed_dimension(stores.select("storeId", "storeName", "lat", "lon"), "storeId")
    p_idx, n_p = indexed_dimension(products.select("productId", "price"), "productId")
    if n_s == 0 or n_p == 0:
        if strict:
            raise EmptyDimensionError(f"store rows: {n_s}, product rows: {n_p}")
        return (spark.createDataFrame([], _header_schema()), spark.createDataFrame([], _item_schema()))

    t = F.col("ticketId")
    base = key_range(spark, p.num_tickets).select(
        "ticketId",
        uniform_int(p.seed, "customer", [t], 1, p.num_customers).alias("customerId"),
        trailing_timestamp(p.anchor, uniform_int(p.seed, "minute", [t], 0, MINUTES_BACK - 1)).alias("datetime"),
        uniform_int(p.seed, "lines", [t], 1, p.max_lines).cast("int").alias("numProducts"))

    def priced_lines(headers: DataFrame, carry: list[str]) -> DataFrame:
        exploded = headers.select(
            "ticketId", "customerId", "datetime", *carry,
            F.posexplode(F.array_repeat(F.lit(0), F.col("numProducts"))).alias("_pos", "_z"))
        line_no = F.col("_pos") + 1
        drawn = exploded.select(
            "ticketId", "customerId", "datetime", *carry, line_no.alias("_line"),
            uniform_int(p.seed, "product", [t, line_no], 0, n_p - 1).alias("_product"),
            uniform_int(p.seed, "quantity", [t, line_no], 1, p.max_quantity).cast("int").alias("quantity"))
        return _attach(drawn, p_idx, "_product").withColumn("lineAmount", line_amount())

    items = priced_lines(_with_line_offsets(base), ["_offset"]).select(
        (F.col("_offset") + F.col("_line")).cast("bigint").alias("ticketItemId"),
        "ticketId", "customerId", "datetime", "productId", "quantity", "price", "lineAmount")

    # A header is the aggregate of its own lines: every ticket has at least one,
    # and all lines of a ticket come from one exploded row, so the partial
    # aggregate already yields one row per ticket before the shuffle.
    per_ticket = priced_lines(base, []).groupBy("ticketId").agg(
        F.max("customerId").alias("customerId"), F.max("datetime").alias("datetime"),
        F.count(F.lit(1)).cast("int").alias("numProducts"),
        money_sum(F.col("lineAmount")).alias("total_paid"))
    drawn_store = per_ticket.withColumn("_store", uniform_int(p.seed, "store", [t], 0, n_s - 1))
    fact_tickets = _attach(drawn_store, s_idx, "_store")
    return fact_tickets.select(*HEADER_COLUMNS), items.select(*ITEM_COLUMNS)


def _with_line_offsets(headers: DataFrame) -> DataFrame:
    """Headers with ``_offset``, the number of lines of all earlier tickets: a two-level prefix sum.

    Running sums run inside buckets of consecutive tickets; bucket totals (one
    row per bucket) get their own running sum, so no window spans all tickets.
    """
    bucketed = headers.withColumn("_bucket", F.floor((F.col("ticketId") - 1) / LINE_ID_BUCKET))
    within = Window.partitionBy("_bucket").orderBy("ticketId").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_before", F.coalesce(F.sum("numProducts").over(within), F.lit(0)))
    totals = bucketed.groupBy("_bucket").agg(F.sum("numProducts").alias("_total"))
    # One row per bucket of 65,536 tickets reaches this window.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_bucket", F.coalesce(F.sum("_total").over(running), F.lit(0)).alias("_start"))
    return (local.join(F.broadcast(starts), "_bucket")
            .withColumn("_offset", (F.col("_start") + F.col("_before")).cast("bigint"))
            .drop("_bucket", "_before", "_start"))


def _header_schema() -> str:
    return ("ticketId bigint, customerId bigint, storeId string, storeName string, lat double, lon double, "
            "datetime timestamp_ntz, numProducts int, total_paid decimal(38,2)")


def _item_schema() -> str:
    return ("ticketItemId bigint, ticketId bigint, customerId bigint, datetime timestamp_ntz, productId string, "
            "quantity int, price decimal(18,2), lineAmount decimal(29,2)")


def expand_lines(fact_tickets: DataFrame) -> DataFrame:
    """One row per (ticketId, lineNo 1..numProducts), carrying customer and time."""
    n = F.coalesce(F.col("numProducts"), F.lit(0)).cast("int")
    return fact_tickets.select(
        "ticketId", "customerId", "datetime",
        F.posexplode(F.array_repeat(F.lit(0), F.greatest(n, F.lit(0)))).alias("_pos", "_z")).select(
        "ticketId", (F.col("_pos") + 1).cast("int").alias("lineNo"), "customerId", "datetime")


def sample_dimension(spark: SparkSession, stores: DataFrame, n: int, seed: int) -> DataFrame:
    """Keys 1..n, each with the columns of one store row drawn uniformly with replacement."""
    s_idx, n_s = indexed_dimension(stores.select("storeId", "storeName", "lat", "lon"), "storeId")
    if n_s == 0:
        return spark.createDataFrame([], "key bigint, storeId string, storeName string, lat double, lon double")
    keys = key_range(spark, n, "key")
    drawn = keys.withColumn("_store", uniform_int(seed, "store", [F.col("key")], 0, n_s - 1))
    return _attach(drawn, s_idx, "_store").select("key", "storeId", "storeName", "lat", "lon")


# ---------------------------------------------------------------- validation

def simulated_fact_invariants(fact_tickets: DataFrame, fact_items: DataFrame, stores: DataFrame,
                              products: DataFrame, params: SimulationParams) -> DataFrame:
    """Violations of the rules tying the simulated facts to each other and the dimensions."""
    p = params
    t, i = fact_tickets, fact_items

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("check_name"), "v")

    def scalar(name: str, expr_df: DataFrame) -> DataFrame:
        return expr_df.select(F.lit(name).alias("check_name"), F.col("v"))

    ids = t.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("ticketId").alias("d"),
                F.count(F.when((F.col("ticketId") < 1) | (F.col("ticketId") > p.num_tickets), 1)).alias("o"))
    ticket_dense = scalar("ticket_ids_dense", ids.select(
        (F.abs(F.col("d") - F.lit(p.num_tickets)) + (F.col("n") - F.col("d")) + F.col("o")).alias("v")))

    per_ticket = i.groupBy("ticketId").agg(F.min("ticketItemId").alias("lo"), F.max("ticketItemId").alias("hi"),
                                           F.count(F.lit(1)).alias("k"))
    nxt = per_ticket.select((F.col("ticketId") - 1).alias("ticketId"), F.col("lo").alias("next_lo"))
    disorder = per_ticket.join(nxt, "ticketId").where(F.col("hi") >= F.col("next_lo"))
    gaps = per_ticket.where(F.col("hi") - F.col("lo") + 1 != F.col("k"))
    span = i.agg(F.min("ticketItemId").alias("lo"), F.max("ticketItemId").alias("hi"),
                 F.count(F.lit(1)).alias("n"), F.countDistinct("ticketItemId").alias("d"))
    span_bad = span.select(((F.coalesce(F.col("lo"), F.lit(1)) != 1).cast("int")
                            + (F.coalesce(F.col("hi"), F.lit(0)) != F.col("n")).cast("int")
                            + (F.col("n") - F.col("d"))).alias("v"))
    item_dense = (count("a", disorder).unionByName(count("b", gaps))
                  .unionByName(span_bad.select(F.lit("c").alias("check_name"), "v"))
                  .agg(F.sum("v").alias("v")).select(F.lit("item_ids_dense").alias("check_name"), "v"))

    joined = t.select("ticketId", "numProducts", "total_paid", F.col("customerId").alias("_c"),
                      F.col("datetime").alias("_d")).join(per_ticket.select("ticketId", "k"), "ticketId", "left")
    line_count = count("line_count", joined.where(F.coalesce("k", F.lit(0)) != F.col("numProducts")))
    copy = i.join(t.select("ticketId", F.col("customerId").alias("_c"), F.col("datetime").alias("_d")),
                  "ticketId", "left")
    header_copy = count("header_copy", copy.where(~F.col("customerId").eqNullSafe(F.col("_c"))
                                                   | ~F.col("datetime").eqNullSafe(F.col("_d"))))
    s = stores.select("storeId", "storeName", "lat", "lon").distinct()
    cond = [t[c].eqNullSafe(s[c]) for c in ["storeId", "storeName", "lat", "lon"]]
    store_row = count("store_row", t.join(s, cond, "left_anti"))
    pr = products.select("productId", "price").distinct()
    pcond = [i[c].eqNullSafe(pr[c]) for c in ["productId", "price"]]
    product_price = count("product_price", i.join(pr, pcond, "left_anti"))
    amount = count("line_amount", i.where(~F.col("lineAmount").eqNullSafe(
        (F.col("price") * F.col("quantity")).cast("decimal(29,2)"))))
    sums = i.groupBy("ticketId").agg(money_sum(F.col("lineAmount")).alias("_s"))
    ticket_total = count("ticket_total", t.join(sums, "ticketId", "left").where(
        F.coalesce("_s", F.lit(0)).cast("decimal(38,2)") != F.col("total_paid")))
    minutes = F.timestamp_diff("MICROSECOND", F.col("datetime"), F.lit(p.anchor).cast("timestamp_ntz"))
    bad_header = ((F.col("customerId") < 1) | (F.col("customerId") > p.num_customers)
                  | (F.col("numProducts") < 1) | (F.col("numProducts") > p.max_lines)
                  | (minutes < 0) | (minutes > (MINUTES_BACK - 1) * 60_000_000) | (minutes % 60_000_000 != 0))
    bad_line = (F.col("quantity") < 1) | (F.col("quantity") > p.max_quantity)
    ranges = (count("h", t.where(bad_header)).unionByName(count("l", i.where(bad_line)))
              .agg(F.sum("v").alias("v")).select(F.lit("ranges").alias("check_name"), "v"))
    checks = ticket_dense
    for c in [item_dense, line_count, header_copy, store_row, product_price, amount, ticket_total, ranges]:
        checks = checks.unionByName(c)
    return checks.select("check_name", F.col("v").cast("bigint").alias("violations"),
                         (F.col("v") == 0).alias("passed"))


def simulated_distribution_check(fact_tickets: DataFrame, fact_items: DataFrame, n_stores: int,
                                 n_products: int, params: SimulationParams) -> DataFrame:
    """Observed means, extremes and largest row shares of the draws against their uniform laws."""
    p = params
    minutes = (F.timestamp_diff("MICROSECOND", F.col("datetime"), F.lit(p.anchor).cast("timestamp_ntz"))
               / 60_000_000).cast("double")
    ht = fact_tickets.agg(
        F.count(F.lit(1)).alias("n"), F.avg("numProducts").alias("mean_lines"),
        F.avg("customerId").alias("mean_customer"), F.avg(minutes).alias("mean_minutes_back"),
        F.min("numProducts").alias("min_lines"), F.max("numProducts").alias("max_lines"),
        F.min("customerId").alias("min_customer"), F.max("customerId").alias("max_customer"),
        F.min(minutes).alias("min_minutes_back"), F.max(minutes).alias("max_minutes_back")).first()
    it = fact_items.agg(F.count(F.lit(1)).alias("n"), F.avg("quantity").alias("mean_quantity"),
                        F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity")).first()
    store_max = (fact_tickets.groupBy("storeId").agg(F.count(F.lit(1)).alias("c"))
                 .agg(F.max("c").alias("m")).first()["m"] or 0)
    product_max = (fact_items.groupBy("productId").agg(F.count(F.lit(1)).alias("c"))
                   .agg(F.max("c").alias("m")).first()["m"] or 0)
    n_t, n_i = ht["n"] or 0, it["n"] or 0

    def uniform_var(lo: int, hi: int) -> float:
        k = hi - lo + 1
        return (k * k - 1) / 12.0

    def mean_row(stat, lo, hi, observed, n):
        expected = (lo + hi) / 2.0
        se = (uniform_var(lo, hi) / n) ** 0.5 if n else 0.0
        return (stat, expected, observed, observed is not None and abs(observed - expected) <= 4 * se)

    def share_row(stat, rows, top, n):
        expected = 1.0 / rows if rows else 0.0
        observed = top / n if n else None
        se = (expected * (1 - expected) / n) ** 0.5 if n else 0.0
        return (stat, expected, observed, observed is not None and abs(observed - expected) <= 4 * se)

    def bound_row(stat, expected, observed):
        return (stat, float(expected), None if observed is None else float(observed),
                observed is not None and float(observed) == float(expected))

    rows = [
        mean_row("mean_lines", 1, p.max_lines, ht["mean_lines"], n_t),
        mean_row("mean_quantity", 1, p.max_quantity, it["mean_quantity"], n_i),
        mean_row("mean_customer", 1, p.num_customers, ht["mean_customer"], n_t),
        mean_row("mean_minutes_back", 0, MINUTES_BACK - 1, ht["mean_minutes_back"], n_t),
        share_row("store_share_max", n_stores, store_max, n_t),
        share_row("product_share_max", n_products, product_max, n_i),
        bound_row("min_lines", 1, ht["min_lines"]), bound_row("max_lines", p.max_lines, ht["max_lines"]),
        bound_row("min_quantity", 1, it["min_quantity"]), bound_row("max_quantity", p.max_quantity, it["max_quantity"]),
        bound_row("min_customer", 1, ht["min_customer"]),
        bound_row("max_customer", p.num_customers, ht["max_customer"]),
        bound_row("min_minutes_back", 0, ht["min_minutes_back"]),
        bound_row("max_minutes_back", MINUTES_BACK - 1, ht["max_minutes_back"]),
    ]
    spark = fact_tickets.sparkSession
    return spark.createDataFrame(
        [(s, float(e), None if o is None else float(o), bool(w)) for s, e, o, w in rows],
        "stat string, expected double, observed double, within boolean")
