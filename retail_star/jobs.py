"""Runnable jobs: each takes a session and the root folder of the raw tables.

A job loads the tables it needs with their declared schemas, runs one plan and
returns its result as a DataFrame. Jobs whose purpose is to produce a table
write it under the session's shared folder and return the table as read back,
which also cuts the lineage for whatever runs next.
Jobs that keep something between calls take the folder to keep it in; without one
each call starts afresh in a new folder.

Jobs that need a store run and a product run use the latest runs (by
started_at, then crawl_id) whose dimensions have rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.plans import catalogue as C
from retail_star.plans import customers as CU
from retail_star.plans import dimensions as D
from retail_star.plans import forecast as FC
from retail_star.plans import history as H
from retail_star.plans import overlap as OV
from retail_star.plans import prices as PR
from retail_star.plans import recommendations as RC
from retail_star.plans.competition import store_competition as competition
from retail_star.plans.incremental import LineFactMerge
from retail_star.plans import publish as PB
from retail_star.plans import reports as R
from retail_star.plans import sales as S
from retail_star.plans import simulate as SIM
from retail_star.plans import warehouse as WH
from retail_star.plans.store_days import unusual_sales_days as unusual_days
from retail_star.session import prepare, work_path, written
from retail_star.sources.tables import read_table, stream_table
from retail_star.streaming import feeds as SF
from retail_star.streaming import sales as SS
from retail_star.streaming import silence as SL

AUDIT_FRACTION = 0.05
AUDIT_SEED = 42
TOP_K = 100
MIN_PAIR_TICKETS = 50
HEAVY_HITTER_SHARE = 0.01


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- dimensions

def _store_dims(spark: SparkSession, root: str, kept: bool = True) -> DataFrame:
    """Every store run's dimension with started_at; written once when the caller reuses it."""
    sf, cr = _tables(spark, root, "store_feed", "crawl_runs")
    dims = D.dim_stores_from_elements(D.P.kept_store_elements(sf, cr))
    return written(dims, "store_dims") if kept else dims


def _product_dims(spark: SparkSession, root: str, kept: bool = True) -> DataFrame:
    """Every product run's dimension with started_at; written once when the caller reuses it."""
    pf, cr = _tables(spark, root, "product_feed", "crawl_runs")
    dims = D.dim_products_from_elements(D.P.kept_product_elements(pf, cr))
    return written(dims, "product_dims") if kept else dims


def landed_page_scan(spark, root):
    """Every distinct landed response of both feeds with is_json, list_length and failed."""
    sf, pf = _tables(spark, root, "store_feed", "product_feed")
    return D.landed_page_scan(sf, pf)


def select_pages(spark, root):
    """Responses each run asked for: pages within its budget and, for product runs, requested categories."""
    sf, pf, cr = _tables(spark, root, "store_feed", "product_feed", "crawl_runs")
    return D.selected_pages(sf, pf, cr)


def feed_stop_report(spark, root):
    """Per feed of every run: where reading stops, why, and how many pages and elements it kept."""
    sf, pf, cr = _tables(spark, root, "store_feed", "product_feed", "crawl_runs")
    return D.feed_stop_report(sf, pf, cr)


def store_page_elements(spark, root):
    """Kept store elements in arrival order, before de-duplication."""
    sf, cr = _tables(spark, root, "store_feed", "crawl_runs")
    return D.store_page_elements(sf, cr)


def product_page_elements(spark, root):
    """Kept product elements with their requested category, before de-duplication."""
    pf, cr = _tables(spark, root, "product_feed", "crawl_runs")
    return D.product_page_elements(pf, cr)


def dim_stores_build(spark, root):
    """The store dimension of every store run, written as a table."""
    return _store_dims(spark, root).select(*D.STORE_DIM_COLUMNS)


def dim_products_build(spark, root):
    """The product dimension of every product run, written as a table."""
    return _product_dims(spark, root).select(*D.PRODUCT_DIM_COLUMNS)


def products_incomplete(spark, root):
    """Product winners dropped for a missing id or price, written apart for audit."""
    pf, cr = _tables(spark, root, "product_feed", "crawl_runs")
    return written(D.products_incomplete(pf, cr), "products_incomplete")


def price_coercion(spark, root):
    """Every distinct raw price value of the product pages and the price it becomes."""
    (pf,) = _tables(spark, root, "product_feed")
    return D.price_coercion(pf)


def product_multi_category(spark, root):
    """Products a run listed under several requested categories, with the winning one."""
    pf, cr = _tables(spark, root, "product_feed", "crawl_runs")
    return D.product_multi_category(pf, cr)


def store_first_seen(spark, root):
    """The first sighting of every store across all store runs."""
    sf, cr = _tables(spark, root, "store_feed", "crawl_runs")
    return D.store_first_seen(sf, cr)


def dimension_readiness(spark, root):
    """Per run: dimension rows and whether facts may be built on it."""
    sf, pf, cr = _tables(spark, root, "store_feed", "product_feed", "crawl_runs")
    return D.dimension_readiness(sf, pf, cr)


def load_counts(spark, root):
    """Per run: pages landed and used, elements kept, distinct ids and dimension rows."""
    sf, pf, cr = _tables(spark, root, "store_feed", "product_feed", "crawl_runs")
    return D.load_counts(sf, pf, cr)


def store_coordinate_check(spark, root):
    """Store dimension rows with missing, impossible or 0/0 coordinates."""
    sf, cr = _tables(spark, root, "store_feed", "crawl_runs")
    return D.store_coordinate_check(sf, cr)


# ---------------------------------------------------------------- across runs

def store_directory_upsert(spark, root, state=None):
    """All store runs upserted into the directory kept in folder ``state``; the latest run wins per store."""
    return H.upsert_store_directory(spark, state or work_path(spark, "store_directory"), _store_dims(spark, root))


def product_catalog_upsert(spark, root, state=None):
    """All product runs upserted into the catalogue kept in folder ``state``; the latest run wins per product."""
    return H.upsert_product_catalogue(spark, state or work_path(spark, "product_catalogue"), _product_dims(spark, root))


def store_history_scd2(spark, root):
    """Every version of each store's attributes as validity intervals, written as a table."""
    return written(H.store_history_scd2(_store_dims(spark, root, kept=False)), "store_history")


def product_price_history(spark, root):
    """Each product's first price and every change between the runs that list it."""
    return H.product_price_history(_product_dims(spark, root, kept=False))


def _directory(spark, root) -> DataFrame:
    return H.store_directory(_store_dims(spark, root, kept=False))


def _catalogue(spark, root) -> DataFrame:
    return H.product_catalogue(_product_dims(spark, root, kept=False))


# ---------------------------------------------------------------- recorded sales

def ticket_dedup(spark, root):
    """Each sale header once, written as a table."""
    (t,) = _tables(spark, root, "tickets")
    return written(S.ticket_dedup(t), "tickets_distinct")


def line_dedup(spark, root):
    """Each sale line once, written as a table."""
    (l,) = _tables(spark, root, "ticket_lines")
    return written(S.line_dedup(l), "lines_distinct")


def line_amount(spark, root):
    """Every distinct line with price x quantity."""
    (l,) = _tables(spark, root, "ticket_lines")
    return S.line_amounts(l)


def ticket_totals(spark, root):
    """Amount paid and line count per ticket id that has lines."""
    (l,) = _tables(spark, root, "ticket_lines")
    return S.ticket_totals(l)


def attach_ticket_totals(spark, root):
    """Every header with its line count and total, zero without lines."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return S.attach_ticket_totals(t, l)


def dense_line_ids(spark, root):
    """Gapless line numbers 1..N in (ticket_id, line_id) order."""
    (l,) = _tables(spark, root, "ticket_lines")
    return S.dense_line_ids(l)


def format_datetime(spark, root):
    """Each header's sale time as 'YYYY-MM-DD HH:MM:SS' text."""
    (t,) = _tables(spark, root, "tickets")
    return S.format_sale_times(t)


def pos_fact_ticket_items(spark, root):
    """The line fact from recorded sales (lines without a header are written apart)."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    joined = written(S.lines_and_headers(t, l), "lines_and_headers", "has_header")
    written(S.orphan_lines(joined), "fact_ticket_items_quarantine")
    return written(S.pos_fact_ticket_items(joined), "fact_ticket_items")


def pos_fact_tickets(spark, root):
    """The header fact with current store attributes, line counts and totals."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return written(S.pos_fact_tickets(t, l, _directory(spark, root)), "fact_tickets")


def orphan_lines_quarantine(spark, root):
    """Distinct lines whose header never arrived, written apart for replay."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return written(S.orphan_lines(S.lines_and_headers(t, l)), "orphan_lines")


def tickets_without_lines(spark, root):
    """Headers with no line rows."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return S.tickets_without_lines(t, l)


def late_arrivals(spark, root):
    """Per sale date and table: rows, rows over a day late and the largest delay."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return S.late_arrivals(t, l)


def unknown_store_tickets(spark, root):
    """Headers whose store is missing or never listed by a store run."""
    (t,) = _tables(spark, root, "tickets")
    return S.unknown_store_tickets(t, _store_dims(spark, root, kept=False))


def unknown_product_lines(spark, root):
    """Lines whose product is missing or in no product run's dimension."""
    (l,) = _tables(spark, root, "ticket_lines")
    return S.unknown_product_lines(l, _product_dims(spark, root, kept=False))


def pos_fact_reconciliation(spark, root):
    """Checks that the facts lost, invented or mispriced nothing against the raw rows."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    fact_t = written(S.pos_fact_tickets(t, l, _directory(spark, root)), "fact_tickets")
    joined = written(S.lines_and_headers(t, l), "lines_and_headers", "has_header")
    return S.pos_fact_reconciliation(t, l, fact_t, S.pos_fact_ticket_items(joined), S.orphan_lines(joined))


# ---------------------------------------------------------------- reports

def daily_store_revenue(spark, root):
    """Sales, lines, customers and revenue per store and sale date."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.daily_store_revenue(t, l)


def top_products_by_revenue(spark, root):
    """The hundred products with the most revenue."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.top_products_by_revenue(t, l, TOP_K)


def category_revenue(spark, root):
    """Lines, units and revenue per current catalogue category."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.category_revenue(t, l, _catalogue(spark, root))


def basket_size_distribution(spark, root):
    """How many sales have each number of lines, and their share."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.basket_size_distribution(t, l)


def hourly_sales_profile(spark, root):
    """Sales, revenue and average ticket per hour of day."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.hourly_sales_profile(t, l)


def customer_purchase_summary(spark, root):
    """Per customer: sales, spend, stores used, first and last purchase."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.customer_purchase_summary(t, l)


def store_customer_retention(spark, root):
    """Per store: customers and how many bought there at least twice."""
    (t,) = _tables(spark, root, "tickets")
    return R.store_customer_retention(t)


def store_ticket_value_quantiles_approx(spark, root):
    """Per store: ticket count and approximate p50, p90, p99 ticket values."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.store_ticket_value_quantiles_approx(t, l)


def distinct_customers_approx(spark, root):
    """Per store and day: sales and an estimate of distinct customers."""
    (t,) = _tables(spark, root, "tickets")
    return R.distinct_customers_approx(t)


def product_pair_affinity(spark, root):
    """Product pairs bought together in at least fifty sales."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.product_pair_affinity(t, l, MIN_PAIR_TICKETS)


def price_deviation_lines(spark, root):
    """Lines charged differently from the catalogue price in force at the sale."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.price_deviation_lines(t, l, _product_dims(spark, root, kept=False))


def heavy_hitter_products_approx(spark, root):
    """Products on at least one percent of all lines, with their line counts."""
    (l,) = _tables(spark, root, "ticket_lines")
    return R.heavy_hitter_products_approx(l, HEAVY_HITTER_SHARE)


def ticket_audit_sample(spark, root):
    """A repeatable five percent sample of headers for manual audit."""
    (t,) = _tables(spark, root, "tickets")
    return R.ticket_audit_sample(t, AUDIT_FRACTION, AUDIT_SEED)


def store_type_revenue_rollup(spark, root):
    """Revenue per store, subtotalled per current store type and in total."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.store_type_revenue_rollup(t, l, _directory(spark, root))


def store_weekly_revenue(spark, root):
    """Weekly sales and revenue per store with the change against the week before."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.store_weekly_revenue(t, l)


def price_change_impact(spark, root):
    """Units sold the week before and after each catalogue price change."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return R.price_change_impact(t, l, H.product_price_history(_product_dims(spark, root, kept=False)))


def store_visit_gaps(spark, root):
    """Returning customers per store: visits, mean gap and days since the last sale."""
    (t,) = _tables(spark, root, "tickets")
    return R.store_visit_gaps(t)


def customer_cohort_retention(spark, root):
    """Customers by week of first sale and the share buying again in each later week."""
    (t,) = _tables(spark, root, "tickets")
    return R.customer_cohort_retention(t)


def feed_landing_latency(spark, root):
    """Per run: responses landed, first and last landing and landings over a day late."""
    sf, pf, cr = _tables(spark, root, "store_feed", "product_feed", "crawl_runs")
    return D.feed_landing_latency(sf, pf, cr)


def catalogue_dropouts(spark, root):
    """Products that sold after product runs stopped listing them, with their last run."""
    t, l, pf, cr = _tables(spark, root, "tickets", "ticket_lines", "product_feed", "crawl_runs")
    return C.catalogue_dropouts(t, l, D.P.kept_product_elements(pf, cr))


def catalogue_duplicates(spark, root):
    """Catalogue products listed under several ids with names that differ only in spelling."""
    return C.catalogue_duplicates(product_catalog_upsert(spark, root))


def promotion_reconciliation(spark, root):
    """Per advertised discount: lines sold, lines charged too much and the amount overcharged."""
    t, l, d, pf, cr = _tables(spark, root, "tickets", "ticket_lines", "line_discounts", "product_feed", "crawl_runs")
    return C.promotion_reconciliation(t, l, d, D.product_listings(D.P.kept_product_elements(pf, cr)))


def store_competition(spark, root):
    """Per store: rivals within two kilometres, the nearest one and the customers they share."""
    (t,) = _tables(spark, root, "tickets")
    return competition(t, _directory(spark, root))


def price_elasticity(spark, root):
    """How strongly each product's daily units answer to its price."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return PR.price_elasticity(t, l)


def price_index(spark, root):
    """Weekly price index per category, unaffected by changes in what is bought."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return PR.price_index(t, l, _catalogue(spark, root))


def unusual_sales_days(spark, root):
    """Days on which a store earned far more or less than usual for it on that weekday."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return unusual_days(t, l)


def customer_survival(spark, root):
    """Per store, how long the customers it won stay active before they lapse."""
    (t,) = _tables(spark, root, "tickets")
    return CU.customer_survival(t)


def purchase_sequences(spark, root):
    """Products that many customers buy one after another over several sales."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return CU.purchase_sequences(t, l)


def customer_segments(spark, root):
    """Customers in five groups alike in how recently, how often and for how much they buy."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return CU.customer_segments(t, l)


def product_recommendations(spark, root):
    """Ten products for each customer that they have not bought, from customers with similar taste."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    return RC.product_recommendations(t, l)


def product_demand_forecast(spark, root):
    """Units of every product expected on each of the next seven days; errors on withheld days are written beside them."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    forecast, errors = FC.product_demand_forecast(t, l)
    path = work_path(spark, "demand_forecast")
    errors.write.parquet(f"{path}/errors")
    forecast.write.parquet(f"{path}/forecast")
    return spark.read.parquet(f"{path}/forecast")


def customer_overlap_sketches(spark, root, state=None, from_date=None, to_date=None):
    """Estimated customers that store types share; ``state`` is a folder whose daily summaries are added to."""
    (t,) = _tables(spark, root, "tickets")
    path = state or work_path(spark, "customer_summaries")
    OV.add_daily_summaries(spark, path, t)
    return OV.customer_overlap(spark, path, _directory(spark, root), from_date, to_date)


def sales_warehouse_load(spark, root, warehouse=None):
    """The warehouse's sales fact after loading all recorded sales; ``warehouse`` is a folder that keeps earlier loads."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    stores = H.store_history_scd2(_store_dims(spark, root, kept=False))
    prices = H.product_price_history(_product_dims(spark, root, kept=False))
    return WH.load_sales(spark, warehouse or work_path(spark, "warehouse"), t, l, stores, prices)


# ---------------------------------------------------------------- simulation

def latest_run(dims: DataFrame):
    """(crawl_id, started_at) of the latest run, by started_at then crawl_id, with dimension rows."""
    row = dims.agg(F.max(F.struct("started_at", "crawl_id")).alias("m")).first()["m"]
    return (row["crawl_id"], row["started_at"]) if row else (None, None)


def latest_ready_runs(store_dims: DataFrame, product_dims: DataFrame) -> tuple[int | None, int | None, str | None]:
    """(store crawl_id, product crawl_id, anchor) of the latest runs whose dimensions have rows.

    The anchor, the "now" of the simulation, is the later of the two runs' start times.
    """
    s_id, s_t = latest_run(store_dims)
    p_id, p_t = latest_run(product_dims)
    times = [t for t in (s_t, p_t) if t is not None]
    return s_id, p_id, (max(times).isoformat(sep=" ") if times else None)


def simulation_params(anchor: str | None) -> SIM.SimulationParams:
    """The documented workload, ending at ``anchor``."""
    base = SIM.SimulationParams()
    return base if anchor is None else replace(base, anchor=anchor)


def _simulation_inputs(spark, root):
    s_dims, p_dims = _store_dims(spark, root), _product_dims(spark, root)
    s_id, p_id, anchor = latest_ready_runs(s_dims, p_dims)
    stores = s_dims.where(F.col("crawl_id") == F.lit(s_id))
    products = p_dims.where(F.col("crawl_id") == F.lit(p_id))
    return stores, products, simulation_params(anchor)


def _simulated(spark, root):
    stores, products, params = _simulation_inputs(spark, root)
    fact_t, fact_i = SIM.simulate_facts(spark, stores, products, params)
    return stores, products, params, fact_t, fact_i


def simulate_fact_tickets(spark, root):
    """Simulated headers over the latest ready store and product runs."""
    return _simulated(spark, root)[3]


def simulate_fact_ticket_items(spark, root):
    """Simulated lines over the latest ready store and product runs."""
    return _simulated(spark, root)[4]


def expand_lines(spark, root):
    """Each simulated header repeated once per line it declares."""
    return SIM.expand_lines(_simulated(spark, root)[3])


def sample_dimension(spark, root):
    """Keys 1..n each given one store row drawn uniformly with replacement."""
    s_dims = _store_dims(spark, root)
    s_id, _ = latest_run(s_dims)
    params = simulation_params(None)
    return SIM.sample_dimension(spark, s_dims.where(F.col("crawl_id") == F.lit(s_id)), params.num_tickets, params.seed)


def simulated_fact_invariants(spark, root):
    """Violations of the rules tying the simulated facts together and to the dimensions."""
    stores, products, params, fact_t, fact_i = _simulated(spark, root)
    fact_t = written(fact_t, "simulated_tickets")
    fact_i = written(fact_i, "simulated_items")
    return SIM.simulated_fact_invariants(fact_t, fact_i, stores, products, params)


def simulated_distribution_check(spark, root):
    """Observed statistics of the simulated draws against their uniform laws."""
    stores, products, params, fact_t, fact_i = _simulated(spark, root)
    fact_t = written(fact_t, "simulated_tickets")
    fact_i = written(fact_i, "simulated_items")
    return SIM.simulated_distribution_check(fact_t, fact_i, stores.count(), products.count(), params)


def simulate_facts_over_catalogue(spark, root):
    """Simulated facts over the merged directory and catalogue; both tables written."""
    s_dims, p_dims = _store_dims(spark, root), _product_dims(spark, root)
    directory, catalogue = H.store_directory(s_dims), H.product_catalogue(p_dims)
    _, _, anchor = latest_ready_runs(s_dims, p_dims)
    fact_t, fact_i = SIM.simulate_facts(spark, directory, catalogue, simulation_params(anchor))
    written(fact_i, "simulated_catalogue_items")
    return written(fact_t, "simulated_catalogue_tickets")


# ---------------------------------------------------------------- publishing

def export_csv(spark, root, crawl_id=None, path=None):
    """A product run's dimension, by default the latest run's, written to ``path`` as BOM-prefixed CSV and read back as text."""
    p_dims = _product_dims(spark, root)
    run = p_dims.where(F.col("crawl_id") == F.lit(crawl_id or latest_run(p_dims)[0])).select("productId", "name", "price", "category")
    return PB.export_and_read_back(spark, run, path or work_path(spark, "dim_products_csv"))


def publish_tables(spark, root, roots=None):
    """The four tables from recorded sales written as CSV under every one of ``roots`` (by default two new folders), with row counts."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    s_dims, p_dims = _store_dims(spark, root), _product_dims(spark, root)
    tables = {
        "dim_stores": H.store_directory(s_dims),
        "dim_products": H.product_catalogue(p_dims),
        "fact_tickets": S.pos_fact_tickets(t, l, H.store_directory(s_dims)),
        "fact_ticket_items": S.pos_fact_ticket_items(S.lines_and_headers(t, l)),
    }
    roots = roots or [work_path(spark, "publish"), work_path(spark, "publish")]
    return PB.publish_tables(spark, tables, roots)


def star_schema_publish(spark, root):
    """Dimensions of two runs plus simulated facts written as CSV under two roots."""
    stores, products, params = _simulation_inputs(spark, root)
    roots = [work_path(spark, "star_schema"), work_path(spark, "star_schema")]
    return PB.star_schema_publish(spark, stores, products, roots, params)


# ---------------------------------------------------------------- incremental and streaming

def pos_incremental_merge(spark, root, state=None):
    """The line fact in folder ``state`` merged landing day by landing day, holding lines for late headers."""
    t, l = _tables(spark, root, "tickets", "ticket_lines")
    merge = LineFactMerge(spark, state or work_path(spark, "line_fact_merge"))
    merge.apply_all(t, l)
    return merge.fact()


def ticket_stream_dedup(spark, root, state=None):
    """Headers read as a stream and passed on exactly once."""
    prepare(spark)
    state = state or work_path(spark, "ticket_stream_dedup")
    out, checkpoint = f"{state}/table", f"{state}/checkpoint"
    SS.ticket_stream_dedup(stream_table(spark, root, "tickets"), out, checkpoint)
    return SS.read_deduplicated_headers(spark, out)


def ticket_lines_stream_totals(spark, root, state=None):
    """Ticket totals kept current while lines stream in."""
    prepare(spark)
    state = state or work_path(spark, "ticket_lines_stream_totals")
    table, checkpoint = f"{state}/table", f"{state}/checkpoint"
    SS.ticket_lines_stream_totals(stream_table(spark, root, "ticket_lines"), table, checkpoint)
    return SS.current_ticket_totals(spark, table)


def store_hourly_revenue_stream(spark, root, state=None):
    """Revenue per store and sale hour kept current while headers and lines stream in."""
    prepare(spark)
    state = state or work_path(spark, "store_hourly_revenue_stream")
    table, checkpoint = f"{state}/table", f"{state}/checkpoint"
    SS.store_hourly_revenue_stream(stream_table(spark, root, "tickets"), stream_table(spark, root, "ticket_lines"),
                                   table, checkpoint)
    return SS.current_store_hourly_revenue(spark, table)


def store_feed_stream_dims(spark, root, state=None):
    """Store dimensions maintained while store pages stream in."""
    (cr,) = _tables(spark, root, "crawl_runs")
    state = state or work_path(spark, "store_dims_stream")
    SF.feed_stream_dims(spark, stream_table(spark, root, "store_feed"), cr, state, f"{state}/checkpoint", SF.P.STORES)
    return SF.current_dims(spark, state, SF.P.STORES)


def product_feed_stream_dims(spark, root, state=None):
    """Product dimensions maintained while product pages stream in."""
    (cr,) = _tables(spark, root, "crawl_runs")
    state = state or work_path(spark, "product_dims_stream")
    SF.feed_stream_dims(spark, stream_table(spark, root, "product_feed"), cr, state, f"{state}/checkpoint", SF.P.PRODUCTS)
    return SF.current_dims(spark, state, SF.P.PRODUCTS)


def store_silence_stream(spark, root, state=None):
    """Silences of every store after streaming all headers; a later call with the same ``state`` folder goes on from there."""
    prepare(spark)
    path = state or work_path(spark, "store_silence")
    SL.store_silence_stream(stream_table(spark, root, "tickets"), path, f"{path}/checkpoint")
    return SL.store_silences(spark, path)
