"""The sales warehouse: dimension tables with their history, and a fact that points into them.

Every sale line is tied to the store version and the catalogue price that were in
force when it was sold. What is not known gets the unknown member, number 0, so
no line is lost and joins to the dimensions always match.

Facts are kept by sale date and grow by loads. A load adds only lines that the
table does not hold yet, and compares them with the dates it covers alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.sales import line_amount, sale_date
from retail_star.operators import sales as S
from retail_star.operators.asof import value_in_force
from retail_star.sources.versioned import AppendedTable, VersionedTable

UNKNOWN = 0
FACT = ("line_id bigint, ticket_id bigint, customer_id bigint, store_id string, store_version int, product_id string, "
        "price_crawl_id bigint, quantity int, line_amount decimal(29,2), date_key int")
COLUMNS = ["line_id", "ticket_id", "date_key", "customer_id", "store_id", "store_version", "product_id", "price_crawl_id",
           "quantity", "line_amount"]
DATES = "date_key int, date date, year int, month int, week_start date, weekday int"
STORES = ("store_id string, store_version int, store_name string, lat double, lon double, vendor_type string, "
          "valid_from timestamp_ntz, valid_to timestamp_ntz")
PRICES = "product_id string, price_crawl_id bigint, price decimal(18,2), observed_at timestamp_ntz"


def date_key(date) -> F.Column:
    """A date as the number yyyymmdd."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def date_dimension(tickets: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last sale."""
    span = tickets.agg(F.min(sale_date("sold_at")).alias("a"), F.max(sale_date("sold_at")).alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("date"))
    return days.select(date_key(F.col("date")).alias("date_key"), "date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.date_sub("date", F.weekday("date")).alias("week_start"), (F.weekday("date") + 1).alias("weekday"))


def store_dimension(history: DataFrame) -> DataFrame:
    """Store versions as the store history numbers them, and the unknown member."""
    unknown = history.sparkSession.createDataFrame([(None, UNKNOWN) + (None,) * 6], STORES)
    return history.select(F.col("storeId").alias("store_id"), F.col("version").alias("store_version"), F.col("storeName").alias("store_name"),
                          "lat", "lon", "vendor_type", "valid_from", "valid_to").unionByName(unknown)


def price_dimension(history: DataFrame) -> DataFrame:
    """Catalogue prices, each named by the crawl run that first showed it, and the unknown member."""
    unknown = history.sparkSession.createDataFrame([(None, UNKNOWN, None, None)], PRICES)
    return history.select(F.col("productId").alias("product_id"), F.col("crawl_id").alias("price_crawl_id"), "price", "observed_at").unionByName(unknown)


def sales_facts(tickets: DataFrame, lines: DataFrame, stores: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per distinct line with a header, pointing to the dimension rows in force at its sale.

    The store version is found once per header, before lines multiply it.
    """
    headers = S.distinct_tickets(tickets).select("ticket_id", "customer_id", "store_id", "sold_at")
    headers = value_in_force(headers, "store_id", "sold_at", stores.where(F.col("store_version") != UNKNOWN), "store_id",
                             ["valid_from", "store_version"], "store_version", UNKNOWN)
    sold = S.distinct_lines(lines, "product_id", "quantity", "price").join(headers, "ticket_id")
    sold = value_in_force(sold, "product_id", "sold_at", prices.where(F.col("price_crawl_id") != UNKNOWN), "product_id",
                          ["observed_at", "price_crawl_id"], "price_crawl_id", UNKNOWN)
    return sold.withColumns({"date_key": date_key(sale_date("sold_at")), "line_amount": line_amount()}).select(COLUMNS)


def load_sales(spark: SparkSession, path: str, tickets: DataFrame, lines: DataFrame, store_history: DataFrame,
               price_history: DataFrame) -> DataFrame:
    """Load recorded sales into the warehouse at ``path`` and return its whole fact table.

    The dimensions are written anew from the histories given, next to their earlier
    versions. Lines that the fact table holds are left as they were loaded, so
    loading the same rows again adds nothing.
    """
    facts = AppendedTable(spark, f"{path}/fact_sales", FACT)
    load = len(facts.loads()) + 1
    dimensions = {"dim_dates": (DATES, date_dimension(tickets)), "dim_store_versions": (STORES, store_dimension(store_history)),
                  "dim_product_prices": (PRICES, price_dimension(price_history))}
    tables = {}
    for name, (schema, rows) in dimensions.items():
        tables[name] = VersionedTable(spark, f"{path}/{name}", schema)
        tables[name].commit(rows, [f"load {load}"])

    days = tickets.agg(date_key(F.min(sale_date("sold_at"))), date_key(F.max(sale_date("sold_at")))).first()
    held = facts.current().where(F.col("date_key").between(*(d or 0 for d in days))).select("date_key", "line_id")
    new = sales_facts(tickets, lines, tables["dim_store_versions"].current(), tables["dim_product_prices"].current())
    if load > 1:
        new = new.join(held, ["date_key", "line_id"], "left_anti")
    # few files per date, and several for a date too large for one task
    facts.append(new.hint("rebalance", "date_key"), "date_key")
    return facts.current().select(COLUMNS)
