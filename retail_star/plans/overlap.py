"""Shared customers of store types for any date range, from small daily summaries.

A summary is a sketch of one store's customers on one day (HyperLogLog). Sketches of
several days or stores are joined into that of all their customers, and adding the
same sales again changes nothing. So new days are summarised by themselves, and
questions about years never read a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.sales import sale_date
from retail_star.sources.versioned import AppendedTable

PRECISION = 15  # 2 ** 15 registers: half a per cent of standard error
SUMMARIES = "store_id string, sale_date date, customers binary"


def add_daily_summaries(spark: SparkSession, path: str, tickets: DataFrame) -> None:
    """Summarise the customers of each store and day in ``tickets``, next to the summaries already at ``path``."""
    known = tickets.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
    AppendedTable(spark, path, SUMMARIES).append(known.groupBy("store_id", sale_date("sold_at").alias("sale_date")).agg(
        F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")))


def customer_overlap(spark: SparkSession, path: str, directory: DataFrame, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """Per pair of store types, the estimated customers of each and of both, from ``from_date`` to ``to_date``.

    Stores without a type are left out; without dates all days count.
    """
    days = AppendedTable(spark, path, SUMMARIES).current()
    if from_date:
        days = days.where(F.col("sale_date") >= F.lit(from_date).cast("date"))
    if to_date:
        days = days.where(F.col("sale_date") <= F.lit(to_date).cast("date"))
    kinds = directory.where("vendor_type is not null").select(F.col("storeId").alias("store_id"), F.col("vendor_type").alias("type"))
    # per store first, so that a type with many stores joins few sketches
    stores = days.groupBy("store_id").agg(F.hll_union_agg("customers").alias("customers"))
    types = stores.join(kinds, "store_id").groupBy("type").agg(F.hll_union_agg("customers").alias("customers"))
    size = F.hll_sketch_estimate
    a = types.select(F.col("type").alias("type_a"), F.col("customers").alias("a"))
    b = types.select(F.col("type").alias("type_b"), F.col("customers").alias("b"))
    # a result row for every pair of the few types
    pairs = a.join(b, F.col("type_a") < F.col("type_b"))
    shared = size("a") + size("b") - size(F.hll_union("a", "b"))
    return pairs.select("type_a", "type_b", size("a").alias("customers_a_est"), size("b").alias("customers_b_est"),
                        F.greatest(F.least(shared, size("a"), size("b")), F.lit(0)).alias("shared_est"))
