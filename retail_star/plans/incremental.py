"""Merging headers and lines into the line fact as they land.

A batch is one landing day (calendar date of ``landed_at``). A line enters the
fact on the later of its own first landing day and its header's; until then it
is held. State lives under one folder:

    fact/apply=<n>/batch=<day>   the fact lines that entered on each day, as of apply n
    held/apply=<n>               lines still waiting for their header after apply n
    _ledger                      for each day, the rows it had landed and the apply that wrote it

``apply_all`` compares what has landed with the ledger. The first day that is
new or has gained rows, and every day after it, are computed again by one rule
and written as a new apply. The ledger is written last and decides which apply
counts for a day, so a run that stops halfway leaves the fact as it was, and
the next run repeats it. Days may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.sales import line_amount
from retail_star.plans.sales import FACT_ITEM_COLUMNS, LINE_COLUMNS
from retail_star.session import cut_lineage
from retail_star.sources.tables import TICKET_LINES, read_written

FACT_SCHEMA = ("ticketItemId bigint, ticketId bigint, customerId bigint, datetime timestamp_ntz, "
               "productId string, quantity int, price decimal(18,2), lineAmount decimal(29,2)")
LEDGER = "day date, rows bigint, apply int"


def _landing_day():
    return F.col("landed_at").cast("date")


def _fact_rows(lines: DataFrame, *extra: str) -> DataFrame:
    """Lines joined to their header, in the columns of the line fact (plus ``extra``)."""
    return lines.select(
        F.col("line_id").alias("ticketItemId"), F.col("ticket_id").alias("ticketId"),
        F.col("customer_id").alias("customerId"), F.col("sold_at").alias("datetime"),
        F.col("product_id").alias("productId"), "quantity", "price", line_amount().alias("lineAmount"), *extra)


class LineFactMerge:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _ledger(self) -> DataFrame:
        """The latest entry of every day."""
        entries = read_written(self.spark, LEDGER, f"{self.path}/_ledger")
        return entries.groupBy("day").agg(F.max_by("rows", "apply").alias("rows"), F.max("apply").alias("apply"))

    def apply_all(self, tickets: DataFrame, lines: DataFrame) -> None:
        """Bring the fact up to date with all rows landed so far."""
        landed = tickets.select(_landing_day().alias("day")).unionByName(lines.select(_landing_day().alias("day")))
        landed = {r["day"]: r["count"] for r in landed.groupBy("day").count().collect()}
        ledger = {r["day"]: r for r in self._ledger().collect()}
        changed = [d for d, n in landed.items() if d not in ledger or ledger[d]["rows"] != n]
        if not changed:
            return
        first, apply = min(changed), max((r["apply"] for r in ledger.values()), default=0) + 1
        header_day = tickets.groupBy("ticket_id").agg(
            F.min(_landing_day()).alias("_hd"), F.first("customer_id").alias("customer_id"),
            F.first("sold_at").alias("sold_at"))
        line_day = lines.groupBy("line_id").agg(
            F.min(_landing_day()).alias("_ld"), *[F.first(c).alias(c) for c in LINE_COLUMNS if c != "line_id"])
        # feeds both writes
        joined = cut_lineage(line_day.join(header_day, "ticket_id", "left").withColumn("batch", F.greatest("_ld", "_hd")))
        entered = joined.where(F.col("_hd").isNotNull() & (F.col("batch") >= F.lit(first)))
        _fact_rows(entered, "batch").write.mode("overwrite").partitionBy("batch").parquet(f"{self.path}/fact/apply={apply}")
        joined.where(F.col("_hd").isNull()).select(*LINE_COLUMNS).write.mode("overwrite").parquet(
            f"{self.path}/held/apply={apply}")
        self.spark.createDataFrame([(d, n, apply) for d, n in landed.items() if d >= first], LEDGER).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/_ledger")

    def fact(self) -> DataFrame:
        """The line fact as merged so far."""
        rows = read_written(self.spark, f"{FACT_SCHEMA}, apply int, batch date", f"{self.path}/fact")
        current = self._ledger().select(F.col("day").alias("batch"), "apply")
        return rows.join(current, ["batch", "apply"], "left_semi").select(*FACT_ITEM_COLUMNS)

    def held(self) -> DataFrame:
        """Lines still waiting for their header."""
        rows = read_written(self.spark, f"{TICKET_LINES}, apply int", f"{self.path}/held")
        last = self._ledger().agg(F.max("apply").alias("apply"))
        return rows.join(last, "apply", "left_semi").drop("apply")
