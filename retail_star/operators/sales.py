"""Operators over sale headers and lines.

Headers and lines are de-duplicated once and both end up hash-partitioned by
``ticket_id``: both are repartitioned by ticket_id before their copies go, into
as many partitions as their rows ask for. Per-ticket aggregates and
header/line joins then run without another exchange of the line table, the
largest input. Per-ticket figures are aggregated before any join to store or
product attributes, so hot stores and products never meet a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.sales import line_amount, money_sum, priced_amount

TASK_ROWS = 500_000  # headers or lines of one task at most, on average, however large the table is


def small_parts(spark: SparkSession, count: int) -> int:
    """How many partitions keep tasks on ``count`` headers or lines small, never fewer than Spark's own shuffles have."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // TASK_ROWS))


def in_small_parts(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, of which there are ``count``, hash-partitioned by ``keys`` so that tasks stay small.

    Left to itself, adaptive execution merges partitions by their compressed size, and a task
    then holds millions of short rows. There are never fewer partitions than Spark's own
    shuffles have, so a join with headers leaves these rows where they are.
    """
    return rows.repartition(small_parts(rows.sparkSession, count), *keys)


def by_ticket(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, of which there are ``count``, in small partitions by ticket_id."""
    return in_small_parts(rows, count, "ticket_id")


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One row per distinct header (re-sent copies share ticket_id and all columns)."""
    return by_ticket(tickets, tickets.count()).dropDuplicates(["ticket_id"])


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct line, hash-partitioned by ticket_id for the joins that follow.

    Has line_id, ticket_id and the other ``columns`` named. Whole rows are then compared
    in a hash aggregate; picking a row per key would sort the table when one is text.
    """
    return by_ticket(lines.select("line_id", "ticket_id", *columns), lines.count()).distinct()


def last_sale_day(tickets: DataFrame) -> str:
    """The latest sale date as yyyy-MM-dd; without sales, any date."""
    return str(tickets.agg(F.max(F.col("sold_at").cast("date"))).first()[0] or "1970-01-01")


def priced_lines(lines: DataFrame) -> DataFrame:
    """Lines with lineAmount = price x quantity (NULL without a price)."""
    return lines.withColumn("lineAmount", line_amount())


def ticket_line_totals(lines: DataFrame) -> DataFrame:
    """Per ticket_id with lines: line_count, units and total_paid over priced lines."""
    return lines.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(priced_amount()).alias("total_paid"))


def headers_with_totals(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Every header with its line count and total; 0 for headers without lines."""
    totals = ticket_line_totals(lines)
    return (tickets.join(totals, "ticket_id", "left")
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
            .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
            .withColumn("total_paid", F.coalesce("total_paid", F.lit(0)).cast("decimal(38,2)")))


def lines_with_header(lines: DataFrame, tickets: DataFrame, header_cols: list[str]) -> DataFrame:
    """Lines whose ticket has a header, with the chosen header columns attached."""
    return lines.join(tickets.select("ticket_id", *header_cols), "ticket_id")


def lines_having_header(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Lines whose ticket has a header, line columns only."""
    return lines.join(tickets.select("ticket_id"), "ticket_id", "left_semi")


__all__ = ["distinct_tickets", "distinct_lines", "small_parts", "in_small_parts", "by_ticket", "priced_lines", "ticket_line_totals",
           "headers_with_totals", "lines_with_header", "lines_having_header", "last_sale_day", "money_sum"]
