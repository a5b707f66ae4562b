"""What prices do: how units sold answer to them, and how they move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions.sales import line_amount, sale_date
from retail_star.operators import sales as S


def _sold(tickets: DataFrame, lines: DataFrame, period) -> DataFrame:
    """Units and amount per product and period, over lines with a positive quantity and price."""
    headers = S.distinct_tickets(tickets).select("ticket_id", period.alias("period"))
    good = F.col("product_id").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0)
    sold = S.distinct_lines(lines, "product_id", "quantity", "price").where(good).join(headers, "ticket_id")
    return sold.groupBy("product_id", "period").agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount"))


def price_elasticity(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, the slope of ln(units a day) on ln(the day's average price), with its standard error.

    Both come from sums that merge across tasks. Products need three days and two
    different prices. Where units never vary both figures are exactly 0.
    """
    # whole cents divide alike wherever the average price is the same
    days = _sold(tickets, lines, sale_date("sold_at")).withColumn("price", (F.col("amount") * 100).cast("double") / F.col("units"))
    x, y = F.log(F.col("price")), F.log(F.col("units").cast("double"))
    fits = days.groupBy("product_id").agg(
        F.count("*").alias("days"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        (F.min("units") != F.max("units")).alias("varies"), (F.min("price") != F.max("price")).alias("priced"))
    slope = F.col("sxy") / F.col("sxx")
    rest = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    either = lambda value: F.when(F.col("varies"), value).otherwise(F.lit(0.0))
    return fits.where("days >= 3 and priced").select(
        "product_id", "days", either(slope).alias("elasticity"), either(F.sqrt(rest / (F.col("days") - 2) / F.col("sxx"))).alias("std_error"))


def price_index(tickets: DataFrame, lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Weekly index per category of what products cost, 100 in the category's first week.

    Each week is linked to the last one with sales over the products sold in both, by
    the geometric mean of the cost of the old and of the new basket (a chained
    Fisher index), so a change in what is bought does not move it. Products outside
    the catalogue form the null category.
    """
    monday = F.date_sub(sale_date("sold_at"), F.weekday(sale_date("sold_at")))
    category = catalogue.select(F.col("productId").alias("product_id"), "category")
    sold = _sold(tickets, lines, monday).join(category, "product_id", "left").select(
        "category", "product_id", F.col("period").alias("week_start"), F.col("units").cast("double").alias("units"), F.col("amount").cast("double").alias("amount"))
    order = Window.partitionBy("category").orderBy("week_start")
    weeks = sold.select("category", "week_start").distinct().withColumn("before", F.lag("week_start").over(order))
    own = Window.partitionBy("category", "product_id").orderBy("week_start")
    pairs = sold.withColumns({"last_week": F.lag("week_start").over(own), "u0": F.lag("units").over(own), "a0": F.lag("amount").over(own)})
    old, new = F.col("a0") / F.col("u0"), F.col("amount") / F.col("units")
    # the last week in which a product sold counts only if it is the category's last week too
    both = pairs.where("last_week is not null").groupBy("category", "week_start", F.col("last_week").alias("before")).agg(
        (F.sum(F.col("u0") * new) / F.sum("a0")).alias("laspeyres"), (F.sum("amount") / F.sum(F.col("units") * old)).alias("paasche"),
        F.count("*").alias("products"))
    same = weeks["category"].eqNullSafe(both["category"]) & (weeks["week_start"] == both["week_start"]) & (weeks["before"] == both["before"])
    linked = weeks.join(both, same, "left").select(
        weeks["category"], weeks["week_start"], F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.sqrt(F.col("laspeyres") * F.col("paasche")), F.lit(1.0)).alias("link"))
    return linked.select("category", "week_start", (100 * F.product("link").over(order)).alias("price_index"), "products")
