"""Store days that do not look like the store's usual trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions.sales import money_sum, sale_date
from retail_star.operators import sales as S


def unusual_sales_days(tickets: DataFrame, lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Days on which a store's revenue is far from the median of its same weekdays, measured by its usual spread.

    Medians keep a few wild days from hiding each other. Days without sales count from
    a store's first sale to the last one on record.
    """
    last = F.lit(S.last_sale_day(tickets)).cast("date")
    headers = S.headers_with_totals(S.distinct_tickets(tickets).where(F.col("store_id").isNotNull()), S.distinct_lines(lines, "quantity", "price"))
    sold = headers.groupBy("store_id", sale_date("sold_at").alias("sale_date")).agg(money_sum(F.col("total_paid")).alias("revenue"))
    store = Window.partitionBy("store_id")
    # every sale day fills the days up to the next, so no separate calendar is joined
    following = F.coalesce(F.date_sub(F.lead("sale_date").over(store.orderBy("sale_date")), 1), last)
    days = sold.withColumn("until", following).select("store_id", F.posexplode(F.sequence("sale_date", "until")).alias("gap", "sale_date"), "revenue").select(
        "store_id", "sale_date", F.when(F.col("gap") == 0, F.col("revenue")).otherwise(F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    usual = F.median(F.col("revenue").cast("double")).over(Window.partitionBy("store_id", F.weekday("sale_date")))
    days = days.withColumn("expected", usual).withColumn("off", F.col("revenue").cast("double") - F.col("expected"))
    spread = 1.4826 * F.median(F.abs("off")).over(store)
    scored = days.withColumn("spread", spread).where("spread > 0").withColumn("score", F.col("off") / F.col("spread"))
    return scored.where(F.abs("score") > threshold).select("store_id", "sale_date", "revenue", "expected", "score")
