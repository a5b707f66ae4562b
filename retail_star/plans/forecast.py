"""Daily demand per product: a weekday pattern that recent sales outweigh older ones in.

A product's forecast for a weekday mixes what it sold on that weekday with what its
overall level and the assortment's common weekday pattern suggest. Two settings
decide how fast old sales fade and how much the common pattern counts. Both are
chosen on withheld days: the last ones known are forecast from those before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.functions.sales import sale_date
from retail_star.operators import sales as S
from retail_star.session import cut_lineage

WEEK = 7
HALF_LIVES = (7, 21, 60)  # days after which a sale counts half
COMMON_WEIGHTS = (1.0, 4.0, 16.0)  # weekdays of evidence that the common pattern stands for
ERRORS = "half_life int, common_weight double, withheld_days int, products bigint, error double, repeat_error double, chosen boolean"


def daily_units(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Units per product and sale date with lines; lines without a header or product are left out."""
    headers = S.distinct_tickets(tickets).select("ticket_id", sale_date("sold_at").alias("date"))
    sold = S.distinct_lines(lines, "product_id", "quantity").where(F.col("product_id").isNotNull())
    return sold.join(headers, "ticket_id").groupBy("product_id", "date").agg(F.sum("quantity").alias("units"))


def _faded(half_life: Column, first: Column, last: Column, step: int) -> Column:
    """Summed weights of every ``step``-th day back from age ``first`` to age ``last``, none if that is smaller."""
    count = F.greatest(F.floor((last - first) / step) + 1, F.lit(0))
    fade = lambda days: F.pow(F.lit(0.5), days / half_life)
    return fade(first) * (1 - fade(count * step)) / (1 - fade(F.lit(step)))


def forecasts(daily: DataFrame, start, horizon: int, settings: list[tuple[int, float]]) -> DataFrame:
    """Units expected on the ``horizon`` days from ``start``, learned from the days before: one row per product, day and setting.

    Days without sales count as zero from a product's first sale on. The sums of a
    weekday are closed formulas, so no empty day is ever a row.
    """
    known = daily.where(F.col("date") < F.lit(start))
    age = F.date_diff(F.lit(start), F.col("date"))  # 1 for the last known day
    lives = F.explode(F.array(*(F.lit(h) for h in sorted({h for h, _ in settings}))))
    # ages that are equal mod 7 are the same weekday
    sums = known.select("product_id", "units", age.alias("age"), lives.alias("half_life")).groupBy(
        "product_id", "half_life", F.pmod("age", F.lit(WEEK)).alias("weekday")).agg(
        F.sum(F.col("units") * F.pow(F.lit(0.5), F.col("age") / F.col("half_life"))).alias("sold"), F.max("age").alias("first"))
    products = sums.groupBy("product_id", "half_life").agg(
        F.max("first").alias("first"), F.sum("sold").alias("all_sold"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "sold"))).alias("by_weekday"))
    products = cut_lineage(products.withColumn("level", F.col("all_sold") / _faded(F.col("half_life"), F.lit(1), F.col("first"), 1)))

    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    days = products.select("*", ahead.alias("ahead")).withColumn("weekday", F.pmod(-F.col("ahead"), F.lit(WEEK)))
    nearest = F.when(F.col("weekday") == 0, WEEK).otherwise(F.col("weekday"))
    days = days.withColumns({"sold": F.coalesce(F.try_element_at("by_weekday", F.col("weekday")), F.lit(0.0)),
                             "weight": _faded(F.col("half_life"), nearest, F.col("first"), WEEK)})
    common = days.where(F.col("ahead") < WEEK).groupBy("half_life", "weekday").agg(
        F.try_divide(F.sum("sold"), F.sum(F.col("level") * F.col("weight"))).alias("pattern"))
    # seven rows per half-life
    days = days.join(F.broadcast(common), ["half_life", "weekday"], "left")
    chosen = F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(float(w)).alias("common_weight")) for h, w in settings))).alias("s")
    days = days.select("*", chosen).where("s.h = half_life")
    usual = F.col("level") * F.coalesce("pattern", F.lit(1.0))
    units = (F.col("sold") + F.col("s.common_weight") * usual) / (F.col("weight") + F.col("s.common_weight"))
    return days.select("product_id", F.date_add(F.lit(start), F.col("ahead")).alias("forecast_date"), F.greatest(units, F.lit(0.0)).alias("units"),
                       "half_life", F.col("s.common_weight").alias("common_weight"))


def withheld_errors(daily: DataFrame, last, horizon: int) -> DataFrame:
    """Summed absolute error of every setting on the ``horizon`` days up to ``last``, next to that of repeating a week."""
    start = F.date_sub(F.lit(last), horizon - 1)
    first = daily.select(start).first()[0]
    tried = forecasts(daily, first, horizon, [(h, w) for h in HALF_LIVES for w in COMMON_WEIGHTS])
    actual = daily.select("product_id", F.col("date").alias("forecast_date"), F.col("units").alias("actual"))
    back = F.floor(F.date_diff("date", F.lit(first)) / WEEK)
    weeks = F.explode(F.sequence(F.lit(1), F.lit(-(-horizon // WEEK)))).alias("week")
    repeated = daily.where((F.col("date") < F.lit(first)) & (back == -1)).select("product_id", "date", F.col("units").alias("repeated"), weeks).select(
        "product_id", F.expr("date_add(date, week * 7)").alias("forecast_date"), "repeated")
    rows = tried.join(actual, ["product_id", "forecast_date"], "left").join(repeated, ["product_id", "forecast_date"], "left").fillna(0, ["actual", "repeated"])
    return rows.groupBy("half_life", "common_weight").agg(
        F.lit(horizon).alias("withheld_days"), F.countDistinct("product_id").alias("products"),
        F.sum(F.abs(F.col("units") - F.col("actual"))).alias("error"), F.sum(F.abs(F.col("repeated") - F.col("actual"))).cast("double").alias("repeat_error"))


def product_demand_forecast(tickets: DataFrame, lines: DataFrame, horizon: int = 7) -> tuple[DataFrame, DataFrame]:
    """Forecast per product for the ``horizon`` days after the last sale, and the errors on withheld days.

    Of equally good settings the slowest and smoothest wins. Where no day can be withheld
    that setting is used untried, and there are no errors.
    """
    spark = tickets.sparkSession
    last = tickets.agg(F.max(sale_date("sold_at"))).first()[0]
    daily = cut_lineage(daily_units(tickets, lines))
    if last is None:
        return spark.createDataFrame([], "product_id string, forecast_date date, units double"), spark.createDataFrame([], ERRORS)
    tried = sorted(withheld_errors(daily, last, horizon).collect(), key=lambda r: (round(r.error, 6), -r.half_life, -r.common_weight)) \
        if not daily.isEmpty() else []
    setting = (tried[0].half_life, tried[0].common_weight) if tried else (HALF_LIVES[-1], COMMON_WEIGHTS[-1])
    errors = spark.createDataFrame([(*r, i == 0) for i, r in enumerate(tried)], ERRORS)
    start = tickets.select(F.date_add(F.lit(last), 1)).first()[0]
    return forecasts(daily, start, horizon, [setting]).select("product_id", "forecast_date", "units"), errors
