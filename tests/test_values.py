"""Scalar rules: price coercion, line amounts, totals, dense ids and sale-time text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_star.functions import json_values as J
from retail_star.functions.sales import format_datetime, hour_start
from retail_star.operators.dense_ids import dense_ids
from retail_star.plans import sales as S
from retail_star.sources.tables import TICKET_LINES, TICKETS


def _prices(spark, raw_json_values):
    rows = [(f'{{"price":{v}}}',) for v in raw_json_values]
    df = spark.createDataFrame(rows, "body string")
    return [r[0] for r in df.select(J.coerce_price(J.get(J.parse_body(F.col("body")), "$.price"))).collect()]


def test_numbers_and_ascii_numeric_text_become_prices(spark):
    got = _prices(spark, ["12000", '" 12 "', '"1e3"', '"-5"', "0.125", "-0.005", '"12.345"', "9000.5"])
    assert got == [Decimal(x) for x in ["12000.00", "12.00", "1000.00", "-5.00", "0.13", "-0.01", "12.35", "9000.50"]]


def test_unusable_prices_become_zero_and_missing_stays_null(spark):
    got = _prices(spark, ['""', '"N/A"', '"NaN"', '"1,200"', '"1_000"', '"12d"', '"۱۲۰۰"', "true",
                          "12345678901234567890123", '"1e30"'])
    assert got == [Decimal("0.00")] * 10
    assert _prices(spark, ["null"]) == [None]


def _lines(spark, rows):
    at = dt.datetime(2026, 8, 1, 10, 0)
    return spark.createDataFrame([(i, t, p, q, Decimal(pr) if pr is not None else None, at)
                                  for i, t, p, q, pr in rows], TICKET_LINES)


def test_ticket_total_sums_priced_lines_only(spark):
    lines = _lines(spark, [(1, 1, "a", 2, "12000"), (2, 1, "b", 5, "0"), (3, 1, "a", 1, "12000"),
                           (3, 1, "a", 1, "12000"), (4, 2, "c", 3, None), (5, 3, "d", -2, "10.50")])
    got = {r["ticket_id"]: (r["total_paid"], r["line_count"]) for r in S.ticket_totals(lines).collect()}
    assert got == {1: (Decimal("36000.00"), 3), 2: (Decimal("0.00"), 1), 3: (Decimal("-21.00"), 1)}


def test_dense_line_ids_follow_ticket_order_without_gaps(spark):
    lines = _lines(spark, [(10, 1, "a", 1, "1"), (11, 1, "a", 1, "1"), (5, 2, "a", 1, "1"),
                           (30, 3, "a", 1, "1"), (20, 3, "a", 1, "1"), (21, 3, "a", 1, "1")])
    got = sorted((r["ticketItemId"], r["ticket_id"], r["line_id"]) for r in S.dense_line_ids(lines).collect())
    assert got == [(1, 1, 10), (2, 1, 11), (3, 2, 5), (4, 3, 20), (5, 3, 21), (6, 3, 30)]


def test_dense_ids_are_the_same_for_any_partition_count(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    a = {r["v"]: r["n"] for r in dense_ids(df, ["k", "v"], "n", num_partitions=3).collect()}
    b = {r["v"]: r["n"] for r in dense_ids(df.repartition(11), ["k", "v"], "n", num_partitions=7).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_sale_time_text_ignores_fractions_and_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 999999),)], "t timestamp_ntz")
        row = df.select(format_datetime("t").alias("s"), hour_start("t").alias("h")).first()
        assert row["s"] == "2024-03-10 02:30:00"
        assert row["h"] == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_headers_without_lines_get_zero_totals(spark):
    at = dt.datetime(2026, 8, 1, 10, 0)
    tickets = spark.createDataFrame([(1, 7, "s", at, at), (2, None, None, at, at), (2, None, None, at, at)], TICKETS)
    lines = _lines(spark, [(1, 1, "a", 2, "3.00"), (2, 9, "a", 1, "1.00")])
    got = {r["ticket_id"]: (r["numProducts"], r["total_paid"]) for r in S.attach_ticket_totals(tickets, lines).collect()}
    assert got == {1: (1, Decimal("6.00")), 2: (0, Decimal("0.00"))}
