"""Sales facts from recorded point-of-sale headers and lines, and their audits.

Inputs are the raw ``tickets`` and ``ticket_lines`` tables; re-sent copies are
removed first. Header/line work runs on the shared ticket_id partitioning set
up by ``distinct_tickets`` and ``distinct_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.functions.sales import format_datetime, hours_between, line_amount, sale_date
from retail_star.operators import sales as S
from retail_star.operators.dense_ids import dense_ids
from retail_star.session import written

TICKET_COLUMNS = ["ticket_id", "customer_id", "store_id", "sold_at", "landed_at"]
LINE_COLUMNS = ["line_id", "ticket_id", "product_id", "quantity", "price", "landed_at"]
FACT_ITEM_COLUMNS = ["ticketItemId", "ticketId", "customerId", "datetime", "productId", "quantity",
                     "price", "lineAmount"]


def ticket_dedup(tickets: DataFrame) -> DataFrame:
    """Each sale once, columns unchanged."""
    return S.distinct_tickets(tickets).select(*TICKET_COLUMNS)


def line_dedup(lines: DataFrame) -> DataFrame:
    """Each line once, columns unchanged, lines of unknown tickets included."""
    others = [c for c in LINE_COLUMNS if c not in ("line_id", "ticket_id")]
    return S.distinct_lines(lines, *others).select(*LINE_COLUMNS)


def line_amounts(lines: DataFrame) -> DataFrame:
    """Every distinct line priced: price x quantity exactly, NULL without a price."""
    return S.distinct_lines(lines, "product_id", "quantity", "price").withColumn("lineAmount", line_amount())


def ticket_totals(lines: DataFrame) -> DataFrame:
    """Per ticket_id with lines (header or not): total_paid and line_count."""
    return S.ticket_line_totals(S.distinct_lines(lines, "quantity", "price")).select("ticket_id", "total_paid", "line_count")


def attach_ticket_totals(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Each header with numProducts and total_paid; 0 for headers without lines."""
    h = S.headers_with_totals(S.distinct_tickets(tickets), S.distinct_lines(lines, "quantity", "price"))
    return h.select("ticket_id", "customer_id", "store_id", "sold_at",
                    F.col("line_count").alias("numProducts"), "total_paid")


def dense_line_ids(lines: DataFrame) -> DataFrame:
    """Gapless ticketItemId 1..N over distinct lines in (ticket_id, line_id) order."""
    d = S.distinct_lines(lines)
    parts = S.small_parts(lines.sparkSession, lines.count())
    return dense_ids(d, ["ticket_id", "line_id"], "ticketItemId", num_partitions=parts).select("line_id", "ticket_id", "ticketItemId")


def format_sale_times(tickets: DataFrame) -> DataFrame:
    """Each header's sold_at as 'YYYY-MM-DD HH:MM:SS' text."""
    return S.distinct_tickets(tickets).select("ticket_id", format_datetime("sold_at").alias("datetime"))


def lines_and_headers(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct line with has_header and, where it has one, the header's customer and time.

    Facts and orphans are the two halves of this one join.
    """
    headers = S.distinct_tickets(tickets).select("ticket_id", "customer_id", "sold_at", F.lit(True).alias("has_header"))
    others = [c for c in LINE_COLUMNS if c not in ("line_id", "ticket_id")]
    return S.distinct_lines(lines, *others).join(headers, "ticket_id", "left").withColumn("has_header", F.coalesce("has_header", F.lit(False)))


def pos_fact_ticket_items(joined: DataFrame) -> DataFrame:
    """The line-level fact from ``lines_and_headers``: lines with a header, its customer and time, line amount."""
    return joined.where("has_header").select(
        F.col("line_id").alias("ticketItemId"), F.col("ticket_id").alias("ticketId"),
        F.col("customer_id").alias("customerId"), F.col("sold_at").alias("datetime"),
        F.col("product_id").alias("productId"), "quantity", "price", line_amount().alias("lineAmount"))


def orphan_lines(joined: DataFrame) -> DataFrame:
    """Lines of ``lines_and_headers`` whose ticket_id occurs in no header, kept apart for replay."""
    return joined.where("not has_header").select(*LINE_COLUMNS)


def tickets_without_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct headers whose ticket_id is on no line row."""
    with_lines = lines.select("ticket_id").repartition("ticket_id")
    return (S.distinct_tickets(tickets).join(with_lines, "ticket_id", "left_anti")
            .select("ticket_id", "store_id", "sold_at", "landed_at"))


def pos_fact_tickets(tickets: DataFrame, lines: DataFrame, directory: DataFrame) -> DataFrame:
    """The header-level fact with current store attributes, line counts and totals.

    Store attributes come from the store directory (one row per storeId). The
    directory holds stores, not sales, so it stays small next to the headers;
    its join on store_id is broadcast when its measured size allows, and
    otherwise skew-split by adaptive execution for hot stores.
    """
    h = S.headers_with_totals(S.distinct_tickets(tickets), S.distinct_lines(lines, "quantity", "price"))
    d = directory.select(F.col("storeId").alias("store_id"), "storeName", "lat", "lon")
    return h.join(d, "store_id", "left").select(
        F.col("ticket_id").alias("ticketId"), F.col("customer_id").alias("customerId"),
        F.col("store_id").alias("storeId"), "storeName", "lat", "lon",
        F.col("sold_at").alias("datetime"), F.col("line_count").alias("numProducts"), "total_paid")


def late_arrivals(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sale date and table: rows, rows landed over 24 hours after the sale, largest delay."""
    t = S.distinct_tickets(tickets)
    l = S.lines_with_header(S.distinct_lines(lines, "landed_at").select("ticket_id", "landed_at"), t.select(
        "ticket_id", "sold_at"), ["sold_at"])
    rows = (t.select(F.lit("tickets").alias("table_name"), "sold_at", "landed_at")
            .unionByName(l.select(F.lit("ticket_lines").alias("table_name"), "sold_at", "landed_at")))
    delay = hours_between(F.col("landed_at"), F.col("sold_at"))
    late = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("landed_at")) > 24 * 3600 * 1_000_000
    return (rows.groupBy(sale_date("sold_at").alias("sale_date"), "table_name")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(delay).alias("max_delay_hours")))


def unknown_store_tickets(tickets: DataFrame, known_store_ids: DataFrame) -> DataFrame:
    """Headers whose store is NULL or not among ``known_store_ids`` (column storeId)."""
    t = S.distinct_tickets(tickets)
    known = known_store_ids.select(F.col("storeId").alias("store_id")).where(F.col("store_id").isNotNull()).distinct()
    nulls = t.where(F.col("store_id").isNull()).select("ticket_id", "store_id", F.lit("null_store").alias("reason"))
    unknown = (t.where(F.col("store_id").isNotNull()).join(known, "store_id", "left_anti")
               .select("ticket_id", "store_id", F.lit("unknown_store").alias("reason")))
    return nulls.unionByName(unknown)


def unknown_product_lines(lines: DataFrame, known_product_ids: DataFrame) -> DataFrame:
    """Distinct lines whose product is NULL or not among ``known_product_ids`` (column productId).

    The products sold are looked up first, each once. Lines then meet the few unknown ones
    where they are, so a product on a tenth of all lines is never gathered in one task.
    """
    d = S.distinct_lines(lines, "product_id")
    known = (known_product_ids.select(F.col("productId").alias("product_id"))
             .where(F.col("product_id").isNotNull()).distinct())
    nulls = d.where(F.col("product_id").isNull()).select("line_id", "product_id",
                                                         F.lit("null_product").alias("reason"))
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    # written, so that Spark knows their size when it plans the join with the lines
    strange = written(sold.join(known, "product_id", "left_anti"), "unknown_products")
    unknown = d.join(strange, "product_id", "left_semi").select("line_id", "product_id", F.lit("unknown_product").alias("reason"))
    return nulls.unionByName(unknown)


def pos_fact_reconciliation(tickets: DataFrame, lines: DataFrame, fact_tickets: DataFrame,
                            fact_items: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Check that the facts lost, invented or mispriced nothing against the raw rows.

    One row per check with the number of offending rows (or the absolute count
    difference); passed when it is 0.
    """
    t = S.distinct_tickets(tickets)
    l = S.distinct_lines(lines)
    n_t = t.agg(F.count(F.lit(1)).alias("n"))
    n_ft = fact_tickets.agg(F.count(F.lit(1)).alias("m"))
    n_l = l.agg(F.count(F.lit(1)).alias("n"))
    n_fl = fact_items.select("ticketItemId").unionByName(
        quarantined.select(F.col("line_id").alias("ticketItemId"))).agg(F.count(F.lit(1)).alias("m"))

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    per_ticket = fact_items.groupBy("ticketId").agg(
        F.coalesce(F.sum("lineAmount"), F.lit(0)).cast("decimal(38,2)").alias("_sum"),
        F.count(F.lit(1)).alias("_lines"))
    ft = fact_tickets.join(per_ticket, "ticketId", "left")
    bad_total = ft.where(F.coalesce("_sum", F.lit(0)).cast("decimal(38,2)") != F.col("total_paid"))
    bad_count = ft.where(F.coalesce("_lines", F.lit(0)) != F.col("numProducts"))
    header = fact_tickets.select("ticketId", F.col("customerId").alias("_c"), F.col("datetime").alias("_d"))
    bad_copy = fact_items.join(header, "ticketId", "left").where(
        ~F.col("customerId").eqNullSafe(F.col("_c")) | ~F.col("datetime").eqNullSafe(F.col("_d")))
    checks = (_count_diff("tickets_accounted", n_t, n_ft)
              .unionByName(_count_diff("lines_accounted", n_l, n_fl))
              .unionByName(count_of("ticket_totals", bad_total))
              .unionByName(count_of("line_counts", bad_count))
              .unionByName(count_of("header_copy", bad_copy)))
    return checks.select("check_name", F.col("violations").cast("bigint"),
                         (F.col("violations") == 0).alias("passed"))


def _count_diff(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """|expected.n - actual.m| as one row, by stacking the two single-row counts."""
    both = expected.select(F.col("n").alias("v"), F.lit(1).alias("s")).unionByName(
        actual.select(F.col("m").alias("v"), F.lit(-1).alias("s")))
    return both.agg(F.abs(F.sum(F.col("v") * F.col("s"))).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")
