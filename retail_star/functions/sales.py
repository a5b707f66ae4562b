"""Scalar expressions of the sales facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Unit price times quantity, exactly: decimal(18,2) x int gives decimal(29,2).

    No tax, discount or rounding; NULL when the price is NULL.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (p * q).cast("decimal(29,2)")


def priced_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Line amount for summing: lines without a price contribute nothing."""
    return F.coalesce(line_amount(price, quantity), F.lit(0).cast("decimal(29,2)"))


def money_sum(amount: Column) -> Column:
    """Exact sum of line amounts as decimal(38,2), 0 when there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def format_datetime(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of a naive timestamp.

    Fractions are cut off, never rounded. Casting a timestamp_ntz to text does
    not consult the session time zone (date_format would), so the result is the
    same under every zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def sale_date(ts: Column | str) -> Column:
    """Calendar date of a naive timestamp, with no time zone change."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def hours_between(later: Column, earlier: Column) -> Column:
    """later - earlier in hours as a double (negative when later is earlier), zone-free."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 3.6e9


def hour_start(ts: Column | str) -> Column:
    """A naive timestamp truncated to the hour; date_trunc would apply the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
