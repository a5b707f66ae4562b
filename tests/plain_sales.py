"""Sales read without Spark, for tests that recompute a report in plain Python."""

import pandas as pd
import pyarrow.parquet as pq


def plain_sales(root: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Distinct headers with their sale date, and distinct lines joined to them."""
    t = pq.read_table(f"{root}/tickets.parquet").to_pandas().drop_duplicates("ticket_id")
    l = pq.read_table(f"{root}/ticket_lines.parquet").to_pandas().drop_duplicates("line_id")
    t["date"] = t["sold_at"].dt.floor("D")
    l = l.merge(t[["ticket_id", "customer_id", "store_id", "sold_at", "date"]], on="ticket_id")
    l["price"] = l["price"].astype(float)
    l["amount"] = l["price"] * l["quantity"]
    return t, l
