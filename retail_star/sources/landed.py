"""Reading landed API responses from storage.

Responses of the store list and of each product category land as rows
(fetch_id, crawl_id, [category,] page, status, fetched_at, body) in Parquet or
JSON-lines files. They are read with a declared schema and every body is
classified without ever failing the job on its content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.operators.pages import STORES, parse_pages
from retail_star.session import prepare
from retail_star.sources.tables import PRODUCT_FEED, STORE_FEED


def scan_landed_pages(spark: SparkSession, path: str, feed: str, format: str = "parquet") -> DataFrame:
    """Landed responses of one feed with is_json, list_length and the failure reason per page."""
    prepare(spark)
    rows = spark.read.schema(STORE_FEED if feed == STORES else PRODUCT_FEED).format(format).load(path)
    if feed == STORES:
        rows = rows.withColumn("category", F.lit(None).cast("string"))
    return parse_pages(rows, feed, with_elements=False)
