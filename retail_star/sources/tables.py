"""Declared schemas of the raw tables and a reader that applies them.

Every input is read with an explicit schema, so a missing or differently typed
column fails at read time instead of changing results. Tables live under a root
folder as ``<root>/<name>.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# One row per crawl run; categories are the requested slugs in priority order.
CRAWL_RUNS = (
    "crawl_id bigint, feed string, started_at timestamp_ntz, lat double, lon double, "
    "max_pages int, page_size int, categories array<string>"
)
# One row per landed store-list response.
STORE_FEED = (
    "fetch_id bigint, crawl_id bigint, page int, status int, fetched_at timestamp_ntz, body string"
)
# One row per landed product-list response, under the requested category.
PRODUCT_FEED = (
    "fetch_id bigint, crawl_id bigint, category string, page int, status int, "
    "fetched_at timestamp_ntz, body string"
)
# Point-of-sale headers and lines.
TICKETS = (
    "ticket_id bigint, customer_id bigint, store_id string, sold_at timestamp_ntz, "
    "landed_at timestamp_ntz"
)
TICKET_LINES = (
    "line_id bigint, ticket_id bigint, product_id string, quantity int, price decimal(18,2), "
    "landed_at timestamp_ntz"
)
# List prices of the sale lines sold at a discount.
LINE_DISCOUNTS = "line_id bigint, list_price decimal(18,2), discount_percent int"

SCHEMAS = {
    "crawl_runs": CRAWL_RUNS,
    "store_feed": STORE_FEED,
    "product_feed": PRODUCT_FEED,
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "line_discounts": LINE_DISCOUNTS,
}

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Open one raw table as a file stream with its declared schema.

    A folder of part files is streamed as it grows; a table stored as a single
    file is streamed through its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    return stream_path(spark, path, name, max_files)


def stream_path(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Open the Parquet files of table ``name`` at ``path`` (a file or a folder) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent or ".")


def read_written(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet rows under ``path``, none where nothing was written yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
