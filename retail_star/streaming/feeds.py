"""Store and product dimensions maintained while feed pages land.

Pages may land late, out of order or twice, and a late page can end its feed
and take back rows emitted before. Each micro-batch therefore:

1. parses its responses into narrow page records (no bodies) and logs them
   under ``<state>/pages/batch_id=<n>/crawl_id=<run>``;
2. re-derives the dimensions of only the runs it touched (a short list of
   run ids), reading just those runs' logged records through partition
   pruning, with the same stop rules and keep-first as the batch build;
3. logs those runs' rows under ``<state>/dims/batch_id=<n>`` together with one
   marker row per touched run, so a run whose dimension became empty is
   replaced too.

The current table keeps, per run, the rows of the newest batch that touched
it. Both logs are written per batch id with overwrite and the stream's
progress is in its checkpoint, so a restart replays at most the unfinished
batch and ends with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_star.operators import pages as P
from retail_star.plans.dimensions import (PRODUCT_DIM_COLUMNS, STORE_DIM_COLUMNS, dim_products_from_elements,
                                          dim_stores_from_elements)
from retail_star.sources.changelog import Changelog
from retail_star.streaming import run_available

DIM_SCHEMA = {
    P.STORES: "crawl_id bigint, storeId string, storeName string, lat double, lon double, vendor_type string",
    P.PRODUCTS: "crawl_id bigint, productId string, name string, price decimal(18,2), category string",
}
DIM_COLUMNS = {P.STORES: STORE_DIM_COLUMNS, P.PRODUCTS: PRODUCT_DIM_COLUMNS}
BUILD = {P.STORES: dim_stores_from_elements, P.PRODUCTS: dim_products_from_elements}


def _apply_batch(spark: SparkSession, crawl_runs: DataFrame, state: str, feed: str):
    pages_log, dims_log = f"{state}/pages", Changelog(f"{state}/dims")

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = P.parse_pages(P.select_pages(batch, crawl_runs, feed), feed)
        # The log is partitioned by run, so re-deriving the touched runs reads only their pages.
        records.write.mode("overwrite").partitionBy("crawl_id").parquet(f"{pages_log}/batch_id={batch_id}")
        # A batch without a wanted page writes no file, so the log is read with a declared schema.
        written = spark.read.schema(records.schema).parquet(f"{pages_log}/batch_id={batch_id}")
        touched = [r["crawl_id"] for r in written.select("crawl_id").distinct().collect()]
        if not touched:
            return
        log_schema = T.StructType([*records.schema.fields, T.StructField("batch_id", T.LongType())])
        logged = spark.read.schema(log_schema).parquet(pages_log).where(F.col("crawl_id").isin(touched)).drop("batch_id")
        kept = P.kept_elements(P.distinct_pages(logged, feed), feed)
        dims = BUILD[feed](kept).select(*DIM_COLUMNS[feed]).withColumn("_marker", F.lit(False))
        markers = spark.createDataFrame([(c, True) for c in touched], "crawl_id bigint, _marker boolean")
        dims_log.write_batch(dims.unionByName(markers, allowMissingColumns=True), batch_id)

    return apply


def feed_stream_dims(spark: SparkSession, feed_stream: DataFrame, crawl_runs: DataFrame, state: str,
                     checkpoint: str, feed: str) -> None:
    """Drain the landed feed stream into the maintained dimension under ``state``."""
    if feed == P.STORES:
        feed_stream = feed_stream.withColumn("category", F.lit(None).cast("string"))
    run_available(feed_stream, checkpoint, "append",
                  foreach_batch=_apply_batch(spark, crawl_runs, state.rstrip("/"), feed))


def current_dims(spark: SparkSession, state: str, feed: str) -> DataFrame:
    """The maintained dimension: per run, the rows of the newest batch that touched it."""
    schema = DIM_SCHEMA[feed] + ", _marker boolean"
    rows = Changelog(f"{state.rstrip('/')}/dims").latest(spark, schema, ["crawl_id"])
    return rows.where(~F.col("_marker")).select(*DIM_COLUMNS[feed])
