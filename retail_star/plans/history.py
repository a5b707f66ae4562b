"""Dimensions across crawl runs: current directory and catalogue, and their histories.

Runs are ordered by (started_at, crawl_id). The current entry of a key is the
one from the latest run that kept it. That rule is a ``max`` over
``struct(started_at, crawl_id, attributes...)``, an associative and
commutative merge: applying runs one by one, out of order or all at once gives
the same table, which is what makes the upserts idempotent and resumable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.sources.versioned import VersionedTable

STORE_ATTRS = ["storeName", "lat", "lon", "vendor_type"]
PRODUCT_ATTRS = ["name", "price", "category"]

DIRECTORY_STATE = (
    "storeId string, storeName string, lat double, lon double, vendor_type string, "
    "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, runs_seen int, last_crawl_id bigint"
)
CATALOGUE_STATE = (
    "productId string, name string, price decimal(18,2), category string, "
    "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, runs_seen int, last_crawl_id bigint"
)


def _latest_state(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Mergeable per-key state from rows carrying seen ranges and run counts."""
    latest = F.max(F.struct(F.col("last_seen_at").alias("_t"), F.col("last_crawl_id").alias("_c"),
                            *[F.col(a) for a in attrs])).alias("_latest")
    merged = rows.groupBy(key).agg(latest, F.min("first_seen_at").alias("first_seen_at"),
                                   F.sum("runs_seen").cast("int").alias("runs_seen"))
    return merged.select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs], "first_seen_at",
                         F.col("_latest._t").alias("last_seen_at"), "runs_seen",
                         F.col("_latest._c").alias("last_crawl_id"))


def _run_rows(dims: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Each run's dimension rows as single-run states (null keys dropped)."""
    return dims.where(F.col(key).isNotNull()).select(
        key, *attrs, F.col("started_at").alias("first_seen_at"), F.col("started_at").alias("last_seen_at"),
        F.lit(1).alias("runs_seen"), F.col("crawl_id").alias("last_crawl_id"))


def store_directory_state(store_dims: DataFrame) -> DataFrame:
    return _latest_state(_run_rows(store_dims, "storeId", STORE_ATTRS), "storeId", STORE_ATTRS)


def product_catalogue_state(product_dims: DataFrame) -> DataFrame:
    return _latest_state(_run_rows(product_dims, "productId", PRODUCT_ATTRS), "productId", PRODUCT_ATTRS)


def store_directory(store_dims: DataFrame) -> DataFrame:
    """One current row per storeId over all store runs' dimensions (with started_at)."""
    return store_directory_state(store_dims).drop("last_crawl_id")


def product_catalogue(product_dims: DataFrame) -> DataFrame:
    """One current row per productId over all product runs' dimensions (with started_at)."""
    return product_catalogue_state(product_dims).drop("last_crawl_id")


def _upsert(spark: SparkSession, path: str, schema: str, dims: DataFrame, key: str,
            attrs: list[str]) -> DataFrame:
    table = VersionedTable(spark, path, schema)
    applied = table.applied().select(F.col("batch_key").cast("bigint").alias("crawl_id"))
    new = dims.join(applied, "crawl_id", "left_anti")
    # Run ids are run metadata: one value per crawl run in this batch.
    new_runs = [r["crawl_id"] for r in dims.select("crawl_id").distinct()
                .join(applied, "crawl_id", "left_anti").collect()]
    if new_runs:
        merged = _latest_state(table.current().unionByName(_run_rows(new, key, attrs)), key, attrs)
        table.commit(merged, sorted(new_runs))
    return table.current()


def upsert_store_directory(spark: SparkSession, path: str, store_dims: DataFrame) -> DataFrame:
    """Merge store runs' dimensions into the persistent directory at ``path``.

    Runs already applied are skipped, so re-running a batch or resuming after a
    stop converges on the same table. Returns the current table.
    """
    return _upsert(spark, path, DIRECTORY_STATE, store_dims, "storeId", STORE_ATTRS).drop("last_crawl_id")


def upsert_product_catalogue(spark: SparkSession, path: str, product_dims: DataFrame) -> DataFrame:
    """Merge product runs' dimensions into the persistent catalogue at ``path``."""
    return _upsert(spark, path, CATALOGUE_STATE, product_dims, "productId", PRODUCT_ATTRS).drop("last_crawl_id")


def store_history_scd2(store_dims: DataFrame) -> DataFrame:
    """Every version of each store's attributes as validity intervals.

    A version starts at a store's first appearance and whenever its attributes
    differ from the previous appearance (nulls equal to nulls). The window is per
    store; a store's group holds one row per run that kept it.
    """
    rows = store_dims.where(F.col("storeId").isNotNull())
    order = Window.partitionBy("storeId").orderBy("started_at", "crawl_id")
    same = F.lit(True)
    for a in STORE_ATTRS:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(order))
    flagged = rows.withColumn("_new", F.when(F.lag("crawl_id").over(order).isNull() | ~same, 1).otherwise(0))
    versioned = flagged.withColumn("version", F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    starts = versioned.where(F.col("_new") == 1).select(
        "storeId", "version", *STORE_ATTRS, F.col("started_at").alias("valid_from"))
    by_version = Window.partitionBy("storeId").orderBy("version")
    return starts.select(
        "storeId", "version", *STORE_ATTRS, "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"))


def product_price_history(product_dims: DataFrame) -> DataFrame:
    """Each product's first price and every change between the runs that list it."""
    order = Window.partitionBy("productId").orderBy("started_at", "crawl_id")
    prev = F.lag("price").over(order)
    first = F.lag("crawl_id").over(order).isNull()
    rows = product_dims.where(F.col("productId").isNotNull()).select(
        "productId", "crawl_id", F.col("started_at").alias("observed_at"), "price",
        prev.alias("previous_price"), first.alias("_first"))
    return (rows.where(F.col("_first") | (F.col("price") != F.col("previous_price")))
            .drop("_first"))
