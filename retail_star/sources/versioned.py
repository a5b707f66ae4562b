"""A versioned Parquet table with a ledger of applied batches.

Plain Parquet has no MERGE, so an upserted table is kept as whole snapshots
``<path>/v=<n>`` plus an append-only ledger ``<path>/_ledger`` of the batch keys
(crawl runs, landing days, stream batches) each version applied. A commit
writes the next snapshot first and appends its ledger rows second; a stop in
between leaves an unreferenced snapshot that the next commit overwrites. So:

* re-applying a batch is a no-op (its key is in the ledger),
* a restart resumes from the last committed version,
* readers always see a complete snapshot.

Nothing is ever deleted; older snapshots stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.sources.tables import read_written

LEDGER_SCHEMA = "batch_key string, version int"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def ledger(self) -> DataFrame:
        return read_written(self.spark, LEDGER_SCHEMA, f"{self.path}/_ledger")

    def version(self) -> int:
        row = self.ledger().agg(F.max("version").alias("v")).first()
        return int(row["v"]) if row and row["v"] is not None else 0

    def applied(self) -> DataFrame:
        """Batch keys already in the table."""
        return self.ledger().select("batch_key").distinct()

    def current(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, batch_keys: list[str]) -> int:
        """Write ``df`` as the next version and record ``batch_keys`` as applied."""
        v = self.version() + 1
        df.select(*[F.col(c) for c in self.spark.createDataFrame([], self.schema).columns]) \
          .write.mode("overwrite").parquet(f"{self.path}/v={v}")
        rows = [(str(k), v) for k in batch_keys]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/_ledger")
        return v


class AppendedTable:
    """A table that grows by whole loads: ``<path>/load=<n>`` and a ledger of the finished ones.

    A load that stopped half-way is in no ledger, so readers never see it and the next
    load takes its place.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def loads(self) -> list[int]:
        """Numbers of the finished loads, one for each call of ``append``."""
        return sorted(r.load for r in read_written(self.spark, "load int", f"{self.path}/_ledger").collect())

    def current(self) -> DataFrame:
        finished = self.loads()
        rows = read_written(self.spark, f"{self.schema}, load int", self.path)
        return rows.where(F.col("load").isin(finished)).drop("load")

    def append(self, df: DataFrame, *partition_by: str) -> None:
        number = max(self.loads(), default=0) + 1
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/load={number}")
        self.spark.createDataFrame([(number,)], "load int").coalesce(1).write.mode("append").parquet(f"{self.path}/_ledger")
