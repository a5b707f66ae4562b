"""Structured Streaming jobs: landed feeds and point-of-sale rows read as they arrive.

Every job keeps its progress in a checkpoint folder and writes through an
idempotent sink, so a stop and restart (or a lost executor) converges on the
same tables. ``run_available`` drains what has landed and returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


# Streaming state (every id seen, per-ticket sums) outgrows executor memory at
# scale; RocksDB keeps it on local disk with the checkpoint as its durable copy.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(stream: DataFrame, checkpoint: str, output_mode: str, foreach_batch=None, sink_path=None):
    """Process everything available now, then stop; returns the finished query.

    The state store provider is fixed when a checkpoint is first used, so it is
    only chosen here when the session has not chosen one.
    """
    conf = stream.sparkSession.conf
    if conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
