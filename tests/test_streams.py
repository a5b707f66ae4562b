"""Streaming jobs fed in arrival chunks, stopped and restarted, end equal to the batch jobs."""

import pyarrow.parquet as pq
import pytest

from retail_star.streaming.feeds import current_dims, feed_stream_dims
from retail_star.plans import dimensions as D
from retail_star.session import work_path
from retail_star.sources.tables import read_table, stream_path
from retail_star.streaming import feeds as SF

from oracle_compare import normalized


def _land_in_chunks(src: str, folder, order_by: str, chunks: int) -> list:
    """Split one table into files in landing order; returns the file paths (not yet visible)."""
    table = pq.read_table(src).sort_by(order_by)
    size = -(-table.num_rows // chunks)
    staged = folder / "staged"
    staged.mkdir()
    paths = []
    for i in range(chunks):
        p = staged / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def _reveal(paths, inbox):
    inbox.mkdir(exist_ok=True)
    for p in paths:
        (inbox / p.name).write_bytes(p.read_bytes())


@pytest.mark.parametrize("feed, table, build", [("stores", "store_feed", D.dim_stores),
                                                 ("products", "product_feed", D.dim_products)])
def test_dims_stream_survives_a_restart(spark, data_dir, tmp_path, feed, table, build):
    root = f"{data_dir}/odd"
    parts = _land_in_chunks(f"{root}/{table}.parquet", tmp_path, "fetched_at", 4)
    inbox = tmp_path / "inbox"
    runs = read_table(spark, root, "crawl_runs")
    state, ckpt = work_path(spark, f"{feed}_state"), work_path(spark, f"{feed}_ckpt")
    _reveal(parts[:2], inbox)
    SF.feed_stream_dims(spark, stream_path(spark, str(inbox), table, 1), runs, state, ckpt, feed)
    _reveal(parts[2:], inbox)
    SF.feed_stream_dims(spark, stream_path(spark, str(inbox), table, 1), runs, state, ckpt, feed)
    got = SF.current_dims(spark, state, feed)
    want = build(read_table(spark, root, table), runs)
    assert normalized(got.collect()) == normalized(want.collect())


def test_dims_stream_passes_a_batch_without_a_wanted_page(spark, tmp_path):
    inbox, state, checkpoint = str(tmp_path / "inbox"), str(tmp_path / "state"), str(tmp_path / "checkpoint")
    runs = spark.createDataFrame([(1, "products", None, 2, ["tea"])],
                                 "crawl_id long, feed string, started_at timestamp_ntz, max_pages int, categories array<string>")
    schema = "fetch_id long, crawl_id long, category string, page int, status int, fetched_at timestamp_ntz, body string"
    for fetch_id, category in ((1, "soap"), (2, "tea")):
        body = '{"items":[{"id":%d,"title":"made up","price":5}]}' % fetch_id
        spark.createDataFrame([(fetch_id, 1, category, 0, 200, None, body)], schema).write.mode("append").parquet(inbox)
        feed_stream_dims(spark, spark.readStream.schema(schema).parquet(inbox), runs, state, checkpoint, "products")
    assert [r.productId for r in current_dims(spark, state, "products").collect()] == ["2"]
