"""Benchmark decontamination: find short test items inside documents of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import lower_words, shingles

PERCENT = 80
BLOCK_ITEMS = 20000
BLOCK_SHINGLES = 4_000_000


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items' shingle sets in blocks of bounded size, whatever the table's size."""
    block, held = [], 0
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull()).distinct()
    for item_id, text in items.toLocalIterator():
        found = shingles(lower_words(text))
        if len(found):
            block.append((item_id, found))
            held += len(found)
        if len(block) >= BLOCK_ITEMS or held >= BLOCK_SHINGLES:
            yield block
            block, held = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of document and test item whose words it repeats: doc_id, item_id, shared, n_shingles.

    An item leaks into a document that holds at least ``percent`` of its distinct
    five-word shingles (A-Z in lower case), anywhere and in any order. An item of
    fewer words is one shingle that only an equally short document can hold;
    null and empty texts neither leak nor are leaked into. Repeated rows give one
    pair. Document rows without id are reported with a null id.

    An item's sketch is its smallest shingle hashes, and items are partitioned by
    size to fix how many: so many that a document missing all of them cannot
    reach ``percent``. Documents probe the sketches, so neither the length of a
    document nor a chance draw hides an item, and the few candidates are verified on
    whole sets. Items come in blocks of bounded size; each block passes over the
    documents once, and nothing is shuffled but the pairs found.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, shared long, n_shingles long"
    out = spark.createDataFrame([], schema)
    for block in _blocks(benchmark):
        ids = [i for i, _ in block]
        sets = [s for _, s in block]
        sketch = np.concatenate([s[:len(s) - -(-len(s) * percent // 100) + 1] for s in sets])
        owner = np.repeat(np.arange(len(sets)), [len(s) - -(-len(s) * percent // 100) + 1 for s in sets])
        order = np.argsort(sketch, kind="stable")
        index = spark.sparkContext.broadcast((sketch[order], owner[order], sets, ids))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            keys, owners, sets, ids = index.value
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    own = shingles(lower_words(text))
                    first, end = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                    hits = [owners[a:b] for a, b in zip(first[first < end], end[first < end], strict=True)]
                    for k in np.unique(np.concatenate(hits)) if hits else ():
                        shared = int(np.isin(sets[k], own, assume_unique=True).sum())
                        if 100 * shared >= percent * len(sets[k]):
                            rows.append((doc_id, ids[k], shared, len(sets[k])))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "shared", "n_shingles"])

        out = out.union(docs.select("doc_id", "text").mapInPandas(search, schema))
    return out.distinct()
