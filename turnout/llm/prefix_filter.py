"""Exact candidate generation by prefix filtering on rare shingles (Xiao, Wang, Lin and Yu, 2008).

Random trees cannot separate texts that are mostly the same boilerplate, because some paths sample
only boilerplate. Here each set's shingles are sorted by ascending document frequency. The overlap
of two sets is bounded by the shorter suffix starting at their first common shingle. Similar sets
therefore share a prefix shingle, and boilerplate, which sorts last, only produces candidates that
could reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, row_number

from turnout.llm.columns import iter_slices
from turnout.llm.shingles import ShingleSets
from turnout.workspace import materialize


def rare_shingle_nodes(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pair each `set_id` with every shingle that serves as its blocking key (`node`).

    Expects one `text` per `set_id`. Two sets with a Jaccard similarity of at least `percent` always
    share a node.
    """
    set_shingles = materialize(_explode_shingles(texts, shingle_words))
    doc_frequencies = materialize(
        set_shingles.groupBy("node").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        asc_nulls_first("count"), "node"
    )
    # Maximum size of a matching set, assuming all `remaining` shingles overlap.
    max_match_size = f"remaining * {100 + percent} div {percent} - size AS reach"
    prefixes = materialize(
        set_shingles.join(doc_frequencies, "node", "left")
        .withColumn("remaining", col("size") - row_number().over(frequency_window) + 1)
        .filter(f"count IS NOT NULL AND 100 * remaining >= {percent} * size")
        .selectExpr("set_id", "node", "size", max_match_size)
    )
    size_bounds = prefixes.groupBy("node").agg(
        F.min("size").alias("least"), F.max("reach").alias("most")
    )
    candidates = prefixes.join(materialize(size_bounds), "node").filter(
        "least <= reach AND size <= most"
    )
    return candidates.select("set_id", "node")


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                shingles, sizes = ShingleSets.of(
                    batch["text"][row_slice], shingle_words
                )
                ids = batch["set_id"][row_slice].to_numpy()
                columns = [
                    np.repeat(ids, sizes),
                    np.repeat(sizes, sizes),
                    shingles.view(np.int64),
                ]
                yield pa.record_batch(columns, ["set_id", "size", "node"])

    return texts.select("set_id", "text").mapInArrow(
        explode_batches, "set_id long, size long, node long"
    )
