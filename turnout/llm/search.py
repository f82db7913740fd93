"""Exact top-k search with a KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built once. Query
blocks then search the shards in waves that grow eightfold. Each query's kth result from earlier
waves is the lower bound for the next, used to prune the trees and discard worse candidates. A wave
therefore returns a small multiple of k rows per query, however many shards it covers.

Vectors are integers, so scores and ties are the same on every machine; see `quantise`. Bounding
boxes prune well when the data has low intrinsic dimensionality. Otherwise most leaves are scored,
and the cost approaches brute force, O(queries * rows).

Input tables have `vec_id` and `vector`. A row is skipped if its id, its vector or any component is
null, or if its components could overflow a 64-bit score. Shorter vectors are zero-padded. Other
columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from turnout.llm.kd_tree import INNER_PRODUCT, KdTree, Metric, TopKResults
from turnout.operators.times import block_filter_pushdown
from turnout.sources.tables import create_literal_df
from turnout.workspace import materialize

WAVE_GROWTH = 8

# Number of similar queries batched into one tree traversal.
_GROUP_SIZE = 256
_NO_SCORE = -(2**63)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: a table of `shard` and `tree`, the shard count and the maximum dimension."""

    trees: DataFrame
    shards: int
    dimension: int


def quantise(vector: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x), or null if that is not a finite 64-bit number."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * float(scale)
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def build_index(
    vectors: DataFrame, rows_per_shard: int = 8192, leaf_size: int = 128
) -> VectorIndex:
    """Index every valid row. Duplicate rows are kept, and each can appear in the results."""
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, dimension = valid_vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    num_shards = math.ceil(num_rows / rows_per_shard)

    def build_tree(shard: pa.Table) -> pa.Table:
        points = _to_matrix(shard["vector"], dimension)
        tree = KdTree.build(shard["vec_id"].to_numpy(), points, leaf_size)
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    # Salt duplicate rows with a sequence number so that they also spread across shards.
    salted = (
        valid_vectors.groupBy("vec_id", "vector")
        .count()
        .selectExpr("*", f"explode(sequence(1L, count, {rows_per_shard}L)) AS run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(count, run + {rows_per_shard - 1}))) AS nth",
        )
    )
    shard_id = pmod(xxhash64("vec_id", "vector", "nth"), lit(max(num_shards, 1)))
    grouped = salted.select(shard_id.alias("shard"), "vec_id", "vector").groupBy(
        "shard"
    )
    trees = grouped.applyInArrow(build_tree, "shard long, tree binary")
    return VectorIndex(materialize(trees), num_shards, dimension)


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    exclude_self: bool = True,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by the smaller `vec_id`. With `exclude_self`, rows with the query's id are
    skipped. Queries are deduplicated by id, keeping the greatest vector. The result is empty if
    there are no queries or no indexed rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_by_id = _filter_valid_vectors(queries).groupBy(
        col("vec_id").alias("query_id")
    )
    queries = materialize(queries_by_id.agg(F.max("vector").alias("vector")))
    num_queries, dimension = queries.selectExpr(
        "count(*)", "nvl(max(size(vector)), 0)"
    ).first()
    if index.shards and dimension > index.dimension:
        raise ValueError(
            f"A query has {dimension} components; the index has {index.dimension}"
        )
    num_blocks = max(1, math.ceil(num_queries / queries_per_block))
    queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(num_blocks)))

    def search(trees: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(trees, query_block, k, metric, exclude_self)

    spark = queries.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    results = create_literal_df(
        spark, [], "query_id long, rank int, vec_id long, score long"
    )
    for wave in _plan_search_waves(index.shards):
        lower_bounds = results.filter(col("rank") == k).drop("rank")
        shard_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
            "shard", _explode_range(wave)
        )
        trees = index.trees.filter(col("shard").between(wave[0], wave[-1]))
        trees = trees.withColumn("block", _explode_range(range(num_blocks)))
        # Pin the partition count so that AQE does not coalesce these small but CPU-heavy tasks.
        left, right = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in (trees, shard_queries)
        )
        candidates = left.cogroup(right).applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        results = materialize(
            _keep_top_k(candidates.unionByName(results.drop("rank")), k)
        )
    return results


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = f"x -> x IS NOT NULL AND double(x) * x * size(vector) < {2.0**61}"
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    return block_filter_pushdown(df, "vector").filter(
        f"vec_id IS NOT NULL AND forall(vector, {is_valid})"
    )


def _plan_search_waves(num_shards: int) -> list[range]:
    waves, start = [], 0
    while start < num_shards:
        waves.append(range(start, min(num_shards, max(1, start * WAVE_GROWTH))))
        start = waves[-1].stop
    return waves


def _explode_range(values: range) -> Column:
    return expr(f"explode(sequence({values[0]}L, {values[-1]}L))")


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension), np.int64)
    mask = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(
    trees: pa.Table, query_block: pa.Table, k: int, metric: Metric, exclude_self: bool
) -> pa.Table:
    """Return the shard's top matches that outrank each query's lower bound (`score`, `vec_id`)."""
    results = [np.empty((3, 0), np.int64)]
    if trees.num_rows and query_block.num_rows:
        tree = KdTree.from_bytes(trees["tree"][0].as_py())
        ids = query_block["query_id"].to_numpy()
        points = _to_matrix(query_block["vector"], tree.points.shape[1])
        kth_scores = query_block["score"].fill_null(_NO_SCORE).to_numpy()
        kth_ids = query_block["vec_id"].fill_null(0).to_numpy()
        for group in KdTree.build(np.arange(len(ids)), points, _GROUP_SIZE).leaves():
            ranking = TopKResults(kth_scores[group], kth_ids[group], k)
            tree.search(
                points[group], ids[group] if exclude_self else None, ranking, metric
            )
            query_indices, scores, vec_ids = ranking.above_floor()
            results.append(np.stack([ids[group][query_indices], vec_ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
