"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

1. `compute_source_targets` splits the token budget by weight, with an epoch limit per source.
2. `allocate_shard_quotas` assigns blocks to the sources with the highest quotients, which
   yields a whole number of blocks for every source in every shard.
3. `mix_sources` puts each source's documents in seeded random order, splits them into blocks and
   fills the quotas. A source starts a new epoch only once it has used all its blocks.

All steps use the DataFrame API. Documents are shuffled once, with hot sources split into cells to
avoid skew. The window functions in the first two steps run on a few rows per source, not on
documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from turnout.llm.columns import pack_rows, unpack_rows
from turnout.llm.offsets import compute_offsets
from turnout.operators.joins import join_null_safe
from turnout.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Token budget, sharding and block size settings for a mix."""

    # The size of the mix, as a multiple of the total size of all sources.
    budget: float = 1.5
    # Maximum number of times a token may be sampled.
    max_epochs: int = 2
    shards: int = 16
    block_tokens: int = 1024
    # The block size is reduced, down to one token, if any target would get fewer blocks than this.
    min_blocks: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        counts = self.max_epochs, self.shards, self.block_tokens, self.min_blocks
        if self.budget < 0 or min(counts) < 1:
            raise ValueError(
                f"The budget may not be negative, nor a count below 1: {self}"
            )


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, in code point order with null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, weights))[source_index % len(weights)]


def compute_source_targets(
    sources_df: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Add the `target` token count to a DataFrame of `source` and `source_size`.

    A source's shortfall is redistributed among the others by weight. This needs no iteration: with
    the sources in the order they are exhausted, the final allocation per unit of weight is the
    largest that results from exhausting any prefix of them. Null or negative weights count as 0.
    """
    over_preceding = (
        "OVER (ORDER BY try_divide(supply, weight), source"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    budget = expr("sum(source_size) OVER ()") * float(config.budget)
    remaining_tokens = budget - expr(f"coalesce(sum(supply) {over_preceding}, 0)")
    remaining_weight = expr(
        f"sum(weight) OVER () - coalesce(sum(weight) {over_preceding}, 0)"
    )
    return (
        sources_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "supply", expr(f"if(weight > 0, source_size * {config.max_epochs}, 0)")
        )
        .withColumn("level", try_divide(remaining_tokens, remaining_weight))
        .withColumn(
            "target", expr("least(supply, weight * coalesce(max(level) OVER (), 0))")
        )
        .select("source", "source_size", "target")
    )


def allocate_shard_quotas(targets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the block `quota`, `first_block` and `block_tokens` for each `source` and `shard`.

    A source's nth block has the quotient target / (2n - 1). Blocks are allocated by descending
    quotient, with ties broken by source name. Shard s gets the cumulative allocation for shards 0
    to s minus that of the earlier shards, so every shard, and every prefix of shards, has the mix's
    proportions. Only candidates near the cutoff are ranked, as divisor bounds decide the rest.
    """
    max_block_tokens = f"floor(min(target) OVER () / {config.min_blocks})"
    block_tokens = expr(
        f"greatest(1, least({config.block_tokens}, {max_block_tokens}))"
    )
    over_shard = "OVER (PARTITION BY shard)"
    allocations_df = (
        targets_df.filter("target > 0")
        .withColumn("block_tokens", block_tokens)
        .selectExpr(
            "*",
            "target / sum(target) OVER () AS share",
            "count(*) OVER () / 2 + 1 AS leeway",
            "bigint(round(sum(target) OVER () / block_tokens)) AS blocks",
        )
        .withColumn("shard", explode(sequence(lit(0), lit(config.shards - 1))))
        .withColumn("seats", expr(f"blocks * (shard + 1) div {config.shards}"))
        .withColumn("sure", expr("greatest(0, floor(share * (seats - leeway) + 0.5))"))
        .withColumn("open_seats", expr(f"seats - sum(sure) {over_shard}"))
    )
    candidates_df = allocations_df.selectExpr(
        "*",
        "explode(sequence(sure + 1, floor(share * (seats + leeway) + 0.5) + 1)) AS nth",
    )
    quotient_window = Window.partitionBy("shard").orderBy(
        expr("target / (2 * nth - 1)").desc(), asc_nulls_last("source")
    )
    preceding_blocks = lag("won", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        candidates_df.withColumn(
            "wins", row_number().over(quotient_window) <= col("open_seats")
        )
        .groupBy("shard", "source", "block_tokens")
        .agg(expr("max(sure) + count_if(wins) AS won"))
        .withColumn("first_block", preceding_blocks)
        .selectExpr(
            "source",
            "shard",
            "won - first_block AS quota",
            "first_block",
            "block_tokens",
        )
    )


def mix_sources(
    docs_df: DataFrame, size: Column, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Mix documents by `source` and annotate each with the token spans sampled from it.

    `size` counts a document's tokens, and `weight` is an expression of `source` and `source_size`.
    Adds `size`, `source_size`, the source's `target`, `taken` (tokens, including repeats) and
    `spans`: the `shard`, `epoch` and token range `start` to `end` of each sampled span. A document
    is split only where a shard's quota ends.

    A null source is treated as its own source. A null or negative size counts as 0, so nothing is
    sampled. Duplicate rows are separate documents, and a very long document may span several
    shards. Existing columns with the output names are overwritten. Empty input returns an empty
    result.
    """
    output_cols = ["size", "source_size", "target", "taken", "spans"]
    return unpack_rows(_with_spans(docs_df, size, weight, config), output_cols)


def resample_documents(
    docs_df: DataFrame, size: Column, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample whole documents, emitting each row once for every time its middle token is sampled."""
    midpoint_spans = (
        "filter(spans, span -> span.start <= size div 2 AND size div 2 < span.end)"
    )
    sampled_df = _with_spans(docs_df, size, weight, config).selectExpr(
        "row", f"explode({midpoint_spans})"
    )
    return sampled_df.select("row.*")


def _with_spans(
    docs_df: DataFrame, size: Column, weight: Column, config: MixConfig
) -> DataFrame:
    packed_df = pack_rows(
        docs_df, line=col("source"), size=greatest(size.cast("long"), lit(0))
    )
    packed_df = packed_df.withColumn("draw", xxhash64(lit(config.seed), "row.doc_id"))
    packed_df, cells_df = compute_offsets(packed_df)
    cells_df = cells_df.withColumnRenamed("line", "source")
    sources_df = cells_df.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    targets_df = materialize(compute_source_targets(sources_df, weight, config))

    overlapping_runs = "filter(runs, run -> run.start < cell_start + cell_size AND run.end > cell_start)"
    cells_df = join_null_safe(
        cells_df, _with_token_ranges(targets_df, config), ["source"]
    )
    cells_df = cells_df.withColumn("runs", expr(overlapping_runs))
    clipped_spans = """transform(runs, run -> struct(
        run.shard AS shard,
        run.epoch AS epoch,
        greatest(run.start - cell_start - offset_in_cell, 0) AS start,
        least(run.end - cell_start - offset_in_cell, size) AS end))"""
    return (
        packed_df.join(cells_df, "cell")
        .withColumn(
            "spans", expr(f"filter({clipped_spans}, span -> span.start < span.end)")
        )
        .withColumn(
            "taken",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
    )


def _with_token_ranges(targets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add `runs`: the token ranges of a source's shuffled sequence assigned to each shard."""
    return (
        join_null_safe(
            targets_df, allocate_shard_quotas(targets_df, config), ["source"], "left"
        )
        .fillna(0, ["quota", "first_block", "block_tokens"])
        .selectExpr("*", f"explode(sequence(0, {config.max_epochs - 1})) AS epoch")
        .selectExpr(
            "*",
            "greatest(first_block * block_tokens - epoch * source_size, 0) AS start",
            "least((first_block + quota) * block_tokens - epoch * source_size, source_size) AS end",
        )
        .withColumn(
            "run", expr("if(start < end, struct(shard, epoch, start, end), NULL)")
        )
        .groupBy(*targets_df.columns)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )
