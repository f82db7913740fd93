"""An additive model over categorical columns, fitted in a single pass.

A prediction is the global mean plus one effect for each level of each hierarchy. For example, in
the hierarchy borough > ZIP > fire box, a box's effect is the difference between its mean and its
ZIP's mean, shrunk towards zero if it has few rows. Unseen categories have no effect, and null is
its own category. Hierarchies are fitted independently, so put related columns in the same one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log

from turnout.operators.joins import LookupTable
from turnout.workspace import materialize

# Maps a mean to the scale on which effects are additive.
LinkFunction = Callable[[Column], Column]

_MIN_SHARE = 1e-6

# Targets are rounded to binary fractions so that floating-point sums don't depend on row order.
_TARGET_STEPS = 2**12


def identity(mean: Column) -> Column:
    """Apply the identity link, for continuous targets."""
    return mean


def logit(mean: Column) -> Column:
    """Apply the logit link, for binary targets, smoothed to stay finite at 0 and 1."""
    return log((mean + _MIN_SHARE) / (1 + _MIN_SHARE - mean))


@dataclass(frozen=True)
class Hierarchy:
    """Categorical columns ordered from coarse to fine.

    `prior_rows` controls shrinkage: a category with that many rows gets half of its effect.
    """

    columns: tuple[str, ...]
    prior_rows: float

    def node(self, depth: int) -> str:
        """Return SQL that hashes the first `depth` columns into a node ID."""
        hash_args = "".join(
            f", {column}, {column} IS NULL" for column in self.columns[:depth]
        )
        return f"xxhash64('{' '.join(self.columns)}'{hash_args})"


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model. Its effects stay on the cluster, regardless of cardinality."""

    hierarchies: Sequence[Hierarchy]
    baseline: Column
    effects: LookupTable

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction, on the link scale, as `score`."""
        df = df.withColumn("score", self.baseline)
        for hierarchy in self.hierarchies:
            for depth in range(1, len(hierarchy.columns) + 1):
                keyed_df = df.selectExpr("*", f"{hierarchy.node(depth)} AS node")
                df = self.effects.join_to(keyed_df, ["node"]).selectExpr(
                    "* EXCEPT (node, effect, score)",
                    "score + coalesce(effect, 0) AS score",
                )
        return df

    def mean_residual(
        self, df: DataFrame, keys: Sequence[str], target: str
    ) -> DataFrame:
        """Return each group's row count (`rows`) and mean `residual` (target minus score).

        Rows are pre-aggregated by group and node, so only the aggregates are joined to the effects.
        """
        nodes = [
            h.node(depth + 1)
            for h in self.hierarchies
            for depth in range(len(h.columns))
        ]
        counts = (
            df.withColumn("excess", col(target) - self.baseline)
            .selectExpr(*keys, "excess", f"explode(array({', '.join(nodes)})) AS node")
            .groupBy(*keys, "node")
            .agg(count("*").alias("n"), F.sum("excess").alias("excess"))
        )
        residual_sql = f"sum(excess - {len(nodes)} * n * coalesce(effect, 0)) / sum(n)"
        grouped = self.effects.join_to(counts, ["node"]).groupBy(*keys)
        return grouped.agg(
            expr(f"sum(n) div {len(nodes)} AS rows"),
            expr(f"{residual_sql} AS residual"),
        )


def fit_effects(
    df: DataFrame,
    target: str,
    hierarchies: Sequence[Hierarchy],
    link: LinkFunction = identity,
    trend: str = "0",
) -> EffectsModel:
    """Fit a numeric, non-null `target`. The baseline can be linear in a numeric `trend` column."""
    paths = ", ".join(
        f"double({h.prior_rows}), array({', '.join(map(h.node, range(len(h.columns) + 1)))})"
        for h in hierarchies
    )
    leaf_stats = materialize(
        df.selectExpr(
            f"rint(double({target}) * {_TARGET_STEPS}) / {_TARGET_STEPS} AS y",
            f"double({trend}) AS x",
            f"stack({len(hierarchies)}, {paths}) AS (prior, path)",
        )
        .groupBy("prior", "path")
        .agg(
            count("*").alias("n"),
            *(
                expr(f"sum({' * '.join(name)}) AS {name}")
                for name in ("y", "x", "xx", "xy")
            ),
        )
    )
    node_stats = (
        leaf_stats.selectExpr("*", "posexplode(path) AS (depth, node)")
        .groupBy("node", "prior", expr("get(path, depth - 1) AS parent"))
        .agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    )
    smoothed_mean = expr("(y + prior * parent_mean) / (n + prior)")
    parent_means = node_stats.selectExpr("node AS parent", "y / n AS parent_mean")
    effects = node_stats.join(parent_means, "parent").select(
        "node", (link(smoothed_mean) - link(col("parent_mean"))).alias("effect")
    )
    return EffectsModel(
        hierarchies, link(_fit_trend_line(leaf_stats, trend)), LookupTable(effects)
    )


def _fit_trend_line(leaf_stats: DataFrame, trend: str) -> Column:
    """Return the least-squares line, clamping `trend` to four standard deviations from its mean."""
    means = (f"coalesce(sum({name}) / sum(n), 0)" for name in ("y", "x", "xx", "xy"))
    y, x, xx, xy = leaf_stats.selectExpr(*means).first()
    variance = xx - x * x
    if variance <= 1e-12 * xx:
        return lit(y)
    limit = 4 * variance**0.5
    offset = expr(
        f"greatest(least({trend} - double({x}), double({limit})), double({-limit}))"
    )
    return offset * ((xy - x * y) / variance) + y
