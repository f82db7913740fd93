"""Connected components (regions) of grid cells.

Regions are merged within square tiles, then across tile boundaries within progressively larger
tiles. A task processes only the edges in its tile that no smaller tile contains, which bounds its
workload. The number of iterations depends on the extent of the grid, not on the diameter of the
components.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from turnout.functions.geo import CELL_COLUMNS
from turnout.operators.joins import LookupTable
from turnout.workspace import materialize

# Cell indexes are shifted by _INDEX_OFFSET to be positive, and then fit in _INDEX_BITS bits.
_INDEX_BITS = 18
_INDEX_OFFSET = 2 ** (_INDEX_BITS - 1)

# Log2 of each tile's side length. The last tile covers the whole grid but gets only boundary edges.
TILE_BITS = (8, 12, 15, _INDEX_BITS)


def with_regions(cells: DataFrame) -> DataFrame:
    """Label distinct cells with `region_x` and `region_y`, the smallest cell in their region.

    Cells that share a side or a corner are in the same region. `cells` is read several times.
    """
    nodes = cells.withColumn("region", expr(_cell_id_sql(*CELL_COLUMNS)))
    edges = materialize(_build_adjacency_edges(nodes))
    for bits in sorted(row.bits for row in edges.select("bits").distinct().collect()):
        components = LookupTable(_find_tile_components(edges.where(f"bits = {bits}")))
        nodes = _relabel(nodes, components, "region")
        edges = _relabel(
            _relabel(edges.where(f"bits > {bits}"), components, "a"), components, "b"
        )
    return nodes.selectExpr(
        *cells.columns,
        f"int(shiftright(region, {_INDEX_BITS}) - {_INDEX_OFFSET}) AS region_x",
        f"int(region % {2**_INDEX_BITS} - {_INDEX_OFFSET}) AS region_y",
    )


def _cell_id_sql(x: str, y: str) -> str:
    """Return SQL for a numeric cell ID that sorts by x, then y."""
    return f"shiftleft(bigint({x} + {_INDEX_OFFSET}), {_INDEX_BITS}) + {y} + {_INDEX_OFFSET}"


def _build_adjacency_edges(nodes: DataFrame) -> DataFrame:
    """Return adjacent cells `a` and `b`, their smallest common `tile` and its size in `bits`."""

    def tile_id_sql(node: str, bits: int) -> str:
        """Return SQL for the ID of the tile's last cell, by setting both indexes' low bits."""
        low_bits = 2**bits - 1
        return f"({node} | {low_bits << _INDEX_BITS | low_bits})"

    cases = " ".join(
        f"WHEN {tile_id_sql('a', bits)} = {tile_id_sql('b', bits)}"
        f" THEN named_struct('bits', {bits}, 'tile', {tile_id_sql('a', bits)})"
        for bits in TILE_BITS
    )
    offsets = ((0, 1), (1, -1), (1, 0), (1, 1))
    neighbours = ", ".join(
        _cell_id_sql(f"cell_x + {dx}", f"cell_y + {dy}") for dx, dy in offsets
    )
    return (
        nodes.selectExpr("region AS a", f"explode(array({neighbours})) AS b")
        .join(nodes.selectExpr("region AS b"), "b", "left_semi")
        .selectExpr("a", "b", f"CASE {cases} END AS shared")
        .select("a", "b", "shared.*")
    )


def _find_tile_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `label` to `root`, the smallest label of its component within the tile."""

    def union_find(tile_edges: pd.DataFrame) -> pd.DataFrame:
        parents: dict[int, int] = {}

        def find_root(label: int) -> int:
            while (parent := parents.get(label, label)) != label:
                parents[label] = parents.get(parent, parent)
                label = parent
            return label

        for a, b in zip(tile_edges["a"], tile_edges["b"]):
            smaller, larger = sorted((find_root(a), find_root(b)))
            if smaller != larger:
                parents[larger] = smaller
        return pd.DataFrame(
            {"label": list(parents), "root": [find_root(label) for label in parents]}
        )

    return edges.groupBy("tile").applyInPandas(union_find, "label bigint, root bigint")


def _relabel(df: DataFrame, components: LookupTable, column: str) -> DataFrame:
    joined = components.join_to(df.withColumnRenamed(column, "label"), ["label"])
    return joined.withColumn(column, coalesce("root", "label")).drop("root", "label")
