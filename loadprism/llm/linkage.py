"""Skew-tolerant similarity search within buckets, and grouping of matches into connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadprism.functions.sql import named_expressions
from loadprism.operators.components import connected_components
from loadprism.sources.scratch import prepare_lookup_table


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        cells = buffer["cell"].to_numpy()
        if last_cell_start := np.searchsorted(cells, cells[-1]):
            yield buffer.slice(0, last_cell_start)
            buffer = buffer.slice(last_cell_start)
    if buffer is not None:
        yield buffer


def _find_skewed_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Return buckets larger than one tile, with their largest clique (``crowd``) and tile counts for it and the rest."""
    sizes = entries.groupBy("bucket", "clique").agg(count("*").alias("n"))
    clique_size_sql = "if(clique IS NULL, 0, n)"
    tile_counts = named_expressions(
        crowd_tiles=f"ceil(crowd_size / {tile_rows})",
        tiles=f"ceil((size - crowd_size) / {tile_rows})",
    )
    return (
        sizes.groupBy("bucket")
        .agg(
            *named_expressions(
                size="sum(n)",
                crowd=f"max_by(clique, {clique_size_sql})",
                crowd_size=f"max({clique_size_sql})",
            )
        )
        .filter(col("size") > tile_rows)
        .select("bucket", "crowd", *tile_counts)
    )


def search_buckets(
    entries: DataFrame,
    search_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``search_fn`` to bounded-size cells such that every pair of entries in a ``bucket`` shares a ``cell``.

    A bucket with at most ``tile_rows`` entries is a single cell. Larger buckets are hash-partitioned by ``node`` into
    tiles of about that size, and each tile and each pair of tiles forms a cell. This distributes a skewed bucket
    across the cluster without missing any pair. ``side`` is 0 in a single-tile cell and otherwise -1 or 1, depending
    on the tile. ``search_fn`` receives batches of complete cells, sorted by cell.

    Entries with the same non-null ``clique`` are known to be linked and need no comparison. A bucket's largest
    clique gets its own tiles, which are paired only with the tiles of the remaining entries.
    """
    in_largest_clique_sql = "(clique = crowd) IS TRUE"
    tile_sql = f"if({in_largest_clique_sql}, tiles + pmod(xxhash64(node), crowd_tiles), pmod(xxhash64(node), tiles))"
    max_paired_tile_sql = f"tiles - 1 + if({in_largest_clique_sql}, 0, crowd_tiles)"
    cells = (
        entries.join(
            prepare_lookup_table(
                _find_skewed_buckets(entries, tile_rows), "crowded-buckets"
            ),
            "bucket",
            "left",
        )
        .fillna({"tiles": 1, "crowd_tiles": 0})
        .filter("tiles > 0")
        .selectExpr(
            "*",
            f"{tile_sql} AS tile",
            f"explode(sequence(0, {max_paired_tile_sql})) AS partner",
        )
        .selectExpr(
            "xxhash64(bucket, least(tile, partner), greatest(tile, partner)) AS cell",
            "tinyint(sign(tile - partner)) AS side",
            *entries.drop("bucket").columns,
        )
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(
        lambda batches: map(search_fn, _rebatch_by_cell(batches)), schema
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into the union-find ``roots`` and return the lowest row index in each row's component.

    This lets a task emit one edge per row, to its root, instead of every matching pair.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the minimum ``node`` (``component``) and ``first_id`` (``component_id``) of each connected component."""
    members = connected_components(edges)
    min_ids = (
        members.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("lowest_id"))
    )
    labeled_members = members.join(
        prepare_lookup_table(min_ids, "components"), "component"
    )
    return nodes.join(labeled_members, "node", "left").selectExpr(
        *nodes.columns,
        "coalesce(component, node) AS component",
        "coalesce(lowest_id, first_id) AS component_id",
    )
