"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node clockwise
from its key's hash or, if that node's shard is full, to the next node whose shard has capacity. Loads are
therefore bounded regardless of key skew, and changing the number of shards moves few rows.

All rows on the arc before a node share the same probe sequence, so overflow is resolved from one count per arc.
A row's rank within its arc then determines its shard. Rows are processed only by DataFrame functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, lit, xxhash64

from loadprism.llm.corpus import nest_row, unnest_row
from loadprism.operators.running import with_running_aggregate
from loadprism.sources.scratch import prepare_lookup_table

#: The ring is split into 2 ** 14 equal sectors, so that looking up a row's arc is an equi-join.
_SECTOR_SHIFT = 50

#: Rows are ranked by ring position, with a hash of their id in the low 16 bits as a tiebreaker. Ranking in
#: these bands spreads the rows of a hot key across up to 2 ** 14 tasks.
_ARC_ORDER_SQL = "position & ~65535L | id_hash & 65535"
_ARC_ORDER_BAND_BITS = (2, 7, 39)


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return each virtual node's position and shard in ring order. A shard's nodes are independent of other shards."""
    shard_expr = f"id div {virtual_nodes}"
    replica_expr = f"id % {virtual_nodes}"
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"xxhash64({shard_expr}, {replica_expr})", shard_expr
    )
    return sorted(map(tuple, nodes.collect()))


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[int]]
) -> DataFrame:
    """Create a small DataFrame of integers without using Python workers."""
    values = explode(
        from_json(lit(json.dumps(list(rows))), "array<array<long>>")
    ).alias("values")
    return (
        spark.range(1)
        .select(values)
        .selectExpr(
            *(f"values[{index}] AS {name}" for index, name in enumerate(columns))
        )
    )


def _build_sector_arcs(spark: SparkSession, positions: Sequence[int]) -> DataFrame:
    """Return the arcs that overlap each ``sector``. Arc ``i`` ends at node ``i``, and arc 0 wraps around."""
    lower_bounds = [-(2**63), *(position + 1 for position in positions)]
    upper_bounds = [*positions, 2**63 - 1]
    arcs = _create_literal_df(
        spark,
        ("arc", "low", "high"),
        zip([*range(len(positions)), 0], lower_bounds, upper_bounds),
    )
    sectors_expr = (
        f"sequence(shiftright(low, {_SECTOR_SHIFT}), shiftright(high, {_SECTOR_SHIFT}))"
    )
    return arcs.selectExpr("*", f"explode({sectors_expr}) AS sector")


def _allocate_shard_ranges(
    node_shards: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Allocate ranges of each arc's rows to shards, yielding (arc, first rank, row count, shard, first slot).

    The first pass fills each arc's primary shard, so overflow from other arcs never displaces a row. The second
    pass probes clockwise to assign the remaining rows.
    """
    loads = [0] * len(capacities)
    assigned_counts = dict.fromkeys(sorted(arc_counts), 0)
    for max_probes in (1, len(node_shards)):
        for arc in assigned_counts:
            for node in range(arc, arc + max_probes):
                if assigned_counts[arc] == arc_counts[arc]:
                    break
                shard = node_shards[node % len(node_shards)]
                if n_rows := min(
                    arc_counts[arc] - assigned_counts[arc],
                    capacities[shard] - loads[shard],
                ):
                    yield arc, assigned_counts[arc], n_rows, shard, loads[shard]
                    assigned_counts[arc] += n_rows
                    loads[shard] += n_rows


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, to every row.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by that
    fraction, and fewer rows overflow their primary shard. Rows with equal keys, including nulls, hash to the
    same position and stay colocated unless their shard fills up, so even a hot key cannot skew the shards.
    The result depends only on the input rows, except that rows with tied sort keys may swap places. At most
    ``n_shards * virtual_nodes`` counts are collected to the driver.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = docs.sparkSession
    positions, node_shards = zip(*build_hash_ring(spark, n_shards, virtual_nodes))
    hashed = nest_row(
        docs, xxhash64(key).alias("position"), xxhash64("doc_id").alias("id_hash")
    )
    arc_condition = expr(
        f"sector = shiftright(position, {_SECTOR_SHIFT}) AND position BETWEEN low AND high"
    )
    with_arcs = hashed.join(
        prepare_lookup_table(_build_sector_arcs(spark, positions), "arcs"),
        arc_condition,
    )
    arc_counts = dict(with_arcs.groupBy("arc").count().collect())
    shard_ranges = _allocate_shard_ranges(
        node_shards,
        arc_counts,
        shard_capacities(sum(arc_counts.values()), n_shards, slack),
    )
    ranges_df = _create_literal_df(
        spark, ("from_arc", "first_turn", "n_rows", "shard", "first_slot"), shard_ranges
    )
    ranked = with_running_aggregate(
        with_arcs.selectExpr("row", "arc", f"{_ARC_ORDER_SQL} AS turn"),
        ["arc"],
        "turn",
        "1",
        _ARC_ORDER_BAND_BITS,
    )
    offset_expr = "coalesce(before, 0) - first_turn"
    range_condition = expr(f"arc = from_arc AND {offset_expr} BETWEEN 0 AND n_rows - 1")
    assigned = ranked.join(prepare_lookup_table(ranges_df, "landings"), range_condition)
    return unnest_row(
        assigned.selectExpr(
            "row", "int(shard) AS shard", f"first_slot + {offset_expr} AS slot"
        ),
        ("shard", "slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Multiple tasks can write a shard; its file names sort in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
