"""Packing of document chunks into as few training sequences as possible, without splitting them further.

Chunks are ranked by length and assigned round-robin to groups of bounded size. Each group therefore has the same
length distribution as the corpus, and packing groups independently with bin completion costs only about one extra
sequence per group. When document order must be preserved, each group is instead a contiguous range of that order.
Only lengths are sent to the packing tasks; the token ids stay in the JVM.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from loadprism.functions.sql import named_expressions
from loadprism.llm.bin_completion import pack_by_bin_completion
from loadprism.llm.corpus import nest_row, unnest_row
from loadprism.operators.running import with_running_aggregate
from loadprism.sources.scratch import prepare_lookup_table, materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")

#: Hash bits that break ties between equal-length chunks. Ranking them in bands avoids skew on common lengths.
_TIE_BITS = 36

#: Bits reserved for a chunk's index within its document when chunk ids follow document order.
_CHUNK_BITS = 22


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Assign each chunk in a group a sequence and an offset. Each sequence uses the id of its longest chunk."""
    chunks = group.sort_by("turn").to_pydict()
    ids_by_length = defaultdict(list)
    for chunk_id, length in zip(chunks["piece_no"], chunks["length"]):
        ids_by_length[length].append(chunk_id)
    placements = []
    for lengths in pack_by_bin_completion(chunks["length"], capacity, max_steps):
        sequence_id = ids_by_length[lengths[0]][-1]
        offset = 0
        for length in lengths:
            placements.append(
                {
                    "piece_no": ids_by_length[length].pop(),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )
            offset += length
    return pa.Table.from_pylist(placements)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    order: str | None = None,
    group_size: int = 16_384,
    max_steps: int = 600_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_chunks``, filling sequences contiguously from 0.

    No sequence exceeds ``capacity``. ``max_steps`` limits each group's search for a better packing than best fit;
    every chunk is placed regardless. Which chunks share a sequence depends only on the input rows. Sequence ids are
    arbitrary unless ``order`` names a column of unique document positions below 2 ** 41, in which case they follow
    that order group by group. Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    length = col("length").cast("long")
    if order:
        chunk_id = sort_key = col(order).cast("long") * 2**_CHUNK_BITS + col("piece")
    else:
        chunk_id = monotonically_increasing_id()
        sort_key = shiftleft(length, _TIE_BITS) + shiftrightunsigned(
            xxhash64("doc_id", "piece"), 64 - _TIE_BITS
        )
    materialized = materialize(
        nest_row(chunks, length, sort_key.alias("turn"), chunk_id.alias("piece_no")),
        "pieces",
    )
    is_valid_length_sql = f"coalesce(length BETWEEN 1 AND {capacity}, false)"
    counts = materialized.agg(
        *named_expressions(
            short=f"count_if(length < {capacity})",
            unfit=f"count_if(NOT {is_valid_length_sql})",
        )
    ).first()
    if counts.unfit:
        raise ValueError(
            f"{counts.unfit} pieces have no length between 1 and {capacity}"
        )
    is_short = col("length") < capacity
    n_groups = counts.short // group_size + 1
    rank_to_group_sql = (
        f"DIV {counts.short // n_groups + 1}" if order else f"% {n_groups}"
    )
    placements = (
        with_running_aggregate(
            materialized.filter(is_short).drop("row"),
            [],
            "turn",
            "1",
            band_bits=(_TIE_BITS - 12, 6, 8),
        )
        .selectExpr(
            "piece_no",
            "length",
            "turn",
            f"coalesce(before, 0) {rank_to_group_sql} AS group",
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, max_steps),
            "piece_no long, sequence_id long, offset long",
        )
    )
    short_chunks = (
        materialized.filter(is_short)
        .join(prepare_lookup_table(placements, "places"), "piece_no")
        .select("row", *_PLACEMENT_COLUMNS)
    )
    full_chunks = materialized.filter(~is_short).selectExpr(
        "row", "piece_no AS sequence_id", "0L AS offset"
    )
    return unnest_row(short_chunks.union(full_chunks), _PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the chunk ``lengths`` used for attention masks."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
