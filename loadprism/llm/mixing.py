"""Mixing of data sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block ``j`` of a source with share ``w`` is released at slot
``floor(j / w)`` and must be scheduled before slot ``ceil((j + 1) / w)``. Each slot takes the released block with
the earliest deadline. This keeps every source less than one block from its target share after any number of slots.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is computed
sequentially; each document's slot is then derived from its rank within its source using a join and arithmetic.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    xxhash64,
)

from loadprism.functions.sql import named_expressions
from loadprism.llm.corpus import nest_row, unnest_row
from loadprism.operators.running import with_running_aggregate

#: Maximum sum of the weights. Bounds the size of the schedule table, which is broadcast.
MAX_PERIOD = 2**18

#: Weight key for the pool of all sources without an explicit weight, including the null source.
OTHER_SOURCES = None

_SCHEDULE_COLUMNS = ("epoch", "block", "release", "deadline", "slot", "position")


class CappedWeights(dict[str | None, int]):
    """Source weights with a ``cap`` on how much any one source, pooled or not, contributes per epoch."""

    def __init__(self, weights: Mapping[str | None, int], cap: int):
        super().__init__(weights)
        self.cap = cap


def _row_amount(size: str | None) -> Column:
    """Return the ``amount`` column: the column named by ``size`` clamped to at least 1, or 1 if none is given."""
    one = lit(1).cast("long")
    return (greatest(col(size).cast("long"), one) if size else one).alias("amount")


def compute_capped_weights(
    docs: DataFrame,
    max_ratio: float = 1.0,
    max_sources: int = 256,
    parts: int = 2**14,
    size: str | None = None,
    max_share: float = 0.25,
) -> CappedWeights:
    """Compute weights proportional to source size, capping each source at ``max_share`` of the input.

    If ``max_ratio`` times the mean source size is larger, as happens with few sources, that is the cap instead.
    Sources above the cap are downsampled to it, and the rest are kept in full. The weights sum to about ``parts``.
    Sources outside the ``max_sources`` largest, or too small for an accurate integer weight, are pooled. The pool is
    weighted by the sum of its members' capped sizes, so pooling doesn't change how much of a source is retained.
    Sizes are measured in documents, or by the column named by ``size``; use the same unit when scheduling.
    """
    by_source = (
        docs.select("source", _row_amount(size))
        .groupBy("source")
        .agg(F.sum("amount").alias("n"))
    )
    total, n_sources = by_source.agg(F.sum("n"), count("*")).first()
    if not n_sources:
        return CappedWeights({}, 0)
    cap = math.ceil(min(total, max(max_share * total, max_ratio * total / n_sources)))
    capped = by_source.withColumn("capped", least("n", lit(cap)))
    capped_total = capped.agg(F.sum("capped")).first()[0]
    top_sources = (
        capped.filter("source IS NOT NULL")
        .orderBy(desc("n"), "source")
        .limit(max_sources)
    )
    sizes = {row.source: row.capped for row in top_sources.collect()}
    pool_size = capped_total - sum(sizes.values())
    min_size = 8 * capped_total / parts
    while sizes and (0 < pool_size < min_size or min(sizes.values()) < min_size):
        pool_size += sizes.popitem()[1]
    if pool_size:
        sizes[OTHER_SOURCES] = pool_size
    return CappedWeights(
        {
            source: max(1, parts * source_size // capped_total)
            for source, source_size in sizes.items()
        },
        cap,
    )


def pfair_period(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each weight within one period. Deadline ties go to the lowest index."""
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    waiting = [(0, source) for source in range(len(weights))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            deadline = -(-(len(slots[source]) + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            waiting, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def _build_period_schedule(
    weights: Mapping[int, int], block_counts: Mapping[int, int]
) -> tuple[pa.Table, int]:
    """Return one period's slots keyed by ``stream`` and ``turn``, and the first slot whose stream is exhausted."""
    period = sum(weights.values())
    slots_by_stream = dict(zip(weights, pfair_period(list(weights.values()))))
    rows = [
        {"stream": stream, "turn": slot_idx, "period_slot": slot}
        for stream, slots in slots_by_stream.items()
        for slot_idx, slot in enumerate(slots)
    ]
    end_slots = (
        block_counts[stream] // len(slots) * period
        + slots[block_counts[stream] % len(slots)]
        for stream, slots in slots_by_stream.items()
    )
    schema = pa.schema(dict.fromkeys(("stream", "turn", "period_slot"), pa.int64()))
    return pa.Table.from_pylist(rows, schema), min(end_slots, default=0)


def _stream_lookup_sql(values: Mapping[int, int]) -> str:
    """Build a SQL expression that looks up the row's ``stream`` in ``values``, returning null if it is missing."""
    elements_sql = ", ".join(
        f"bigint({values.get(stream, 'NULL')})"
        for stream in range(max(values, default=0) + 1)
    )
    return f"get(array({elements_sql}), stream)"


def _rank_within_key(shuffled: DataFrame, key: str, epochs: int) -> DataFrame:
    """Repeat each row per ``epoch``, adding its rank within ``key`` (``own_rank``) and the group size (``own_size``)."""
    return (
        with_running_aggregate(shuffled, [key], "draw", "amount", band_bits=(48, 8))
        .selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch")
        .selectExpr(
            "*",
            "epoch * overall + coalesce(before, 0) AS own_rank",
            "overall AS own_size",
        )
        .drop("before", "overall")
    )


def _interleave_sources(pool: DataFrame, cap: int, epochs: int, seed: int) -> DataFrame:
    """Add each row's ``rank`` within the pool, interleaving sources proportionally and ranking rows over the cap last.

    Each source gets its own phase offset, so the many sources with only one or two documents are spread out too.
    """
    quota_sql = f"least(own_size, {cap}) * {epochs}"
    phase_sql = f"shiftrightunsigned(xxhash64({seed}, source), 11) / pow(2, 53)"
    quota_fraction_sql = f"(own_rank + {phase_sql} * least(amount, {quota_sql} - own_rank)) / ({quota_sql})"
    progress_sql = f"IF(own_rank < {quota_sql}, bigint(({quota_fraction_sql} - 1) * pow(2, 62)), shiftrightunsigned(draw, 1))"
    rows = _rank_within_key(pool, "source", epochs).selectExpr(
        "*", f"{progress_sql} AS progress"
    )
    return (
        with_running_aggregate(
            rows, ["stream"], "progress", "amount", band_bits=(48, 8)
        )
        .selectExpr("*", "coalesce(before, 0) AS rank")
        .drop("progress", "before", "overall")
    )


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Return every input row once per ``epoch``, adding its ``block``, that block's ``release``, ``deadline`` and
    ``slot``, and the row's ``position`` in the mixture.

    ``weights`` maps each source to an integer share of the mixture, measured in documents. The mixture ends when a
    source is due again after ``epochs`` full passes. Rows past that point, and rows from sources with no weight,
    have a null ``slot`` and ``position``. The share of an empty source is redistributed to the others.
    A source's last block may be partial, which leaves a gap in the positions. Rows with duplicate ids are
    consecutive within their source.

    With ``CappedWeights``, the mixture instead continues until every source is exhausted or reaches the cap.
    These weights are rounded, so some sources finish slightly early and leave their remaining slots empty.

    If ``size`` names a column of token or byte counts, shares, blocks and positions are all measured in that unit,
    and sizes that are null or below 1 count as 1. Documents are never split: each is positioned by its first unit
    and consumes the blocks it spans, so a source can exceed its share by the remainder of one document.
    """
    if (
        any(not isinstance(weight, int) or weight < 0 for weight in weights.values())
        or min(block_size, epochs) < 1
    ):
        raise ValueError(
            "weights must be whole and not negative, and block_size and epochs positive"
        )
    if sum(weights.values()) > MAX_PERIOD:
        raise ValueError(f"weights may add up to {MAX_PERIOD} at most")
    sources = [
        OTHER_SOURCES,
        *sorted(source for source in weights if source is not OTHER_SOURCES),
    ]
    source_names = array(*map(lit, sources[1:])).cast("array<string>")
    stream = (
        coalesce(array_position(source_names, col("source")), lit(0))
        .cast("int")
        .alias("stream")
    )
    shuffled = nest_row(
        docs,
        col("source"),
        stream,
        _row_amount(size),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    stream_sizes = dict(sorted(shuffled.groupBy("stream").sum("amount").collect()))
    stream_weights = {
        stream: weight
        for stream in stream_sizes
        if (weight := weights.get(sources[stream]))
    }
    period_schedule, end_slot = _build_period_schedule(
        stream_weights,
        {
            stream: -(-total * epochs // block_size)
            for stream, total in stream_sizes.items()
        },
    )
    period = sum(stream_weights.values())
    slot_sql = f"block div weight * {period} + period_slot"
    is_capped = isinstance(weights, CappedWeights)
    is_scheduled_sql = (
        f"own_rank < {weights.cap * epochs}"
        if is_capped
        else f"{slot_sql} < {end_slot}"
    )
    has_capped_pool = is_capped and 0 in stream_weights
    ranked = _rank_within_key(
        shuffled.filter("stream > 0") if has_capped_pool else shuffled, "stream", epochs
    )
    ranked = ranked.selectExpr("*", "own_rank AS rank")
    if has_capped_pool:
        ranked = ranked.unionByName(
            _interleave_sources(
                shuffled.filter("stream = 0"), weights.cap, epochs, seed
            )
        )
    scheduled = (
        ranked.selectExpr("*", f"{_stream_lookup_sql(stream_weights)} AS weight")
        .selectExpr(
            "*",
            f"rank div {block_size} AS block",
            f"rank div {block_size} % weight AS turn",
        )
        .join(
            broadcast(docs.sparkSession.createDataFrame(period_schedule)),
            ["stream", "turn"],
            "left",
        )
        .select(
            "*",
            *named_expressions(
                release=f"block * {period} div weight",
                deadline=f"((block + 1) * {period} + weight - 1) div weight",
                slot=f"IF({is_scheduled_sql}, {slot_sql}, NULL)",
            ),
        )
        .selectExpr("*", f"slot * {block_size} + rank % {block_size} AS position")
    )
    return unnest_row(scheduled, _SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Return the rows scheduled by ``schedule_sources``, sorted by position and with only their original columns."""
    rows = nest_row(docs, col("doc_id"), col("source"), _row_amount(size))
    scheduled = schedule_sources(rows, weights, block_size, epochs, seed, size="amount")
    return unnest_row(scheduled.filter("position IS NOT NULL").orderBy("position"))
