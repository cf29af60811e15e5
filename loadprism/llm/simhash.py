"""Near-duplicate detection with SimHash, using a table of distances to pivot fingerprints to prune candidates.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on
their Hamming distance. Each distinct fingerprint therefore gets a vector of pivot distances. A pair is pruned if
its vectors differ by more than the threshold at any pivot, and only the remaining candidates are compared exactly.

The table is too large for one task, so it is partitioned such that close fingerprints always share a bucket:
if they differ in at most ``r`` bits, they match in at least ``m - r`` of ``m`` bit blocks.
A bucket skewed by many near duplicates is repartitioned in the same way on its remaining bits.
"""

from __future__ import annotations

import functools
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, struct

from loadprism.llm.batches import map_texts, lists_to_matrix, splitmix64_mix
from loadprism.llm.corpus import (
    nest_row,
    row_key,
    sanitize_text,
    unnest_row,
    exclude_rejected_keys,
)
from loadprism.llm.linkage import union_roots, search_buckets, with_components
from loadprism.sources.scratch import prepare_lookup_table, materialize
from loadprism.sources.tables import union_by_name

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15

#: Buckets over ``_MAX_TILES`` tiles are repartitioned up to ``_MAX_REFINEMENTS`` times, then searched in tiles.
_MAX_TILES, _MAX_REFINEMENTS = 8, 3


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits set in the XXH64 of more than half its shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text shorter than one shingle is treated as a single shingle. A text without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, pa.Array]:
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": pa.array(fingerprints, pa.int64())}

    return map_texts(
        docs.select("doc_id", row_key("text"), sanitize_text()),
        fingerprint_batch,
        "fingerprint long",
    )


def _expand_mask(mask: int, n_blocks: int, max_distance: int) -> list[int]:
    """Split the unset bits of ``mask`` into blocks and extend it with each combination of all but ``max_distance`` blocks."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    block_masks = [sum(free_bits[block::n_blocks]) for block in range(n_blocks)]
    masks = (
        mask + sum(selected)
        for selected in combinations(block_masks, n_blocks - max_distance)
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def partition_masks(
    n_fingerprints: int, max_distance: int, target_bucket_rows: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    More blocks give more masks with more bits each. This uses the fewest blocks that limit the expected bucket
    size to about ``target_bucket_rows``. The block count does not affect which matches are found.
    """
    n_blocks = max_distance + 1
    while (
        n_blocks < 2 * max_distance
        and n_fingerprints >> 64 * (n_blocks - max_distance) // n_blocks
        > target_bucket_rows
    ):
        n_blocks += 1
    return _expand_mask(0, n_blocks, max_distance)


def _explode_to_buckets(
    distance_table: DataFrame, masks: list[int], max_distance: int, max_rows: int
) -> DataFrame:
    """Emit each row once per ``bucket`` it belongs to, repartitioning buckets with more than ``max_rows`` rows."""
    bucket_exprs = (
        "node",
        "distances",
        "mask",
        "xxhash64(mask, node & mask) AS bucket",
    )
    entries = distance_table.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    ).selectExpr(*bucket_exprs)
    finalized_dfs = []
    for _ in range(_MAX_REFINEMENTS):
        skewed_buckets = prepare_lookup_table(
            entries.groupBy("bucket", "mask").count().filter(col("count") > max_rows),
            "parts",
        )
        if not (
            masks := [
                row.mask for row in skewed_buckets.select("mask").distinct().collect()
            ]
        ):
            break
        expanded_masks = pa.table(
            {
                "mask": masks,
                "wider": [
                    _expand_mask(mask, max_distance + 1, max_distance) for mask in masks
                ],
            }
        )
        finalized_dfs.append(entries.join(skewed_buckets, "bucket", "left_anti"))
        skewed_entries = entries.join(skewed_buckets, "bucket", "left_semi")
        skewed_entries = skewed_entries.join(
            broadcast(distance_table.sparkSession.createDataFrame(expanded_masks)),
            "mask",
        )
        entries = skewed_entries.withColumn("mask", explode("wider")).selectExpr(
            *bucket_exprs
        )
    return union_by_name(entries, *finalized_dfs).drop("mask")


def _search_pivot_table(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find near-duplicate edges within each cell, sweeping all cells at once in order of distance to the first pivot."""
    cells = batch["cell"].to_numpy()
    distances = lists_to_matrix(batch["distances"])
    order = np.lexsort((distances[:, 0], cells))
    distances = distances[order]
    fingerprints = batch["node"].to_numpy()[order].view(np.uint64)
    rows = np.arange(len(batch))
    roots = np.arange(len(batch))
    for offset in range(1, len(batch)):
        rows = rows[rows + offset < len(batch)]
        rows = rows[
            (cells[rows] == cells[rows + offset])
            & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
        ]
        if not len(rows):
            break
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = union_roots(roots, matches, matches + offset)
    nodes = fingerprints.view(np.int64)
    return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def find_pivot_links(
    nodes: DataFrame, max_distance: int, n_pivots: int, tile_rows: int
) -> DataFrame:
    """Return edges between the distinct ``node`` fingerprints, with the same connectivity as all pairs within ``max_distance``."""
    pivots = splitmix64_mix(np.arange(1, n_pivots + 1, dtype=np.uint64)).view(np.int64)
    distance_exprs = ", ".join(
        f"tinyint(bit_count(node ^ {pivot}L))" for pivot in pivots
    )
    distance_table = nodes.selectExpr("node", f"array({distance_exprs}) AS distances")
    masks = partition_masks(nodes.count(), max_distance, tile_rows // 8)
    entries = _explode_to_buckets(
        distance_table, masks, max_distance, _MAX_TILES * tile_rows
    ).selectExpr("*", "int(NULL) AS clique")
    search_fn = functools.partial(_search_pivot_table, max_distance=max_distance)
    return search_buckets(entries, search_fn, "node long, root long", tile_rows)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 24,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, with no false negatives. They are
    deduplicated before the search. Empty texts all have fingerprint zero and so share one component.
    ``component``, the lowest fingerprint, uniquely identifies a component even when ids are null or duplicated.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_fingerprints = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = materialize(distinct_fingerprints, "distinct-fingerprints")
    components = with_components(
        nodes, find_pivot_links(nodes, max_distance, n_pivots, tile_rows)
    )
    component_lookup = prepare_lookup_table(
        components.selectExpr("node AS fingerprint", "component", "component_id"),
        "classes",
    )
    return fingerprints.join(component_lookup, "fingerprint", "left").select(
        *fingerprints.columns, "component", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the lowest id in each component, with null ids sorting first.

    Rows with the same id and text share a row key, so such rows are deduplicated separately when selected.
    """
    key = row_key("text")
    members = materialize(components.groupBy("component", "row_key").count(), "members")
    canonical_keys = (
        members.groupBy("component")
        .agg(F.min(struct("row_key", "count")).alias("best"))
        .select("best.*")
    )
    canonical_keys = materialize(canonical_keys, "winners")
    duplicate_rows = nest_row(docs, key).join(
        prepare_lookup_table(canonical_keys.filter("count > 1"), "repeated"),
        "row_key",
        "left_semi",
    )
    unique_rows = exclude_rejected_keys(
        docs,
        key,
        members.join(canonical_keys.filter("count = 1"), "row_key", "left_anti"),
    )
    return unique_rows.union(unnest_row(duplicate_rows.dropDuplicates(["row_key"])))
