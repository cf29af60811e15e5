"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine similarity threshold is equivalent to a maximum Euclidean distance. Each hash function
projects a vector onto a Gaussian direction and quantizes the result into bins, so nearby vectors tend to collide.
Several hashes form a bucket key, multiple tables improve recall, and candidate pairs are verified by exact cosine.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from loadprism.functions.sql import named_expressions
from loadprism.llm.batches import lists_to_matrix, splitmix64_mix
from loadprism.llm.linkage import union_roots, search_buckets, with_components
from loadprism.sources.scratch import materialize

_IS_FINITE_NONZERO_SQL = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)

#: Number of vectors sampled to detect dense clusters of near-duplicates. Also bounds the table of cluster sizes.
_DENSE_CLUSTER_SAMPLE_SIZE = 1024

#: Row pairs within a cell, as parallel arrays of left and right row indices.
_Pairs = tuple[np.ndarray, np.ndarray]


class LshPlan(NamedTuple):
    """LSH parameters: the bin ``width``, the number of ``projections`` per table and the number of ``tables``."""

    width: float
    projections: int
    tables: int
    seed: int = 0


class _LshTable(NamedTuple):
    """Hash functions for one table: ``directions`` are divided by the bin width, and ``shifts`` offset the bins."""

    directions: np.ndarray
    shifts: np.ndarray
    salts: np.ndarray

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        bins = np.floor(unit_vectors @ self.directions + self.shifts).astype(np.int64)
        return splitmix64_mix(bins.view(np.uint64) + self.salts).sum(axis=1)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one hash function maps two points ``distance`` apart to the same bin."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def plan_lsh_tables(
    n_vectors: int, threshold: float, recall: float = 0.98, false_positives: int = 512
) -> LshPlan:
    """Choose LSH parameters that reach ``recall`` with about ``false_positives`` collisions per vector per table.

    The recall applies to pairs exactly at the threshold, at any dataset size, and is higher for closer pairs. Larger
    buckets need fewer tables, and shuffling a vector for one extra table costs as much as hundreds of comparisons.
    """
    radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
    width = 4 * radius
    false_positive_prob = collision_probability(math.sqrt(2), width)
    projections = max(
        4, math.ceil(math.log(false_positives / max(n_vectors, 1), false_positive_prob))
    )
    miss_prob = 1 - collision_probability(radius, width) ** projections
    return LshPlan(width, projections, math.ceil(math.log(1 - recall, miss_prob)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Return float64 unit vectors, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _generate_lsh_tables(plan: LshPlan, dimension: int) -> list[_LshTable]:
    """Generate tables deterministically so all tasks agree. Each dimension gets its own directions and buckets."""
    rngs = (
        np.random.default_rng((plan.seed, dimension, table_idx))
        for table_idx in range(plan.tables)
    )
    return [
        _LshTable(
            rng.standard_normal((dimension, plan.projections)) / plan.width,
            rng.random(plan.projections),
            rng.integers(2**64, size=plan.projections, dtype=np.uint64),
        )
        for rng in rngs
    ]


def _compute_bucket_keys(vectors: pa.Array, plan: LshPlan) -> pa.Array:
    """Return a list of bucket keys for each vector, one per LSH table."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    keys = np.empty((len(vectors), plan.tables), np.uint64)
    for dimension in np.unique(dimensions).tolist():
        unit_vectors = _l2_normalize(
            lists_to_matrix(vectors.filter(dimensions == dimension))
        )
        for table_idx, table in enumerate(_generate_lsh_tables(plan, dimension)):
            keys[dimensions == dimension, table_idx] = table.buckets(unit_vectors)
    return pa.FixedSizeListArray.from_arrays(
        keys.view(np.int64).ravel(), plan.tables
    ).cast(pa.list_(pa.int64()))


def _find_dense_centroids(
    nodes: DataFrame, n_nodes: int, threshold: float, tile_rows: int
) -> list[np.ndarray]:
    """Return the unit centroids of near-duplicate clusters estimated, from a sample, to exceed one tile."""
    if n_nodes <= tile_rows:
        return []
    sample = (
        nodes.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(_DENSE_CLUSTER_SAMPLE_SIZE)
        .toArrow()[0]
        .combine_chunks()
    )
    dimensions = pc.list_value_length(sample).to_numpy()
    centroids = []
    size_cutoff = max(tile_rows * len(sample) / n_nodes, 1)
    for dimension in np.unique(dimensions):
        unit_vectors = _l2_normalize(
            lists_to_matrix(sample.filter(dimensions == dimension))
        )
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() > size_cutoff:
            centroids.append(
                _l2_normalize(unit_vectors[members].mean(axis=0, keepdims=True))[0]
            )
            is_similar[:, members] = False
    return centroids


def _assign_cliques(
    vectors: pa.Array, centroids: list[np.ndarray], threshold: float
) -> pa.Array:
    """Return the index of the first centroid within half the threshold angle of each vector, or null.

    Vectors assigned to the same centroid are guaranteed to match pairwise, so they form a clique.
    """
    dimensions = pc.list_value_length(vectors).to_numpy()
    cliques = np.full(len(vectors), -1, np.int32)
    for clique_id, centroid in enumerate(centroids):
        if len(rows := np.flatnonzero((dimensions == len(centroid)) & (cliques < 0))):
            cosines = _l2_normalize(lists_to_matrix(vectors.take(rows))) @ centroid
            cliques[rows[cosines > math.sqrt((1 + threshold) / 2) + 1e-9]] = clique_id
    return pa.array(cliques, mask=cliques < 0)


def _with_lsh_buckets(
    vectors: DataFrame, plan: LshPlan, centroids: list[np.ndarray], threshold: float
) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.append_column(
                "buckets", _compute_bucket_keys(batch["vector"], plan)
            )
            yield batch.append_column(
                "clique", _assign_cliques(batch["vector"], centroids, threshold)
            )

    new_columns = ("CAST(NULL AS array<long>) AS buckets", "int(NULL) AS clique")
    return vectors.mapInArrow(
        hash_partition, vectors.selectExpr("*", *new_columns).schema
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, sides: np.ndarray, cliques: np.ndarray, threshold: float
) -> _Pairs:
    """Return a cell's pairs at or above the threshold, excluding pairs within a clique.

    In a cell made of two tiles, only cross-tile pairs are compared.
    """
    if sides[0]:
        left_rows = np.flatnonzero(sides < 0)
        right_rows = np.flatnonzero(sides > 0)
        is_similar = unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold
    else:
        left_rows = right_rows = np.arange(len(unit_vectors))
        is_similar = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    rows, columns = np.divmod(np.flatnonzero(is_similar), len(right_rows))
    left, right = left_rows[rows], right_rows[columns]
    outside_clique = (cliques[left] < 0) | (cliques[left] != cliques[right])
    return left[outside_clique], right[outside_clique]


def _filter_unseen_pairs(
    unit_vectors: np.ndarray, pairs: _Pairs, previous_tables: Sequence[_LshTable]
) -> _Pairs:
    """Drop pairs that already collided in any of ``previous_tables``.

    Vectors are rehashed because carrying the earlier keys would make the shuffle quadratic in the number of tables.
    """
    left, right = pairs
    for table in previous_tables:
        if not len(left):
            break
        is_paired = np.zeros(len(unit_vectors), bool)
        buckets = np.zeros(len(unit_vectors), np.uint64)
        is_paired[left] = is_paired[right] = True
        buckets[is_paired] = table.buckets(unit_vectors[is_paired])
        is_unseen = buckets[left] != buckets[right]
        left, right = left[is_unseen], right[is_unseen]
    return left, right


def _find_links_in_cells(
    batch: pa.RecordBatch, plan: LshPlan, threshold: float
) -> pa.RecordBatch:
    """Return the union-find ``root`` and match count (``partners``) of each entry with a match in its cell.

    A pair is counted only in the first table where it collides, so counts can be summed without emitting pairs.
    Pairs within a clique are counted separately, from the clique size.
    """
    columns = ("cell", "side", "table_no", "node", "copies")
    cells, sides, table_indices, nodes, copies = (
        batch[name].to_numpy() for name in columns
    )
    vectors = batch["vector"]
    cliques = batch["clique"].fill_null(-1).to_numpy()
    get_tables = functools.cache(functools.partial(_generate_lsh_tables, plan))
    roots = np.arange(len(batch))
    match_counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise(
        [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(batch)]
    ):
        if end - start == 1:
            continue
        unit_vectors = _l2_normalize(lists_to_matrix(vectors[start:end]))
        pairs = _find_similar_pairs(
            unit_vectors, sides[start:end], cliques[start:end], threshold
        )
        left, right = _filter_unseen_pairs(
            unit_vectors,
            pairs,
            get_tables(unit_vectors.shape[1])[: table_indices[start]],
        )
        np.add.at(match_counts, start + left, copies[start + right])
        np.add.at(match_counts, start + right, copies[start + left])
        roots[start:end] = start + union_roots(np.arange(end - start), left, right)
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    ).filter(match_counts > 0)


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    plan: LshPlan | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate ``embedding`` values, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they collide in an LSH table and their cosine similarity is at least ``threshold``.
    ``plan_lsh_tables`` chooses the LSH parameters unless ``plan`` is given. ``n_links`` counts direct links,
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the rows with that id.
    Identical vectors are always linked and are hashed only once.

    Vectors that are null, empty or all zero, or that contain a null, NaN or infinity, are never linked.
    Vectors of different dimensions are never linked to each other.

    Skewed buckets are split into tiles of ``tile_rows``. The core of a large near-duplicate cluster skips pairwise
    comparison entirely, because its members' exact cosine similarities to the centroid guarantee that they all match.
    """
    rows = embeddings.selectExpr("vec_id", "embedding AS vector")
    distinct_vectors = rows.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(
        distinct_vectors.filter(_IS_FINITE_NONZERO_SQL).withColumn(
            "node", monotonically_increasing_id()
        ),
        "vectors",
    )
    n_nodes = nodes.count()
    plan = plan or plan_lsh_tables(n_nodes, threshold)
    centroids = _find_dense_centroids(nodes, n_nodes, threshold, tile_rows)
    hashed = materialize(
        _with_lsh_buckets(nodes, plan, centroids, threshold), "hashed-vectors"
    )
    entries = hashed.selectExpr(
        "posexplode(buckets) AS (table_no, bucket)",
        "node",
        "clique",
        "copies",
        "vector",
    )
    find_links = functools.partial(_find_links_in_cells, plan=plan, threshold=threshold)
    bucket_links = search_buckets(
        entries, find_links, "node long, root long, partners long", tile_rows
    )
    cliques = (
        hashed.dropna(subset="clique")
        .groupBy("clique")
        .agg(*named_expressions(root="min(node)", size="sum(copies)"))
    )
    clique_links = hashed.join(broadcast(cliques), "clique").selectExpr(
        "node", "root", "size - copies AS partners"
    )
    links = materialize(bucket_links.union(clique_links), "links")
    match_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_components(nodes, links.select("node", "root")).join(
        match_counts, "node", "left"
    )
    linked = components.selectExpr(
        "vector", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    return (
        rows.join(
            materialize(linked.filter("n_links > 0"), "linked-vectors"),
            "vector",
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "IF(n_links > 0, component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
