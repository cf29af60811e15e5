from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from loadprism.llm import queries, simhash
from tests.builders import make_table, collect_rows, sorted_rows
from tests.llm.corpora import (
    make_documents,
    reference_connected_components,
    make_edge_case_documents,
    make_edge_case_rows,
    make_prose,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(
    st.sampled_from([0, 10**7, 10**9, 10**12]), st.sets(st.integers(0, 63), max_size=6)
)
def test_at_least_one_mask_excludes_all_differing_bits(n_fingerprints, differing_bits):
    masks = simhash.partition_masks(n_fingerprints, len(differing_bits), 256)
    assert any(not mask & sum(1 << bit for bit in differing_bits) for mask in masks)


@pytest.mark.parametrize("tile_rows", [2048, 16, 2])
def test_pivot_links_match_brute_force_connected_components(spark, tile_rows):
    rng, fingerprints = random.Random(1), set()
    for _ in range(30):
        current = rng.getrandbits(64)
        for _ in range(20):
            fingerprints.add(
                current := current
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
            )
    # Add one dense cluster, whose partitions get tiled or partitioned again.
    fingerprints |= {current ^ rng.getrandbits(18) for _ in range(300)}
    nodes = [value - 2**63 for value in fingerprints]
    edges = collect_rows(
        simhash.find_pivot_links(
            make_table(spark, "node long", zip(nodes)), 4, 24, tile_rows
        )
    )
    similar_pairs = [
        pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 4
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, similar_pairs)


def test_keeps_one_document_per_cluster_in_skewed_corpus(spark):
    text = make_prose(0, 3000)
    docs = make_documents(
        spark,
        [
            make_prose(1, 300),
            text + " ending",
            *[text] * 200,
            text.upper(),
            make_prose(2, 300),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs, simhash.simhash_components(docs)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 203]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    components_df = simhash.simhash_components(docs)
    actual = components_df.collect()
    expected = [
        (row[0], reference_fingerprint(row[1])) for row in make_edge_case_rows()
    ]
    assert sorted_rows(
        (row.doc_id, row.fingerprint % 2**64) for row in actual
    ) == sorted_rows(expected)
    duplicates = [
        (row.doc_id, row.component_id)
        for row in actual
        if row.doc_id != row.component_id
    ]
    assert sorted_rows(duplicates) == sorted_rows(
        [(None, 0), (1, 0), (2, 0), (101, 100)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs, components_df)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        reference_fingerprint(row.text) for row in deduplicated_df.collect()
    ) == sorted({value for _, value in expected})


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert simhash.drop_near_duplicates(
        docs, simhash.simhash_components(docs)
    ).isEmpty()


def test_query_matches_brute_force_pairwise_comparison(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 4
    ]
    component_ids = reference_connected_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted_rows(queries.simhash_duplicates(spark, data_dir)) == sorted_rows(
        expected
    )
