from __future__ import annotations

import zlib
from bisect import bisect_left

import duckdb
import pyarrow.parquet as pq
import pytest

from loadprism.llm import queries, sharding
from tests.builders import sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
)


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    slots = (
        sharded_df.select("shard", "slot")
        .toPandas()
        .groupby("shard")["slot"]
        .apply(sorted)
    )
    sizes = [len(slots.get(shard, [])) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots.index) <= set(range(num_shards))
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_consistent_hashing(spark, slack):
    docs = spark.range(3000).toDF("doc_id")
    positions, owners = zip(*sharding.build_hash_ring(spark, 7, 3))
    capacity = sharding.shard_capacities(3000, 7, slack)
    hashed_rows = docs.selectExpr("doc_id", "xxhash64(doc_id)").collect()
    keys = [
        (bisect_left(positions, position) % 21, position, key)
        for key, position in hashed_rows
    ]
    expected = {}
    for max_probes in (1, 21):
        for start, _, key in sorted(keys):
            shard = next(
                (
                    owners[node % 21]
                    for node in range(start, start + max_probes)
                    if capacity[owners[node % 21]]
                ),
                None,
            )
            if key not in expected and shard is not None:
                expected[key] = shard
                capacity[shard] -= 1
    sharded_df = sharding.assign_shards(docs, 7, virtual_nodes=3, slack=slack)
    assert dict(sharded_df.select("doc_id", "shard").collect()) == expected


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(50_000).toDF("doc_id")
    before_df, after_df = (
        sharding.assign_shards(docs, num_shards) for num_shards in (24, 25)
    )
    assert_balanced_and_contiguous(after_df, 25)
    assert before_df.join(after_df, ["doc_id", "shard"]).count() > 0.88 * 50_000


def test_hot_key_spans_shards_while_small_groups_stay_colocated(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id < 3000, 'hot', string(id div 3)) AS text"
    )
    sharded_df = sharding.assign_shards(docs, 12, key="text", virtual_nodes=8)
    assert_balanced_and_contiguous(sharded_df, 12)
    shards_per_key = sharded_df.toPandas().groupby("text")["shard"].nunique()
    assert shards_per_key["hot"] >= 4 and (shards_per_key > 1).sum() <= 12


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharded_df = sharding.assign_shards(docs, 4)
    assert sharded_df.columns == [*docs.drop("shard", "slot").columns, "shard", "slot"]
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df, 4)
    assert sorted_rows(written_df.drop("shard", "slot")) == sorted_rows(
        docs.drop("shard", "slot")
    )
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(6))


@pytest.mark.parametrize("texts", [[], ["a", "b"]])
def test_fewer_rows_than_shards(spark, texts):
    assert [
        row.slot
        for row in sharding.assign_shards(make_documents(spark, texts), 5).collect()
    ] == [0] * len(texts)


def test_query_is_balanced_and_uses_no_python_udfs(spark, data_dir):
    sharded_df = queries.sharded_documents(spark, data_dir)
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
    assert_balanced_and_contiguous(sharded_df, queries.SHARDS)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        texts = dict(
            connection.sql(
                "SELECT doc_id, coalesce(text, '') FROM documents"
            ).fetchall()
        )
        sizes = connection.sql(queries.DOCUMENT_SIZES_SQL).fetchall()
    expected = [
        (doc_id, size, zlib.crc32(texts[doc_id].encode())) for doc_id, size in sizes
    ]
    assert sorted_rows(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == sorted_rows(expected)
