from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadprism.llm import mixing, queries
from tests.builders import make_table, collect_rows, sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)


def sources(spark, **sizes: int):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return make_table(spark, "doc_id long, source string", enumerate(names))


def max_deviation(schedule: list, weights: dict) -> Fraction:
    counts, max_lag = Counter(), 0
    for slot, source in enumerate(schedule, start=1):
        counts[source] += 1
        lags = (
            abs(counts[name] - Fraction(slot * weight, sum(weights.values())))
            for name, weight in weights.items()
        )
        max_lag = max(max_lag, *lags)
    return max_lag


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_period_keeps_each_source_within_one_block_of_its_share(weights):
    slots = sorted(
        (slot, source)
        for source, source_slots in enumerate(mixing.pfair_period(weights))
        for slot in source_slots
    )
    assert [slot for slot, _ in slots] == list(range(sum(weights)))
    assert (
        max_deviation([source for _, source in slots] * 2, dict(enumerate(weights))) < 1
    )


def test_schedule_matches_earliest_deadline_first_reference(spark):
    weights = {"a": 5, "b": 2, "c": 4}
    total_blocks = {"a": 300, "b": 21, "c": 60}
    expected = []
    next_block = Counter()
    for slot in range(1000):
        windows = {
            s: (math.ceil((next_block[s] + 1) * 11 / w), s, next_block[s] * 11 // w)
            for s, w in weights.items()
        }
        deadline, source, release = min(
            window for window in windows.values() if window[2] <= slot
        )
        if next_block[source] == total_blocks[source]:
            break
        expected += [
            (source, next_block[source], release, deadline, slot, 3 * slot + offset)
            for offset in range(3)
        ]
        next_block[source] += 1
    schedule_df = mixing.schedule_sources(
        sources(spark, a=900, b=63, c=180, unwanted=5), weights, block_size=3
    )
    assigned_df = (
        schedule_df.dropna()
        .orderBy("position")
        .select("source", "block", "release", "deadline", "slot", "position")
    )
    assert collect_rows(assigned_df) == expected and schedule_df.count() == 1148


def test_upsamples_small_source_and_ignores_missing_source(spark):
    docs_df = sources(spark, big=100, small=5)
    weights = {"big": 1, "small": 1, "absent": 9}
    mixed_rows = collect_rows(
        mixing.mix_sources(docs_df, weights, block_size=1, epochs=3)
    )
    assert [source for _, source in mixed_rows] == ["big", "small"] * 15 + ["big"]
    assert {(source, count) for (_, source), count in Counter(mixed_rows).items()} == {
        ("big", 1),
        ("small", 3),
    }
    assert (
        collect_rows(
            mixing.mix_sources(docs_df.repartition(5), weights, block_size=1, epochs=3)
        )
        == mixed_rows
    )


def test_capped_weights_downsample_dominant_source_and_pool_long_tail(spark):
    docs_df = sources(spark, big=700, b=100, c=100, d=60, e=39, f=1)
    assert mixing.compute_capped_weights(docs_df, max_sources=3, parts=550) == {
        "big": 250,
        "b": 100,
        "c": 100,
        None: 100,
    }
    mean_capped_weights = mixing.compute_capped_weights(
        docs_df, max_sources=3, parts=550, max_share=0
    )
    assert mean_capped_weights == {"big": 196, "b": 117, "c": 117, None: 117}
    assert set(mixing.compute_capped_weights(docs_df, parts=550)) == {
        "big",
        "b",
        "c",
        "d",
        None,
    }


@pytest.mark.parametrize("n_tiny", [10, 100])
def test_tiny_sources_do_not_lower_cap(spark, n_tiny):
    docs_df = sources(
        spark, big=450, b=250, c=200, **{f"s{i}": 100 // n_tiny for i in range(n_tiny)}
    )
    counts = Counter(
        row.source
        for row in mixing.mix_sources(
            docs_df, mixing.compute_capped_weights(docs_df)
        ).collect()
    )
    assert (counts["big"], counts["b"], counts["c"], counts.total()) == (
        250,
        250,
        200,
        800,
    )


def test_many_equal_sized_sources_are_not_downsampled(spark):
    docs_df = sources(spark, **{f"s{i}": 20 for i in range(1000)})
    counts = Counter(
        row.source
        for row in mixing.mix_sources(
            docs_df, mixing.compute_capped_weights(docs_df)
        ).collect()
    )
    assert Counter(counts.values()) == {20: 1000}


@pytest.mark.parametrize(("epochs", "tokens"), [(1, 1), (2, 7)])
def test_pooled_sources_are_capped_individually_and_interleaved_proportionally(
    spark, epochs, tokens
):
    docs_df = sources(
        spark, named=300, large=200, unknown=200, a=50, b=30, c=15, d=4, e=1
    )
    docs_df = docs_df.selectExpr(
        "doc_id", "nullif(source, 'unknown') AS source", f"{tokens} AS tokens"
    )
    weights = mixing.compute_capped_weights(
        docs_df, max_sources=1, size="tokens", max_share=0
    )
    schedule_rows = (
        mixing.schedule_sources(docs_df, weights, epochs=epochs, size="tokens")
        .orderBy("position")
        .collect()
    )
    assigned_rows = [row for row in schedule_rows if row.position is not None]
    pooled_counts = {"large": 100, None: 100, "a": 50, "b": 30, "c": 15, "d": 4, "e": 1}
    assert len(schedule_rows) == 800 * epochs and len(
        {row.position for row in assigned_rows}
    ) == len(assigned_rows)
    assert Counter(row.source for row in assigned_rows) == {
        name: n * epochs for name, n in (pooled_counts | {"named": 100}).items()
    }
    assert (
        max_deviation(
            [row.source for row in assigned_rows if row.source in pooled_counts],
            pooled_counts,
        )
        < 2
    )


def test_mixes_sources_by_token_count(spark):
    rows = [(doc_id, "chat", 5 + doc_id % 11) for doc_id in range(3000)]
    rows += [(doc_id, "books", 150 + doc_id % 101) for doc_id in range(3000, 3300)]
    docs_df = make_table(spark, "doc_id long, source string, tokens int", rows)
    weights = {"chat": 1, "books": 3}
    schedule_df = (
        mixing.schedule_sources(docs_df, weights, block_size=100, size="tokens")
        .dropna()
        .orderBy("position")
    )
    assigned_rows = collect_rows(schedule_df.select(*docs_df.columns, "position"))
    token_counts = Counter()
    for _, source, tokens, position in assigned_rows:
        assert abs(token_counts[source] - position * weights[source] / 4) < 100
        token_counts[source] += tokens
    assert token_counts["books"] == sum(tokens for _, _, tokens in rows[3000:])
    assert token_counts["books"] / token_counts["chat"] == pytest.approx(3, rel=0.01)
    assert collect_rows(
        mixing.mix_sources(docs_df, weights, block_size=100, size="tokens")
    ) == [row[:3] for row in assigned_rows]


def test_null_or_non_positive_size_counts_as_one(spark):
    rows = [(1, "a", None), (2, "a", 0), (3, "a", -7), (4, "b", 1), (5, "b", 8)]
    docs_df = make_table(spark, "doc_id long, source string, amount long", rows)
    assert mixing.compute_capped_weights(
        docs_df, max_ratio=2, parts=120, size="amount"
    ) == {"a": 30, "b": 90}
    assert sorted_rows(
        mixing.mix_sources(docs_df, {"a": 1, "b": 3}, block_size=1, size="amount")
    ) == sorted_rows(rows)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    weights = Counter(row[3] for row in make_edge_case_rows())
    assert sorted_rows(
        mixing.mix_sources(docs_df, weights, block_size=1)
    ) == sorted_rows(docs_df)
    positions = (
        mixing.schedule_sources(docs_df, weights, block_size=1)
        .select("position")
        .collect()
    )
    assert sorted(row.position for row in positions) == list(
        range(len(make_edge_case_rows()))
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    docs_df = make_documents(spark, [])
    assert mixing.mix_sources(docs_df, mixing.compute_capped_weights(docs_df)).isEmpty()
    for weight in (-1, 0.5, mixing.MAX_PERIOD + 1):
        with pytest.raises(ValueError):
            mixing.schedule_sources(docs_df, {"web": weight})


def test_query_keeps_each_source_within_one_block_of_its_share(spark, data_dir):
    weights = mixing.compute_capped_weights(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    slots = collect_rows(
        queries.source_mixture(spark, data_dir)
        .filter("kept")
        .select("slot", "source")
        .distinct()
    )
    assert (
        sorted(slot for slot, _ in slots) == list(range(len(slots)))
        and len(slots) > 200
    )
    assert max_deviation([source for _, source in sorted(slots)], weights) < 1
