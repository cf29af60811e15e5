"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from loadprism.operators import sketches
from tests.builders import time_at, make_run, make_run_from_durations, sorted_rows


def test_approx_step_percentiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(5)
    lognormal_durations = [int(rng.lognormvariate(7, 1)) - 300 for _ in range(30_000)]
    durations_by_label = {
        "wide": lognormal_durations,
        "constant": [7] * 40,
        None: [3, None],
    }
    estimates = sketches.approx_step_percentiles(
        make_run_from_durations(spark, durations_by_label)
    ).collect()
    assert len(estimates) == len(durations_by_label)
    for label, n, *values in estimates:
        non_null_durations = [
            value for value in durations_by_label[label] if value is not None
        ]
        assert (
            n == len(non_null_durations)
            and values == sorted(values)
            and set(values) <= set(non_null_durations)
        )
        for percentile, value in zip((50, 85, 90, 95, 99), values):
            assert (
                sum(duration < value for duration in non_null_durations)
                <= (percentile + 0.2) / 100 * n + 1
            )
            assert (
                sum(duration <= value for duration in non_null_durations)
                >= (percentile - 0.2) / 100 * n - 1
            )


def test_merged_hourly_percentiles_are_within_one_percent(spark):
    rng = random.Random(6)
    lognormal_durations = [int(rng.lognormvariate(6, 3)) for _ in range(20_000)]
    durations_by_path = {
        "/wide": lognormal_durations,
        "/zero": [0] * 19 + [1],
        "/one": [2**62],
    }
    start_times = [None, time_at(minutes=0), time_at(minutes=59), time_at(minutes=60)]
    requests = [
        (1, 1, path, "u", value, 0, 200, start_times[i % 4])
        for path, values in durations_by_path.items()
        for i, value in enumerate([*values, -1, None])
    ]
    summaries_df = sketches.hourly_path_summaries(make_run(spark, requests=requests))
    merged_rows = sketches.merged_path_percentiles(summaries_df).collect()

    assert sorted(row[:3] for row in merged_rows) == [
        ("/one", 1, 1),
        ("/wide", 20_000, 3),
        ("/zero", 20, 3),
    ]
    assert max(len(row.buckets) for row in summaries_df.collect()) < 1000
    for path, n, _, *estimates in merged_rows:
        exact = [
            sorted(durations_by_path[path])[math.ceil(n * percentile / 100) - 1]
            for percentile in (85, 90, 95)
        ]
        assert estimates == pytest.approx(exact, rel=0.01)


def test_distinct_url_total_deduplicates_across_scripts(spark):
    urls_by_tx = {
        1: range(30_000),
        2: range(20_000, 45_000),
        3: ["", "", "x"],
        4: ["of no script"],
    }
    requests = [
        (tx_id, 1, "/", str(url)) for tx_id, urls in urls_by_tx.items() for url in urls
    ] + [(3, 1, "/", None)]
    run = make_run(spark, tx=[(1, 1), (2, 2), (3, 3), (4, None)], requests=requests)
    actual = {
        row.script_id: (row.n_requests, row.distinct_urls)
        for row in sketches.approx_distinct_urls(run).collect()
    }
    assert actual == {
        1: (30_000, pytest.approx(30_000, rel=0.03)),
        2: (25_000, pytest.approx(25_000, rel=0.03)),
        3: (3, 2),
        None: (55_003, pytest.approx(45_002, rel=0.03)),
    }
    assert sketches.approx_distinct_urls(make_run(spark)).isEmpty()


def test_frequent_urls_exclude_rare_urls_in_same_hash_bucket(spark):
    counts = Counter(
        {"hot": 500, "just enough": 100, "just short": 99}
        | {f"rare {n}": 1 for n in range(1301)}
    )
    run = make_run(
        spark, requests=[(1, 1, "/", url) for url in [*counts.elements(), None]]
    )
    assert sorted_rows(sketches.frequent_urls(run, one_in=20)) == [
        ("hot", 500, 2000),
        ("just enough", 100, 2000),
    ]
