"""Test request traffic, diagnosis and blocking-time analyses against hand-computed rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from loadprism.models.path_profiles import transfer_time_fit
from loadprism.operators import diagnosis, traffic
from loadprism.operators.blocking import path_blocking_time
from tests.builders import time_at, make_run
from tests.comparison import assert_rows


def test_path_percentiles_on_uniform_and_constant_durations(spark):
    requests = [
        (1, 1, path, "u", ms)
        for n in range(1, 101)
        for path, ms in (("/a", n), ("/b", 5), (None, n))
    ]
    percentiles_df = traffic.path_percentiles(make_run(spark, requests=requests))
    assert_rows(percentiles_df, ("/a", 100, 87, 92, 97), ("/b", 100, 0, 0, 0))


def test_endpoint_summary_normalizes_only_whole_id_segments(spark):
    durations = {
        "/app/api/7": 100,
        "/app/api/0123456789abcDEF": 200,
        "/app/api//7x/beef": 100,
        "/app/apix/1/2/": None,
    }
    requests = [(1, 1, path, "u", ms) for path, ms in durations.items()]
    requests += [(2, 1, "/app/api/7", "u", 9), (1, 1, "/App/api")]
    assert_rows(
        traffic.endpoint_summary(
            make_run(spark, tx=[(1, 1, 1), (2, 1, 0)], requests=requests)
        ),
        ("/app/api/{id}", 2, 2, 300, 150.0, 200, 0.75),
        ("/app/api//7x/beef", 1, 1, 100, 100.0, 100, 0.25),
        ("/app/apix/{id}/{id}/", 1, 1, None, None, None, None),
    )


def test_path_prefix_rollup_ignores_empty_segments(spark):
    requests = [
        (1, 1, "/a/b", "u", 10, 1),
        (2, 1, "a//b/", "u", -3),
        (None, 1, "/a", "u", None, 4),
        (1, 1, ""),
        (3, 1),
    ]
    assert_rows(
        traffic.path_prefix_rollup(make_run(spark, requests=requests)),
        *[("/", 0, 4, 2, 7, 5), ("/a", 1, 3, 2, 7, 5), ("/a/b", 2, 2, 2, 7, 1)],
    )


def test_host_breakdown_strips_userinfo_and_port_and_lowercases(spark):
    requests = [
        ("HTTPS://me@Shop.Test:8443/x", 10, 1, 200),
        ("http://shop.test?a@b", 30, 2, 204),
    ]
    requests += [
        ("http://shop.test", None, None, 600),
        ("/relative", 5, 5, 404),
        ("http:///nothing", 7, 5, 499),
    ]
    assert_rows(
        traffic.host_breakdown(
            make_run(spark, requests=[(1, 1, "/", *request) for request in requests])
        ),
        ("shop.test", 2, 2, 2 / 3, 20.0, 30, 3),
        ("shop.test", None, 1, 1 / 3, None, None, None),
        (None, 4, 2, 1.0, 6.0, 7, 10),
    )


def test_repeated_requests_cache_savings_exclude_largest_fetch_per_tx(spark):
    fetches = [
        (1, "a", 10),
        (1, "a", 30),
        (1, "a", None),
        (2, "a", 5),
        (2, "a", 5),
        (3, "a", 9),
        (1, "A", 1),
    ]
    requests = [
        (tx_id, 1, "/", url, 1, size)
        for tx_id, url, size in fetches + [(None, "b", 1)] * 2
    ]
    assert_rows(
        traffic.repeated_requests(make_run(spark, requests=requests)),
        ("a", 2, 3, 3, 15),
    )


def test_breakdown_coverage_breaks_ties_for_most_common_missing_path_alphabetically(
    small_run,
):
    coverage_df = traffic.breakdown_coverage(small_run)
    assert_rows(
        coverage_df,
        (1, 10, 6, 5, 3, 4 / 6, "/app/api/cart"),
        (2, 20, 1, 1, 1, 1.0, None),
    )


def test_slowest_requests_break_ties_by_ids_and_path(spark):
    steps = [(1, 1, 1, "A"), (2, 1, 1, "A"), (3, 1, 1, None)]
    requests = [
        (2, 1, "/a", "u", 50),
        (1, 1, "/b", "u", 50),
        (1, 1, None, "u", 50),
        *[(2, 1, "/c", "u", 90)] * 2,
    ]
    run = make_run(
        spark,
        steps=steps,
        requests=[
            *requests,
            (3, 1, "/d", "u", -1),
            (3, 1, "/e"),
            (9, 1, "/f", "u", 99),
        ],
    )
    assert_rows(
        diagnosis.slowest_requests_per_step(run, top=4),
        *[
            ("A", 1, 2, 1, "/c", "u", 90),
            ("A", 2, 2, 1, "/c", "u", 90),
            ("A", 3, 1, 1, None, "u", 50),
        ],
        *[("A", 4, 1, 1, "/b", "u", 50), (None, 1, 3, 1, "/d", "u", -1)],
    )


def test_tail_excludes_steps_at_threshold(spark):
    steps = [(tx_id, 1, 1, "A", 10 * tx_id) for tx_id in range(1, 41)]
    requests = [
        (40, 1, "/slow", "u", 300),
        (40, 1, "/slow", "u", 100),
        (38, 1, "/slow", "u", 76),
    ]
    requests += [
        (39, 1, "/rare", "u", 10),
        (1, 1, "/usual", "u", 5),
        (39, 1, "/untimed"),
    ]
    assert_rows(
        diagnosis.tail_request_drivers(make_run(spark, steps=steps, requests=requests)),
        *[("A", "/slow", 380, 2, 2, 200.0, 2.0), ("A", "/rare", 380, 2, 1, 5.0, 0.0)],
    )


def test_failed_tx_breakdown_reports_earliest_failed_request_in_last_step(spark):
    calls = [
        (1, "/earlier-step", 500, time_at()),
        (2, "/fine", 399, time_at()),
        (2, "/undated", 500, None),
    ]
    calls += [(2, "/b", 400, time_at(seconds=1)), (2, "/a", None, time_at(seconds=1))]
    requests = [
        (1, step_id, path, "u", 7, 0, status, start)
        for step_id, path, status, start in calls
    ]
    steps = [(1, 2, 1, "Pay"), (1, 1, 2, "Login"), (3, 1, 1, "Login")]
    assert_rows(
        diagnosis.failed_tx_breakdown(
            make_run(
                spark, [], [(1, 4, 0, "Oops"), (2, None), (3, 4, 1)], steps, requests
            )
        ),
        (1, 4, "Oops", 2, "Pay", 3, "/a", None, 7),
        (2, None, None, None, None, 0, None, None, None),
    )


def test_failure_lift_compares_tx_with_error_response_to_all_others(spark):
    tx = [(tx_id, 1, success) for tx_id, success in enumerate([0, 1, None, 1, 1, 1])]
    calls = [
        (0, "/a", 500),
        (0, "/a", 500),
        (1, "/a", 500),
        (0, "/b", None),
        (2, "/b", None),
    ]
    calls += [(3, "/c", 200), (9, "/a", 500)]
    assert_rows(
        diagnosis.failure_request_lift(
            make_run(
                spark, tx=tx, requests=[(n, 1, p, "u", 1, 1, s) for n, p, s in calls]
            )
        ),
        *[("/a", 500, 2, 1, 0.5, 0.25, 2.0), ("/b", None, 2, 2, 1.0, 0.0, None)],
    )


def test_transfer_time_regression_line_passes_through_means(spark):
    points = {
        "/noisy": [(1000, 10), (1000, 30), (3000, 30), (3000, 50)] * 8,
        "/flat": [(0, 5), (1000, 5)] * 15,
    }
    points |= {
        "/one-size": [(1000, 1), (1000, 2)] * 15,
        "/few": [(0, 1), (1000, 2), (-1, 2)] * 14,
    }
    requests = [
        (1, 1, path, "u", ms, size, 200)
        for path, path_points in points.items()
        for size, ms in path_points
    ]
    fits_df = transfer_time_fit(make_run(spark, requests=requests))
    assert_rows(fits_df, ("/noisy", 32, 10.0, 10.0, 0.5), ("/flat", 30, 5.0, 0.0, None))


def make_run_from_spans(spark, spans: list[tuple]):
    requests = [
        (tx_id, 1, path, "u", ms, 0, 200, time_at(milliseconds=start))
        for tx_id, path, start, ms in spans
    ]
    return make_run(
        spark,
        [],
        [(1, 1, 1), (2, 1, 1), (3, 1, 0)],
        [(tx_id, 1, 1, "A") for tx_id in (1, 2, 3)],
        requests,
    )


def test_blocking_time_is_split_across_overlapping_requests(spark):
    """In flight in tx 1: one /a for 40 ms, two /a for 20, two /a and /b for 30, one /a and /b for 10, then only /b."""
    spans = [
        (1, "/a", 0, 100),
        (1, "/a", 40.9, 50),
        (1, "/b", 60, 60),
        (1, None, 120, 5),
        (1, "/b", 0, 0),
    ]
    assert_rows(
        path_blocking_time(
            make_run_from_spans(spark, [*spans, (2, "/b", 0, 7), (3, "/b", 0, 99)])
        ),
        *[
            ("A", "/a", 2, 150, 85.0, 60),
            ("A", "/b", 2, 67, 42.0, 27),
            ("A", None, 1, 5, 5.0, 5),
        ],
    )


@pytest.mark.parametrize("max_step_requests", [1000, 50])
def test_blocking_time_matches_brute_force_per_millisecond_count(
    spark, max_step_requests
):
    rng = random.Random(14)
    spans = [
        (
            1 + (n < 20),
            rng.choice("abc"),
            rng.randrange(900),
            rng.choice([1, 2, 5, 5, 40]),
        )
        for n in range(200)
    ]
    in_flight = defaultdict(Counter)
    expected = {path: [0, 0, 0.0, 0] for path in "abc"}
    for tx_id, path, start, duration in spans:
        expected[path][0] += 1
        for time_ms in range(start, start + duration):
            in_flight[tx_id, time_ms][path] += 1
    for path_counts in in_flight.values():
        for path, count in path_counts.items():
            for i, increment in enumerate(
                (count, count / path_counts.total(), len(path_counts) == 1), start=1
            ):
                expected[path][i] += increment
    actual_df = path_blocking_time(make_run_from_spans(spark, spans), max_step_requests)
    assert_rows(actual_df, *(("A", path, *totals) for path, totals in expected.items()))
